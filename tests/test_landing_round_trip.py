"""A landing folder of CSV files gives the same scores as the landing tables."""

import io

from pyspark.sql import functions as F

from svcmaturity.feeds import CONTINUOUS_INTEGRATION, PRACTITIONER
from svcmaturity.operators import audit
from svcmaturity.plans import feed_job as fj
from svcmaturity.sources import landing_files, list_landing, read_landing_rows
from svcmaturity.sources.store import TableStore
from svcmaturity.sources.tables import read_deliveries, read_feed_rows
from svcmaturity.streaming.landing import arrival_log_path, refresh_from_landing


def test_csv_landing_folder_scores_like_tables(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    deliveries = read_deliveries(spark, tables)
    rows = read_feed_rows(spark, tables, PRACTITIONER)
    current = audit.current_delivery_of(deliveries, PRACTITIONER)

    # The current delivery's rows, written back as a CSV file under the feed's header.
    landing = tmp_path / "landing"
    delivered = rows.where(F.col("delivery_id") == current[0]).select(
        *[F.col(c.raw).alias(c.header) for c in PRACTITIONER.columns]
    )
    (
        delivered.coalesce(1)
        .write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(str(landing / PRACTITIONER.name))
    )

    listed = list_landing(spark, str(landing))
    assert [r["ok"] for r in audit.header_audit(listed).collect()] == [True]
    from_files = fj.full_refresh(
        spark,
        PRACTITIONER,
        listed,
        read_landing_rows(spark, str(landing), PRACTITIONER),
        source=str(landing),
        store=TableStore(str(tmp_path / "files")),
    )
    from_tables = fj.full_refresh(
        spark, PRACTITIONER, deliveries, rows, source=tables, store=TableStore(str(tmp_path / "tables"))
    )
    assert from_files.kpis.count() == from_tables.kpis.count()
    assert sorted(map(repr, from_files.kpis.collect())) == sorted(map(repr, from_tables.kpis.collect()))


def csv_text(rows, header):
    """Rows as CSV text under a header line; quotes are doubled and NULL is nothing at all."""
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    return "\n".join([header, *(",".join(map(quoted, r)) for r in rows), ""])


def test_stream_over_the_landing_folder(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    landing, store = tmp_path / "landing", TableStore(str(tmp_path / "store"))
    folder = landing / PRACTITIONER.name
    folder.mkdir(parents=True)
    rows = read_feed_rows(spark, tables, PRACTITIONER)
    older, newer = ([tuple(r)[1:] for r in rows.where(F.col("delivery_id") == i).collect()] for i in (1, 2))
    good = ",".join(PRACTITIONER.header)

    def land(name, text):
        (tmp_path / "arriving").write_text(text, encoding="utf-8")
        (tmp_path / "arriving").rename(folder / name)  # an upload becomes visible when it is complete

    def run():
        refresh_from_landing(spark, str(landing), str(tmp_path / "progress"), store, line_breaks=True).awaitTermination()
        pub = fj.current_publication(spark, PRACTITIONER, source=str(landing), store=store)
        return None if pub is None else (pub.version.run_id, sorted(map(repr, pub.kpis.collect())))

    def expected(delivery_id):
        job = fj.FeedJob(spark, PRACTITIONER, read_deliveries(spark, tables), rows, delivery=(delivery_id, None))
        return sorted(map(repr, job.kpis.collect()))

    land("empty ñ.csv", "")
    assert run() is None
    land("first [1] file.csv", csv_text(older, good))
    first = run()
    assert first[1] == expected(1)
    # A wrong header, a wrong suffix and a restart with nothing new change nothing.
    land("renamed.csv", csv_text(newer, good.upper()))
    land("copy.txt", csv_text(newer, good))
    assert run() == first and run() == first
    land("second.csv", csv_text(newer, good + "\r"))
    assert run()[1] == expected(2)
    # A replaced file is a new upload.
    land("second.csv", csv_text(older, good))
    assert run()[1] == expected(1)

    log = spark.read.parquet(arrival_log_path(store, str(landing))).collect()
    reasons = sorted((r["file_path"].rsplit("/", 1)[1], r["reason"], r["run_id"] is not None) for r in log)
    assert reasons == [
        ("copy.txt", "suffix", False),
        ("empty%20ñ.csv", "empty", False),
        ("first%20%5B1%5D%20file.csv", None, True),
        ("renamed.csv", "header", False),
        ("second.csv", None, True),
        ("second.csv", None, True),
    ]


def test_listing_reads_first_lines_only(spark, tmp_path):
    folder = tmp_path / CONTINUOUS_INTEGRATION.name
    folder.mkdir()
    (folder / "long.csv").write_text("a,b\r\n" + "x,y\n" * 2_000_000)
    (folder / "one line.csv").write_text("only")
    (folder / "none.csv").write_text("")
    (folder / "_unfinished.csv").write_text("z")
    found = {r["file_path"].rsplit("/", 1)[1]: r for r in list_landing(spark, str(tmp_path)).collect()}
    assert {k: r["header_line"] for k, r in found.items()} == {"long.csv": "a,b\r\n", "one%20line.csv": "only", "none.csv": None}
    assert {r["feed"] for r in found.values()} == {CONTINUOUS_INTEGRATION.name}
    # The path is the one that Spark reports for rows of the file.
    ids = read_landing_rows(spark, str(tmp_path), CONTINUOUS_INTEGRATION).select("delivery_id").distinct().collect()
    assert {r["delivery_id"] for r in ids} == {found["long.csv"]["delivery_id"]}

    read = []

    class Counted(io.BytesIO):
        def read(self, n=-1):
            read.append(n)
            return super().read(n)

    class Files:
        open_input_stream = staticmethod(lambda path: Counted(b"a,b\n" + b"x" * 10_000_000))

    assert landing_files._first_line(Files, "long") == "a,b\n" and sum(read) < 100_000
