"""Header audit, current delivery choice and star-schema rules on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from svcmaturity.feeds import CONTINUOUS_INTEGRATION, PRACTITIONER
from svcmaturity.operators import audit, cleaning, star
from svcmaturity.sources.csv_landing import list_landing, read_delivery

CI_HEADER = ",".join(CONTINUOUS_INTEGRATION.header)
PRAC_HEADER = ",".join(PRACTITIONER.header)
DELIVERIES = "delivery_id bigint, feed string, file_path string, header_line string, arrived_at timestamp"


def t(h):
    return dt.datetime(2026, 1, 1, h)


def listing(spark):
    # A made-up landing listing for the test: file names, ids and times are invented.
    reordered = CONTINUOUS_INTEGRATION.header[1:2] + CONTINUOUS_INTEGRATION.header[:1] + CONTINUOUS_INTEGRATION.header[2:]
    rows = [
        (10, "continuous_integration", "l/ci/a.csv", "﻿" + CI_HEADER + "\r\n", t(1)),
        (3, "continuous_integration", "l/ci/b.CSV", " " + CI_HEADER.replace(",", " , ") + " \n", t(2)),
        (7, "continuous_integration", "l/ci/c.txt", CI_HEADER + "\n", t(3)),
        (8, "continuous_integration", "l/ci/d.csv", None, t(4)),
        (9, "continuous_integration", "l/ci/e.csv", ",".join(reordered) + "\n", t(5)),
        (11, "continuous_integration", "l/ci/f.csv", CI_HEADER.upper() + "\n", t(6)),
        (12, "continuous_integration", "l/ci/g.csv", '"' + CI_HEADER.replace(",", '","') + '"\n', t(7)),
        (13, "continuous_integration", "l/ci/h.csv", CI_HEADER + ",extra\n", t(8)),
        (14, "continuous_integration", "l/ci/i.csv", CI_HEADER.rsplit(",", 1)[0] + "\n", t(9)),
        (1, "practitioner", "l/p/a.csv", PRAC_HEADER + "\n", t(1)),
        (2, "practitioner", "l/p/b.csv", PRAC_HEADER + "\n", t(1)),
        (5, "practitioner", "l/p/c.csv", CI_HEADER + "\n", t(9)),
    ]
    return spark.createDataFrame(rows, DELIVERIES)


def test_header_audit_rules(spark):
    got = {r["delivery_id"]: (r["ok"], r["reason"]) for r in audit.header_audit(listing(spark)).collect()}
    assert got[10] == (True, None)  # BOM and CRLF
    assert got[3] == (True, None)  # blanks around names, upper-case suffix
    assert got[7] == (False, "suffix")
    assert got[8] == (False, "empty")
    for rejected in (9, 11, 12, 13, 14, 5):
        assert got[rejected] == (False, "header")


def test_current_delivery_ignores_rejected_and_id_order(spark):
    cur = {r["feed"]: r["delivery_id"] for r in audit.current_deliveries(listing(spark)).collect()}
    assert cur["continuous_integration"] == 3  # later files are all rejected
    assert cur["practitioner"] == 2  # same arrival time: the greater id wins
    prev = audit.previous_delivery_of(listing(spark), CONTINUOUS_INTEGRATION)
    assert prev[0] == 10


def valid_rows(spark, rows):
    schema = "mes string, geografia string, uol1_name string, uol2_name string, service1_id string, service1_name string"
    clean = spark.createDataFrame(rows, schema)
    return cleaning.valid_rows(cleaning.flag_rows(clean))


def test_spelling_variants_share_one_geography(spark):
    valid = valid_rows(
        spark,
        [
            ("03/25/2025", "Peru", "u1", "u2", "001", "A"),
            ("03/25/2025", "PERU", "u1", "u2", "001", "A"),
            ("03/25/2025", "PERÚ", "u1", "u2", "002", "B"),
        ],
    ).withColumn("total_lineas_codigo", F.lit(1).cast("bigint"))
    dim_geo = star.geography_dimension(valid)
    assert sorted((r["geografia_id"], r["nombre_geografia"]) for r in dim_geo.collect()) == [(1, "PERU"), (2, "PERÚ")]
    dim_time = star.time_dimension(valid)
    other_measures = [F.lit(None).cast("bigint").alias(m) for m in PRACTITIONER.measures if m != "total_lineas_codigo"]
    fact = star.fact_table(valid.select("*", *other_measures), dim_time, dim_geo, PRACTITIONER)
    assert fact.count() == 3
    assert sorted(r["geografia_id"] for r in fact.collect()) == [1, 1, 2]


def test_service_dimension_keeps_newest_name(spark):
    valid = valid_rows(
        spark,
        [
            ("01/25/2025", "G", "old1", "old2", "001", "Old name"),
            ("02/25/2025", "G", "new1", "new2", "001", "New name"),
            ("02/25/2025", "G", None, None, "001", None),
            ("01/25/2025", "G", "x", "y", "002", "Other"),
        ],
    )
    dim = {r["servicio_n1_id"]: r for r in star.service_dimension(valid, PRACTITIONER).collect()}
    assert dim["001"]["nombre_servicio"] == "New name"
    assert (dim["001"]["nombre_uol1"], dim["001"]["nombre_uol2"]) == ("new1", "new2")


def test_star_audit_counts_violations(spark):
    dim_time = spark.createDataFrame([(1, dt.date(2025, 1, 25), 25, 1, 2025), (1, dt.date(2025, 2, 25), 25, 2, 2025)], "tiempo_id int, fecha date, dia int, mes int, anio int")
    dim_geo = spark.createDataFrame([(1, "G" * 201), (2, None)], "geografia_id int, nombre_geografia string")
    dim_service = spark.createDataFrame([("x" * 51, "n", "a", "b"), ("s", "n", "a", "b")], "servicio_n1_id string, nombre_servicio string, nombre_uol1 string, nombre_uol2 string")
    fact = spark.createDataFrame(
        [(1, 1, 1, "s"), (2, 1, 1, "s"), (3, 9, 1, "s"), (4, None, 1, "s")],
        "fact_id bigint, tiempo_id int, geografia_id int, servicio_n1_id string",
    )
    got = {(r["table"], r["rule"]): r["violations"] for r in star.star_audit(dim_time, dim_geo, dim_service, fact, PRACTITIONER).collect()}
    assert got[("dim_tiempo", "primary_key")] == 2
    assert got[("dim_tiempo", "not_null")] == 0
    assert got[("dim_geografia", "not_null")] == 1
    assert got[("dim_geografia", "name_length")] == 1
    assert got[("dim_servicio_n1", "id_length")] == 1
    assert got[("fact", "foreign_key")] == 1
    assert got[("fact", "not_null")] == 1
    assert got[("fact", "repeated_grain")] == 2


def test_csv_landing_folder_round_trip(spark, tmp_path):
    # Made-up deliveries written as CSV files for this test.
    feed_dir = tmp_path / "landing" / "practitioner"
    feed_dir.mkdir(parents=True)
    line = ",".join(["mar-25", "Cono Sur\t", "u1", "u2", "0010001", "Svc"] + ["1.234"] * 15)
    (feed_dir / "p1.csv").write_text("﻿" + PRAC_HEADER + "\r\n" + line + "\r\n" + line + "\r\n", encoding="utf-8")
    (feed_dir / "p2.txt").write_text(PRAC_HEADER + "\n" + line + "\n", encoding="utf-8")
    (feed_dir / "p3.csv").write_text("", encoding="utf-8")
    found = list_landing(spark, str(tmp_path / "landing"))
    got = {r["file_path"].rsplit("/", 1)[-1]: (r["ok"], r["reason"]) for r in audit.header_audit(found).collect()}
    assert got == {"p1.csv": (True, None), "p2.txt": (False, "suffix"), "p3.csv": (False, "empty")}
    rows = read_delivery(spark, str(feed_dir / "p1.csv"), PRACTITIONER)
    clean = cleaning.clean_rows(rows, PRACTITIONER).collect()
    assert len(clean) == 2
    assert clean[0]["mes"] == "03/25/2025" and clean[0]["geografia"] == "Cono Sur"
    assert clean[0]["nro_fichas_rfo"] == 1234 and clean[0]["total_lineas_codigo"] == 1234
    ids = {r["delivery_id"] for r in rows.collect()}
    listed = {r["delivery_id"] for r in found.where(F.col("file_path").endswith("p1.csv")).collect()}
    assert ids == listed


def test_delivery_history_counts_rows_and_marks_current(spark):
    d = listing(spark)
    # Made-up feed rows: two lines for the current file, one for a rejected later file.
    ci_rows = spark.createDataFrame([(3,), (3,), (9,)], "delivery_id bigint")
    prac_rows = spark.createDataFrame([(2,)], "delivery_id bigint")
    got = {
        r["delivery_id"]: (r["ok"], r["n_rows"], r["is_current"])
        for r in audit.delivery_history(d, [(PRACTITIONER, prac_rows), (CONTINUOUS_INTEGRATION, ci_rows)]).collect()
    }
    assert got[3] == (True, 2, True)
    assert got[9] == (False, 1, False)
    assert got[10] == (True, 0, False)
    assert got[2] == (True, 1, True) and got[1] == (True, 0, False)
