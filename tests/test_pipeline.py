"""Whole-job behaviour: publication, reruns, failures, exports, streaming and plan shape."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from svcmaturity.feeds import CONTINUOUS_INTEGRATION, PRACTITIONER
from svcmaturity.operators import cleaning
from svcmaturity.plans import feed_job as fj
from svcmaturity.plans import queries
from svcmaturity.session import KEEP_CONF, KEEP_SECONDS_CONF
from svcmaturity.sources.store import TableStore, reading
from svcmaturity.sources.tables import read_deliveries, read_feed_rows
from svcmaturity.streaming.arrival import process_batch, read_deliveries_stream, refresh_on_arrival


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_full_refresh_twice_publishes_same_rows(spark, small, tmp_path):
    store = TableStore(str(tmp_path / "store"))
    d, r = read_deliveries(spark, small), read_feed_rows(spark, small, PRACTITIONER)
    first = fj.full_refresh(spark, PRACTITIONER, d, r, source=small, store=store)
    second = fj.full_refresh(spark, PRACTITIONER, d, r, source=small, store=store)
    assert first.version.path != second.version.path
    assert rows_of(first.kpis) == rows_of(second.kpis)
    assert rows_of(spark.table(PRACTITIONER.kpi_view)) == rows_of(second.kpis)
    valid = first.table(fj.SILVER).count() - first.table(fj.QUARANTINE).count()
    assert first.table(fj.FACT).count() == valid == first.kpis.count()
    assert first.table(fj.FACT).select("fact_id").distinct().count() == valid


def test_failed_load_keeps_published_star(spark, small, tmp_path):
    store = TableStore(str(tmp_path / "store"))
    d, r = read_deliveries(spark, small), read_feed_rows(spark, small, CONTINUOUS_INTEGRATION)
    good = fj.full_refresh(spark, CONTINUOUS_INTEGRATION, d, r, source=small, store=store)
    # A listing where every continuous-integration file is rejected.
    rejected = d.withColumn("file_path", F.concat(F.col("file_path"), F.lit(".bak")))
    with pytest.raises(fj.NoAcceptedDelivery):
        fj.full_refresh(spark, CONTINUOUS_INTEGRATION, rejected, r, source=small, store=store)
    # A fact that breaks a foreign key must stop the load before publication.
    original = fj.FeedJob.fact
    fj.FeedJob.fact = property(lambda self: original.func(self).withColumn("tiempo_id", F.lit(-1)))
    try:
        with pytest.raises(fj.StarAuditFailed):
            fj.full_refresh(spark, CONTINUOUS_INTEGRATION, d, r, source=small, store=store)
    finally:
        fj.FeedJob.fact = original
    current = fj.current_publication(spark, CONTINUOUS_INTEGRATION, source=small, store=store)
    assert current.version.path == good.version.path
    assert rows_of(current.kpis) == rows_of(good.kpis)


def test_stream_restart_resumes_and_matches_batch(spark, small, tmp_path):
    store = TableStore(str(tmp_path / "store"))
    listing = tmp_path / "listing"
    deliveries = read_deliveries(spark, small).orderBy("arrived_at", "delivery_id").collect()
    rows = read_feed_rows(spark, small, CONTINUOUS_INTEGRATION)
    checkpoint = str(tmp_path / "ckpt")
    schema = read_deliveries(spark, small).schema

    def land(batch):
        for row in batch:
            spark.createDataFrame([row], schema).write.mode("append").parquet(str(listing))

    def run():
        q = refresh_on_arrival(spark, read_deliveries_stream(spark, str(listing)), rows, CONTINUOUS_INTEGRATION, small, checkpoint, store)
        q.awaitTermination()
        return q

    land(deliveries[:4])
    run()
    land(deliveries[4:])
    run()
    streamed = fj.current_publication(spark, CONTINUOUS_INTEGRATION, source=small, store=store)
    batch = fj.full_refresh(
        spark, CONTINUOUS_INTEGRATION, read_deliveries(spark, small), rows, source="batch", store=TableStore(str(tmp_path / "b"))
    )
    assert rows_of(streamed.kpis) == rows_of(batch.kpis)
    audits = spark.read.parquet(f"{store.feed_root(CONTINUOUS_INTEGRATION.name)}/_arrivals")
    expected = sum(1 for r in deliveries if r["feed"] == CONTINUOUS_INTEGRATION.name)
    assert audits.select("delivery_id").distinct().count() == expected
    # Each file was audited in exactly one batch: the restart did not redo finished deliveries.
    assert audits.groupBy("delivery_id").agg(F.count_distinct("batch_id").alias("b")).where("b > 1").count() == 0
    # A restart with nothing new changes nothing.
    run()
    again = fj.current_publication(spark, CONTINUOUS_INTEGRATION, source=small, store=store)
    assert again.version.path == streamed.version.path


def test_plans_read_one_delivery_and_stay_on_the_jvm(spark, small):
    d = read_deliveries(spark, small)
    job = fj.FeedJob(spark, PRACTITIONER, d, read_feed_rows(spark, small, PRACTITIONER))
    plan = job.clean._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(delivery_id), EqualTo(delivery_id," in plan
    text = job.kpis._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "SinglePartition" not in text


def test_generated_cleaning_code_is_small_enough_to_be_compiled(spark, small, capsys):
    """The JVM interprets methods of more than 8000 bytes, many times slower."""
    for spec in (PRACTITIONER, CONTINUOUS_INTEGRATION):
        clean = cleaning.flag_rows(cleaning.clean_rows(read_feed_rows(spark, small, spec), spec))
        capsys.readouterr()
        clean.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000


def test_stream_replay_publishes_same_rows(spark, small, tmp_path):
    store = TableStore(str(tmp_path / "store"))
    rows = read_feed_rows(spark, small, PRACTITIONER)
    listing = str(tmp_path / "listing")
    read_deliveries(spark, small).write.parquet(listing)
    published = []
    # A second run with a fresh checkpoint replays every delivery into the same store.
    for attempt in ("first", "replay"):
        q = refresh_on_arrival(
            spark, read_deliveries_stream(spark, listing), rows, PRACTITIONER, small, str(tmp_path / attempt), store
        )
        q.awaitTermination()
        published.append(fj.current_publication(spark, PRACTITIONER, source=small, store=store))
    # The replayed delivery is not newer than the published one, so nothing is replaced.
    assert published[0].version.path == published[1].version.path
    assert rows_of(published[0].kpis) == rows_of(published[1].kpis)


def job_names():
    import inspect

    return sorted(
        n
        for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not n.startswith("_") and n not in ("publication", "feed_kpis", "export_silver")
    )


@pytest.mark.parametrize("name", job_names())
def test_job_plans_have_no_python_or_cross_joins(spark, small, name):
    plan = getattr(queries, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_feed_without_accepted_delivery(spark, small, tmp_path):
    # Copies of the small tables where every continuous-integration file has a rejected suffix.
    folder = str(tmp_path / "tables")
    d = read_deliveries(spark, small)
    renamed = F.when(F.col("feed") == CONTINUOUS_INTEGRATION.name, F.concat(F.col("file_path"), F.lit(".bak"))).otherwise(F.col("file_path"))
    d.withColumn("file_path", renamed).write.parquet(f"{folder}/deliveries.parquet")
    for spec in (PRACTITIONER, CONTINUOUS_INTEGRATION):
        read_feed_rows(spark, small, spec).write.parquet(f"{folder}/{spec.raw_table}.parquet")
    summary = {r["feed"]: r for r in queries.certification_summary(spark, folder).collect()}
    assert set(summary) == {PRACTITIONER.name, CONTINUOUS_INTEGRATION.name}
    assert summary[CONTINUOUS_INTEGRATION.name]["level_1"] == 0
    assert {r["feed"] for r in queries.current_delivery(spark, folder).collect()} == {PRACTITIONER.name}
    assert queries.ci_kpis(spark, folder).count() == 0
    empty = queries.ci_star_join(spark, folder)
    assert empty.count() == 0
    assert empty.columns == queries.ci_star_join(spark, small).columns


def test_no_feed_with_an_accepted_delivery(spark, small, tmp_path):
    folder = str(tmp_path / "tables")
    read_deliveries(spark, small).where("false").write.parquet(f"{folder}/deliveries.parquet")
    for spec in (PRACTITIONER, CONTINUOUS_INTEGRATION):
        read_feed_rows(spark, small, spec).write.parquet(f"{folder}/{spec.raw_table}.parquet")
    for job in (queries.current_delivery, queries.quarantine_summary, queries.star_audit, queries.prac_clean):
        assert job(spark, folder).count() == 0


def test_replaced_raw_rows_are_scored_anew(spark, small, tmp_path):
    folder = str(tmp_path / "tables")
    copied_tables(spark, small, folder)
    before = queries.kpi_levels(spark, folder).count()
    cleaned = queries.prac_clean(spark, folder).count()
    read_feed_rows(spark, small, PRACTITIONER).write.mode("append").parquet(f"{folder}/{PRACTITIONER.raw_table}.parquet")
    assert queries.prac_clean(spark, folder).count() == 2 * cleaned
    assert queries.kpi_levels(spark, folder).count() > before


def copied_tables(spark, small, folder):
    read_deliveries(spark, small).write.parquet(f"{folder}/deliveries.parquet")
    for spec in (PRACTITIONER, CONTINUOUS_INTEGRATION):
        read_feed_rows(spark, small, spec).write.parquet(f"{folder}/{spec.raw_table}.parquet")


def test_stream_publishes_replaced_raw_rows(spark, small, tmp_path):
    folder = str(tmp_path / "tables")
    copied_tables(spark, small, folder)
    before = queries.ci_refresh_on_arrival(spark, folder).count()
    # The same deliveries now hold every row twice.
    read_feed_rows(spark, small, CONTINUOUS_INTEGRATION).write.mode("append").parquet(f"{folder}/{CONTINUOUS_INTEGRATION.raw_table}.parquet")
    after = queries.ci_refresh_on_arrival(spark, folder)
    assert after.count() == 2 * before
    assert rows_of(after) == rows_of(queries.ci_full_refresh(spark, folder))


def test_replayed_batch_completes_its_audit_log(spark, small, tmp_path):
    store = TableStore(str(tmp_path / "store"))
    rows = read_feed_rows(spark, small, PRACTITIONER)
    batch = read_deliveries(spark, small)
    audited = lambda: spark.read.parquet(f"{store.feed_root(PRACTITIONER.name)}/_arrivals").select("delivery_id").collect()
    process_batch(spark, PRACTITIONER, rows, small, store, batch, 0)
    expected = sorted(audited())
    # A write that died leaves a folder with some or no rows.
    other = TableStore(str(tmp_path / "other"))
    log = os.path.relpath(glob.glob(f"{store.feed_root(PRACTITIONER.name)}/_arrivals/*/batch=0")[0], store.root)
    spark.read.parquet(f"{store.root}/{log}").limit(1).write.parquet(f"{other.root}/{log}")
    store = other
    for _ in range(2):
        process_batch(spark, PRACTITIONER, rows, small, store, batch, 0)
        assert sorted(audited()) == expected


@pytest.mark.parametrize(
    "job, written",
    [
        (queries.ci_clean, {fj.BRONZE, fj.SILVER}),
        (queries.ci_time_dimension, {fj.BRONZE, fj.SILVER, fj.DIM_TIME}),
        (queries.ci_fact, {fj.BRONZE, fj.SILVER, fj.DIM_TIME, fj.DIM_GEO, fj.FACT}),
        (queries.current_delivery, {fj.BRONZE}),
    ],
)
def test_steps_write_only_the_stages_they_need(spark, small, monkeypatch, tmp_path, job, written):
    monkeypatch.setattr(queries, "store_root", lambda spark: str(tmp_path))
    for calls in (1, 2):
        job(spark, small).count()
        versions = glob.glob(f"{tmp_path}/{CONTINUOUS_INTEGRATION.name}/versions/*")
        assert len(versions) == calls
        assert all(set(os.listdir(v)) == written for v in versions)
    assert TableStore(str(tmp_path)).current(spark, fj.PUBLISHED, CONTINUOUS_INTEGRATION.name) is None


def test_replaced_versions_expire_but_not_under_a_reader(spark, small, tmp_path):
    store = TableStore(str(tmp_path / "store"))
    d, r = read_deliveries(spark, small), read_feed_rows(spark, small, CONTINUOUS_INTEGRATION)
    versions = lambda: {os.path.basename(p) for p in glob.glob(f"{store.root}/*/versions/*")}
    os.makedirs(f"{store.root}/{CONTINUOUS_INTEGRATION.name}/versions/of-another-process")
    spark.conf.set(KEEP_CONF, "2")
    spark.conf.set(KEEP_SECONDS_CONF, "0")
    try:
        first = fj.full_refresh(spark, CONTINUOUS_INTEGRATION, d, r, source=small, store=store)
        with reading(first.version):
            runs = [fj.full_refresh(spark, CONTINUOUS_INTEGRATION, d, r, source=small, store=store).version.run_id for _ in range(4)]
            assert first.kpis.count() > 0
            assert versions() == {"of-another-process", first.version.run_id, *runs[-2:]}
        spark.conf.set(KEEP_SECONDS_CONF, "3600")
        runs.append(fj.full_refresh(spark, CONTINUOUS_INTEGRATION, d, r, source=small, store=store).version.run_id)
        assert runs[-3] in versions()
        store.expire(spark, CONTINUOUS_INTEGRATION.name, keep=1)
        assert versions() == {"of-another-process", runs[-1]}
    finally:
        spark.conf.unset(KEEP_CONF)
        spark.conf.unset(KEEP_SECONDS_CONF)


def test_command_line_writes_a_job_result(spark, small, tmp_path):
    from svcmaturity.__main__ import job_names, main

    assert "certification_summary" in job_names() and "publication" not in job_names()
    out = str(tmp_path / "summary")
    assert main(["certification_summary", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 2
