"""Standings by unit, across feeds and against the delivery before, on small rows made up for the tests."""

import datetime as dt

from svcmaturity.feeds import CONTINUOUS_INTEGRATION, PRACTITIONER
from svcmaturity.operators import standing
from svcmaturity.plans import feed_job as fj
from svcmaturity.plans import queries
from svcmaturity.sources.store import TableStore

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
ROWS = "fecha date, geografia string, service1_name string, adopcion_total_pct double, service1_id string"
SERVICES = "servicio_n1_id string, nombre_servicio string, nombre_uol1 string, nombre_uol2 string"


def scored(spark, rows):
    return spark.createDataFrame([(m, g, None, t, i) for i, g, m, t in rows], ROWS)


def test_unit_counts_tell_missing_units_from_subtotals(spark):
    rows = [("a", "X", JAN, 10.0), ("a", "X", FEB, 95.0), ("a", "Y", FEB, 86.0), ("b", "X", JAN, 80.0), ("b", "X", FEB, None), ("c", "X", FEB, 20.0), ("d", "X", FEB, None)]
    services = spark.createDataFrame([("a", "A", "u", "v"), ("b", "B", "u", None), ("c", "C", None, None), ("d", "D", "u", "v")], SERVICES)
    found = standing.org_unit_standing(scored(spark, rows), services, PRACTITIONER).drop("feed").collect()
    assert {tuple(r) for r in found} == {
        ("uol2", "u", "v", 1, 0, 0, 0, 1, 90.5),
        ("uol2", "u", None, 0, 1, 0, 0, 1, 80.0),
        ("uol2", None, None, 0, 0, 0, 1, 1, 20.0),
        ("uol1", "u", None, 1, 1, 0, 0, 2, 85.25),
        ("uol1", None, None, 0, 0, 0, 1, 1, 20.0),
        ("feed", None, None, 1, 1, 0, 1, 3, 190.5 / 3),
    }
    assert standing.org_unit_standing(scored(spark, []), services, PRACTITIONER).count() == 0


def test_ids_of_both_feeds_meet(spark):
    prac = scored(spark, [("0010187", "X", JAN, 70.0), ("10187", "Y", JAN, 80.0), ("000", "X", JAN, 1.0), ("SN1-07", "X", JAN, 2.0)])
    prac_services = spark.createDataFrame([("0010187", None, None, None), ("10187", "Same", None, None), ("SN1-07", None, None, None)], SERVICES)
    ci = scored(spark, [("10187", "X", FEB, 92.0), ("5", "X", FEB, None)])
    ci_services = spark.createDataFrame([("10187", None, None, None), ("5", "Five", None, None)], SERVICES)
    found = {r["service_id"]: tuple(r)[1:] for r in standing.cross_feed_standing((prac, prac_services), (ci, ci_services)).collect()}
    assert found == {
        "10187": ("Same", JAN, 75.0, "LEVEL 1", FEB, 92.0, "LEVEL 3"),
        "0": (None, JAN, 1.0, "no certificado", None, None, None),
        "SN1-07": (None, JAN, 2.0, "no certificado", None, None, None),
    }


def test_restated_scores(spark):
    old = scored(spark, [("a", "x", JAN, 70.0), ("b", "X", JAN, None), ("c", "X", JAN, 90.0)])
    new = scored(spark, [("a", "X", JAN, 69.0), ("a", "X", JAN, 91.0), ("b", "X", JAN, 5.0), ("d", "X", FEB, None)])
    found = {r["service1_id"]: tuple(r)[3:] for r in standing.score_restatements(new, old, PRACTITIONER).collect()}
    assert found == {
        "a": (JAN, "kept", 70.0, 80.0, "LEVEL 1", "LEVEL 2"),
        "b": (JAN, "kept", None, 5.0, None, "no certificado"),
        "c": (JAN, "removed", 90.0, None, "LEVEL 3", None),
        "d": (FEB, "added", None, None, None, None),
    }
    assert {r["status"] for r in standing.score_restatements(new, None, PRACTITIONER).collect()} == {"added"}


def test_scoring_restatements_publishes_nothing(spark, data_root, monkeypatch, tmp_path):
    monkeypatch.setattr(queries, "store_root", lambda spark: str(tmp_path))
    assert queries.score_restatements(spark, f"{data_root}/sf0.001").count() > 0
    assert all(TableStore(str(tmp_path)).current(spark, fj.PUBLISHED, s.name) is None for s in (PRACTITIONER, CONTINUOUS_INTEGRATION))


def test_restatements_write_only_what_scoring_reads_again(spark, data_root, tmp_path):
    store = spark.conf.get("spark.svcmaturity.store")
    spark.conf.set("spark.svcmaturity.store", str(tmp_path))
    try:
        queries.score_restatements(spark, f"{data_root}/sf0.001").count()
    finally:
        spark.conf.set("spark.svcmaturity.store", store)
    loads = list(tmp_path.glob("*/versions/*"))
    assert len(loads) == 4
    assert all({table.name for table in load.iterdir()} == set(fj.SHARED_BY_SCORING) for load in loads)
