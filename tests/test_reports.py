"""Portfolio and drill-down reports on small KPI rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from svcmaturity.feeds import PRACTITIONER
from svcmaturity.operators import monitoring, portfolio

LEVELS_SCHEMA = "feed string, fecha date, geografia string, service1_name string, adopcion_total_pct double, level string"


def levels_of(spark, totals, feed="practitioner", geo="G", name="S", day=dt.date(2025, 1, 1)):
    from svcmaturity.functions.scoring import certification_level

    rows = [(feed, day, geo, name, None if t is None else float(t)) for t in totals]
    df = spark.createDataFrame(rows, "feed string, fecha date, geografia string, service1_name string, adopcion_total_pct double")
    return df.withColumn("level", certification_level(F.col("adopcion_total_pct")))


def test_level_counts_and_shares(spark):
    levels = levels_of(spark, [69.99, 70, 79.99, 80, 89.99, 90, None])
    summary = {r["feed"]: r for r in portfolio.certification_summary(levels).collect()}
    p = summary["practitioner"]
    assert (p["level_3"], p["level_2"], p["level_1"], p["no_certificado"]) == (1, 2, 2, 1)
    c = summary["continuous_integration"]
    assert (c["level_3"], c["level_2"], c["level_1"], c["no_certificado"]) == (0, 0, 0, 0)
    shares = {r["level"]: (r["n"], r["total"], r["pct"]) for r in portfolio.certification_shares(portfolio.certification_summary(levels)).collect()}
    assert shares == {"LEVEL 3": (1, 6, 16.67), "LEVEL 2": (2, 6, 33.33), "LEVEL 1": (2, 6, 33.33), "no certificado": (1, 6, 16.67)}
    s = {r["feed"]: r for r in portfolio.portfolio_summary(levels).collect()}
    assert s["practitioner"]["n_rows"] == 7 and s["continuous_integration"]["n_rows"] == 0
    assert s["continuous_integration"]["avg_total"] == 0.0
    assert abs(s["practitioner"]["avg_total"] - (69.99 + 70 + 79.99 + 80 + 89.99 + 90) / 6) < 1e-9


def test_empty_kpi_rows(spark):
    empty = spark.createDataFrame([], LEVELS_SCHEMA)
    rows = portfolio.certification_summary(empty).collect()
    assert len(rows) == 2 and all(r["level_3"] == 0 and r["no_certificado"] == 0 for r in rows)
    assert portfolio.certification_by_geography(empty).count() == 0
    assert portfolio.certification_shares(portfolio.certification_summary(empty)).count() == 0
    assert all(r["n_rows"] == 0 and r["avg_total"] == 0.0 for r in portfolio.portfolio_summary(empty).collect())


def test_geography_shares_skip_zero_counts(spark):
    levels = levels_of(spark, [95.0, 95.0, 50.0, None]).unionByName(levels_of(spark, [None], geo="H"))
    got = portfolio.geography_shares(portfolio.certification_by_geography(levels)).collect()
    assert sorted((r["geografia"], r["level"], r["n"], r["total"], round(r["share"], 6)) for r in got) == [
        ("G", "LEVEL 3", 2, 3, 0.666667),
        ("G", "no certificado", 1, 3, 0.333333),
    ]


def test_kpi_page_third_page(spark):
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=k), "G", f"S{k:02d}", 1.0, 1.0, 1.0, 1.0, 100, float(k)) for k in range(23)]
    kpis = spark.createDataFrame(
        rows,
        "fecha date, geografia string, service1_name string, rfo_ok_pct double, dep_pct double, adopcion_sn2_pct double, "
        "calidad_features_pct double, seguridad_pct int, adopcion_total_pct double",
    )
    page = portfolio.kpi_page(kpis, PRACTITIONER, page=3, limit=10).orderBy("position").collect()
    assert [r["position"] for r in page] == [21, 22, 23]
    assert [r["adopcion_total_pct"] for r in page] == [2.0, 1.0, 0.0]
    assert all(r["total_rows"] == 23 for r in page)
    assert page[0]["fecha"] == "2025-01-03"


def test_kpi_filter_parameters(spark):
    levels = levels_of(spark, [80.0], geo="ANDES NORTE", day=dt.date(2025, 6, 1)).unionByName(
        levels_of(spark, [80.0], geo="ANDES NORTE", day=dt.date(2025, 6, 25))
    )
    assert portfolio.kpi_filter(levels, "ANDES NORTE", "todos", dt.date(2025, 6, 1)).count() == 1
    assert portfolio.kpi_filter(levels, "", None, None).count() == 2
    assert portfolio.kpi_filter(levels, "andes norte", "todos", None).count() == 0


def test_transitions_and_gaps(spark):
    frames = (
        levels_of(spark, [95.0], day=dt.date(2025, 1, 1))
        .unionByName(levels_of(spark, [None], day=dt.date(2025, 2, 1)))
        .unionByName(levels_of(spark, [75.0], day=dt.date(2025, 4, 1)))
        .unionByName(levels_of(spark, [76.0], day=dt.date(2025, 5, 1)))
    )
    trans = {(r["from_level"], r["to_level"]): r["n"] for r in monitoring.level_transitions(frames).collect()}
    assert trans == {("LEVEL 3", "LEVEL 1"): 1, ("LEVEL 1", "LEVEL 1"): 1}
    gaps = monitoring.series_gaps(frames).collect()[0]
    assert (gaps["n_months"], gaps["n_missing"]) == (4, 1)


def test_quantiles_within_rank_error(spark):
    values = [float(v) for v in range(1, 1001)]
    got = monitoring.adoption_quantiles(levels_of(spark, values)).collect()[0]
    assert got["n"] == 1000
    assert abs(got["p50"] - 500) <= 10 and abs(got["p90"] - 900) <= 10


def test_contributions_add_up_to_total(spark):
    from svcmaturity.operators.monitoring import kpi_contributions

    kpis = spark.createDataFrame(
        [(dt.date(2025, 6, 1), "G", "S", 80.0, 75.0, 90.0, 66.67, 100, 84.78), (dt.date(2025, 6, 1), "G", "S", None, None, None, None, None, None)],
        "fecha date, geografia string, service1_name string, rfo_ok_pct double, dep_pct double, adopcion_sn2_pct double, "
        "calidad_features_pct double, seguridad_pct int, adopcion_total_pct double",
    )
    rows = kpi_contributions(kpis, PRACTITIONER).collect()
    full = [r for r in rows if r["value"] is not None]
    assert round(sum(r["points"] for r in full), 2) == 84.78
    assert all(r["points"] is None for r in rows if r["value"] is None)


def test_means_survive_a_huge_value(spark):
    rows = spark.createDataFrame([("a", 1e21), ("a", 10.0), ("b", 10.25), ("b", 20.5)], "k string, v double")
    means = {r["k"]: r["m"] for r in rows.groupBy("k").agg(portfolio.exact_mean(F.col("v")).alias("m")).collect()}
    assert means["b"] == 15.375
    assert means["a"] > 1e20


def practitioner_kpis(spark, rows):
    """KPI rows from (date, geography, service, rfo_ok_pct, seguridad_pct); the other KPIs are NULL."""
    schema = "fecha date, geografia string, service1_name string, rfo_ok_pct double, seguridad_pct int"
    others = [m for m in PRACTITIONER.metrics if m not in ("rfo_ok_pct", "seguridad_pct")]
    return spark.createDataFrame(rows, schema).select("*", *[F.lit(None).cast("double").alias(m) for m in others])


KPI_ROWS = [
    (dt.date(2025, 1, 1), "G", "S", 50.0, 100),
    (dt.date(2025, 3, 1), "G", "S", 40.0, None),
    (dt.date(2025, 3, 1), "G", "S", 20.5, None),
    (dt.date(2025, 3, 1), "G", None, 0.0, 25),
    (dt.date(2025, 3, 1), "H", "T", 1e20, None),
]
