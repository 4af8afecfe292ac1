"""Jobs whose result SQL cannot pin down exactly, checked against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from frames import duckdb_rows, multiset, spark_rows
from svcmaturity.plans import equivalent_sql, queries


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_quantiles_within_rank_error(spark, tables_dir):
    got = {(r["feed"], r["geografia"]): r for r in queries.adoption_quantiles_by_geography(spark, tables_dir).collect()}
    totals = {}
    for r in queries.kpi_levels(spark, tables_dir).where(F.col("adopcion_total_pct").isNotNull()).collect():
        totals.setdefault((r["feed"], r["geografia"]), []).append(r["adopcion_total_pct"])
    assert set(got) == set(totals)
    for key, values in totals.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            v = got[key][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n, (key, col, v)


def test_distinct_services_within_five_percent(spark, tables_dir):
    got = {(r["feed"], r["month"]): r for r in queries.distinct_services_estimate(spark, tables_dir).collect()}
    exact = {}
    for name, feed in (("prac_star_join", "practitioner"), ("ci_star_join", "continuous_integration")):
        rows = getattr(queries, name)(spark, tables_dir).select(F.trunc("fecha", "month").alias("m"), F.col("service1_id").cast("string").alias("i"))
        for r in rows.groupBy("m").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("i").alias("d")).collect():
            exact[(feed, r["m"])] = (r["n"], r["d"])
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        assert got[key]["n_rows"] == n
        assert abs(got[key]["est_services"] - d) <= 0.05 * d


@pytest.mark.parametrize("feed", ["prac", "ci"])
def test_fact_rows_match_sql_apart_from_ids(spark, tables_dir, feed):
    fact = getattr(queries, f"{feed}_fact")(spark, tables_dir)
    assert fact.select("fact_id").distinct().count() == fact.count()
    sql = getattr(equivalent_sql, f"{feed.upper()}_STAR_JOIN_SQL").replace(
        f"SELECT * FROM {feed}_star", f"SELECT * FROM {feed}_fact"
    )
    cols, rows = duckdb_rows(sql, tables_dir)
    use = [c for c in fact.columns if c != "fact_id"]
    idx = [cols.index(c) for c in use]
    assert multiset(spark_rows(fact, use)) == multiset([tuple(r[i] for i in idx) for r in rows])
