"""Invariants of the published scores on the small tables."""

import pytest
from pyspark.sql import functions as F

from svcmaturity.feeds import CONTINUOUS_INTEGRATION, FEEDS, PRACTITIONER
from svcmaturity.plans import queries


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("spec", FEEDS, ids=lambda s: s.short)
def test_total_lies_between_components(spark, tables_dir, spec):
    kpis = getattr(queries, f"{spec.short}_kpis")(spark, tables_dir)
    comps = [F.col(k).cast("double") for k in spec.kpi_names]
    lo, hi = F.least(*comps), F.greatest(*comps)
    bad = kpis.where(F.col("adopcion_total_pct").isNotNull() & ((F.col("adopcion_total_pct") < lo - 0.005) | (F.col("adopcion_total_pct") > hi + 0.005)))
    assert bad.count() == 0
    assert kpis.where(F.col("adopcion_total_pct").isNull() & F.coalesce(*comps).isNotNull()).count() == 0


def test_level_counts_add_up(spark, tables_dir):
    rows = queries.geography_monthly_levels(spark, tables_dir).collect()
    assert all(r["level_3"] + r["level_2"] + r["level_1"] + r["no_certificado"] + r["no_total"] == r["n_rows"] for r in rows)
    per_feed = {}
    for r in rows:
        per_feed[r["feed"]] = per_feed.get(r["feed"], 0) + r["n_rows"]
    summary = {r["feed"]: r["n_rows"] for r in queries.portfolio_summary(spark, tables_dir).collect()}
    assert per_feed == summary
    assert queries.kpi_levels(spark, tables_dir).where("feed = 'continuous_integration' AND adopcion_total_pct IS NULL").count() == 0


def test_every_valid_row_is_scored_once(spark, tables_dir):
    for spec in (PRACTITIONER, CONTINUOUS_INTEGRATION):
        clean = getattr(queries, f"{spec.short}_clean")(spark, tables_dir).count()
        bad = sum(r["n_rows"] for r in queries.quarantine_summary(spark, tables_dir).where(F.col("feed") == spec.name).collect())
        assert getattr(queries, f"{spec.short}_kpis")(spark, tables_dir).count() == clean - bad
