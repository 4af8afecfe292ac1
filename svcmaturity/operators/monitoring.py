"""Monitoring reports: maturity over time, series coverage and KPI health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import TOTAL, FeedSpec
from ..functions.periods import month_start
from ..functions.scoring import LEVEL_FLOORS, certification_level
from .drilldown import SERIES, current_standing
from .portfolio import LEVEL_COLUMNS, exact_mean

# Relative standard deviation of the distinct-count sketch; the estimate is
# well inside 5% of the exact count at this setting.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def geography_monthly_levels(levels: DataFrame) -> DataFrame:
    """Per feed, geography and month: rows at each level, rows without a total, all rows."""
    return levels.groupBy("feed", "geografia", month_start(F.col("fecha")).alias("month")).agg(
        *[F.count_if(F.col("level") == F.lit(level)).alias(name) for name, level in LEVEL_COLUMNS],
        F.count_if(F.col(TOTAL).isNull()).alias("no_total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def portfolio_monthly_trend(levels: DataFrame) -> DataFrame:
    """Per feed and month: mean total (NULL when none), rows, and distinct
    (geografia, service1_name) series, a NULL name counting as one value."""
    return levels.groupBy("feed", month_start(F.col("fecha")).alias("month")).agg(
        exact_mean(F.col(TOTAL)).alias("avg_total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("geografia", "service1_name")).alias("n_series"),
    )


def monthly_means(levels: DataFrame) -> DataFrame:
    """One mean total per feed, series and month with a non-NULL total, every month kept."""
    rows = levels.where(F.col("geografia").isNotNull() & F.col("service1_name").isNotNull() & F.col(TOTAL).isNotNull())
    return rows.groupBy(*SERIES, month_start(F.col("fecha")).alias("month")).agg(exact_mean(F.col(TOTAL)).alias("avg_adoption"))


def level_transitions(levels: DataFrame) -> DataFrame:
    """How series move between levels from one month with a mean to the next
    (gaps skipped): ``feed, from_level, to_level, n``.  The window runs over
    the monthly means, one row per series and month."""
    means = monthly_means(levels).withColumn("from_level", certification_level(F.col("avg_adoption")))
    w = Window.partitionBy(*SERIES).orderBy("month")
    pairs = means.withColumn("to_level", F.lead("from_level").over(w)).where(F.col("to_level").isNotNull())
    return pairs.groupBy("feed", "from_level", "to_level").agg(F.count(F.lit(1)).alias("n"))


def series_gaps(levels: DataFrame) -> DataFrame:
    """Per series: first and last month, months with rows, and months missing in between."""
    rows = levels.where(F.col("geografia").isNotNull() & F.col("service1_name").isNotNull())
    spans = rows.groupBy(*SERIES).agg(
        F.min(month_start(F.col("fecha"))).alias("first_month"),
        F.max(month_start(F.col("fecha"))).alias("last_month"),
        F.count_distinct(month_start(F.col("fecha"))).alias("n_months"),
    )
    calendar = F.months_between("last_month", "first_month").cast("bigint") + 1
    return spans.withColumn("n_missing", (calendar - F.col("n_months")).cast("bigint"))


def kpi_null_profile(kpis: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per KPI column of one feed (total included): rows, NULL rows and zero rows, in one pass."""
    metrics = spec.metrics
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in metrics:
        aggs.append(F.count_if(F.col(m).isNull()).alias(f"null__{m}"))
        aggs.append(F.count_if(F.col(m) == 0).alias(f"zero__{m}"))
    entries = ", ".join(f"'{m}', `null__{m}`, `zero__{m}`" for m in metrics)
    return kpis.agg(*aggs).selectExpr(
        f"'{spec.name}' AS feed", f"stack({len(metrics)}, {entries}) AS (metric, n_null, n_zero)", "n_rows"
    ).select("feed", "metric", "n_rows", "n_null", "n_zero")


def security_score_distribution(kpis: DataFrame) -> DataFrame:
    """Practitioner rows per month and security score, NULL as its own score."""
    return kpis.groupBy(F.col("fecha").alias("month"), "seguridad_pct").agg(F.count(F.lit(1)).alias("n"))


def service_scorecard(trend: DataFrame, gaps: DataFrame) -> DataFrame:
    """One row per series of ``gaps``: latest standing and level, mean of its
    kept monthly means, months reported and missing."""
    standing = trend.groupBy(*SERIES).agg(
        F.max("month").alias("latest_month"),
        F.max_by("avg_adoption", "month").alias("latest_avg"),
        F.avg("avg_adoption").alias("trend_avg"),
    )
    joined = gaps.join(standing.withColumn("level", certification_level(F.col("latest_avg"))), list(SERIES), "left")
    return joined.select(*SERIES, "latest_month", "latest_avg", "level", "trend_avg", "n_months", "n_missing")


def adoption_quantiles(levels: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per feed and geography: count of non-NULL totals and approximate median
    and 90th percentile (values from the data, rank error at most n / accuracy).
    The sketches merge map-side, so no group is ever collected whole."""
    rows = levels.where(F.col(TOTAL).isNotNull())
    q = F.percentile_approx(TOTAL, [0.5, 0.9], accuracy)
    return rows.groupBy("feed", "geografia").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "feed", "geografia", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def distinct_services(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per feed and month of the fact rows: exact row count and a HyperLogLog
    estimate of distinct service ids."""
    return facts.groupBy("feed", month_start(F.col("fecha")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("service1_id", rsd).cast("bigint").alias("est_services"),
    )


def level_gap(trend: DataFrame) -> DataFrame:
    """Per series, its latest trend mean, level, the next level up and the
    points the mean still needs to reach it (NULL at the top level)."""
    standing = current_standing(trend)
    next_level = None
    next_floor = None
    # Walk the floors from the top: the next level is the lowest floor above the mean.
    for level, floor in LEVEL_FLOORS:
        cond = F.col("avg_adoption") < F.lit(floor)
        next_level = F.when(cond, F.lit(level)) if next_level is None else F.when(cond, F.lit(level)).otherwise(next_level)
        next_floor = F.when(cond, F.lit(float(floor))) if next_floor is None else F.when(cond, F.lit(float(floor))).otherwise(next_floor)
    return standing.select(
        *SERIES,
        "month",
        "avg_adoption",
        "level",
        next_level.alias("next_level"),
        (F.ceil(F.round((next_floor - F.col("avg_adoption")) * 100, 6)) / 100).alias("points_to_next"),
    )


def kpi_contributions(kpis: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each KPI row's adoption total split by component: the component's value,
    weight and points contributed, ``value * weight / sum of the weights of the
    row's non-NULL components``, so the points of a row add up to its
    unrounded total.  NULL components contribute nothing and show NULL points."""
    present = F.lit(0)
    for k in spec.kpis:
        present = present + F.when(F.col(k.name).isNotNull(), F.lit(k.weight)).otherwise(F.lit(0))
    entries = ", ".join(f"'{k.name}', CAST(`{k.name}` AS DOUBLE), {k.weight}" for k in spec.kpis)
    long = kpis.withColumn("_w", present).selectExpr(
        "fecha", "geografia", "service1_name", "_w", f"stack({len(spec.kpis)}, {entries}) AS (metric, value, weight)"
    )
    return long.select(
        F.lit(spec.name).alias("feed"),
        "fecha",
        "geografia",
        "service1_name",
        "metric",
        "value",
        F.col("weight").cast("int").alias("weight"),
        F.when(F.col("_w") > 0, F.col("value") * F.col("weight") / F.col("_w")).alias("points"),
    )
