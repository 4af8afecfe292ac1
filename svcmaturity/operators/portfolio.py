"""Portfolio reports over the KPI rows of both feeds.

Input is the ``kpi_levels`` shape: ``feed, fecha, geografia, service1_name,
adopcion_total_pct, level`` (plus, where needed, a feed's KPI columns).  Rows
are counted, not distinct services, and averages are unweighted.  Every report
is one aggregation with map-side partial results, so a hot geography or
service only ever ships one partial row per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import FEEDS, TOTAL, FeedSpec
from ..functions.periods import iso_date_text
from ..functions.scoring import LEVEL_1, LEVEL_2, LEVEL_3, LEVELS, NOT_CERTIFIED, certification_level
from .ordering import grouped_positions

LEVEL_COLUMNS = (("level_3", LEVEL_3), ("level_2", LEVEL_2), ("level_1", LEVEL_1), ("no_certificado", NOT_CERTIFIED))

# Filter values that mean "no condition".
ALL = "todos"


def kpi_levels(kpis_by_feed: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """KPI rows of every feed with their certification level."""
    out = None
    for spec, kpis in kpis_by_feed:
        rows = kpis.select(
            F.lit(spec.name).alias("feed"),
            "fecha",
            "geografia",
            "service1_name",
            TOTAL,
            certification_level(F.col(TOTAL)).alias("level"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def exact_mean(c: Column) -> Column:
    """Mean of two-decimal values, summed as whole hundredths.

    Sums of whole doubles are exact up to 2^53, so the mean does not depend on
    the order in which partitions are combined, and a huge value cannot overflow."""
    return F.sum(F.round(c * 100)) / F.count(c) / 100


def _level_counts() -> list[Column]:
    return [F.count_if(F.col("level") == F.lit(level)).alias(name) for name, level in LEVEL_COLUMNS]


def _feed_names(df: DataFrame, feeds: Sequence[FeedSpec]) -> DataFrame:
    return df.sparkSession.createDataFrame([(f.name,) for f in feeds], "feed string")


def certification_summary(levels: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Per feed, always every feed: rows at each level; NULL totals are in no
    count, and a feed without rows gets zeros."""
    counts = levels.groupBy("feed").agg(*_level_counts())
    return _feed_names(levels, feeds).join(F.broadcast(counts), "feed", "left").select(
        "feed", *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name, _ in LEVEL_COLUMNS]
    )


def certification_by_geography(levels: DataFrame) -> DataFrame:
    """Per feed and geography with any row: rows at each level."""
    return levels.groupBy("feed", "geografia").agg(*_level_counts())


def portfolio_summary(levels: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Per feed, always every feed: row count, mean total (0 when undefined)
    and exact number of distinct geographies."""
    counts = levels.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean(F.col(TOTAL)).alias("avg_total"),
        F.count_distinct("geografia").alias("n_geographies"),
    )
    return _feed_names(levels, feeds).join(F.broadcast(counts), "feed", "left").select(
        "feed",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("avg_total", F.lit(0.0)).alias("avg_total"),
        F.coalesce("n_geographies", F.lit(0)).cast("bigint").alias("n_geographies"),
    )


def _positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    return grouped_positions(df, keys, order, name).withColumn(name, F.col(name).cast("int"))


def filter_options(levels: DataFrame) -> DataFrame:
    """Per feed: distinct geographies and service names ascending, and dates as
    ``yyyy-MM-dd`` descending, each numbered from 1.  One scan: the three
    kinds are unpivoted, then de-duplicated together."""
    values = levels.select(
        "feed",
        F.expr("stack(3, 'geografia', geografia, 'service1_name', service1_name, 'fecha', date_format(fecha, 'yyyy-MM-dd')) AS (kind, value)"),
    )
    distinct = values.where(F.col("value").isNotNull()).distinct()
    # Dates number newest first: sort on a descending key for that kind only.
    sort_key = F.when(F.col("kind") == "fecha", F.lit(None)).otherwise(F.col("value"))
    date_key = F.when(F.col("kind") == "fecha", F.col("value"))
    keyed = distinct.withColumn("_asc", sort_key).withColumn("_desc", date_key)
    numbered = _positions(keyed, ["feed", "kind"], [F.col("_desc").desc(), F.col("_asc").asc()])
    return numbered.select("feed", "kind", "value", "position")


def geography_list(levels: DataFrame) -> DataFrame:
    """Per feed, distinct non-NULL geographies in ascending order, numbered from 1."""
    geos = levels.where(F.col("geografia").isNotNull()).select("feed", "geografia").distinct()
    return _positions(geos, ["feed"], [F.col("geografia").asc()])


def service_list(levels: DataFrame) -> DataFrame:
    """Per feed and geography, distinct non-NULL service names ascending, numbered from 1."""
    names = (
        levels.where(F.col("geografia").isNotNull() & F.col("service1_name").isNotNull())
        .select("feed", "geografia", "service1_name")
        .distinct()
    )
    return _positions(names, ["feed", "geografia"], [F.col("service1_name").asc()])


def _level_rows(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    entries = ", ".join(f"'{level}', {name}" for name, level in LEVEL_COLUMNS)
    total = " + ".join(name for name, _ in LEVEL_COLUMNS)
    return counts.selectExpr(*keys, f"stack({len(LEVELS)}, {entries}) AS (level, n)", f"{total} AS total")


def certification_shares(summary: DataFrame) -> DataFrame:
    """Each level's percentage of a feed's classified rows, to 2 decimals;
    four rows per feed, none when the feed has no classified row."""
    rows = _level_rows(summary, ["feed"]).where(F.col("total") > 0)
    return rows.select(
        "feed",
        "level",
        F.col("n").cast("bigint").alias("n"),
        F.col("total").cast("bigint").alias("total"),
        F.round(F.col("n") / F.col("total") * 100, 2).alias("pct"),
    )


def geography_shares(by_geography: DataFrame) -> DataFrame:
    """Each level's fraction within its geography; zero counts are omitted."""
    rows = _level_rows(by_geography, ["feed", "geografia"]).where(F.col("n") > 0)
    return rows.select(
        "feed",
        "geografia",
        "level",
        F.col("n").cast("bigint").alias("n"),
        F.col("total").cast("bigint").alias("total"),
        (F.col("n") / F.col("total")).alias("share"),
    )


def _is_filter(value) -> bool:
    return value is not None and value != "" and value != ALL


def kpi_filter(
    levels: DataFrame,
    geografia: str | None = None,
    service1_name: str | None = None,
    fecha: dt.date | str | None = None,
) -> DataFrame:
    """Rows matching every given filter exactly (case-sensitive); ``None``,
    ``''`` and ``'todos'`` set no condition.  Dates compare exactly, so a
    day-25 row does not match the first of its month."""
    out = levels
    if _is_filter(geografia):
        out = out.where(F.col("geografia") == F.lit(geografia))
    if _is_filter(service1_name):
        out = out.where(F.col("service1_name") == F.lit(service1_name))
    if _is_filter(fecha):
        day = fecha if isinstance(fecha, dt.date) else dt.date.fromisoformat(fecha)
        out = out.where(F.col("fecha") == F.lit(day))
    return out


def filter_month(df: DataFrame, month: str) -> DataFrame:
    """Rows of one ``yyyy-MM`` month, whatever the day: a half-open date range,
    so the condition reaches the Parquet scan as two pushed filters."""
    first = dt.date.fromisoformat(f"{month}-01")
    after = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return df.where((F.col("fecha") >= F.lit(first)) & (F.col("fecha") < F.lit(after)))


def row_count(
    levels: DataFrame,
    geografia: str | None = None,
    service1_name: str | None = None,
    fecha: dt.date | str | None = None,
) -> DataFrame:
    """The filtered row count that accompanies a page of the KPI listing, per feed."""
    return kpi_filter(levels, geografia, service1_name, fecha).groupBy("feed").agg(F.count(F.lit(1)).alias("n_rows"))


def kpi_page(kpis: DataFrame, spec: FeedSpec, page: int = 1, limit: int = 10) -> DataFrame:
    """One page of a feed's KPI listing: newest first, then geography and
    service ascending, then the KPI columns ascending (NULL last ascending,
    first descending).  Top-k with an offset, so each task keeps only its
    best ``page * limit`` rows before the merge; the total is one count."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    order = [F.col("fecha").desc_nulls_first(), F.col("geografia").asc_nulls_last(), F.col("service1_name").asc_nulls_last()]
    order += [F.col(k).asc_nulls_last() for k in spec.kpi_names + (TOTAL,)]
    top = kpis.orderBy(*order).offset((page - 1) * limit).limit(limit)
    numbered = top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + (page - 1) * limit).cast("int"))
    total = kpis.count()
    return numbered.select(
        F.lit(spec.name).alias("feed"),
        "position",
        iso_date_text(F.col("fecha")).alias("fecha"),
        "geografia",
        "service1_name",
        TOTAL,
        F.lit(total).cast("bigint").alias("total_rows"),
    )
