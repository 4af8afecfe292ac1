"""Cleaning of a delivery into typed silver rows, and checks on the raw values.

Columns are taken by position: column k of a delivery is field k of the line,
whatever the file's header says, so a padded header cannot drop a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import COUNT, DECIMAL, ID_INT, ID_TEXT, PERIOD, TEXT, FeedSpec, RawColumn
from ..functions.numbers import count_of, count_text, int_id_of, parse_decimal
from ..functions.periods import month_start, normalize_period, parse_period, period_of
from ..functions.text import is_blank, strip_blanks

# Reasons a clean row cannot enter the star schema, in the order they are tested.
NO_DATE = "no_date"
NO_GEOGRAPHY = "no_geography"
NO_SERVICE_ID = "no_service_id"


def stripped_value(column: RawColumn, raw: Column | None = None) -> Column:
    """Text of one raw column as :func:`typed_value` takes it."""
    c = F.col(column.raw) if raw is None else raw
    if column.kind == COUNT:
        return count_text(c)
    if column.kind == DECIMAL:
        return c
    return F.lower(strip_blanks(c)) if column.kind == PERIOD else strip_blanks(c)


def typed_value(column: RawColumn, spec: FeedSpec, stripped: Column) -> Column:
    """Typed value of a text that :func:`stripped_value` gave."""
    if column.kind == PERIOD:
        return period_of(stripped, spec.long_month_names)
    if column.kind in (TEXT, ID_TEXT):
        return F.nullif(stripped, F.lit(""))
    if column.kind == ID_INT:
        return int_id_of(stripped)
    if column.kind == COUNT:
        return count_of(stripped)
    if column.kind == DECIMAL:
        return parse_decimal(stripped)
    raise ValueError(f"column {column.raw} of kind {column.kind} has no clean value")


def clean_value(column: RawColumn, spec: FeedSpec, raw: Column | None = None) -> Column:
    """Typed value of one raw column under the feed's cleaning rules."""
    return typed_value(column, spec, stripped_value(column, raw))


def clean_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Silver rows: one per raw row, repeats kept, dropped columns removed,
    columns renamed to their clean names and typed.

    Texts are stripped in a projection of their own, so once each.  Two small steps
    also stay below the method size up to which the JVM compiles generated code."""
    stripped = raw.select(*[stripped_value(c).alias(c.clean) for c in spec.kept])
    return stripped.select(*[typed_value(c, spec, F.col(c.clean)).alias(c.clean) for c in spec.kept])


def row_date(mes: Column) -> Column:
    """Date of a clean row's month label (day 25 for labels, the given day for ISO dates)."""
    return parse_period(mes)


def quarantine_reason(fecha: Column) -> Column:
    """First failing rule of a clean row, or NULL when it may enter the star."""
    return (
        F.when(fecha.isNull(), F.lit(NO_DATE))
        .when(F.col("geografia").isNull(), F.lit(NO_GEOGRAPHY))
        .when(F.col("service1_id").isNull(), F.lit(NO_SERVICE_ID))
    )


def flag_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with their parsed ``fecha`` and ``reason`` (NULL for valid rows)."""
    fecha = row_date(F.col("mes"))
    return clean.select("*", fecha.alias("fecha")).withColumn("reason", quarantine_reason(F.col("fecha")))


def valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNull()).drop("reason")


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNotNull())


def quarantine_counts(flagged: DataFrame, spec: FeedSpec) -> DataFrame:
    """``feed, reason, n_rows`` for each reason with at least one bad row."""
    return (
        quarantined_rows(flagged)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(spec.name).alias("feed"), "reason", "n_rows")
    )


def period_labels(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every distinct raw month label with its normalised label and date.

    The distinct runs before the parsing, so the label rules are evaluated once
    per distinct value rather than once per row."""
    period = next(c for c in spec.columns if c.kind == PERIOD)
    labels = raw.select(F.col(period.raw).alias("raw_label")).distinct()
    label = normalize_period(F.col("raw_label"), spec.long_month_names)
    fecha = parse_period(label)
    if spec.kpi_day_one:
        fecha = month_start(fecha)
    return labels.select(
        F.lit(spec.name).alias("feed"),
        "raw_label",
        label.alias("label"),
        fecha.alias("fecha"),
    )


def measure_parse_failures(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per measure of the delivery: ``n_rows``, ``n_null`` (NULL or blank raw
    value) and ``n_invalid`` (other text that cleans to NULL).

    All measures are counted in one aggregation over the delivery (a single
    scan with map-side partial counts), then turned to long form."""
    measures = [c for c in spec.kept if c.kind in (COUNT, DECIMAL)]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in measures:
        raw_c = F.col(c.raw)
        aggs.append(F.count_if(is_blank(raw_c)).alias(f"null__{c.clean}"))
        aggs.append(F.count_if(~is_blank(raw_c) & clean_value(c, spec).isNull()).alias(f"invalid__{c.clean}"))
    totals = raw.agg(*aggs)
    entries = ", ".join(f"'{c.clean}', `null__{c.clean}`, `invalid__{c.clean}`" for c in measures)
    return totals.selectExpr(
        f"'{spec.name}' AS feed",
        f"stack({len(measures)}, {entries}) AS (column, n_null, n_invalid)",
        "n_rows",
    ).select("feed", "column", "n_rows", "n_null", "n_invalid")


def silver_sort_keys(spec: FeedSpec) -> list[Column]:
    """Text sort order of the silver export: ``mes, geografia, uol1_name,
    uol2_name, service1_id``, each as text in binary order, NULL first.  So
    '12/25/2023' sorts before '01/25/2024' and id '10' before '9'."""
    keys = ["mes", "geografia", "uol1_name", "uol2_name", "service1_id"]
    return [F.col(k).cast("string").asc_nulls_first() for k in keys]
