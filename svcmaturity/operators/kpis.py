"""KPI scoring of the denormalised star.

Practitioner rows get four ratio KPIs and a security score from vulnerability
density and its change against the previous row of the same geography and
service name; continuous-integration rows get seven ratios and five banded
means.  Both combine into a weighted adoption total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import BAND, RATIO, SECURITY, TOTAL, FeedSpec
from ..functions.periods import month_start
from ..functions.scoring import band_score, certification_level, ratio_pct, weighted_total
from .series import previous_in_series

LINES = "total_lineas_codigo"
VULNS = "total_vulnerabilidades_high"

# Density thresholds, per thousand lines: below the first scores 100, above the second 0.
DENSITY_LOW = 0.04
DENSITY_HIGH = 0.2


def _density(v: Column, lines: Column) -> Column:
    return F.when(lines > 0, v / lines * 1000)


def security_scores(star: DataFrame, spec: FeedSpec) -> DataFrame:
    """Star rows with ``fecha`` moved to day 1 and ``density``,
    ``previous_density``, ``change`` and ``seguridad_pct`` added.

    The previous row is the one just before within (geografia, service1_name),
    ordered by fecha, service1_id, then the measures, NULL first; every row
    takes part and gaps of months are ignored.  A catch-all service is spread
    over tasks (see :func:`previous_in_series`)."""
    rows = star.withColumn("fecha", month_start(F.col("fecha")))
    with_prev = previous_in_series(
        rows,
        series=["geografia", "service1_name"],
        order=["fecha", "service1_id", *spec.measures],
        cols=[VULNS, LINES],
    )
    lines, v = F.col(LINES), F.col(VULNS)
    density = _density(v, lines)
    needs = F.when((lines <= 0) | (density < DENSITY_LOW) | (density > DENSITY_HIGH), F.lit(False)).otherwise(F.lit(True))
    prev_lines = F.col("prev_" + LINES)
    previous = F.when(needs & (prev_lines > 0), _density(F.col("prev_" + VULNS), prev_lines))
    scored = with_prev.select(
        *[c for c in rows.columns],
        density.alias("density"),
        previous.alias("previous_density"),
    )
    change = F.when(F.col("previous_density") != 0, (F.col("density") - F.col("previous_density")) / F.col("previous_density") * 100)
    scored = scored.withColumn("change", change)
    d, ch = F.col("density"), F.col("change")
    score = (
        F.when(lines.isNull() | v.isNull() | (lines <= 0), F.lit(None).cast("int"))
        .when(d < DENSITY_LOW, F.lit(100))
        .when(d > DENSITY_HIGH, F.lit(0))
        .when(ch.isNull(), F.lit(None).cast("int"))
        .when(ch <= -10, F.lit(100))
        .when(ch < 0, F.lit(75))
        .when(ch == 0, F.lit(50))
        .when(ch < 10, F.lit(25))
        .otherwise(F.lit(0))
    )
    return scored.withColumn("seguridad_pct", score.cast("int"))


def kpi_columns(spec: FeedSpec) -> list[Column]:
    """The feed's component KPI expressions over star columns (security excepted,
    which needs the previous row and is read from ``seguridad_pct``)."""
    out = []
    for k in spec.kpis:
        if k.kind == RATIO:
            out.append(ratio_pct(F.col(k.numerator), F.col(k.denominator)).alias(k.name))
        elif k.kind == BAND:
            out.append(band_score(F.col(k.measure), k.cuts).cast("int").alias(k.name))
        elif k.kind == SECURITY:
            out.append(F.col("seguridad_pct").cast("int").alias(k.name))
    return out


def score_rows(star: DataFrame, spec: FeedSpec) -> DataFrame:
    """The KPI rows: ``fecha, geografia, service1_name``, the component KPIs in
    table order, the weighted ``adopcion_total_pct``, and ``service1_id``."""
    if any(k.kind == SECURITY for k in spec.kpis):
        rows = security_scores(star, spec)
    else:
        rows = star.withColumn("fecha", month_start(F.col("fecha"))) if spec.kpi_day_one else star
    components = rows.select("fecha", "geografia", "service1_name", *kpi_columns(spec), "service1_id")
    total = weighted_total([(F.col(k.name), k.weight) for k in spec.kpis])
    return components.select("fecha", "geografia", "service1_name", *spec.kpi_names, total.alias(TOTAL), "service1_id")


def with_level(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("level", certification_level(F.col(TOTAL)))
