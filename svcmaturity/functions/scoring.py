"""Column builders for KPI scores, weighted totals and certification levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Certification levels, best first, with the minimum adoption total of each.
LEVEL_3 = "LEVEL 3"
LEVEL_2 = "LEVEL 2"
LEVEL_1 = "LEVEL 1"
NOT_CERTIFIED = "no certificado"
LEVELS = (LEVEL_3, LEVEL_2, LEVEL_1, NOT_CERTIFIED)
LEVEL_FLOORS = ((LEVEL_3, 90), (LEVEL_2, 80), (LEVEL_1, 70))

# Scores of a banded mean: below the first cut, the second, the third; else 0.
BAND_SCORES = (90, 70, 30)


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` rounded half up to 2 decimals when the
    denominator is positive, else NULL.  Not clamped: it may exceed 100."""
    return F.when(denominator > 0, F.round(numerator / denominator * 100, 2))


def band_score(x: Column, cuts: Sequence[float], scores: Sequence[int] = BAND_SCORES, default: int = 0) -> Column:
    """Score of the first cut with ``x < cut``; ``default`` otherwise, NULL included."""
    expr = None
    for cut, score in zip(cuts, scores):
        expr = F.when(x < F.lit(cut), F.lit(score)) if expr is None else expr.when(x < F.lit(cut), F.lit(score))
    return expr.otherwise(F.lit(default))


def weighted_total(weighted: Sequence[tuple[Column, int]]) -> Column:
    """``round(sum(kpi * w) / sum(w), 2)`` over the non-NULL KPIs, summed in the
    given order; NULL when every KPI is NULL.  A NULL KPI drops out, a 0 stays in."""
    num = F.lit(0)
    den = F.lit(0)
    for kpi, w in weighted:
        num = num + F.when(kpi.isNotNull(), kpi * F.lit(w)).otherwise(F.lit(0))
        den = den + F.when(kpi.isNotNull(), F.lit(w)).otherwise(F.lit(0))
    return F.when(den > 0, F.round(num / den, 2))


def certification_level(total: Column) -> Column:
    """``LEVEL 3`` from 90, ``LEVEL 2`` from 80, ``LEVEL 1`` from 70, else
    ``no certificado``; a NULL total has no level."""
    expr = None
    for level, floor in LEVEL_FLOORS:
        cond = total >= F.lit(floor)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.when(total.isNotNull(), F.lit(NOT_CERTIFIED))


def pct_text(x: Column) -> Column:
    """Display text of a percentage: two decimals and '%', or '-' when NULL."""
    return F.when(x.isNull(), F.lit("-")).otherwise(F.format_string("%.2f%%", x.cast("double")))
