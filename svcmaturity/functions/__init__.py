"""Column builders: pure expressions that stay inside Spark's generated code."""

from .numbers import parse_count, parse_decimal, parse_int_id, to_float32
from .periods import (
    english_month_label,
    iso_date_text,
    month_start,
    normalize_period,
    parse_period,
    spanish_month_label,
    year_month_text,
)
from .scoring import band_score, certification_level, pct_text, ratio_pct, weighted_total
from .text import clean_text, is_blank, normalize_key, strip_blanks

__all__ = [
    "band_score",
    "certification_level",
    "clean_text",
    "english_month_label",
    "is_blank",
    "iso_date_text",
    "month_start",
    "normalize_key",
    "normalize_period",
    "parse_count",
    "parse_decimal",
    "parse_int_id",
    "parse_period",
    "pct_text",
    "ratio_pct",
    "spanish_month_label",
    "strip_blanks",
    "to_float32",
    "weighted_total",
    "year_month_text",
]
