"""Parsers for the measures of a delivery.

All parsers are total: a value that does not fit the expected shape becomes
NULL instead of failing the job, whatever ``spark.sql.ansi.enabled`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_blanks

# Blanks at the edges are allowed for here, and casts skip them: stripping every value first costs more than reading it.
_INTEGER = r"^[ \t\r\n]*-?[0-9]+[ \t\r\n]*$"
_PLAIN_DECIMAL = r"^[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\r\n]*$"
_INT_ID = r"^([0-9]+)(\.0*)?$"


def count_text(c: Column) -> Column:
    """A count's text without '.', as :func:`count_of` takes it."""
    return F.replace(c, F.lit("."), F.lit(""))


def count_of(s: Column) -> Column:
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def parse_count(c: Column) -> Column:
    """A count written with '.' as thousands separator: every '.' is removed,
    the edges are stripped, and an optional '-' followed by digits becomes a
    bigint.  Anything else (``n/a``, ``-``, ``NaN``, ``1,5``, blanks, overflow)
    is NULL.  ``12.0`` reads as 120, as the separator rule implies."""
    return count_of(count_text(c))


def parse_decimal(c: Column) -> Column:
    """A plain decimal with '.' as the decimal point, as a finite double; NULL otherwise."""
    d = c.try_cast("double")
    # Nested, so that only texts of the right shape are cast: a failed cast costs many times a successful one.
    return F.when(c.rlike(_PLAIN_DECIMAL), F.when(F.abs(d) < F.lit(float("inf")), d))


def parse_int_id(c: Column) -> Column:
    """An integer id: digits, optionally followed by '.' and only zeros
    (``10187.0``); anything else, or an id beyond the int range, is NULL."""
    return int_id_of(strip_blanks(c))


def int_id_of(s: Column) -> Column:
    """:func:`parse_int_id` of a stripped text."""
    return F.when(s.rlike(_INT_ID), F.regexp_extract(s, _INT_ID, 1).try_cast("int"))


def to_float32(c: Column) -> Column:
    """Nearest 32-bit float, as the fact table stores means."""
    return c.cast("float")
