"""Text column builders: white-space stripping and join-key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of every text value: space, tab, CR and LF.
BLANKS = " \t\r\n"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing space, tab, CR and LF (plain ``trim`` keeps tabs)."""
    return F.trim(c, F.lit(BLANKS))


def clean_text(c: Column) -> Column:
    """Strip the edges; an empty result becomes NULL.  Case and accents are kept."""
    return F.nullif(strip_blanks(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the value is NULL or only white space."""
    return c.isNull() | (strip_blanks(c) == F.lit(""))


def normalize_key(c: Column) -> Column:
    """Join key of a name: stripped and upper-cased, accents and inner blanks kept."""
    return F.upper(strip_blanks(c))


def char_length(c: Column) -> Column:
    """Length in Unicode characters."""
    return F.char_length(c)
