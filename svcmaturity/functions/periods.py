"""Month labels and dates.

Deliveries label each row's month in free form: English or Spanish
abbreviations in any case (``mar-24``, ``AGO-24``), long Spanish names
(``marzo-24``), number-first labels (``25-Mar``) or ISO dates
(``2024-03-01``).  :func:`normalize_period` rewrites them to ``MM/25/yyyy``
with built-in expressions, so the whole rule runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_blanks

# Month numbers by the first three letters of a month name: the twelve English
# abbreviations plus the four Spanish ones that differ (ene, abr, ago, dic).
MONTH_NUMBERS = {
    "jan": "01", "feb": "02", "mar": "03", "apr": "04", "may": "05", "jun": "06",
    "jul": "07", "aug": "08", "sep": "09", "oct": "10", "nov": "11", "dec": "12",
    "ene": "01", "abr": "04", "ago": "08", "dic": "12",
}

# Capitalised Spanish month names, January first, for report labels.
SPANISH_MONTHS = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Year given to number-first labels such as "25-Mar", whose number is a day.
DEFAULT_YEAR = 2025


def _label_patterns(long_names: bool) -> tuple[str, str]:
    """(number-first, name-first) patterns, both anchored at the start only."""
    if long_names:
        return r"^[0-9]{1,2}-([a-z]{3})", r"^([a-zñ]+)-([0-9]{2})"
    return r"^[0-9]{1,2}-([a-zñ]{3})", r"^([a-zñ]{3})-([0-9]{2})"


def _month_number(name: Column) -> Column:
    """Two-digit month of the first three letters of a name; unknown names give 01."""
    lookup = F.create_map(*[F.lit(x) for kv in MONTH_NUMBERS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.substring(name, 1, 3)), F.lit("01"))


def normalize_period(c: Column, long_names: bool, default_year: int = DEFAULT_YEAR) -> Column:
    """Rewrite a month label to ``MM/25/yyyy``.

    The label is stripped and lower-cased; then the first matching rule wins:
    number first (``25-mar``) gives month of the letters in ``default_year``;
    name first (``mar-24``, or ``marzo-24`` when ``long_names``) gives
    ``20yy`` from the two digits after the dash; anything else is kept as the
    stripped lower-cased text, empty becoming NULL.
    """
    return period_of(F.lower(strip_blanks(c)), long_names, default_year)


def period_of(s: Column, long_names: bool, default_year: int = DEFAULT_YEAR) -> Column:
    """:func:`normalize_period` of a stripped, lower-cased label."""
    number_first, name_first = _label_patterns(long_names)
    return (
        F.when(
            s.rlike(number_first),
            F.concat(_month_number(F.regexp_extract(s, number_first, 1)), F.lit(f"/25/{default_year}")),
        )
        .when(
            s.rlike(name_first),
            F.concat(
                _month_number(F.regexp_extract(s, name_first, 1)),
                F.lit("/25/20"),
                F.regexp_extract(s, name_first, 2),
            ),
        )
        .otherwise(F.nullif(s, F.lit("")))
    )


def parse_period(label: Column) -> Column:
    """Date of a normalised label: ``MM/dd/yyyy``, else ``yyyy-MM-dd``, else NULL.

    The separator tells which form to try: a failed attempt costs many times a successful one."""
    return F.when(F.contains(label, F.lit("/")), F.try_to_date(label, "MM/dd/yyyy")).when(
        F.contains(label, F.lit("-")), F.try_to_date(label, "yyyy-MM-dd")
    )


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def english_month_label(d: Column) -> Column:
    """English ``Mon yyyy`` label, such as ``Mar 2025``."""
    return F.date_format(d, "MMM yyyy")


def spanish_month_label(d: Column) -> Column:
    """Capitalised Spanish month name and year, such as ``Marzo 2025``."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat(F.element_at(names, F.month(d)), F.lit(" "), F.year(d).cast("string"))


def iso_date_text(d: Column) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(d, "yyyy-MM-dd")


def year_month_text(d: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(d, "yyyy-MM")
