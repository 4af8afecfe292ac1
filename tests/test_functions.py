"""Worked cases for the column builders, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from svcmaturity.functions import (
    band_score,
    certification_level,
    clean_text,
    normalize_key,
    normalize_period,
    parse_count,
    parse_decimal,
    parse_int_id,
    parse_period,
    pct_text,
    ratio_pct,
    spanish_month_label,
    weighted_total,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


PERIOD_CASES = [
    # (input, practitioner label, continuous-integration label)
    ("25-Mar", "03/25/2025", "03/25/2025"),
    ("24-dic", "12/25/2025", "12/25/2025"),
    ("  AGO-24  ", "08/25/2024", "08/25/2024"),
    ("\tAgo-24\r\n", "08/25/2024", "08/25/2024"),
    ("marzo-25", "03/25/2025", "marzo-25"),
    ("set-25", "01/25/2025", "01/25/2025"),
    ("mar-2025", "03/25/2020", "03/25/2020"),
    ("2025-03-01", "2025-03-01", "2025-03-01"),
    ("N/A", "n/a", "n/a"),
    ("1-ñov", "1-ñov", "01/25/2025"),
    ("ma-25", "01/25/2025", "ma-25"),
    ("Q1-2024", "q1-2024", "q1-2024"),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("long_names, idx", [(True, 1), (False, 2)])
def test_period_labels(spark, long_names, idx):
    df = one_column(spark, [c[0] for c in PERIOD_CASES])
    got = [r[0] for r in df.select(normalize_period(F.col("v"), long_names)).collect()]
    assert got == [c[idx] for c in PERIOD_CASES]


def test_period_dates(spark):
    df = one_column(spark, ["03/25/2025", "2025-03-01", "n/a", "13/25/2025", "2024/13", None])
    got = [r[0] for r in df.select(parse_period(F.col("v")).cast("string")).collect()]
    assert got == ["2025-03-25", "2025-03-01", None, None, None, None]


def test_counts_and_decimals(spark):
    values = ["1.234", "1.234.567", "12.0", "1,5", "n/a", "", " 42 ", "-7", "NaN", "-", None, "99999999999999999999"]
    df = one_column(spark, values)
    counts = [r[0] for r in df.select(parse_count(F.col("v"))).collect()]
    assert counts == [1234, 1234567, 120, None, None, None, 42, -7, None, None, None, None]
    decimals = [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()]
    assert decimals == [1.234, None, 12.0, None, None, None, 42.0, -7.0, None, None, None, 1e20]


def test_decimal_rejects_non_plain(spark):
    df = one_column(spark, ["Infinity", "1e5", "2.99999999", ".5", "3."])
    assert [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()] == [None, None, 2.99999999, 0.5, 3.0]


def test_int_ids(spark):
    df = one_column(spark, [" 10187 ", "10187.0", "10187.00", "SN1-10187", "10187.5", "99999999999", None, "0010187"])
    assert [r[0] for r in df.select(parse_int_id(F.col("v"))).collect()] == [10187, 10187, 10187, None, None, None, None, 10187]


def test_text_and_keys(spark):
    df = one_column(spark, ["  Cono Sur\t", "PERÚ", "", " \t ", None, "méxico"])
    assert [r[0] for r in df.select(clean_text(F.col("v"))).collect()] == ["Cono Sur", "PERÚ", None, None, None, "méxico"]
    assert [r[0] for r in df.select(normalize_key(F.col("v"))).collect()] == ["CONO SUR", "PERÚ", "", "", None, "MÉXICO"]


def test_ratio_rounding_and_guards(spark):
    df = spark.createDataFrame(
        [(1.005, 1), (8.0, 10), (3.0, 0), (3.0, -2), (None, 4), (5.0, 4), (2.0, 3)], "a double, b bigint"
    )
    got = [r[0] for r in df.select(ratio_pct(F.col("a") / 100, F.col("b"))).collect()]
    assert got[0] == 1.01  # half up on the shortest decimal form
    got = [r[0] for r in df.select(ratio_pct(F.col("a"), F.col("b"))).collect()]
    assert got == [100.5, 80.0, None, None, None, 125.0, 66.67]


def test_band_edges_with_float_means(spark):
    # 2.99999999 becomes 3.0 as a 32-bit float, so it is not below the cut of 3.
    df = one_column(spark, [0.5, 1.0, 1.49, 1.5, 2.99999999, 3.0, None], "double")
    got = [r[0] for r in df.select(band_score(F.col("v").cast("float"), (1, 1.5, 3))).collect()]
    assert got == [90, 70, 70, 30, 0, 0, 0]


def test_weighted_totals(spark):
    df = spark.createDataFrame(
        [(80.0, 75.0, 90.0, 66.67, 100), (None, 75.0, 90.0, 66.67, 100), (None, None, None, None, None), (0.0, None, None, None, None)],
        "a double, b double, c double, d double, s int",
    )
    total = weighted_total([(F.col("a"), 13), (F.col("b"), 13), (F.col("c"), 27), (F.col("d"), 20), (F.col("s"), 27)])
    assert [r[0] for r in df.select(total).collect()] == [84.78, 85.5, None, 0.0]


def test_levels(spark):
    df = one_column(spark, [69.99, 70.0, 79.99, 80.0, 89.99, 90.0, None], "double")
    got = [r[0] for r in df.select(certification_level(F.col("v"))).collect()]
    assert got == ["no certificado", "LEVEL 1", "LEVEL 1", "LEVEL 2", "LEVEL 2", "LEVEL 3", None]


def test_display_text_and_labels(spark):
    df = one_column(spark, [12.3, 90.0, -3.5, None], "double")
    assert [r[0] for r in df.select(pct_text(F.col("v"))).collect()] == ["12.30%", "90.00%", "-3.50%", "-"]
    dates = spark.createDataFrame([("2025-03-01",), ("2024-09-15",)], "d string").select(F.col("d").cast("date").alias("d"))
    assert [r[0] for r in dates.select(spanish_month_label(F.col("d"))).collect()] == ["Marzo 2025", "Septiembre 2024"]


def test_measures_are_read_without_stripping_them_first(spark):
    # Made up for the test: blanks that are allowed at the edges, and characters that casts skip but measures must not have.
    texts = ["\t-1.200\r\n", " 7 ", "+7", "\x0b7", "7\x00", "", " ", "1 2", ".5\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_count(F.col("t")), parse_decimal(F.col("t")))
    assert [r[0] for r in rows.collect()] == [-1200, 7, None, None, None, None, None, None, 5]
    assert [r[1] for r in rows.collect()] == [-1.2, 7.0, 7.0, None, None, None, None, None, 0.5]
    assert "trim(" not in rows._jdf.queryExecution().optimizedPlan().toString()
