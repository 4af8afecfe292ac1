"""Time-series operators that stay balanced when one series is huge."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# Rows of one series that a single task may sort.
ROWS_OF_ONE_TASK = 1_000_000


def dealt_in_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows sorted by ``order`` (ascending, NULL first) over many tasks, with their task's number in ``_part`` and
    their place in that order in ``_place``.

    Rows that are equal in all these columns are told apart by ``_row``, so no key, however common, needs to fit in one task.
    """
    checkpoint_dir(df.sparkSession)
    # A sort reads its input twice, first to find ranges of equal size, so the input is computed once beforehand.
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    in_order = rows.orderBy(*[F.col(c).asc_nulls_first() for c in order], "_row")
    return in_order.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()).checkpoint()


def previous_in_series(
    df: DataFrame, series: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str = "prev_", one_task: int = ROWS_OF_ONE_TASK
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value of the previous row of
    the same ``series`` in the order of the columns ``order``, each ascending
    with NULL first (the same result as ``lag(c)`` over that window).

    A series is ordered within one task when it has at most ``one_task`` rows.  Longer
    ones, such as a catch-all series, are spread over tasks (see :func:`_previous_across_ranges`).
    """
    checkpoint_dir(df.sparkSession)
    # The rows are read twice, to count and to order them, so they are computed once beforehand.
    rows = df.withColumn("_series", F.xxhash64(*series)).checkpoint()
    counted = rows.groupBy("_series").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > one_task)
    # At most one number for every ``one_task`` rows.
    long = [r["_series"] for r in counted.collect()]
    # Numbers are compared before the names, which makes the sort faster.
    in_series = Window.partitionBy("_series", *series).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    short = rows.where(~F.col("_series").isin(long)) if long else rows
    found = short.select(*df.columns, *[F.lag(c).over(in_series).alias(prefix + c) for c in cols])
    if not long:
        return found
    return found.unionByName(_previous_across_ranges(rows.where(F.col("_series").isin(long)).drop("_series"), series, order, cols, prefix))


def _previous_across_ranges(df: DataFrame, series: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str) -> DataFrame:
    """:func:`previous_in_series` for series of any length.

    All rows are sorted by series and order and dealt to tasks in ranges of equal
    size.  Each task looks back within its range, and gets the last row of the
    range before it as a marker in front of its own.
    """
    keys = [*series, *order]
    parts = dealt_in_order(df, keys)
    carried = F.struct(*[F.col(c).alias(f"s{i}") for i, c in enumerate(series)], *[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)])
    # One row for each range, so a single window over them stays small.
    ends = parts.groupBy("_part").agg(F.max("_place").alias("_place"))
    last = parts.join(F.broadcast(ends), ["_part", "_place"]).select("_part", carried.alias("_last"))
    markers = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_last")).checkpoint()

    both = parts.withColumn("_last", carried).withColumn("_own", F.lit(1)).unionByName(markers.withColumn("_own", F.lit(0)), allowMissingColumns=True)
    in_range = Window.partitionBy("_part").orderBy("_own", "_place")
    found = both.withColumn("_before", F.lag("_last").over(in_range)).where("_own = 1")
    same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_before.s{i}")) for i, c in enumerate(series)])
    same = same & F.col("_before").isNotNull()
    return found.select(*df.columns, *[F.when(same, F.col(f"_before.v{i}")).alias(prefix + c) for i, c in enumerate(cols)])


def keep_last_n(df: DataFrame, keys: Sequence[str], order_col: str, n: int, position: str = "position") -> DataFrame:
    """Keep the newest ``n`` rows of each key by ``order_col`` and number them
    from 1, oldest first.  Meant for pre-aggregated series (one row per period),
    where each window partition is small.  One sort serves both steps: the
    oldest-first position is the kept count minus the newest-first rank plus
    one."""
    part = Window.partitionBy(*keys)
    newest_first = F.row_number().over(part.orderBy(F.col(order_col).desc()))
    ranked = df.withColumn("_rank", newest_first).withColumn("_rows", F.count(F.lit(1)).over(part))
    kept = ranked.where(F.col("_rank") <= n)
    pos = (F.least(F.col("_rows"), F.lit(n)) - F.col("_rank") + 1).cast("int")
    return kept.withColumn(position, pos).drop("_rank", "_rows")
