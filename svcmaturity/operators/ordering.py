"""Dense numbering of sorted rows without funnelling them through one task.

A ``row_number()`` window over a whole table, or over a group that holds a
large share of it, sorts all of those rows in a single task.  Here the rows
are sorted by a range-partitioned sort, which splits even one large group
over many tasks; the sorted result is checkpointed so that its order and
partitioning are fixed; then each row's position is its index inside its
partition plus the sizes of the earlier partitions of its group, taken from a
table of one row per (partition, group) that is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _sorted_checkpoint(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def _numbered(ordered: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    ids = ordered.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_id"), _PART_BITS)
    )
    sizes = ids.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    offsets = sizes.select(
        F.col("_part").alias("_p"),
        *renamed,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [F.col("_part") == F.col("_p")] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    joined = ids.join(F.broadcast(offsets), cond)
    position = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias(name)
    return joined.select(*ordered.columns, position)


def sorted_with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> tuple[DataFrame, DataFrame]:
    """Globally sort ``df`` and number its rows from 1 in that order.

    Returns ``(sorted_rows, numbered_rows)``: the checkpointed sorted rows (for
    an ordered export) and the rows with their position."""
    ordered = _sorted_checkpoint(df, order)
    return ordered, _numbered(ordered, [], name)


def grouped_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of each group from 1 in ``order`` (a dense row number per
    group).  The offsets table has one row per partition and group, so its
    size is bounded by the number of partitions times the number of groups
    that span a partition boundary or start in a partition."""
    groups = list(groups)
    ordered = _sorted_checkpoint(df, [*[F.col(g).asc_nulls_first() for g in groups], *order])
    return _numbered(ordered, groups, name)
