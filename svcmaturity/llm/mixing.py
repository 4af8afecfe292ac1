"""Mix sources to target weights within a token budget.

Sources form a tree, for example domain, language, source.  The budget flows
from the root to the leaves in proportion to the weights of the branches.  No
branch gets more than it can supply, which is its tokens times the allowed
epochs.  What a branch cannot use goes to its siblings first; only when a whole
parent is short does the rest go to the parent's own siblings.

Each leaf then fills its budget from seeded epochs: whole passes over its
documents, then the documents that come first in the last pass's shuffled order.
That order is a seeded hash, so the prefix ends at one hash value.  The value is
found by counting tokens in 256 ranges, then in 256 parts of the range that the
prefix ends in, and so on; no task ever sorts a leaf.  Documents that share the
last part (1 in 16 million of the leaf) are taken together.

Null texts have no tokens, and null names form a branch of their own.  Repeated
documents take part as often as they occur.  Weights not given are 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import checkpointed, small_side

_DIGITS = 3
_LEAF = [f"_mix_{i}" for i in range(8)]


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def _weight(name: Column, weights: Mapping[str, float]) -> Column:
    chosen = F.lit(1.0)
    for value, weight in weights.items():
        chosen = F.when(name == value, float(weight)).otherwise(chosen)
    return chosen


def _share_out(nodes: DataFrame, parent: list[str], node: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, none above its ``capacity``.

    The nodes that fill up first come first.  Up to each node, what the fuller
    ones took is subtracted and the rest divided by the weights that remain.
    """
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
    order = Window.partitionBy(*parent).orderBy(ratio.asc_nulls_last(), *node)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.greatest(F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0)), F.lit(0.0))
    nodes = nodes.withColumn("ratio", ratio).withColumn("level", left / F.nullif(F.sum("weight").over(after), F.lit(0.0)))
    full = F.col("ratio") <= F.col("level")
    level = F.first(F.when(~full, F.col("level")), ignorenulls=True).over(Window.partitionBy(*parent).orderBy(F.col("ratio").asc_nulls_last(), *node).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    budget = F.when(full, F.col("capacity")).otherwise(F.coalesce(F.col("weight") * level, F.lit(0.0)))
    return nodes.withColumn("budget", F.least(budget, F.col("capacity"))).drop("ratio", "level")


def leaf_budgets(
    supply: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float | Column, max_epochs: int
) -> DataFrame:
    """``budget`` in tokens for each leaf of ``supply`` (the ``levels`` and ``tokens``)."""
    leaves = supply.withColumn("capacity", (F.col("tokens") * max_epochs).cast("double"))
    above = leaves.agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
    above = above.select(F.least(F.lit(budget).cast("double") if not isinstance(budget, Column) else budget, "capacity").alias("budget"), F.lit(0).alias("root"))
    parent = ["root"]
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("root", F.lit(0))
        nodes = nodes.withColumn("weight", _weight(F.col(path[-1]), weights.get(path[-1], {})))
        here, up = nodes.alias("n"), above.alias("p")
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"p.{c}")) for c in parent]
        nodes = here.join(up, same).select("n.*", "p.budget")
        above = _share_out(nodes, parent, path).select("root", *path, "budget")
        parent = ["root", *path]
    return above.drop("root")


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    epoch: str | None = None,
) -> DataFrame:
    """The documents chosen for a budget of ``share`` of all tokens, once for each epoch they are part of.

    ``levels`` names the tree's levels from the root down, each with the column
    that holds its branch.  With ``epoch``, a column of that name counts a
    document's uses from 0.  The documents' own columns are returned unchanged.
    """
    names = list(levels)
    keys = _LEAF[: len(names)]
    place = F.xxhash64(F.lit(seed), "doc_id")
    # The hash's first three bytes, as digits from 0 to 255.
    digits = [F.shiftrightunsigned(place, 56 - 8 * i).bitwiseAND(F.lit(255)) for i in range(_DIGITS)]
    number = digits[0] * 65536 + digits[1] * 256 + digits[2]
    thin = documents.select(
        *[levels[n].cast("string").alias(n) for n in names], number.alias("place"), count_words(F.col("text")).alias("tokens")
    )
    thin = checkpointed(thin.groupBy(*names, "place").agg(F.sum("tokens").alias("tokens")))
    supply = thin.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = supply.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(supply, names, weights, share * total, max_epochs).alias("b")
    leaves = supply.alias("s").join(budgets, [F.col(f"s.{n}").eqNullSafe(F.col(f"b.{n}")) for n in names])
    whole = F.floor(F.col("budget") / F.nullif("tokens", F.lit(0)) + 1e-9)
    leaves = leaves.select("s.*", "b.budget").withColumn("epochs", F.coalesce(whole, F.lit(0)))
    leaves = leaves.withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
    cuts = small_side(_prefix_ends(thin, leaves, names).select(*[F.col(n).alias(k) for n, k in zip(names, keys, strict=True)], F.col("epochs").alias("_mix_epochs"), F.col("end").alias("_mix_end")))

    rows = documents.select("*", *[levels[n].cast("string").alias(f"{k}_of") for n, k in zip(names, keys, strict=True)], number.alias("_mix_place"))
    rows = rows.join(cuts, [F.col(f"{k}_of").eqNullSafe(F.col(k)) for k in keys])
    uses = F.col("_mix_epochs") + F.when(F.col("_mix_place") < F.col("_mix_end"), 1).otherwise(0)
    if max_epochs == 1:
        rows = rows.where(uses > 0).withColumn("_mix_epoch", F.lit(0).cast("bigint"))
    else:
        rows = rows.where(uses > 0).withColumn("_mix_epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), uses - 1)))
    return rows.select(*[documents[c] for c in documents.columns], *([F.col("_mix_epoch").alias(epoch)] if epoch else []))


def _prefix_ends(thin: DataFrame, leaves: DataFrame, names: list[str]) -> DataFrame:
    """Add ``end`` to the leaves: documents with a smaller place fill the ``rest`` of the budget."""
    found = small_side(leaves.select(*names, "epochs", "rest", F.lit(0).cast("bigint").alias("start")))
    for digit in range(_DIGITS):
        width = 256 ** (_DIGITS - 1 - digit)
        here, row = found.alias("f"), thin.alias("t")
        same = [F.col(f"t.{n}").eqNullSafe(F.col(f"f.{n}")) for n in names]
        inside = (F.col("t.place") >= F.col("f.start")) & (F.col("t.place") < F.col("f.start") + 256 * width)
        ranges = (
            row.join(here, same)
            .where(inside)
            .groupBy(*[F.col(f"t.{n}").alias(n) for n in names], (F.floor((F.col("t.place") - F.col("f.start")) / width)).alias("part"))
            .agg(F.sum("t.tokens").alias("tokens"))
        )
        running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("part"))
        ranges = ranges.withColumn("through", running).alias("r")
        # The prefix ends in the first part with documents that reaches the rest of the budget.
        reached = F.min(F.when(F.col("r.through") >= F.col("f.rest"), F.col("r.part")))
        whole = F.max(F.when(F.col("r.through") < F.col("f.rest"), F.struct("r.part", "r.through")))
        found = (
            here.join(ranges, [F.col(f"r.{n}").eqNullSafe(F.col(f"f.{n}")) for n in names], "left")
            .groupBy(*[F.col(f"f.{n}").alias(n) for n in names], "f.epochs", "f.rest", "f.start")
            .agg(whole.alias("before"), reached.alias("reached"))
            .select(
                *names,
                "epochs",
                (F.col("rest") - F.coalesce(F.col("before.through"), F.lit(0))).alias("rest"),
                (F.col("start") + width * F.coalesce("reached", F.col("before.part") + 1, F.lit(0))).alias("start"),
            )
        )
        found = small_side(found)
    return found.withColumn("end", F.col("start") + F.when(F.col("rest") > 0, 1).otherwise(0))
