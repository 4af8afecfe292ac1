"""Pack token pieces into training sequences with little padding.

Only the histogram of lengths is needed to plan the packing: the longest pieces
are placed first, each into the shortest sequences that have room, many equal
pieces at a time.  The plan says which ranks among the pieces of one length go to
which run of sequences, so pieces find their place by their rank.

The histogram has at most as many rows as a sequence has tokens, and the plan
grows with that number, not with the pieces.  Ranks are counted in parts of a
length, so a length that a third of all pieces share is spread over many tasks.
Repeated pieces are packed as often as they occur; no pieces give no rows.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import checkpointed

#: Pieces of one length whose ranks are counted together, about.
_RANKED_TOGETHER = 5_000


@dataclass(frozen=True)
class PackingPlan:
    """Runs of equal placements, sorted by length and then by rank."""

    length: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: Column, rank: Column) -> Column:
        """A struct of ``sequence_id`` and ``offset`` for the piece of this length and rank."""
        shift = 2**45
        keys = self.length * shift + self.first_rank
        plan = self

        @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
        def lookup(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
            lengths, ranks = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
            run = np.searchsorted(keys, lengths * shift + ranks, side="right") - 1
            sequences = plan.first_sequence[run] + ranks - plan.first_rank[run]
            return pa.StructArray.from_arrays([pa.array(sequences), pa.array(plan.offset[run])], ["sequence_id", "offset"])

        return lookup(length, rank)


def plan_packing(histogram: dict[int, int], max_length: int) -> PackingPlan:
    """Place ``histogram[length]`` pieces of each length, longest first, into the shortest sequences with room."""
    runs: list[tuple[int, int, int, int]] = []
    # Runs of sequences that are filled alike: (filled, first sequence, how many).
    filled: list[tuple[int, int, int]] = []
    sequences = 0
    for length in sorted(histogram, reverse=True):
        if not 0 < length <= max_length:
            raise ValueError(f"a piece has {length} tokens; a sequence holds 1 to {max_length}")
        rank, left = 0, histogram[length]
        while left:
            if filled and filled[0][0] + length <= max_length:
                used, first, many = heapq.heappop(filled)
                taken = min(left, many)
                if taken < many:
                    heapq.heappush(filled, (used, first + taken, many - taken))
            else:
                used, first, taken = 0, sequences, left
                sequences += left
            if used + length < max_length:
                heapq.heappush(filled, (used + length, first, taken))
            runs.append((length, rank, first, used))
            rank, left = rank + taken, left - taken
    runs.sort()
    return PackingPlan(*(np.array([r[k] for r in runs], np.int64) for k in range(4)))


def pack(pieces: DataFrame, max_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length`` (1 to ``max_length``)."""
    pieces = checkpointed(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(histogram, max_length)
    parts = 1 + max(histogram.values(), default=0) // _RANKED_TOGETHER
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(parts, 32))))
    counted = pieces.groupBy("length", "_part").agg(F.count("*").alias("_many"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.select("length", "_part", F.coalesce(F.sum("_many").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("_within", within).join(counted, ["length", "_part"])
    placed = ranked.withColumn("_at", plan.place(F.col("length"), F.col("_before") + F.col("_within")))
    kept = [c for c in pieces.columns if c != "_part"]
    return placed.select(*kept, "_at.sequence_id", "_at.offset")
