"""Draw documents that resemble a target text collection.

A hashed word has a high gain when it is more frequent in the target texts than in
the documents.  A document's weight is the mean gain of its words.  Noise that
depends on the document's id alone is added to the weight, which turns the highest
scores into a draw without replacement: the same documents are drawn on every run,
and those that resemble the target have better odds.

The lowest score that is still drawn is found exactly and without sorting all
documents.  Every partition reports the median of its remaining scores; the median
of these, weighted by how many scores each partition has left, has at least a
quarter of all remaining scores on either side, so each pass discards a quarter or
more.  Only the drawn documents are sorted.

Null and empty texts have no words, weigh 0 and are not drawn.  Equal scores go to
the smaller id; rows that repeat an id are drawn as rows of their own.  Rows without
an id get no score and are not drawn.  Empty tables give no rows, and target texts
without words make all gains depend on the documents alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import sorted_with_positions
from .storage import checkpointed
from .text import alphanumeric_words, as_bytes

BUCKETS = 10_000
MIN_WORDS = 20
#: Scores that one task looks at, about.
_SCORES_TOGETHER = 2_000_000

#: A document's place in the order of the draw: its negated score, then its id.
Place = tuple[int, int]


def word_runs(raw: bytes, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of one to ``longest`` consecutive words, joined by blanks; with each list comes how many words are new in it."""
    before: list[bytes] = []
    for words in alphanumeric_words(raw):
        if longest == 1:
            yield len(words), words
            continue
        joined = before + words
        runs = list(words)
        for size in range(2, longest + 1):
            first = max(0, len(before) - size + 1)
            runs += [b" ".join(joined[k : k + size]) for k in range(first, len(joined) - size + 1)]
        yield len(words), runs
        before = joined[max(0, len(joined) - longest + 1) :]


def _buckets(runs: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("many", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for raw in as_bytes(batch.column(0)):
                for _, runs in word_runs(raw, longest):
                    np.add.at(total, _buckets(runs, buckets), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], schema=schema)

    counted = texts.select("text").mapInArrow(count, "bucket int, many bigint").groupBy("bucket").agg(F.sum("many").alias("many"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["many"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more frequent in the target than in the corpus, smoothed by one."""
    every, wanted = int(corpus.sum()) + corpus.size, int(target.sum()) + target.size
    ratios = (((t + 1) * every) / ((s + 1) * wanted) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """A struct of the text's ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its word runs."""

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weights(column: pa.Array) -> pa.Array:
        rows = np.zeros((len(column), 3), np.int64)
        for row, raw in zip(rows, as_bytes(column), strict=True):
            for n_words, runs in word_runs(raw, longest):
                row += n_words, len(runs), gains[_buckets(runs, gains.size)].sum()
        rows[:, 2] //= np.maximum(rows[:, 1], 1)
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], ["n_words", "n_features", "weight"])

    return weights(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(float(2**32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def _medians(places: DataFrame, ranges: list[tuple[Place | None, Place | None]]) -> list[tuple[int, int, Place]]:
    """For every partition and range between two places, both excluded: the range's number, how many places it has, and their median."""
    schema = pa.schema([(c, pa.int64()) for c in ("range", "many", "key", "doc_id")])

    def within(keys: np.ndarray, ids: np.ndarray, low: Place | None, high: Place | None) -> np.ndarray:
        inside = np.ones(keys.size, bool)
        if low is not None:
            inside &= (keys > low[0]) | ((keys == low[0]) & (ids > low[1]))
        if high is not None:
            inside &= (keys < high[0]) | ((keys == high[0]) & (ids < high[1]))
        return inside

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[list[np.ndarray]] = [[] for _ in ranges]
        for batch in batches:
            keys, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for part, (low, high) in zip(left, ranges, strict=True):
                inside = within(keys, ids, low, high)
                part.append(np.stack([keys[inside], ids[inside]]))
        rows = []
        for number, part in enumerate(left):
            keys, ids = np.concatenate(part, axis=1) if part else np.empty((2, 0), np.int64)
            if keys.size:
                middle = np.lexsort((ids, keys))[keys.size // 2]
                rows.append((number, keys.size, keys[middle], ids[middle]))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    found = places.mapInArrow(medians, "range bigint, many bigint, key bigint, doc_id bigint").collect()
    return [(r["range"], r["many"], (r["key"], r["doc_id"])) for r in found]


def last_drawn(places: DataFrame, rank: int, total: int) -> Place:
    """The place of the given rank, from 1, among ``total`` places in columns ``key`` and ``doc_id``."""
    low, high = None, None
    medians = [(many, place) for _, many, place in _medians(places, [(None, None)])]
    while True:
        medians.sort(key=lambda m: m[1])
        reached = np.cumsum([many for many, _ in medians])
        pivot = medians[int(np.searchsorted(2 * reached, total))][1]
        sides = _medians(places, [(low, pivot), (pivot, high)])
        before, after = (sum(many for side, many, _ in sides if side == n) for n in (0, 1))
        if before < rank <= total - after:
            return pivot
        if rank <= before:
            kept, high, total = 0, pivot, before
        else:
            kept, low, rank, total = 1, pivot, rank - (total - after), after
        medians = [(many, place) for side, many, place in sides if side == kept]


def resample(documents: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, min_words: int = MIN_WORDS) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more so that they resemble the target texts.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score``,
    ``rank`` (from 1 for the highest score; null if not drawn) and ``n_words``.
    """
    gains = bucket_gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    weighed = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), weigh(F.col("text"), gains, longest).alias("w"))
    scored = weighed.select("doc_id", "w.*").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = checkpointed(scored.select("doc_id", "n_features", "weight", "score", "n_words"))
    eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    total = scored.where(eligible).count()
    drawn = percent * total // 100
    unranked = lambda rows: rows.withColumn("rank", F.lit(None).cast("bigint"))
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    if not drawn:
        return unranked(scored).select(columns)
    places = scored.where(eligible).select((-F.col("score")).alias("key"), "doc_id")
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, total // _SCORES_TOGETHER)
    key, doc_id = last_drawn(places.coalesce(tasks), drawn, total)
    wins = eligible & ((F.col("score") > -key) | ((F.col("score") == -key) & (F.col("doc_id") <= doc_id)))
    _, ranked = sorted_with_positions(scored.where(wins), [F.desc("score"), F.asc("doc_id")], "rank")
    # Rows that repeat the last drawn id may be more than there are places left.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.select(columns).union(unranked(scored.where(~F.coalesce(wins, F.lit(False)))).select(columns))
