"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Fingerprints are split into shards by a vantage-point tree.  Each node has a
point and a radius: fingerprints within the radius go one way, the others the
other way.  By the triangle inequality only fingerprints close to the radius can
have partners across it, so just those are copied to the other side, and every
pair within the distance meets in some shard.  A shard searches its pairs with
the same kind of tree in memory.

Equal fingerprints are one entry of the tree, whatever the number of documents.
Shards return links along a spanning forest, never all pairs of a group.

A text without words, also a null one, has the fingerprint zero and is linked
like any other.  The tree's points and radii come from a bounded sample of
fingerprints; every fingerprint is searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import checkpointed, small_side
from .text import as_bytes

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints in a shard, about, without those copied from its neighbours.
SHARD_ROWS = 2_000
#: Fingerprints that the tree's points and radii are chosen from, at most about.
SAMPLE_ROWS = 50_000
_BRUTE_ROWS = 384


def fingerprint(raw: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """A bit is set when it is set in more than half of the shingles' 64-bit hashes."""
    words = raw.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(text, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(starts, ends[words_per_shingle - 1 :].tolist(), strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, hashes.size, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a bigint with the same 64 bits."""

    @F.arrow_udf("bigint")
    def of(column: pa.Array) -> pa.Array:
        found = [fingerprint(x, words_per_shingle) for x in as_bytes(column)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class ShardTree:
    """A complete binary tree of vantage points; its leaves are the shards."""

    def __init__(self, sample: np.ndarray, depth: int, max_bits: int):
        self.depth, self.max_bits = depth, max_bits
        nodes = (1 << depth) - 1
        self.points = np.random.default_rng(5).integers(0, 2**64, nodes, np.uint64)
        self.radii = np.full(nodes, 32, np.int64)
        members = {0: sample}
        for node in range(nodes):
            mine = members.pop(node, sample[:0])
            if mine.size >= 8:
                self.radii[node] = np.median(_distance(mine, self.points[node]))
            inside = _distance(mine, self.points[node]) <= self.radii[node]
            members[2 * node + 1], members[2 * node + 2] = mine[inside], mine[~inside]

    def shards(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index into ``values`` and shard, for every shard in which a value may meet a partner."""
        row, node = np.arange(values.size), np.zeros(values.size, np.int64)
        for _ in range(self.depth):
            distance, radius = _distance(values[row], self.points[node]), self.radii[node]
            inside = distance <= radius
            across = inside & (distance > radius - self.max_bits)
            row, node = np.concatenate([row, row[across]]), np.concatenate([2 * node + 2 - inside, 2 * node[across] + 2])
        return row, node


def _forest(near: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each row of a symmetric matrix of links."""
    label = np.arange(near.shape[0])
    while True:
        moved = np.where(near, label[None, :], near.shape[0]).min(axis=1, initial=near.shape[0])
        moved = np.minimum(moved, label)
        moved = moved[moved]
        if (moved == label).all():
            return label
        label = moved


def near_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``max_bits`` of each other, directly or through others."""
    left, right = [values[:0]], [values[:0]]
    waiting = [(values, 0)]
    random = np.random.default_rng(7)
    while waiting:
        here, tries = waiting.pop()
        if here.size <= _BRUTE_ROWS or tries > 3:
            for a in range(0, here.size, _BRUTE_ROWS):
                for b in range(a, here.size, _BRUTE_ROWS):
                    block = np.concatenate([here[a : a + _BRUTE_ROWS], here[b : b + _BRUTE_ROWS]]) if b > a else here[a : a + _BRUTE_ROWS]
                    label = _forest(_distance(block[:, None], block[None, :]) <= max_bits)
                    linked = np.flatnonzero(label != np.arange(block.size))
                    left.append(block[linked])
                    right.append(block[label[linked]])
            continue
        distance = _distance(here, here[random.integers(here.size)])
        radius = np.median(distance)
        inside, outside = distance <= radius, distance > radius - max_bits
        larger = max(inside.sum(), outside.sum())
        # A dense group hardly splits; after a few tries it is compared as it is.
        tries = tries + 1 if larger > 0.8 * here.size else 0
        if larger == here.size:
            waiting.append((here, tries))
        else:
            waiting += [(here[inside], tries), (here[outside], tries)]
    return np.concatenate(left), np.concatenate(right)


def _shard_links(max_bits: int):
    def links(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = near_pairs(np.unique(shard["value"].to_numpy()).view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    return links


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints in ``value`` within ``max_bits``."""
    many = values.count()
    depth = max(0, int(np.ceil(np.log2(max(1, many / SHARD_ROWS)))))
    drawn = F.pmod(F.xxhash64("value"), F.lit(1_000_003)) < int(1_000_003 * min(1.0, SAMPLE_ROWS / max(1, many)))
    sample = np.array(sorted(r[0] for r in values.where(drawn).collect()), np.int64).view(np.uint64)
    tree = ShardTree(sample, depth, max_bits)

    def routed(batches):
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False)
            row, node = tree.shards(found.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(found[row])], ["shard", "value"])

    shards = values.select("value").mapInArrow(routed, "shard bigint, value bigint")
    return shards.groupBy("shard").applyInPandas(_shard_links(max_bits), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id that links lead to."""
    marked = checkpointed(documents.select("doc_id", fingerprint_column(F.col("text"), words_per_shingle).alias("value")))
    distinct = checkpointed(marked.groupBy("value").agg(F.min("doc_id").alias("first_id")))
    linked = components(fingerprint_links(distinct.select("value"), max_bits))
    groups = distinct.join(linked, distinct["value"] == linked["node"])
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(smallest, "component").select(F.col("value").alias("node"), "component_id")
    named = distinct.join(groups, distinct["value"] == groups["node"], "left").select(
        "value", F.coalesce("component_id", "first_id").alias("component_id")
    )
    digits = F.lpad(F.lower(F.hex("value")), 16, "0")
    return marked.join(named, "value").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates of smaller id; rows that share an id are one document."""
    found = near_duplicates(documents, words_per_shingle, max_bits)
    dropped = small_side(found.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct())
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")
