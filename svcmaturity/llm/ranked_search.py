"""Exact ranked search for texts in documents, by the weights of the terms they share.

A term weighs more the fewer documents hold it, and counts less the longer a document
is.  Documents are indexed in shards that fit in a task's memory.  Within a shard each
term's posting list is clustered by how similar its documents are, and every cluster
(block) stores the largest impact that each term has in any of its documents.  That
summary bounds the score of every document in the block, so a block is skipped exactly
when its bound lies below the worst score among the best found so far.  Lists are read
from the heaviest term down, until the terms left can't lift a new document above that
score.  The bounds are exact, so the result is that of scoring every document.

The searched items are taken in blocks of bounded size, each against all documents.

Null and empty texts have no terms and never match.  Equal scores go to the smaller
document id, and a repeated document is found as often as it occurs.  Rows that repeat
an item id are one item with the terms of all of them.  Empty tables give no rows.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import checkpointed
from .text import alphanumeric_words, as_bytes

#: How much a document's length counts, in hundredths.
LENGTH_PERCENT = 75
#: Bytes of item texts that are searched together, about.
_ITEM_BYTES = 256 << 10
#: Documents times terms in a shard, at most; each takes 4 bytes.
_SHARD_CELLS = 12 << 20
#: Documents in a block of a posting list, about.
_BLOCK_DOCUMENTS = 32
#: Numbers that stand for a document's impacts while lists are clustered.
_SKETCH = 12


@dataclass(frozen=True)
class Item:
    """One searched item: its distinct terms as sorted numbers, and what each weighs for it."""

    terms: np.ndarray
    weights: np.ndarray


def term_numbers(texts: list[bytes]) -> tuple[dict[bytes, int], list[Counter]]:
    """Number the distinct terms of some texts, and count them in each."""
    numbers: dict[bytes, int] = {}
    counted = [Counter(numbers.setdefault(w, len(numbers)) for words in alphanumeric_words(t) for w in words) for t in texts]
    return numbers, counted


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` and how often each of the numbered terms occurs (``terms``, ``counts``), for documents with a term."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown = len(numbers)
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                n_terms, found = 0, np.zeros(unknown + 1, np.int64)
                for words in alphanumeric_words(raw):
                    n_terms += len(words)
                    places = np.fromiter((numbers.get(w, unknown) for w in words), np.int64, len(words))
                    found += np.bincount(places, minlength=unknown + 1)
                if n_terms:
                    terms = np.flatnonzero(found[:-1])
                    rows.append((doc_id, n_terms, terms, found[terms]))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    kinds = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(count, kinds)


def partners(items: list[Item], n_terms: int) -> list[np.ndarray]:
    """For each term, the terms of all items that hold it: bounds of its blocks need no others."""
    found: list[list[np.ndarray]] = [[] for _ in range(n_terms)]
    for item in items:
        for term in item.terms:
            found[term].append(item.terms)
    return [np.unique(np.concatenate(x)) if x else np.empty(0, np.int64) for x in found]


@dataclass
class Shard:
    """Impacts of terms in some documents, with the blocks of those posting lists that were needed."""

    ids: np.ndarray
    impacts: np.ndarray
    partners: list[np.ndarray]
    blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self):
        self.highest = self.impacts.max(axis=0).astype(np.int64)
        directions = np.random.default_rng(5).normal(size=(self.impacts.shape[1], _SKETCH)).astype(np.float32)
        self.sketches = self.impacts @ directions
        self.sketches /= np.linalg.norm(self.sketches, axis=1, keepdims=True) + 1e-6

    def posting_blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents ordered by block, where each block starts, and the largest impact of each partner in a block."""
        if term not in self.blocks:
            holding = np.flatnonzero(self.impacts[:, term])
            centres = holding[::_BLOCK_DOCUMENTS]
            nearest = np.argmax(self.sketches[holding] @ self.sketches[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            holding = holding[order]
            summaries = np.maximum.reduceat(self.impacts[np.ix_(holding, self.partners[term])], starts, axis=0)
            self.blocks[term] = holding, starts, summaries
        return self.blocks[term]


class BestSoFar:
    """The highest scores of one item, and the score that a further document must reach."""

    def __init__(self, many: int):
        self.many = many
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        return int(self.scores[-1]) if self.scores.size == self.many else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[: self.many]
        best = best[scores[best] > 0]
        self.scores, self.ids = scores[best], ids[best]


def search_shard(shard: Shard, item: Item, best: BestSoFar) -> None:
    """Bring an item's best documents up to date with those of a shard."""
    reach = item.weights * shard.highest[item.terms]
    order = np.argsort(-reach, kind="stable")
    # What a document can still score when it holds none of the terms before this one.
    left = np.cumsum(reach[order][::-1])[::-1]
    seen = np.zeros(shard.ids.size, bool)
    for place, possible in zip(order, left, strict=True):
        if possible < best.least:
            break
        term = int(item.terms[place])
        holding, starts, summaries = shard.posting_blocks(term)
        columns = np.searchsorted(shard.partners[term], item.terms)
        bounds = summaries[:, columns].astype(np.int64) @ item.weights
        documents = holding[np.repeat(bounds >= best.least, np.diff(starts, append=holding.size))]
        documents = documents[~seen[documents]]
        if documents.size:
            seen[documents] = True
            scores = shard.impacts[np.ix_(documents, item.terms)].astype(np.int64) @ item.weights
            best.add(scores, shard.ids[documents])


def _search_block(documents: DataFrame, texts: list[str], many: int, length_percent: int) -> DataFrame:
    """Search one bounded block of items, numbered in this order: ``item, rank, doc_id, score``."""
    numbers, counted = term_numbers([t.encode() for t in texts])
    counts = checkpointed(term_counts(documents, numbers))
    n_documents, n_all_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    items = []
    for item in counted:
        terms = np.array(sorted(item), np.int64)
        items.append(Item(terms, weights[terms] * np.array([item[t] for t in terms], np.int64)))
    together = max(1, _SHARD_CELLS // max(1, len(numbers)))
    schema = pa.schema([(c, pa.int64()) for c in ("item", "doc_id", "score")])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The documents' ids and their terms' impacts, a bounded number of documents at a time."""
        ids, impacts = [], np.zeros((together, len(numbers)), np.float32)
        for batch in batches:
            for doc_id, n_terms, terms, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                length = 100 - length_percent + length_percent * n_terms * n_documents // n_all_terms
                found = np.array(found, np.int64)
                impacts[len(ids), terms] = 1_000_000_000 * found // (1000 * found + 8 * length)
                ids.append(doc_id)
                if len(ids) == together:
                    yield np.array(ids, np.int64), impacts
                    ids, impacts = [], np.zeros((together, len(numbers)), np.float32)
        if ids:
            yield np.array(ids, np.int64), impacts[: len(ids)]

    def best_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestSoFar(many) for _ in items]
        near = partners(items, len(numbers))
        for ids, impacts in shards(batches):
            shard = Shard(ids, impacts, near)
            for item, found in zip(items, best, strict=True):
                search_shard(shard, item, found)
        for number, found in enumerate(best):
            columns = [np.full(found.ids.size, number), found.ids, found.scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    found = counts.mapInArrow(best_documents, "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)


def search(documents: DataFrame, items: DataFrame, many: int, length_percent: int = LENGTH_PERCENT) -> DataFrame:
    """The ``many`` documents with the highest scores for each item, as ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` and ``text``; ``items`` has ``item_id`` and ``text``.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // _ITEM_BYTES
    parts = []
    for block in range(blocks):
        chosen = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        texts: dict = {}
        for item_id, text in chosen.collect():
            texts[item_id] = f"{texts.get(item_id, '')} {text or ''}"
        names = documents.sparkSession.createDataFrame(list(enumerate(texts)), T.StructType([T.StructField("item", T.LongType()), items.schema["item_id"]]))
        found = _search_block(documents, list(texts.values()), many, length_percent)
        parts.append(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return functools.reduce(DataFrame.union, parts)
