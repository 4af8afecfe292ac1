"""Find and remove long byte strings that occur more than once in a corpus.

A byte goes when any string of ``length`` bytes that covers it also starts
anywhere else, in the same document or another.  Strings never cross documents,
overlaps count, and all are judged on the texts as they came in.

Sorting every suffix of a corpus would move many times its size, so a cover of
sampled suffixes comes first.  The sample is chosen by content: of all the
128-byte strings inside a window of ``length`` bytes, the one with the smallest
hash marks it.  Equal windows therefore have equal marks at equal distances, and
only windows that share a mark with others, a bucket, can have a twin.  Windows
next to each other mostly share a mark and are named together as one run.

Names are 64-bit hashes, counted by Spark in up to three steps.  A run found twice
is repeated as a whole.  Runs that only share their mark are cut into blocks of
16 windows, and blocks that only share their common middle into single windows.
Only counts are gathered for a name, so a passage in a third of all documents is
no burden to any task, and each step looks at the borders the last one left.

Null and empty texts, and those shorter than ``length``, lose nothing.  Documents
without an id are returned whole and are no evidence against others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed, small_side
from .text import _BYTE_CODES, _powers, as_bytes, mixed

LENGTH = 400
_GRAM = 128
_BLOCK = 16
_PLACE_BITS = np.uint64(28)
_PLACES = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)


class Hasher:
    """64-bit names of any substrings of one text."""

    def __init__(self, raw: bytes):
        codes = np.frombuffer(raw, np.uint8)
        self.powers, self.inverses = _powers(1 << max(16, int(codes.size + 1).bit_length()))
        self.sums = np.zeros(codes.size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[codes] * self.powers[: codes.size], out=self.sums[1:])

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mixed(mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts]) + lengths)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a mark: first and last start, the mark's place, and the names of mark and run."""
    gram = min(_GRAM, length)
    if len(raw) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    text = Hasher(raw)
    places = np.arange(len(raw) - gram + 1, dtype=np.uint64)
    grams = (text.sums[gram:] - text.sums[:-gram]) * text.inverses[: places.size]
    # The lowest place wins among equal hashes.
    marks = (_sliding_minimum((grams & ~_PLACES) | places, length - gram + 1) & _PLACES).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
    last = np.concatenate([first[1:] - 1, [marks.size - 1]])
    mark = marks[first]
    # Runs are equal if their text is, and if it is cut into windows at the same distance from the mark.
    return first, last, mark, text.names(mark, mark + gram), mixed(text.names(first, last + length) + (mark - first).astype(np.uint64))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _mapped(df: DataFrame, schema: str, rows: Callable[[list], list[np.ndarray]]) -> DataFrame:
    """Apply ``rows`` to the columns of every Arrow batch; it returns columns of 64-bit numbers."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_signed(c) for c in rows(batch.columns)], names)

    return df.mapInArrow(run, schema)


def _runs_of(length: int):
    def rows(columns: list[pa.Array]) -> list[np.ndarray]:
        out = []
        for doc_id, raw in zip(columns[0].to_pylist(), as_bytes(columns[1]), strict=True):
            _, _, _, marks, names = window_runs(raw, length)
            found, where, many = np.unique(names, return_index=True, return_counts=True)
            out.append((np.full(found.size, doc_id, np.int64), marks[where], found, many))
        return [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 4

    return rows


def _contexts(length: int):
    """The text of the wanted runs of each document, with the mark's place in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for raw, wanted in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                many = {w["name"]: w["many"] for w in wanted}
                first, last, mark, _, names = window_runs(raw, length)
                for a, b, m, name in zip(first.tolist(), last.tolist(), mark.tolist(), names.view(np.int64).tolist(), strict=True):
                    if name in many:
                        out.append((name, many.pop(name), m - a, raw[a : b + length]))
            columns = zip(*out, strict=True) if out else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["name", "many", "mark", "slice"])

    return run


def _blocks_of(length: int):
    """Blocks of windows by distance from the mark: the common middle's name and the whole block's."""

    def rows(columns: list[pa.Array]) -> list[np.ndarray]:
        out = []
        for name, many, mark, raw in zip(*(c.to_pylist() for c in columns), strict=True):
            text, low, high = Hasher(raw), mark - (len(raw) - length), mark
            block = np.arange(low // _BLOCK, high // _BLOCK + 1)
            near, far = np.maximum(block * _BLOCK, low), np.minimum(block * _BLOCK + _BLOCK - 1, high)
            middle = text.names(mark - block * _BLOCK, mark - block * _BLOCK - _BLOCK + 1 + length)
            whole = mixed(text.names(mark - far, mark - near + length) + far.astype(np.uint64))
            same = np.ones(block.size, np.int64)
            out.append((same * name, same * many, mixed(middle + block.astype(np.uint64)), whole, near, far))
        return [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 6

    return rows


def _windows_of(length: int):
    """The single windows of the wanted blocks."""

    def rows(columns: list[pa.Array]) -> list[np.ndarray]:
        out = []
        for name, mark, raw, blocks in zip(*(c.to_pylist() for c in columns), strict=True):
            text = Hasher(raw)
            for b in blocks:
                distance = np.arange(b["near"], b["far"] + 1)
                same = np.ones(distance.size, np.int64)
                out.append((same * name, same * b["many"], text.names(mark - distance, mark - distance + length), distance))
        return [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 4

    return rows


def _shared(names: DataFrame, group: str, name: str) -> DataFrame:
    """Names whose group has several of them, one of which occurs only once, and so may still hide repeated parts."""
    groups = names.groupBy(group).agg(F.count("*").alias("kinds"), F.min("many").alias("least"))
    return names.join(groups.where("kinds > 1 and least = 1").select(group), group)


def repeated_windows(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, run, near, far``: in the document's runs of this name, windows that start
    ``near`` to ``far`` bytes before the mark occur elsewhere too."""
    documents = documents.where("doc_id is not null")
    runs = checkpointed(_mapped(documents.select("doc_id", "text"), "doc_id bigint, mark bigint, run bigint, many bigint", _runs_of(length)))
    named = runs.groupBy("mark", "run").agg(F.sum("many").alias("many"), F.min("doc_id").alias("doc_id"))
    named = checkpointed(_shared(named, "mark", "run").select("run", "many", "doc_id", F.lit(True).alias("open")).union(
        named.where("many > 1").select("run", "many", "doc_id", F.lit(False))
    ))
    whole = named.where("not open").select("run", F.lit(0).cast("bigint").alias("near"), F.lit(length).cast("bigint").alias("far"))

    # Each shared mark's different runs, read from one document that has them.
    wanted = named.where("open").groupBy("doc_id").agg(F.collect_list(F.struct(F.col("run").alias("name"), "many")).alias("wanted"))
    texts = documents.select("doc_id", "text").join(small_side(wanted), "doc_id").select("text", "wanted")
    contexts = checkpointed(texts.mapInArrow(_contexts(length), "name bigint, many bigint, mark bigint, slice binary").dropDuplicates(["name"]))

    kinds = "run bigint, many bigint, middle bigint, block bigint, near bigint, far bigint"
    blocks = checkpointed(_mapped(contexts, kinds, _blocks_of(length)))
    counted = blocks.groupBy("middle", "block").agg(F.sum("many").alias("many"), F.min(F.struct("run", "near", "far")).alias("one"))
    counted = checkpointed(counted)
    parts = blocks.where("many = 1").join(counted.where("many > 1").select("middle", "block"), ["middle", "block"]).select("run", "near", "far")

    left = _shared(counted, "middle", "block").select("many", "one.*")
    left = left.groupBy(F.col("run").alias("name")).agg(F.collect_list(F.struct("many", "near", "far")).alias("blocks"))
    single = contexts.join(left, "name").select("name", "mark", "slice", "blocks")
    single = checkpointed(_mapped(single, "run bigint, many bigint, window bigint, near bigint", _windows_of(length)))
    twice = single.groupBy("window").agg(F.sum("many").alias("total")).where("total > 1").select("window")
    alone = single.where("many = 1").join(twice, "window").select("run", "near", F.col("near").alias("far"))

    found = whole.union(parts).union(alone).groupBy("run").agg(F.collect_list(F.struct("near", "far")).alias("parts"))
    return runs.select("doc_id", "run").join(found, "run")


def _covered(raw: bytes, parts: dict[int, list[dict]], length: int) -> np.ndarray:
    """Edges of the maximal runs of bytes that repeated windows cover: start, end, start, end."""
    first, last, mark, _, names = window_runs(raw, length)
    change = np.zeros(len(raw) + 1, np.int64)
    for a, b, m, name in zip(first.tolist(), last.tolist(), mark.tolist(), names.view(np.int64).tolist(), strict=True):
        for part in parts.get(name, ()):
            start, end = max(a, m - part["far"]), min(b, m - part["near"])
            change[start] += 1
            change[end + length] -= 1
    gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    return np.flatnonzero(gone[1:] != gone[:-1])


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, the ``kept`` bytes of every text, ``n_bytes``, and the removed ``spans`` (start and end, in bytes).

    ``doc_id`` is unique.
    """
    found = repeated_windows(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("run", "parts")).alias("runs"))
    texts = documents.select("doc_id", "text").join(found, "doc_id", "left")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for raw, runs in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                edges = _covered(raw, {r["run"]: r["parts"] for r in runs}, length).tolist() if runs else []
                whole = [0, *edges, len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(whole[::2], whole[1::2], strict=True)))
                sizes.append(len(raw))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "spans"])

    return texts.mapInArrow(cut, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>")


def repeat_summary(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """How much of each document was removed, and the SHA-256 digest of what is left."""
    return remove_repeats(documents, length).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
