"""Score texts with a language model learned from the same corpus.

The model smooths word pairs with single words.  After a word seen n times, pair
counts and the single words' probabilities weigh n to :data:`PRIOR_WORDS`, so the
probabilities of all words after it sum to one, but for the rounding of large counts.

Neither the vocabulary nor the pairs of a large corpus fit one machine, so both are
dealt to shards by hash.  Documents are read once, in chunks.  A chunk sends each
shard its distinct words and pairs with their counts in training documents.  A shard
adds up the counts of all chunks, builds its part of the model (for pairs a compact
trie of quantised counts, see :mod:`.ngram_trie`), and looks up what each chunk asked
for.  Chunks then score their documents from the answers.

What a shard receives is one entry for each chunk and distinct pair, so a word in
every document is no more work than others.  A pair's key has 64 bits that depend on
both words in full, so different pairs stay apart however large the vocabulary is.

Texts are compared in lower case (A to Z).  Each text ends with an end mark, which
counts as a word, so null and empty texts consist of that mark alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngram_trie import SuccessorTrie, restored
from .storage import checkpointed, compressed, expanded
from .text import as_bytes, mixed, word_hashes

#: How many words seen after a context weigh as much as the single words' probabilities.
PRIOR_WORDS = 1000
#: Bytes of text for which a shard is added, about.
SHARD_BYTES = 16 << 20

#: Bits of a pair's key that tell it from others whose contexts begin alike.
_WORD_BITS = 48
_END = np.uint64(0x5EED0FE4D)
_NO_PAIR = np.uint64(2**64 - 1)


def is_held_out(doc_id: int | None) -> bool:
    """One document in seven is not learned from."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A chunk for each batch: its distinct words, and its texts as numbers of these words."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_pylist()
        texts = [np.append(word_hashes(raw.lower()), _END) for raw in as_bytes(batch.column(1))]
        lengths = np.array([t.size for t in texts], np.int64)
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        held = np.array([is_held_out(i) for i in ids])
        packed = [[compressed(x)] for x in (lengths, held, words, tokens.astype(np.uint32))]
        columns = [pa.array([uuid.uuid4().hex]), pa.array([ids], pa.list_(pa.int64())), *(pa.array(x, pa.binary()) for x in packed)]
        yield pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "lengths", "held", "words", "tokens"])


_CHUNK = "chunk string, ids array<bigint>, lengths binary, held binary, words binary, tokens binary"


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys that begin with bits of the context and end with bits of the whole pair."""
    contexts = mixed(contexts)
    low = np.uint64(_WORD_BITS)
    return (contexts >> low << low) | (mixed(contexts + mixed(words)) >> np.uint64(64 - _WORD_BITS))


class _Chunk:
    def __init__(self, lengths: bytes, held: bytes, words: bytes, tokens: bytes):
        self.lengths, self.held = expanded(lengths, np.int64), expanded(held, np.bool_)
        self.words, self.tokens = expanded(words, np.uint64), expanded(tokens, np.uint32)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def pairs(self) -> np.ndarray:
        """The key of each word and its predecessor; a text's first word has none."""
        keys = np.empty(self.tokens.size, np.uint64)
        keys[1:] = pair_keys(self.words[self.tokens[:-1]], self.words[self.tokens[1:]])
        keys[self.starts] = _NO_PAIR
        return keys


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(keys + np.uint64(77)) % np.uint64(shards)).astype(np.int64)


def _by_shard(keys: np.ndarray, shards: int) -> list[np.ndarray]:
    """For each shard, the places of its keys, in order."""
    shard = _shard_of(keys, shards)
    order = np.argsort(shard, kind="stable")
    return np.split(order, np.searchsorted(shard[order], np.arange(1, shards)))


def _ask(shards: int):
    """What a chunk asks each shard: words and pairs, with their counts in training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                chunk = _Chunk(*packed)
                learned = np.repeat(~chunk.held, chunk.lengths)
                word_counts = np.bincount(chunk.tokens[learned], minlength=chunk.words.size)
                keys = chunk.pairs()
                pairs = np.unique(keys[keys != _NO_PAIR])
                trained, seen = np.unique(keys[learned & (keys != _NO_PAIR)], return_counts=True)
                pair_counts = np.zeros(pairs.size, np.int64)
                pair_counts[np.searchsorted(pairs, trained)] = seen
                del keys, trained, seen, learned
                parts = zip(_by_shard(chunk.words, shards), _by_shard(pairs, shards), strict=True)
                for shard, (w, p) in enumerate(parts):
                    sent = (chunk.words[w], word_counts[w].astype(np.uint32), pairs[p], pair_counts[p].astype(np.uint32))
                    columns = [pa.array([shard], pa.int64()), pa.array([name]), *(pa.array([compressed(x)], pa.binary()) for x in sent)]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "chunk", "words", "word_counts", "pairs", "pair_counts"])

    return run


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if keys.size else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if keys.size else counts


def _answer(asked: pa.Table) -> pa.Table:
    """Build one shard of the model from all chunks' counts, and look up what each chunk asked for."""
    columns = asked.select(["words", "word_counts", "pairs", "pair_counts"]).to_pydict()
    words = [expanded(x, np.uint64) for x in columns["words"]]
    known, totals = _totals(words, [expanded(x, np.uint32) for x in columns["word_counts"]])
    counts = [compressed(totals[np.searchsorted(known, w)]) for w in words]
    pairs = [expanded(x, np.uint64) for x in columns["pairs"]]
    keys, seen = _totals(pairs, [expanded(x, np.uint32) for x in columns["pair_counts"]])
    kept = seen > 0
    trie = SuccessorTrie(keys[kept], seen[kept], _WORD_BITS)
    del keys, seen
    codes = [compressed(trie.codes_of(p)) for p in pairs]
    same = np.ones(len(words), np.int64)
    return pa.table(
        {
            "chunk": asked["chunk"],
            "shard": asked["shard"],
            "counts": pa.array(counts, pa.binary()),
            "codes": pa.array(codes, pa.binary()),
            "tokens": pa.array(same * int(totals.sum())),
            "vocabulary": pa.array(same * int((totals > 0).sum())),
        }
    )


def _score(shards: int, trained: int, vocabulary: int):
    """Put the shards' answers together and add up each document's logarithms."""

    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        out = {c: [] for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")}
        if chunks.num_rows:
            row = {c: chunks[c][0].as_py() for c in ("ids", "lengths", "held", "words", "tokens")}
            chunk = _Chunk(row["lengths"], row["held"], row["words"], row["tokens"])
            by_shard = {s: i for i, s in enumerate(answers["shard"].to_pylist())}
            counts = np.zeros(chunk.words.size, np.int64)
            for shard, places in enumerate(_by_shard(chunk.words, shards)):
                counts[places] = expanded(answers["counts"][by_shard[shard]].as_py(), np.int64)
            keys = chunk.pairs()
            pairs, where = np.unique(keys, return_inverse=True)
            codes = np.zeros(pairs.size, np.uint8)
            asked = np.flatnonzero(pairs != _NO_PAIR)
            for shard, places in enumerate(_by_shard(pairs[asked], shards)):
                codes[asked[places]] = expanded(answers["codes"][by_shard[shard]].as_py(), np.uint8)
            together = restored(codes)[where]
            del keys, pairs, where
            here = counts[chunk.tokens]
            single = (here + 1) / (trained + vocabulary + 1)
            before = np.concatenate([[1], here[:-1]])
            # The rounded count of a pair may exceed its context's.
            mixture = np.log10((np.minimum(together, before) + PRIOR_WORDS * single) / (before + PRIOR_WORDS))
            single = np.log10(single)
            mixture[chunk.starts] = single[chunk.starts]
            sums = [np.add.reduceat(x, chunk.starts) for x in ((here > 0).astype(np.int64), single, mixture)]
            out = dict(zip(out, (row["ids"], chunk.held, chunk.lengths, *sums), strict=True))
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.table({c: pa.array(v, k) for (c, v), k in zip(out.items(), kinds, strict=True)})

    return run


def score_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``n_known`` counts tokens that training documents hold.  ``base_score`` is the
    text's log10 probability from single words, with one added to each count, and
    ``score`` that of the whole model.
    """
    documents = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    chunks = checkpointed(documents.mapInArrow(_encode, _CHUNK))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(24, 1 + size // SHARD_BYTES)
    asked = chunks.select("chunk", "lengths", "held", "words", "tokens").mapInArrow(
        _ask(shards), "shard bigint, chunk string, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    answers = asked.groupBy("shard").applyInArrow(
        _answer, "chunk string, shard bigint, counts binary, codes binary, tokens bigint, vocabulary bigint"
    )
    answers = checkpointed(answers)
    each = answers.groupBy("shard").agg(F.first("tokens").alias("tokens"), F.first("vocabulary").alias("vocabulary"))
    total = each.agg(F.sum("tokens").alias("tokens"), F.sum("vocabulary").alias("vocabulary")).first()
    trained, vocabulary = total["tokens"] or 0, total["vocabulary"] or 0
    scored = (
        chunks.groupBy("chunk")
        .cogroup(answers.select("chunk", "shard", "counts", "codes").groupBy("chunk"))
        .applyInArrow(
            _score(shards, trained, vocabulary),
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double",
        )
    )
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("bigint").alias("train_tokens"), "base_score", "score")
