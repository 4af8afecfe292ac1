"""Token ids of whole texts, as the ``tokenizers`` library gives them.

The library spends most of its time on splitting a text and on keeping track of places.
Texts in Latin or Cyrillic letters are therefore split here, and ``tiktoken`` merges
their bytes by the same ranks.  Other texts, and those that may spell out a special
token, go through the library.  No words are remembered, so memory stays small.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .storage import compressed, expanded
from .text import as_bytes, release_memory, slices

#: Ends a word among bytes that are merged; texts are in lower case by then.
_END = "A"
#: Characters whose normal form, lower case and kind (letter, number, mark, blank) are beyond doubt.
_PLAIN = re.compile("[\t\n\r -~\u00a1-\u012f\u0131-\u024f\u0400-\u045f\u2010-\u2027]*")
_LETTERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u024f\u0430-\u045f"
_DIGITS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_SHORTENED = "'(?:s|t|re|ve|m|ll|d)"
# A word: a shortened one behind an apostrophe, letters, one digit, or marks.
_WORD = re.compile(f"{_SHORTENED}|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}\\s{_END}]+")
# What stands between two words of letters, unless it is one blank, which is an end mark by then.
_BETWEEN = re.compile(f"(?!{_END}[{_LETTERS}])(?:{_SHORTENED}|[^{_LETTERS}{_DIGITS}\\s{_END}]++|[{_DIGITS}\\s{_END}])++")


def _byte_values() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def word_merger(vocabulary: dict[str, int], merges: list[list[str]], suffix: str) -> tiktoken.Encoding:
    """An encoder for words that each end in :data:`_END`, for a vocabulary that marks tokens at a word's end with ``suffix``."""
    values = _byte_values()
    ranks = {bytes(values[c] for c in t.removesuffix(suffix)) + _END.encode() * t.endswith(suffix): i for t, i in vocabulary.items()}
    made = [vocabulary["".join(pair)] for pair in merges]
    if not suffix or len(ranks) != len(vocabulary) or made != sorted(made):
        raise ValueError("the tokenizer's tokens must mark word ends and be numbered in the order of its merges")
    return tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})


class _EndedWords(dict):
    """Stretches between words, with every word in them and before them ended; common ones are kept."""

    def __missing__(self, between: str) -> str:
        ended = _END + "".join(word + _END for word in _WORD.findall(between))
        if len(self) < 20_000:
            self[between] = ended
        return ended


class TextEncoder:
    """Encodes texts with a tokenizer that lower-cases and ignores white space."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.merger = word_merger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.ended = _EndedWords()

    def _ids(self, text: str) -> np.ndarray:
        if "<|" in text or not _PLAIN.fullmatch(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        words = _BETWEEN.sub(lambda found: self.ended[found[0]], text.lower().replace(" ", _END)).strip(_END)
        return self.merger.encode_to_numpy(words + _END).astype(np.uint32, copy=False) if words else np.empty(0, np.uint32)

    def ids(self, raw: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        return b"".join(self._ids(part.decode()).tobytes() for part in slices(raw))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def expanded_ids(ids: Column) -> Column:
    """The packed 32-bit ids of pieces that were made with ``compact``."""

    @F.arrow_udf("binary")
    def expand(column: pa.Array) -> pa.Array:
        return pa.array([expanded(x, np.uint32).tobytes() for x in column.to_pylist()], pa.binary())

    return expand(ids)


def token_pieces(documents: DataFrame, tokenizer: str, max_length: int, end_id: int, compact: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``max_length`` and one shorter rest.

    Returns ``doc_id``, ``start`` (ids before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens`` and the ``ids`` as packed little-endian 32-bit
    numbers.  With ``compact`` these are compressed to about a third, for pieces
    that are stored and shuffled before :func:`expanded_ids` restores them.  A
    null or empty text has the end id alone.
    ``tokenizer`` is the path of a tokenizer file that every machine has.
    """
    end, width = end_id.to_bytes(4, "little"), 4 * max_length
    schema = [pa.field("doc_id", pa.int64())] + [pa.field(c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens")]
    schema = pa.schema([*schema, pa.field("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                ids = texts.ids(raw) + end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    kept = compressed(np.frombuffer(piece, np.uint32)) if compact else piece
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, kept))
            columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        release_memory()

    kinds = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary"
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(cut, kinds)
