"""Find license phrases, exactly and with small errors.

Texts are compared as lower-case words joined by single blanks, so punctuation
and line breaks do not matter.  Exact phrases are counted at every place.

A short notice may also be misspelt.  With at most ``e`` edits, one of ``e + 1``
parts of the notice must occur unchanged.  Places with such a part are candidates,
and the ``regex`` library's matching with bounded errors decides on them and
reports the span and the number of edits.  Edits count UTF-8 bytes.

Null and empty texts hold no words and no notices.  Each row is read by itself, so
repeated rows get equal results, and an empty table gives no rows.  Time grows in
proportion to a text's length, however many phrases it has.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import as_bytes

#: Exact phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that may be misspelt, as (label, words).
NOTICES = (
    ("apache-2.0", "licensed under the apache license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge"),
    ("gpl", "licensed under the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc-by", "creative commons attribution license"),
    ("reserved", "all rights reserved"),
)
#: One edit is allowed for so many letters of a notice.
LETTERS_PER_EDIT = 9

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(c if c in _WORD_BYTES else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    label: str
    words: bytes
    edits: int
    parts: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern


def prepare(label: str, words: str, letters_per_edit: int = LETTERS_PER_EDIT) -> Notice:
    """Split a notice into one part more than it may have edits."""
    raw = words.encode()
    edits = len(raw) // letters_per_edit
    cuts = [len(raw) * k // (edits + 1) for k in range(edits + 2)]
    parts = tuple((a, raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
    return Notice(label, raw, edits, parts, regex.compile(rb"(?b)\b(?:%b){e<=%d}" % (regex.escape(raw), edits)))


def normalised(raw: bytes) -> tuple[bytes, int]:
    """The text's lower-case words with a blank around each, and how many there are."""
    words = raw.translate(_TO_WORDS).split()
    return b" " + b" ".join(words) + b" " * bool(words), len(words)


def word_starts(text: bytes) -> np.ndarray:
    """Where the blank before each word stands; a place's word number is the number of blanks before it."""
    return np.flatnonzero(np.frombuffer(text, np.uint8) == 32)


def exact_places(text: bytes, phrases: dict[str, str]) -> list[dict]:
    """Every place of every phrase, by its first word's number."""
    places, labels = [], []
    for phrase, label in phrases.items():
        phrase = b" %b " % phrase.encode()
        at = text.find(phrase)
        while at >= 0:
            places.append(at)
            labels.append(label)
            at = text.find(phrase, at + 1)
    if not places:
        return []
    return [{"label": label, "word": word} for label, word in zip(labels, np.searchsorted(word_starts(text), places).tolist(), strict=True)]


@functools.lru_cache(maxsize=20_000)
def best_match(pattern: regex.Pattern, place: bytes, low: int, high: int) -> tuple[int, int, int] | None:
    """Start, end and number of edits of the best match between two points.

    Matching with errors is slow, and notices come in the same surroundings again and again, so answers are kept."""
    hit = pattern.search(place, low, high)
    return (hit.start(), hit.end(), sum(hit.fuzzy_counts)) if hit else None


def near_places(text: bytes, notices: tuple[Notice, ...]) -> list[dict]:
    """Spans, in words, that match a notice within its number of edits."""
    found, blanks = [], None
    for notice in notices:
        starts = set()
        for offset, part in notice.parts:
            at = text.find(part)
            while at >= 0:
                starts.add(max(0, at - offset))
                at = text.find(part, at + 1)
        done = 0
        for start in sorted(starts):
            if start < done:
                continue
            end = start + len(notice.words) + notice.edits
            low, high = max(done, start - notice.edits), end + notice.edits
            shift = max(0, low - 1)
            hit = best_match(notice.pattern, text[shift : high + 1], low - shift, high - shift)
            if hit:
                begin, end, edits = shift + hit[0], shift + hit[1], hit[2]
                blanks = word_starts(text) if blanks is None else blanks
                first, past = (np.searchsorted(blanks, [begin, end - 1], side="right") - 1).tolist()
                found.append({"label": notice.label, "first_word": first, "last_word": past, "edits": edits, "similarity": 1 - edits / len(notice.words)})
                done = end
    return found


_EXACT = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
_NEAR = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int64()), ("similarity", pa.float64())])
)
_FOUND = (
    "struct<n_words: bigint, exact: array<struct<label: string, word: bigint>>, near: array<struct<label: string, "
    "first_word: bigint, last_word: bigint, edits: bigint, similarity: double>>>"
)


def scan(text: Column, phrases: dict[str, str] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES) -> Column:
    """A struct of ``n_words``, the ``exact`` places of phrases, and the ``near`` spans of notices."""

    @F.arrow_udf(_FOUND)
    def places(column: pa.Array) -> pa.Array:
        ready = tuple(prepare(*n) for n in notices)
        texts = [normalised(x) for x in as_bytes(column)]
        return pa.StructArray.from_arrays(
            [
                pa.array([n for _, n in texts], pa.int64()),
                pa.array([exact_places(t, phrases) for t, _ in texts], _EXACT),
                pa.array([near_places(t, ready) for t, _ in texts], _NEAR),
            ],
            ["n_words", "exact", "near"],
        )

    return places(text)


def license_summary(documents: DataFrame) -> DataFrame:
    """One row for each document: exact phrases, their outermost places, all labels, and the best match's similarity."""
    found = documents.select("doc_id", scan(F.col("text")).alias("f")).select("doc_id", "f.*")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("bigint").alias("n_base"),
        F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"),
        joined(F.col("exact.label")).alias("base_labels"),
        joined(F.concat("exact.label", "near.label")).alias("labels"),
        F.when(F.size("exact") > 0, 1.0).otherwise(F.coalesce(F.array_max("near.similarity"), F.lit(0.0))).alias("score"),
        F.col("near").alias("notices"),
    )
