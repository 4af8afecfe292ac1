"""Find personal data in texts: fixed patterns, and a trained labeller for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards (by their check digit) and
international phone numbers.  Access keys, account numbers, phone numbers without a
country code and identity numbers have no fixed form; a conditional random field over
the shapes of words recognises them by their own form and by the words around them.  It
looks at every word with a digit and three words on either side.  It only adds spans:
one that overlaps a pattern's span is dropped.

Places are code points; an end is the first one behind a span.  Null and empty texts
have no spans.  Time and memory grow in proportion to a text's length.  Each row is
read by itself, so repeated rows get the same spans.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .label_chain import LabelChain, train_chain
from .text import as_bytes

#: A span: its start, the number of its kind in KINDS, and its end.
Span = tuple[int, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("secret", "account", "local_phone", "identity")
KINDS = PATTERN_KINDS + LEARNED_KINDS

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits, so each run is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_OR_AT = re.compile(rb"[0-9@]")
_DIGITS = re.compile(r"[0-9]+")
_NO_DIGITS = re.compile(r"[^0-9]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for found in _AT_DOMAIN.finditer(text):
        before = text[done : found.start()]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        if local:
            yield found.start() - local, found.end()
            done = found.end()


def is_card(digits: str) -> bool:
    """Twelve to nineteen digits whose last one is the Luhn check digit."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind."""
    spans = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        if is_card(found[0].replace(" ", "").replace("-", "")):
            spans.append((found.start(), 2, found.end()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGITS.sub("", found[0])) <= 15:
                spans.append((found.start(), 3, found.end()))
    return sorted(spans)


# ------------------------------------------------------- the trained labeller

_AROUND = 3
_LONGEST = 256
_EDGES = "\"'`.,;:!?()[]{}<>*&%$#|=/\\"
_SHAPES = str.maketrans({c: "0" if c.isdigit() else "a" if c.islower() else "A" for c in map(chr, range(128)) if c.isalnum()})
_REPEATED = re.compile(r"(.)\1+")
_HEXADECIMAL = re.compile(r"[0-9a-fA-F]{16,}")
_WORD = re.compile(r"[^ ]+")


def _plain_blanks(text: str) -> str:
    for blank in "\t\n\x0b\x0c\r":
        text = text.replace(blank, " ")
    return text


def surroundings(text: str) -> Iterator[list[tuple[int, str]]]:
    """Words with a digit and the three words on either side, each with its place; overlapping stretches come as one."""
    left = right = word_end = 0
    text = _plain_blanks(text)
    for found in _DIGITS.finditer(text):
        if found.start() < word_end:
            continue
        if found.start() >= right:
            if right:
                yield from _cut(text, left, right)
            left = found.start()
            for _ in range(_AROUND + 1):
                left = text.rfind(" ", right, max(right, left))
                if left < 0:
                    left = right
                    break
        ahead = text.find(" ", found.end())
        word_end = right = len(text) if ahead < 0 else ahead
        for _ in range(_AROUND):
            ahead = text.find(" ", right + 1)
            right = len(text) if ahead < 0 else ahead
    if right:
        yield from _cut(text, left, right)


def _cut(text: str, left: int, right: int) -> Iterator[list[tuple[int, str]]]:
    words = []
    for word in _WORD.finditer(text, left, right):
        words.append((word.start(), word[0]))
        if len(words) == _LONGEST:
            yield words
            words = []
    if words:
        yield words


@functools.lru_cache(maxsize=50_000)
def _described(word: str) -> tuple[str, ...]:
    core = word.strip(_EDGES)
    if core.isalpha():
        return ("word", f"={core[:12].lower()}")
    if _HEXADECIMAL.fullmatch(core) and not core.isdigit():
        return ("hexadecimal", f"long {min(len(core) // 8, 5)}")
    shape = core[:64].translate(_SHAPES)
    if shape.count("0") > 2 and "a0" in shape and len(core) >= 12:
        return ("mixed", f"long {min(len(core) // 8, 5)}")
    return (_REPEATED.sub(r"\1", shape)[:8], f"digits {min(shape.count('0'), 20)}", f"{shape[:6]} {min(len(core), 20)}")


def word_features(words: list[str]) -> list[list[str]]:
    """Names for each word's shape and length, and for those of its neighbours."""
    described = [_described(w[:64]) for w in words]
    padded = [("edge",)] * 2 + described + [("edge",)] * 2
    return [
        ["any", *padded[k + 2], *(f"{side}{name}" for side, at in (("<<", k), ("<", k + 1), (">", k + 3)) for name in padded[at])]
        for k in range(len(words))
    ]


LABELS = ("other", *(f"{part} {kind}" for kind in LEARNED_KINDS for part in ("first", "next")))

# Made-up sentences in four languages.  {kind} stands for data of that kind, {n} and {year} for harmless numbers.
_SENTENCES = """
token = "{secret}" was found in the log
set api_key: {secret} before you start
the password {secret} must be changed
el token = "{secret}" de la cuenta
der Schlüssel {secret} ist geheim
la clé secrète {secret} est dans le fichier
Authorization: Bearer {secret}
transfer it to account {account} today
and then for the {account} there is one
auf das Konto {account} bitte
en la cuenta {account} del banco
sur le compte {account} avant lundi
the number {account} belongs to her
IBAN {iban} for the rent
die IBAN lautet {iban} und gilt
call me at {local_phone} after six
phone: {local_phone}
Telefon {local_phone} oder per Post
mi teléfono es {local_phone} por la tarde
appelez le {local_phone} demain matin
her social security number is {identity} they said
SSN: {identity}
passport no. {passport} issued in May
Ausweis {passport} ist gültig
mi DNI es {passport} desde entonces
in {year} there were {n} people in the town
Licensed under the Apache License, Version {n}.0
the GNU General Public License, version {n}
see page {n} of chapter {n}
von {year} bis {year} waren es {n} Stück
il y a {n} ans, en {year}
cuesta {n} euros y pesa {n} kg
from {n} to {n} percent, or {n}.{n} on average
{n} {n} {n} {n} {n}
on {year}-{day}-{day} at {day}:{day}
order {n} of {n}, lot {n}-{n}
chapter {n}: the {n}th day of {year}
the distance is {big} metres and the sum {big}
""".strip().split("\n")


def labelled_sentences(copies: int = 6) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """A small labelled table: sentences with the start, end and kind of the personal data in them.  All data is made up."""
    draw = np.random.default_rng(13)
    some = lambda letters, n: "".join(draw.choice(list(letters), n))
    digits, letters = "0123456789", "ABCDEFGHJKLMNPRSTUVWXYZ"
    makers = {
        "secret": lambda: some("0123456789abcdef", 40) if draw.random() < 0.5 else some(digits + letters + letters.lower(), int(draw.integers(16, 40))) + "7x9",
        "account": lambda: some(digits, int(draw.integers(10, 18))),
        "iban": lambda: some(letters, 2) + some(digits, 20),
        "local_phone": lambda: f"({some(digits, 3)}) 555-{some(digits, 4)}" if draw.random() < 0.5 else f"0{some(digits, 3)} 555 {some(digits, 4)}",
        "identity": lambda: f"{some(digits, 3)}-{some(digits, 2)}-{some(digits, 4)}",
        "passport": lambda: some(letters, 1) + some(digits, 8),
        "year": lambda: str(draw.integers(1900, 2030)),
        "day": lambda: f"{draw.integers(1, 28):02}",
        "big": lambda: f"{draw.integers(10_000, 9_999_999)}",
        "n": lambda: str(draw.integers(1, 999)),
    }
    kinds = {"iban": "account", "passport": "identity", **{k: k for k in LEARNED_KINDS}}
    rows = []
    for sentence in _SENTENCES * copies:
        text, spans = "", []
        for part in re.split(r"(\{\w+\})", sentence):
            name = part.strip("{}")
            made = makers[name]() if part.startswith("{") else part
            if part.startswith("{") and name in kinds:
                spans.append((len(text), len(text) + len(made), kinds[name]))
            text += made
        rows.append((text, spans))
    return rows


def train(sentences: Iterable[tuple[str, list[tuple[int, int, str]]]]) -> LabelChain:
    """Learn from a small table of labelled sentences."""
    features, targets = [], []
    for text, spans in sentences:
        for words in surroundings(text):
            features.append(word_features([w for _, w in words]))
            targets.append([_target(at, at + len(word), spans) for at, word in words])
    return train_chain(features, targets, LABELS)


def _target(start: int, end: int, spans: list[tuple[int, int, str]]) -> int:
    for a, b, kind in spans:
        if start < b and a < end:
            return LABELS.index(f"{'first' if start <= a else 'next'} {kind}")
    return 0


def learned_spans(texts: list[str], model: LabelChain) -> list[list[Span]]:
    """Spans that the model finds in each text; marks around them are left out."""
    stretches = [(number, words) for number, text in enumerate(texts) for words in surroundings(text)]
    found: list[list[Span]] = [[] for _ in texts]
    labels = model.best_labels([word_features([w for _, w in words]) for _, words in stretches])
    for (number, words), path in zip(stretches, labels, strict=True):
        before = 0
        for (at, word), label in zip(words, path.tolist(), strict=True):
            if label and (core := word.strip(_EDGES)):
                # Brackets belong to a phone number, not to its surroundings.
                start = at + (word.index("(") if label % 2 and "(" in word and ")" in word else word.index(core))
                kind, end = len(PATTERN_KINDS) + (label - 1) // 2, at + word.index(core) + len(core)
                if label % 2 == 0 and before in (label, label - 1) and found[number]:
                    found[number][-1] = (*found[number][-1][:2], end)
                else:
                    found[number].append((start, kind, end))
            before = label
    return found


def _apart(added: list[Span], fixed: list[Span]) -> list[Span]:
    """The added spans that overlap no fixed one; both are sorted by start."""
    kept, ends = [], np.maximum.accumulate([b for _, _, b in fixed]) if fixed else np.empty(0)
    starts = np.array([a for a, _, _ in fixed])
    for a, kind, b in added:
        before = np.searchsorted(starts, b)  # fixed spans that start before this one ends
        if not before or ends[before - 1] <= a:
            kept.append((a, kind, b))
    return kept


def find_spans(texts: Iterable[bytes], model: LabelChain | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and all spans."""
    decoded = [raw.decode(errors="replace") if _DIGIT_OR_AT.search(raw) else "" for raw in texts]
    fixed = [pattern_spans(t) if t else [] for t in decoded]
    added = learned_spans(decoded, model) if model else [[] for _ in decoded]
    return [(f, sorted(f + _apart(a, f)) if a else f) for f, a in zip(fixed, added, strict=True)]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


_SUMMARY = "struct<n_email: bigint, n_ip: bigint, n_card: bigint, n_phone: bigint, base_sha256: string, spans: string>"


def scan(text: Column, model: LabelChain | None) -> Column:
    """A struct with how many spans each pattern has, a checksum of these spans, and all spans as ``kind:start:end``."""

    @F.arrow_udf(_SUMMARY)
    def summary(column: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(column), 1024):
            for fixed, every in find_spans(as_bytes(column.slice(at, 1024)), model):
                counts = [sum(kind == k for _, kind, _ in fixed) for k in range(len(PATTERN_KINDS))]
                rows.append((*counts, hashlib.sha256(written(fixed).encode()).hexdigest(), written(every)))
        names = [*(f"n_{k}" for k in PATTERN_KINDS), "base_sha256", "spans"]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        kinds = [pa.int64()] * len(PATTERN_KINDS) + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return summary(text)


def personal_data(documents: DataFrame, model: LabelChain | None) -> DataFrame:
    """``doc_id`` and the columns of :func:`scan` for every document."""
    return documents.select("doc_id", scan(F.col("text"), model).alias("found")).select("doc_id", "found.*")
