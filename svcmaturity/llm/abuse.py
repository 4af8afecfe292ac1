"""Signs of abusive language, listed and learned.

Listed words are insults and swear words of a few languages.  Whatever the list
lacks, other languages and a site's own slang, is learned from documents labelled
as abusive or not: the stems of words (their first bytes) that abusive texts carry
several times as often as others.  Listed words, short stems and long stems are
three overlapping heuristics, each with a vote of its own.

Texts whose smallest hash of a word pair is equal count once.  Nearly all copies of
a text share it, so a text copied many times doesn't turn its own words into signs.
Without labelled rows, or with labels of one kind only, nothing is learned and the
stems' votes are silent.  Rows without an id, label or text are left out, and an id
labelled both ways counts as abusive.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import _SPACE, as_bytes, mixed, slices, word_hashes

GOOD, BAD, SILENT = 1, 0, 2
#: Labelled documents that stems are learned from, at most about.
LABELLED_ROWS = 20_000
#: Different abusive texts that must carry a stem: so many, and this share of them all.
MIN_TEXTS, MIN_SHARE = 5, 0.01
#: How many times as common a stem is among abusive texts as among others.
MIN_RATIO = 7.5
SHORT_BYTES, LONG_BYTES = 5, 7
#: An abusive text has at least one sign among so many words, and two signs or more.
WORDS_PER_SIGN = 200

ABUSIVE_WORDS = (
    "idiot idiots idiotic moron morons stupid dumb dumbass imbecile imbeciles dimwit halfwit loser losers scum scumbag scumbags vermin trash "
    "filth pathetic worthless disgusting clown clowns creep jerk degenerate bastard bastards bitch bitches asshole assholes bullshit fuck "
    "fucked fucker fucking motherfucker shit shitty crap dickhead prick slut whore cunt twat wanker retard retarded "
    "idioten vollidiot trottel depp deppen dummkopf arschloch arschlöcher scheiße scheiss hurensohn hure schlampe wichser abschaum missgeburt "
    "mistkerl drecksau fotze dumm widerlich erbärmlich wertlos "
    "connard connards connasse salope salaud pute putain enculé merde débile crétin crétins abruti abrutis imbécile bouffon ordure bâtard "
    "stupide minable pathétique "
    "idiota idiotas imbécil estúpido estúpida gilipollas cabrón puta mierda pendejo hijoputa escoria asqueroso asquerosa patético inútil"
).split()
_ABUSIVE_HASHES = np.sort(np.concatenate([word_hashes(w.encode()) for w in ABUSIVE_WORDS]))
_MARKS_TO_SPACES = bytes(32 if chr(b) in string.punctuation else b for b in range(256))


def among(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the numbers are among the known ones, which are sorted."""
    if not known.size:
        return np.zeros(found.size, bool)
    return known[np.minimum(np.searchsorted(known, found), known.size - 1)] == found


def without_marks(raw: bytes) -> bytes:
    """A to Z in lower case, and ASCII punctuation as spaces."""
    return raw.lower().translate(_MARKS_TO_SPACES)


def stems(plain: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The first five and the first seven bytes of every word that is as long, as numbers."""
    short, long = [], []
    for part in slices(plain):
        padded = part + b" " * 8
        space = _SPACE[np.frombuffer(padded, np.uint8)]
        edges = np.flatnonzero(np.concatenate([[not space[0]], space[1:] != space[:-1]]))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        eight = np.ndarray(len(part), "<u8", padded, strides=(1,))
        for out, size in ((short, SHORT_BYTES), (long, LONG_BYTES)):
            out.append(eight[starts[lengths >= size]] & np.uint64((1 << 8 * size) - 1))
    return np.concatenate(short), np.concatenate(long)


def _vote(signs: int, different: int, words: int) -> int:
    if not signs:
        return GOOD
    return BAD if different > 1 and signs * WORDS_PER_SIGN >= words else SILENT


@dataclass(frozen=True)
class AbuseSigns:
    """Learned stems in order, besides the listed words."""

    short: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    long: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def votes(self, plain: bytes, hashes: np.ndarray) -> tuple[int, int, int]:
        """Votes of the listed words, the short and the long stems on a text without marks and its words' hashes."""
        listed = hashes[among(hashes, _ABUSIVE_HASHES)]
        cast = [_vote(listed.size, np.unique(listed).size, hashes.size)]
        if not self.short.size and not self.long.size:
            return cast[0], SILENT, SILENT
        for found, known in zip(stems(plain), (self.short, self.long), strict=True):
            signs = int(among(found, known).sum())
            # Words that share a stem may differ, so each counts.
            cast.append(_vote(signs, signs, hashes.size) if known.size else SILENT)
        return tuple(cast)


def _stems_column(text: Column) -> Column:
    @F.arrow_udf("struct<text_group: bigint, stems: array<bigint>>")
    def of(column: pa.Array) -> pa.Array:
        groups, found = [], []
        for raw in as_bytes(column):
            plain = without_marks(raw)
            words = word_hashes(plain)
            pairs = mixed(words[:-1] + mixed(words[1:])) if words.size > 1 else words
            groups.append(pairs.min(initial=2**64 - 1))
            # Zero is no stem; it stands for the text itself.
            found.append(np.unique(np.concatenate([np.zeros(1, np.uint64), *stems(plain)])).view(np.int64))
        group = pa.array(np.array(groups, np.uint64).view(np.int64))
        return pa.StructArray.from_arrays([group, pa.array(found, pa.list_(pa.int64()))], ["text_group", "stems"])

    return of(text)


def learn_signs(documents: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> AbuseSigns:
    """Learn stems from about ``max_rows`` documents for which ``labels`` (``doc_id, toxic``) tell whether they are abusive.

    A stem must stand in a fixed share of the abusive texts, so what reaches the
    driver is bounded by the length of texts, not by their number.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max(F.col("toxic").cast("int")) > 0).alias("abusive"))
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = documents.where("text is not null").select("doc_id", "text").join(drawn, "doc_id")
    found = texts.select("abusive", _stems_column(F.col("text")).alias("found")).select("abusive", "found.text_group", F.explode("found.stems").alias("stem"))
    counted = found.distinct().groupBy("stem").agg(F.count_if("abusive").alias("bad"), F.count_if(~F.col("abusive")).alias("good"))
    counted = counted.where(F.col("bad") >= MIN_TEXTS).persist()
    whole = counted.where("stem = 0").first()
    signs = np.empty(0, np.uint64)
    if whole and whole["good"]:
        ratio = F.col("bad") / (whole["bad"] + 1) / ((F.col("good") + 1) / (whole["good"] + 1))
        enough = F.col("bad") >= MIN_SHARE * whole["bad"]
        rows = counted.where((F.col("stem") != 0) & enough & (ratio >= MIN_RATIO)).select("stem").collect()
        signs = np.array(sorted(r["stem"] for r in rows), np.int64).view(np.uint64)
    counted.unpersist()
    # A long stem's last bytes are never zero, so the numbers tell the two kinds apart.
    is_short = signs < np.uint64(1 << 8 * SHORT_BYTES)
    return AbuseSigns(signs[is_short], signs[~is_short])
