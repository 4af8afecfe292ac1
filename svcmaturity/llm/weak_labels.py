"""Quality classifier learned from heuristics, not from quality labels.

Several simple heuristics vote good, bad or nothing on each document.  How often
each pattern of votes occurs over all documents is enough for
expectation-maximisation to estimate how accurate each heuristic is and how
common bad documents are.  The resulting posterior of each pattern then labels a
bounded sample, which trains a linear scorer over hashed n-grams and the votes
themselves.  The scorer generalises to documents on which the heuristics say
nothing.

Abuse is found in texts of any form, so votes on form and votes on abuse are two
questions.  Each has its own expectation-maximisation over its own overlapping
heuristics (see :mod:`.abuse` for those on abuse).  An abusive text is rejected
whatever its form, and the scorer, which judges form, doesn't learn from it.

Null and empty texts are rejected.  Repeated rows get equal scores.  When the
sample holds only one class, a document's posterior itself decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .abuse import BAD, GOOD, SILENT, AbuseSigns, among, learn_signs, without_marks
from .linear import LinearModel, collect_training_rows, fit
from .quality_rules import statistics
from .text import as_bytes, word_hashes

#: Heuristics on a text's form; those on abuse follow them.
FORM_VOTES = 8
#: A rejected document is lost for good, so a doubtful one stays.
KEEP_FROM = 0.3
#: Documents that the scorer is fitted on, about.
TRAINING_ROWS = 3000

#: Common function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to in that is was for with le la les de des et en un une que der die das und von zu ist mit el los las y se del con por"
).split()
_FUNCTION_HASHES = np.sort(np.concatenate([word_hashes(w.encode()) for w in FUNCTION_WORDS]))


def _vote(value: float, good_to: float, bad_from: float) -> int:
    return GOOD if value <= good_to else BAD if value >= bad_from else SILENT


def votes(raw: bytes, hashes: np.ndarray | None = None, signs: AbuseSigns = AbuseSigns()) -> tuple[int, ...]:
    """The vote of each heuristic on one text, first those on its form and then those on abuse."""
    hashes = word_hashes(raw) if hashes is None else hashes
    n, chars, symbols, repeated_lines, repeated = statistics(raw, hashes)
    if not n:
        return (*(BAD,) * FORM_VOTES, *(SILENT,) * 3)
    plain = without_marks(raw)
    function_share = float(among(word_hashes(raw.lower()), _FUNCTION_HASHES).mean())
    capitals = len(raw) - len(raw.translate(None, bytes(range(65, 91))))
    marks = len(raw) - len(raw.translate(None, b"!?"))
    lines = raw.count(b"\n") + 1
    long_enough = n >= 20
    return (
        _vote(repeated / n, 0.2, 0.5) if long_enough else SILENT,
        _vote(symbols / chars, 0.01, 0.08),
        _vote(capitals / chars, 0.2, 0.5),
        _vote(marks / n, 0.1, 0.5),
        _vote(-function_share, -0.08, -0.005) if long_enough else SILENT,
        _vote(-np.unique(hashes).size / n, -0.4, -0.15) if long_enough else SILENT,
        _vote(repeated_lines / lines, 0.1, 0.5) if lines > 3 else SILENT,
        _vote(abs(chars / n - 6.5), 3.5, 7.0),
        *signs.votes(plain, word_hashes(plain)),
    )


def vote_marks(cast: tuple[int, ...]) -> np.ndarray:
    """A feature bucket for each heuristic on form that votes."""
    form = np.array(cast[:FORM_VOTES], np.int64)
    return (2 * np.arange(form.size) + form)[form != SILENT]


@dataclass(frozen=True)
class Accuracies:
    """``tables[class, heuristic, vote]`` in log probabilities, and the log prior of each class.

    A heuristic that is silent says nothing either way, so its entry is 0.
    """

    tables: np.ndarray
    prior: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of being good for each row of votes."""
        each = np.arange(patterns.shape[1])
        logs = [self.prior[c] + self.tables[c][each, patterns].sum(axis=1) for c in (BAD, GOOD)]
        return 1 / (1 + np.exp(np.clip(logs[BAD] - logs[GOOD], -60, 60)))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Accuracies:
    """Expectation-maximisation over vote patterns and how many documents show each."""
    good = (patterns == GOOD).sum(axis=1)
    bad = (patterns == BAD).sum(axis=1)
    # A bad vote is rarer and says more than a good one, so two of them outweigh the rest at the start.
    belief = np.clip((good + 1) / (good + 4 * bad + 2), 0.02, 0.98)
    for _ in range(rounds):
        tables = np.zeros((2, patterns.shape[1], 3))
        prior = np.empty(2)
        for c, share in ((BAD, 1 - belief), (GOOD, belief)):
            mass = share * counts
            prior[c] = np.log((mass.sum() + 1) / (counts.sum() + 2))
            for vote in (BAD, GOOD):
                tables[c, :, vote] = np.log((mass @ (patterns == vote) + 1) / (mass @ (patterns != SILENT) + 2))
        model = Accuracies(tables, prior)
        moved = model.posterior(patterns)
        done = np.abs(moved - belief).max() < 1e-6
        belief = moved
        if done:
            break
    return model


@dataclass(frozen=True)
class VoteModel:
    """How far to trust the votes on form and those on abuse.

    Agreement says nothing about a heuristic that is alone, as the word list is
    when no signs of abuse were learned; ``abuse`` is None then, and its vote decides.
    """

    form: Accuracies
    abuse: Accuracies | None

    def abusive(self, patterns: np.ndarray) -> np.ndarray:
        """Which rows of votes tell of abuse; at least one heuristic must say so."""
        cast = np.atleast_2d(patterns)[:, FORM_VOTES:]
        told = (cast == BAD).any(axis=1)
        return told if self.abuse is None else told & (self.abuse.posterior(cast) < 0.5)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of being good for each row of votes."""
        patterns = np.atleast_2d(patterns)
        return np.where(self.abusive(patterns), 0.0, self.form.posterior(patterns[:, :FORM_VOTES]))


def vote_column(text: Column, signs: AbuseSigns) -> Column:
    """The votes on a text as digits in one string, one for each heuristic."""

    @F.arrow_udf("string")
    def cast(column: pa.Array) -> pa.Array:
        return pa.array(["".join(map(str, votes(x, signs=signs))) for x in as_bytes(column)], pa.string())

    return cast(text)


@dataclass(frozen=True)
class QualityClassifier:
    votes: VoteModel
    scorer: LinearModel | None
    signs: AbuseSigns

    def believed(self, text: Column) -> Column:
        """Posterior probability of being good from the heuristics' votes alone."""
        model, signs = self.votes, self.signs

        @F.arrow_udf("double")
        def posterior(column: pa.Array) -> pa.Array:
            cast = np.array([votes(x, signs=signs) for x in as_bytes(column)], np.int64).reshape(len(column), -1)
            return pa.array(model.posterior(cast) if len(column) else [], pa.float64())

        return posterior(text)

    def good(self, text: Column) -> Column:
        """Probability that a text is good; 0 for abusive texts and those without words."""
        model, scorer, signs = self.votes, self.scorer, self.signs
        if scorer is None:
            return self.believed(text)

        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            out = []
            for raw in as_bytes(column):
                hashes = word_hashes(raw)
                cast = votes(raw, hashes, signs)
                rejected = not hashes.size or model.abusive(np.array(cast))[0]
                out.append(0.0 if rejected else scorer.probability(raw, hashes, vote_marks(cast)))
            return pa.array(out, pa.float64())

        return score(text)


def train(documents: DataFrame, labels: DataFrame | None = None, max_rows: int = TRAINING_ROWS) -> QualityClassifier | None:
    """Learn from all documents' votes, then fit the scorer on about ``max_rows`` of them; None for an empty table.

    With ``labels`` (``doc_id, toxic``), heuristics on abuse learn from the documents labelled there.

    The number of vote patterns is fixed by the number of heuristics, so what
    reaches the driver does not grow with the documents.
    """
    signs = learn_signs(documents, labels) if labels is not None else AbuseSigns()
    counted = documents.select(vote_column(F.col("text"), signs).alias("pattern")).groupBy("pattern").count().collect()
    if not counted:
        return None
    counted.sort()
    patterns = np.array([[int(v) for v in r["pattern"]] for r in counted])
    counts = np.array([r["count"] for r in counted], np.float64)
    learned = signs.short.size or signs.long.size
    model = VoteModel(
        estimate_accuracies(patterns[:, :FORM_VOTES], counts),
        estimate_accuracies(patterns[:, FORM_VOTES:], counts) if learned else None,
    )
    # Each class gives about half of the sample, so that rare bad documents are learned too.
    decent = ~model.abusive(patterns)
    well_formed = model.posterior(patterns) >= 0.5
    share = {c: max_rows / 2 / max(1.0, float(counts[decent & (well_formed == c)].sum())) for c in (True, False)}
    widest = min(1.0, max(share.values()))
    place = (F.xxhash64("doc_id", "text") % 1_000_003 + 1_000_003) % 1_000_003 / 1_000_003
    drawn = documents.select("text", place.alias("value")).where(F.col("value") < widest)

    def target(raw: bytes, place: float) -> float | None:
        cast = np.array(votes(raw, signs=signs))
        if model.abusive(cast)[0]:
            return None
        believed = float(model.posterior(cast)[0])
        return believed if place < share[believed >= 0.5] else None

    def marks(raw: bytes, hashes: np.ndarray) -> np.ndarray:
        return vote_marks(votes(raw, hashes))

    return QualityClassifier(model, fit(collect_training_rows(drawn, target, marks)), signs)


def classify(documents: DataFrame, model: QualityClassifier | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id``, ``p_good`` and ``kept`` for every document."""
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("p_good"), F.lit(False).alias("kept"))
    scored = documents.select("doc_id", model.good(F.col("text")).alias("p_good"))
    return scored.withColumn("kept", F.col("p_good") >= keep_from)


def keep_good(documents: DataFrame, model: QualityClassifier | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that the classifier accepts, with their own columns."""
    return documents if model is None else documents.where(model.good(F.col("text")) >= keep_from)
