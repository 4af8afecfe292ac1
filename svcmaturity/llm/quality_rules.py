"""Quality rules: fixed limits on text statistics, then a trained scorer.

The scorer is a logistic regression over hashed word and character n-grams,
fitted on labelled rows, calibrated on rows held back from the fit, and applied
in Arrow batches.  A document is kept when it passes the fixed limits and its
calibrated probability of being good reaches a fixed threshold.

Null and empty texts have no words and fail the limits.  Repeated rows and ties
are judged alike, each row by itself.  Without labels of both classes there is
no scorer, and the limits alone decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .linear import LinearModel, collect_training_rows, fit
from .text import CONTINUATION_BYTES, WHITE_SPACE, as_bytes, repeated_windows, word_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
#: Labelled rows that the scorer is fitted on at most.
TRAINING_ROWS = 3000

RULE_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "base_failed: boolean, p_good: double, kept: boolean>"
)


def statistics(raw: bytes, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (
        hashes.size,
        len(raw.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_windows(hashes),
    )


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> LinearModel | None:
    """Fit the scorer on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is not used).
    """
    chosen = (
        labels.select("doc_id", "quality")
        .where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(collect_training_rows(sample.select("text", F.col("quality").alias("value")), lambda _, quality: quality))


def judge(text: Column, model: LinearModel | None, keep_from: float = KEEP_FROM) -> Column:
    """A struct with the text's statistics, ``base_failed``, ``p_good`` and ``kept``."""

    @F.arrow_udf(RULE_TYPE)
    def rules(column: pa.Array) -> pa.Array:
        rows = []
        for raw in as_bytes(column):
            hashes = word_hashes(raw)
            counts = statistics(raw, hashes)
            failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
            good = model.probability(raw, hashes) if model else None
            rows.append((*counts, failed, good, not failed and (good is None or good >= keep_from)))
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "p_good", "kept"]
        columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return rules(text)


def apply_rules(documents: DataFrame, model: LinearModel | None) -> DataFrame:
    """``doc_id`` and the verdict of :func:`judge` for every document."""
    return documents.select("doc_id", judge(F.col("text"), model).alias("verdict")).select("doc_id", "verdict.*")
