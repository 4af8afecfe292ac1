"""Logistic regression over hashed word and character n-grams.

A text's features are the shares that each hashed n-gram has among all n-grams
of its kind (single words, word pairs, four-byte character n-grams), so a score
does not depend on length.  A caller can add marks of its own, small numbers
below ``2**BITS`` that hold for a text.  The model is one weight for each bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, mixed, word_hashes

BITS = 16
Marks = Callable[[bytes, np.ndarray], np.ndarray]
_SCALE = np.float32(8.0)
_CHARACTER_SEED = np.uint32(2654435761)


def feature_buckets(raw: bytes, hashes: np.ndarray, marks: np.ndarray | None = None) -> list[np.ndarray]:
    """Buckets of the text's words, word pairs, character n-grams and marks, an array each."""
    shift = np.uint64(64 - BITS)
    pairs = mixed(hashes[:-1] + mixed(hashes[1:])) if hashes.size > 1 else hashes[:0]
    codes = np.frombuffer(raw, np.uint8).astype(np.uint32)
    if codes.size >= 4:
        grams = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
        grams = (grams * _CHARACTER_SEED) >> np.uint32(32 - BITS)
    else:
        grams = codes[:0]
    return [hashes >> shift, pairs >> shift, grams, *([] if marks is None else [marks])]


def sparse_features(raw: bytes, marks: Marks | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and their summed shares, for training."""
    hashes = word_hashes(raw)
    kinds = [k for k in feature_buckets(raw, hashes, marks(raw, hashes) if marks else None) if k.size]
    if not kinds:
        return np.empty(0, np.uint16), np.empty(0, np.float32)
    buckets = np.concatenate(kinds).astype(np.int64)
    shares = np.concatenate([np.full(k.size, _SCALE / k.size, np.float32) for k in kinds])
    total = np.bincount(buckets, shares, 1 << BITS)
    used = np.flatnonzero(total)
    return used.astype(np.uint16), total[used].astype(np.float32)


@dataclass(frozen=True)
class LinearModel:
    """Weights by bucket, and the slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, raw: bytes, hashes: np.ndarray, marks: np.ndarray | None = None) -> float:
        kinds = feature_buckets(raw, hashes, marks)
        score = sum(float(self.weights[k].mean()) * float(_SCALE) for k in kinds if k.size)
        return float(_sigmoid(self.slope * score + self.offset))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def minimise(gradient, x: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient descent with a step size of its own for each coordinate."""
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        x = x - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def fit(
    rows: list[tuple[float, bytes, bytes]], steps: int = 80, penalty: float = 1e-6
) -> LinearModel | None:
    """Fit on ``(target in 0..1, buckets, shares)`` rows; None without both classes.

    Three quarters of the rows set the weights.  The rest, which the weights
    have not seen, set the slope and offset, so probabilities are calibrated.
    """
    targets = np.array([r[0] for r in rows], np.float64)
    if len(rows) < 8 or targets.max() <= 0.5 or targets.min() >= 0.5:
        return None
    buckets = [np.frombuffer(r[1], np.uint16).astype(np.int64) for r in rows]
    shares = [np.frombuffer(r[2], np.float32) for r in rows]
    held = np.arange(len(rows)) % 4 == 3
    if targets[~held].max() <= 0.5 or targets[~held].min() >= 0.5:
        held[:] = False
    train = np.flatnonzero(~held)
    owner = np.repeat(np.arange(train.size), [buckets[i].size for i in train])
    index = np.concatenate([buckets[i] for i in train])
    value = np.concatenate([shares[i] for i in train])
    y = targets[train]
    # Both classes weigh the same, however rare one of them is.
    weigh = np.where(y > 0.5, 0.5 / max(1, (y > 0.5).sum()), 0.5 / max(1, (y <= 0.5).sum()))

    def gradient(x):
        score = np.bincount(owner, x[index] * value, train.size) + x[-1]
        miss = (_sigmoid(score) - y) * weigh
        out = np.bincount(index, miss[owner] * value, x.size)
        out[-1] += miss.sum()
        return out + penalty * x

    x = minimise(gradient, np.zeros((1 << BITS) + 1), steps, 0.1)
    weights, bias = x[:-1].astype(np.float32), float(x[-1])
    check = np.flatnonzero(held) if held.any() else train
    scores = np.array([float(weights[buckets[i]] @ shares[i]) for i in check]) + bias
    seen = targets[check]

    def calibration(p):
        miss = _sigmoid(p[0] * scores + p[1]) - seen
        return np.array([(miss * scores).mean() + 1e-3 * (p[0] - 1), miss.mean()])

    slope, offset = minimise(calibration, np.array([1.0, 0.0]), 400, 0.05)
    return LinearModel(weights, float(slope), float(offset + slope * bias))


def collect_training_rows(
    sample: DataFrame, target: Callable[[bytes, float], float | None], marks: Marks | None = None
) -> list[tuple[float, bytes, bytes]]:
    """Features of a bounded sample with ``text`` and ``value``, ready for :func:`fit`; the caller bounds the sample.

    ``target`` gets a text and its value.  It returns what the model should learn, or None to leave the row out.
    """

    @F.arrow_udf("struct<target: double, buckets: binary, shares: binary>")
    def features(texts: pa.Array, values: pa.Array) -> pa.Array:
        rows = []
        for raw, value in zip(as_bytes(texts), values.to_pylist(), strict=True):
            wanted = target(raw, value)
            rows.append((None, None, None) if wanted is None else (wanted, *(x.tobytes() for x in sparse_features(raw, marks))))
        kinds = {"target": pa.float64(), "buckets": pa.binary(), "shares": pa.binary()}
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    found = sample.select(features("text", F.col("value").cast("double")).alias("f")).select("f.*").where("target is not null")
    return sorted((r[0], bytes(r[1]), bytes(r[2])) for r in found.collect())
