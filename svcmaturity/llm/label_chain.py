"""A linear-chain conditional random field, trained and decoded for many sequences at once with numpy.

A position of a sequence is described by the names of its features.  The model adds up
the weights of a position's features for each label, and a weight for every pair of
neighbouring labels.  Features that no training sequence had weigh nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from .linear import minimise

Features = Sequence[Sequence[str]]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass(frozen=True)
class LabelChain:
    """``emission[feature, label]`` (the last row is that of unknown features), ``start[label]`` and ``step[label, next label]``."""

    labels: tuple[str, ...]
    features: dict[str, int]
    emission: np.ndarray
    start: np.ndarray
    step: np.ndarray

    def best_labels(self, sequences: list[Features], together: int = 512) -> list[np.ndarray]:
        """The most likely labels of each sequence, as numbers; sequences of similar length are decoded together."""
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        for at in range(0, len(order), together):
            group = order[at : at + together]
            owner, index, inside = _laid_out([sequences[i] for i in group], self.features)
            scores = np.zeros((*inside.shape, len(self.labels)))
            np.add.at(scores.reshape(-1, len(self.labels)), owner, self.emission[index])
            for i, path in zip(group, _viterbi(scores, inside, self.start, self.step), strict=True):
                found[i] = path[: len(sequences[i])]
        return found


def _laid_out(sequences: list[Features], known: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each feature belongs in a padded table of sequences, its number, and which cells of the table are filled."""
    longest = max(map(len, sequences))
    inside = np.arange(longest) < np.array([len(s) for s in sequences])[:, None]
    owner = [r * longest + p for r, s in enumerate(sequences) for p, names in enumerate(s) for _ in names]
    index = [known.get(name, len(known)) for s in sequences for names in s for name in names]
    return np.array(owner, np.int64), np.array(index, np.int64), inside


def _viterbi(scores: np.ndarray, inside: np.ndarray, start: np.ndarray, step: np.ndarray) -> np.ndarray:
    best = start + scores[:, 0]
    came_from = np.zeros(scores.shape, np.int64)
    stay = np.arange(start.size)
    for t in range(1, scores.shape[1]):
        reached = best[:, :, None] + step
        filled = inside[:, t, None]
        came_from[:, t] = np.where(filled, reached.argmax(axis=1), stay)
        best = np.where(filled, reached.max(axis=1) + scores[:, t], best)
    path = np.empty(inside.shape, np.int64)
    path[:, -1] = best.argmax(axis=1)
    rows = np.arange(path.shape[0])
    for t in range(path.shape[1] - 1, 0, -1):
        path[:, t - 1] = came_from[rows, t, path[:, t]]
    return path


def _expected(scores: np.ndarray, inside: np.ndarray, start: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label at each position, and how often each pair of neighbouring labels is expected."""
    length = scores.shape[1]
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = start + scores[:, 0]
    for t in range(1, length):
        moved = _log_sum(forward[:, t - 1, :, None] + step, 1) + scores[:, t]
        forward[:, t] = np.where(inside[:, t, None], moved, forward[:, t - 1])
    total = _log_sum(forward[:, -1], 1)[:, None]
    pairs = np.zeros_like(step)
    for t in range(length - 2, -1, -1):
        ahead = step + (scores[:, t + 1] + backward[:, t + 1])[:, None, :]
        backward[:, t] = np.where(inside[:, t + 1, None], _log_sum(ahead, 2), 0.0)
        pairs += (np.exp(forward[:, t, :, None] + ahead - total[:, :, None]) * inside[:, t + 1, None, None]).sum(axis=0)
    return np.exp(forward + backward - total[:, None]) * inside[:, :, None], pairs


def train_chain(sequences: list[Features], targets: list[Sequence[int]], labels: tuple[str, ...], steps: int = 150, penalty: float = 0.02) -> LabelChain:
    """Fit the weights to labelled sequences by the likelihood of their labels, less a penalty on large weights."""
    known: dict[str, int] = {}
    for names in (n for s in sequences for n in s):
        for name in names:
            known.setdefault(name, len(known))
    many, n = len(labels), len(known)
    owner, index, inside = _laid_out(sequences, known)
    wanted = np.zeros((*inside.shape, many))
    pairs = np.zeros((many, many))
    for row, target in enumerate(targets):
        wanted[row, np.arange(len(target)), target] = 1
        np.add.at(pairs, (np.array(target[:-1], np.int64), np.array(target[1:], np.int64)), 1)

    def parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return x[: n * many].reshape(n, many), x[n * many : (n + 1) * many], x[(n + 1) * many :].reshape(many, many)

    def gradient(x: np.ndarray) -> np.ndarray:
        emission, start, step = parts(x)
        scores = np.zeros(wanted.shape)
        np.add.at(scores.reshape(-1, many), owner, emission[index])
        seen, followed = _expected(scores, inside, start, step)
        miss = (seen - wanted).reshape(-1, many)
        out = np.zeros_like(emission)
        np.add.at(out, index, miss[owner])
        return np.concatenate([out.ravel(), (seen - wanted)[:, 0].sum(axis=0), (followed - pairs).ravel()]) + penalty * x

    emission, start, step = parts(minimise(gradient, np.zeros((n + 1) * many + many * many), steps, 0.1))
    return LabelChain(labels, known, np.vstack([emission, np.zeros(many)]), start, step)
