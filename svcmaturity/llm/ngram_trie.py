"""A two-level n-gram trie in compact, memory-mapped arrays.

The first level lists contexts, the second each context's successors with a
quantised value.  Sorted numbers (the contexts, and the pointers to where each
context's successors begin) are Elias-Fano coded: low bits as they are, high bits
as one bit for each number and one for each step.  A look-up finds the context,
then searches only among that context's successors.
"""

from __future__ import annotations

import mmap

import numpy as np

#: Counts up to this one are their own codes.
EXACT_COUNTS = 16
#: Codes for each doubling of larger counts; a code is off by at most half a step.
CODES_PER_DOUBLING = 8


class EliasFano:
    """A sorted sequence of numbers below ``limit``, in about 2 + log2(limit / size) bits each."""

    def __init__(self, values: np.ndarray, limit: int):
        self.size = values.size
        wanted = max(0, int(limit // max(1, self.size)).bit_length() - 1)
        self.low_bits = 8 * (wanted // 8)
        values = values.astype(np.uint64)
        self.low = values.view(np.uint8).reshape(-1, 8)[:, : self.low_bits // 8].copy()
        steps = np.zeros(self.size + (int(values[-1]) >> self.low_bits) + 1 if self.size else 0, np.uint8)
        steps[(values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(self.size)] = 1
        self.high = np.packbits(steps)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))[: self.size]
        low = np.zeros((self.size, 8), np.uint8)
        low[:, : self.low_bits // 8] = self.low
        high = (ones - np.arange(self.size)).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | low.view(np.uint64).ravel()


def quantised(counts: np.ndarray) -> np.ndarray:
    """Codes for counts: small ones as they are, larger ones on a logarithmic scale."""
    codes = EXACT_COUNTS + np.rint(CODES_PER_DOUBLING * np.log2(np.maximum(counts, 1) / EXACT_COUNTS))
    return np.where(counts > EXACT_COUNTS, np.minimum(codes, 255), counts).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    codes = codes.astype(np.float64)
    return np.where(codes > EXACT_COUNTS, EXACT_COUNTS * np.exp2((codes - EXACT_COUNTS) / CODES_PER_DOUBLING), codes)


def _mapped(array: np.ndarray) -> np.ndarray:
    """The array in anonymous mapped memory, outside the heap; it is given back with the array."""
    if not array.nbytes:
        return array
    held = np.frombuffer(mmap.mmap(-1, array.nbytes), array.dtype).reshape(array.shape)
    held[:] = array
    return held


class SuccessorTrie:
    """Built from sorted distinct keys ``context * 2**word_bits + word`` and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, word_bits: int):
        self.word_bits = np.uint64(word_bits)
        contexts = keys >> self.word_bits
        begins = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if keys.size else np.empty(0, np.int64)
        self.contexts = EliasFano(contexts[begins], int(contexts[-1]) + 1 if keys.size else 1)
        self.pointers = EliasFano(np.concatenate([begins, [keys.size]]), keys.size + 1)
        self.words = _mapped(keys & np.uint64((1 << word_bits) - 1))
        self.codes = _mapped(quantised(counts))

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key, 0 for keys that the trie doesn't hold."""
        if not self.words.size or not keys.size:
            return np.zeros(keys.size, np.uint8)
        contexts, pointers = self.contexts.values(), self.pointers.values().astype(np.int64)
        wanted = keys >> self.word_bits
        words = keys & np.uint64((1 << int(self.word_bits)) - 1)
        at = np.minimum(np.searchsorted(contexts, wanted), contexts.size - 1)
        known = np.flatnonzero(contexts[at] == wanted)
        at, words = at[known], words[known]
        low, high = pointers[at], pointers[at + 1]
        last = high - 1
        # Halve every context's own range until one successor is left.
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.words[np.minimum(middle, last)] < words)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        low = np.minimum(low, last)
        out = np.zeros(keys.size, np.uint8)
        out[known] = np.where(self.words[low] == words, self.codes[low], 0)
        return out
