"""Word splitting and hashing shared by the text operators.

A word is a run of bytes other than ASCII white space.  Texts are handled as
UTF-8 bytes, which Arrow hands over without decoding; a null text has no words.
"""

from __future__ import annotations

import ctypes
import functools
import gc
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_ALPHANUMERIC = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_TO_ALPHANUMERIC = bytes(c if c in _ALPHANUMERIC else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True
_BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SLICE = 1 << 17
_CUT = re.compile(rb"[ \n\t]")


def as_bytes(column: pa.Array, together: int = 256) -> Iterator[bytes]:
    """The texts of an Arrow string column as bytes, a few copied at a time; null becomes empty."""
    for start in range(0, len(column), together):
        for text in column.slice(start, together).cast(pa.binary()).to_pylist():
            yield text or b""
    pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Hand memory that this process no longer uses back to the machine, where the C library can."""
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64, and their inverses."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of every word in order, the same in every process."""
    if len(raw) > _SLICE:
        return np.concatenate([word_hashes_of_slice(x) for x in slices(raw)])
    return word_hashes_of_slice(raw)


def slices(raw: bytes) -> list[bytes]:
    """Cut a long text before white space, so that no word is split and little memory is used at a time."""
    out, start = [], 0
    while len(raw) - start > _SLICE:
        found = _CUT.search(raw, start + _SLICE)
        end = found.start() if found else len(raw)
        out.append(raw[start:end])
        start = end
    return [*out, raw[start:]]


def alphanumeric_words(raw: bytes) -> Iterator[list[bytes]]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A to Z in lower case.

    They come in lists, several for a long text, so that few words are in memory at a time.
    """
    for part in slices(raw.translate(_TO_ALPHANUMERIC)):
        yield part.split()


def word_hashes_of_slice(raw: bytes) -> np.ndarray:
    codes = np.frombuffer(raw, np.uint8)
    if not codes.size:
        return np.empty(0, np.uint64)
    space = np.ones(codes.size + 2, bool)
    space[1:-1] = _SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1])
    powers, inverses = _powers(1 << max(16, int(codes.size + 1).bit_length()))
    sums = np.zeros(codes.size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes] * powers[: codes.size], out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def repeated_windows(hashes: np.ndarray, width: int = 3) -> int:
    """How many words stand in a window of ``width`` words that is found twice or more."""
    if hashes.size <= width:
        return 0
    n = hashes.size - width + 1
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = mixed(windows + hashes[k : k + n])
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(hashes.size, bool)
    for k in range(width):
        covered[k : k + n] |= repeated
    return int(covered.sum())
