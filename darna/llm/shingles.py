"""Hashes of the word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)  # a random number for each byte
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for n, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[n] = np.cumprod(steps)
    return _powers


class Rolling:
    """Hashes of any stretches of some bytes, from sums over their beginnings."""

    def __init__(self, data: bytes):
        data = np.frombuffer(data, np.uint8)
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * up[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mix((self._sums[starts + lengths] - self._sums[starts]) * self._down[starts])


def shingle_hashes(texts: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of UTF-8 texts, repeats included, and where each text's begin.

    Words are separated by ASCII white space; A-Z count as a-z.  A text with
    fewer words has one shingle of them all, a text without words has none.
    """
    plain, counts = [], np.zeros(len(texts), np.int64)
    for n, text in enumerate(texts):
        if words := text.lower().split():
            plain.append(b" ".join(words))
            counts[n] = len(words)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    if not plain:
        return np.empty(0, np.uint64), offsets
    joined = b" ".join(plain)
    data = np.frombuffer(joined, np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.concatenate([[0], ends[:-1] + 1])
    first_word = np.cumsum(counts) - counts
    first = np.arange(offsets[-1]) + np.repeat(first_word - offsets[:-1], shingles)
    last = np.minimum(first + width, np.repeat(first_word + counts, shingles)) - 1
    return Rolling(joined).hashes(starts[first], ends[last] - starts[first]), offsets


def in_portions(texts, size: int = 1_000_000):
    """Split texts into lists of at most ``size`` bytes, or of one longer text."""
    portion, held = [], 0
    for text in texts:
        if portion and held + len(text) > size:
            yield portion
            portion, held = [], 0
        portion.append(text)
        held += len(text)
    if portion:
        yield portion


def in_slices(judge, *columns: pa.Array, rows: int = 256) -> pa.Array:
    """Apply a function of Arrow arrays to a few rows at a time, so that its Python objects stay few.

    Arrow's allocator first returns what earlier batches left to the system:
    several workers share an executor's memory.
    """
    pa.default_memory_pool().release_unused()
    parts = [judge(*(c.slice(at, rows) for c in columns)) for at in range(0, max(1, len(columns[0])), rows)]
    return pa.concat_arrays(parts)
