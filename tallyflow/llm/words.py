"""Hash codes of words and of windows of words, for whole Arrow columns.

Both use sums of powers, so that the code of any stretch is a difference of
two running sums: the cost is a few array operations per byte, whatever the
length of the windows. All sums wrap around at 64 bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 3
_LETTERS = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def scramble(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit codes evenly (the finaliser of the splitmix generator)."""
    codes = codes + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of the stretches of ``values`` from each start up to each end."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(1 << (len(values)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)], dtype=np.uint64)])
    return scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of a text column, and where each text's words begin.

    Words are split by space, tab, newline, \\v, \\f and \\r. The second array
    has one more entry than there are texts. Null texts have no words.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    solid = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1] | cut[1:-1]
    ends[:-1] &= ~solid[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return _stretches(_LETTERS[data], starts, ends), np.searchsorted(starts, bounds)


def window_codes(codes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all windows of ``size`` words, and where each text's windows begin.

    A text of fewer words has none.
    """
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    firsts = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
    starts = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], counts)
    return _stretches(codes, starts, starts + size), firsts
