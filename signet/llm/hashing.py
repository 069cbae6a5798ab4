"""64-bit hashes of all words of many texts at once, and of windows of words.

A word's hash is a polynomial over its UTF-8 bytes, taken from running sums
over the whole buffer, so no word becomes a Python object. Windows of words are
hashed the same way over the words' hashes. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE = 0x9E3779B97F4A7C13
_WORD = 0xC2B2AE3D27D4EB4F
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_CACHE: dict[tuple[int, bool], np.ndarray] = {}


def _cached_powers(base: int, n: int, inverse: bool) -> np.ndarray:
    known = _CACHE.get((base, inverse))
    if known is None or len(known) <= n:
        known = _powers(pow(base, -1, 2**64) if inverse else base, max(n, 1 << 16))
        if n <= 1 << 23:
            _CACHE[base, inverse] = known
    return known


def _spans(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial hash of each range of ``values``."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _cached_powers(base, n, False)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _cached_powers(base, n, True)[starts])


@dataclass
class Words:
    """Hashes of the words of several texts; text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each word on; it may run into the next text."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        return _spans(self.hashes, _WORD, starts, starts + size)


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words between ASCII white space; ``fold_case`` equates A-Z with a-z. Nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    apart = np.ones(len(data) + 1, bool)
    space = _SPACE[data]
    apart[1:-1] = space[:-1]
    apart[offsets] = True
    starts = np.flatnonzero(apart[:-1] & ~space)
    apart[:-1] |= space
    ends = np.flatnonzero(apart[1:] & ~space) + 1
    values = (_FOLDED if fold_case else _VALUES)[data]
    return Words(_spans(values, _BYTE, starts, ends), np.searchsorted(starts, offsets))
