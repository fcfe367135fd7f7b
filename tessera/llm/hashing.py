"""Vectorised hashing of the words of many texts at once.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Texts are worked on in slices of bounded size, so one task's memory does not
depend on how many or how long texts it is given (a single text is one slice
at least).  All names are 64-bit and depend on content and seed only, so equal
words get equal names in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text hashed at once; numpy needs about 60 times as much memory.
SLICE_BYTES = 1 << 20

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values: a bijection for each seed, so no two values meet."""
    x = x + _U((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _powers(base, 1 << max(16, (n - 1).bit_length()))[:n]


_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def span_names(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Names of the sequences ``values[start:end]``; equal sequences, equal names.

    A polynomial over the ring of 64-bit integers, taken from prefix sums, so
    that any number of overlapping spans costs one pass over the values.
    """
    n = len(values)
    sums = np.zeros(n + 1, _U)
    np.cumsum(values * powers(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, n + 1)[starts] + (ends - starts).astype(_U), seed)


def slices(texts: list[bytes | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of at most ``limit`` bytes or one text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of some texts, one after another.

    ``begin`` and ``end`` are byte positions in ``data``; text ``i`` has the
    words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: list[bytes | None], lower: bool = False) -> None:
        self.data = b" ".join([t or b"" for t in texts]) + b" "
        raw = np.frombuffer(self.data, np.uint8)
        gap = _SPACE[raw]
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if not gap[0]:
            edge = np.concatenate(([0], edge))
        self.begin, self.end = edge[0::2], edge[1::2]
        sizes = np.fromiter((len(t) + 1 if t else 1 for t in texts), np.int64, len(texts))
        self.first = np.searchsorted(self.begin, np.concatenate(([0], np.cumsum(sizes))))
        self._raw = _LOWER[raw] if lower else raw

    def names(self, seed: int = 0) -> np.ndarray:
        letters = mix(np.arange(256, dtype=_U), 101 + seed)
        return span_names(letters[self._raw], self.begin, self.end, seed)
