"""Word positions and 64-bit hashes for whole Arrow batches of texts, with numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13. Null and
empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Byte range and hash of every word; words ``first[i]:first[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        factors = np.ones((2, n), np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        made = np.cumprod(factors, axis=1, dtype=np.uint64)
        if n > 8 * SLICE_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is faster here than numpy's hashing."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - np.ones(1, values.dtype)) != 0]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``values[start:end]``, equal for equal contents wherever they stand."""
    power, inverse = _powers_of_base(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about SLICE_BYTES each, or one longer text."""
    offsets = _offsets(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, min(end, len(texts))
        row = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def folding(spaces: str = "") -> np.ndarray:
    """A byte table for read_words that lowers A to Z and takes the characters ``spaces`` for white space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(spaces.encode())] = 32
    return table


def read_words(texts: pa.Array, fold: np.ndarray | None = None) -> Words:
    """Words of every text of a string column, its bytes first mapped by ``fold``."""
    offsets = _offsets(texts)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    if fold is not None:
        data = fold[data]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edge], after[edge - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, span_hashes(_BYTES[data], starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by the index of its first word."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, starts, starts + size)
