"""Words, shingles and rolling hashes of whole texts, computed on Arrow buffers.

The text operators read a column of texts as one byte array with offsets and
work on it in slices of bounded size, so memory does not depend on how long a
batch or its texts are (a single text longer than a slice gets a slice of its
own).  Words are maximal runs of bytes other than ASCII white space, compared
with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


class Words(NamedTuple):
    """The words of a slice: 64-bit hashes, byte spans, and the index of each
    text's first word (with the total at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's offset; null counts as empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def slices(data: np.ndarray, offsets: np.ndarray,
           size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a batch between texts into pieces of about ``size`` bytes:
    (first text, last text exclusive, bytes, offsets)."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = max(last, first + 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse (mod 2**64) to the powers 0 .. count - 1."""
    if len(_powers[0]) < count:
        size = max(count, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
        if size > 8 * SLICE_BYTES:
            made = tuple(_powers)
            _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
            return made
    return _powers[0], _powers[1]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the spans [start, end), equal wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def words(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray = _IS_SPACE) -> Words:
    """The words of every text of a slice, parted by the bytes that ``is_space`` marks."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(is_space[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = prefix_hashes(_LOWER_VALUES[data])
    return Words(span_hashes(sums, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive words, one for each possible first word."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total *= np.uint64(_BASE)
        total += hashes[i:i + count]
    return mix(total)
