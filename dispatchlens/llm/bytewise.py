"""Words, hashes and shingles of whole Arrow text columns, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes (or one longer text), which bounds memory.
SLICE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of consecutive rows of a text column; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower_ascii_bytes(data: np.ndarray) -> np.ndarray:
    return _UPPER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``; the longest table asked for is kept."""
    if len(_POWERS.get(base, ())) < size:
        powers = np.full(max(1 << 16, 1 << int(size).bit_length()), base, dtype=np.uint64)
        powers[0] = 1
        _POWERS[base] = np.multiply.accumulate(powers)
    return _POWERS[base][:size]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` reads the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``: equal for equal bytes, wherever they stand."""
    inverse = _powers(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word between white space, and the first word of each text (and their count)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(prefix_hashes(data), starts, ends)
    joined = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        joined[:len(words) - k] += words[k:] * np.uint64(2 * 0x5851F42D4C957F2D * (k + 1) + 1 & (1 << 64) - 1)
    joined = mix(joined)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            found = np.sort(joined[a:b - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            total = mix(words[a:b] + _MIX * np.arange(1, b - a + 1, dtype=np.uint64)).sum(keepdims=True)
            sets.append(mix(total + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return sets
