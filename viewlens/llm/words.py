"""Vectorised word scanning over the UTF-8 bytes of a text column.

The functions work on Arrow batches inside Spark tasks.  A word is a run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; none of these bytes occurs inside a multi-byte character, so byte
positions and characters agree about where words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier of the polynomial hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

# Class of each byte: 0 separates, runs of any other class are words.
PLAIN = np.ones(256, np.uint8)
PLAIN[[9, 10, 11, 12, 13, 32]] = 0
# Apart from letters and digits (with all bytes of longer characters), runs of punctuation are words too.
PUNCTUATED = PLAIN.copy()
PUNCTUATED[[b for b in range(128) if PLAIN[b] and not chr(b).isalnum()]] = 2
_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64, endpoint=False)
_VALUES_LOWER = _VALUES.copy()
_VALUES_LOWER[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: byte bounds, and the first word of each text (one more entry ends the last)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - 1) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each text; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, classes: np.ndarray = PLAIN) -> Words:
    """Runs of bytes of one class, other than class 0, within each text."""
    data, offsets = utf8(column)
    kind = classes[data]
    edge = np.zeros(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1]) if len(data) else None
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    full = kind[starts] > 0
    starts, ends = starts[full], ends[full]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` treats A-Z as a-z."""
    values = (_VALUES_LOWER if lower else _VALUES)[words.data]
    return mix(_range_sums(values, words.starts, words.ends))


def hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Rolling polynomial hashes of every ``size`` consecutive values."""
    starts = np.arange(max(0, len(values) - size + 1))
    return mix(_range_sums(values, starts, starts + size))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of value * BASE**-(position in the range), for each range."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(INVERSE, len(values)), out=total[1:])
    return (total[ends] - total[starts]) * _power(BASE, len(values) + 1)[starts]


def _power(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ..., kept for the next batch."""
    if len(known := _powers.get(base, ())) < count:
        known = np.full(max(count, 1 << 20), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:count]
