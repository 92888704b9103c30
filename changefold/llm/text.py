"""Words and word windows of whole texts as NumPy arrays, taken straight from Arrow buffers.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Null texts count as empty. Hashes are polynomials modulo 2**64 over random byte values, so a
hash of any stretch follows from running sums; they are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer single text is still taken whole.
SLICE_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of several texts: hash, byte range in the shared buffer, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so many bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset at which each text starts, plus the end."""
    whole = pa.concat_arrays([pc.fill_null(column, "").cast(pa.large_binary())])
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 .. base**(n-1), kept for the next call."""
    found = known.get(base)
    if found is None or len(found) < n:
        found = np.full((n // 2**18 + 1) * 2**18, base, np.uint64)
        found[0] = 1
        known[base] = found = np.multiply.accumulate(found)
    return found[:n]


def stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair; equal stretches have equal hashes anywhere."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values), _BASE), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(len(values) + 1, _INVERSE)[starts])


def words(column: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """The words of each text; lower: as if A-Z were a-z; between: for each byte value, whether it separates words."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~between[data]
    edges = np.diff(inside)
    starts, ends = edges == 1, edges == -1
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word runs into the next text
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(stretches(_BYTE_VALUES[data], starts, ends), starts, ends, np.searchsorted(starts, offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (index of its first word) and hash of every window of so many words within one text."""
    n = len(found.hashes)
    last = np.repeat(found.first[1:], np.diff(found.first))
    starts = np.flatnonzero(np.arange(n) + size <= last)
    return starts, stretches(found.hashes, starts, starts + size)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order per text, and where each text's begin.

    Letters A-Z count as a-z. A text of fewer words than ``size`` has its whole sequence as one shingle.
    """
    found = words(column, lower=True)
    starts, hashes = windows(found, size)
    text = np.searchsorted(found.first, starts, side="right") - 1
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([hashes, stretches(found.hashes, found.first[short], found.first[short + 1])])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))
