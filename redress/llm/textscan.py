"""Vectorised word scanning of Arrow text batches.

Python tasks see texts as Arrow columns. The helpers here find words and hash
them for many texts at once on the underlying UTF-8 bytes, without making a
Python object per word. Texts are taken in runs of about ``RUN_BYTES`` so that
the working arrays stay small; a longer text forms a run of its own.

A word hash is a polynomial over randomised byte values modulo 2**64, read
from prefix sums. Two different words of a corpus share a hash with a chance
of about 1 in 2**64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 19

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII bytes that are neither letters nor digits; bytes of other characters count as letters.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240501).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones((2, 1), np.uint64)


class Run(NamedTuple):
    """Consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte range and text number of each word of a run."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[Run]:
    """Split a text column into runs of whole texts; a null counts as an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:  # filling copies the whole column
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Run(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def row_starts(run: Run) -> np.ndarray:
    """True at the first byte of each text that has one."""
    flags = np.zeros(len(run.data) + 1, bool)
    flags[run.offsets] = True
    return flags[:-1]


def words(run: Run, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal stretches of bytes that are not separators, never across texts."""
    if not len(run.data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = ~separators[run.data]
    edge = row_starts(run)
    joined = np.zeros(len(inside) + 1, bool)  # joined[i]: bytes i - 1 and i are of one word
    joined[1:-1] = inside[1:] & inside[:-1] & ~edge[1:]
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return Words(starts, ends, np.searchsorted(run.offsets, starts, "right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    global _powers
    if _powers.shape[1] <= len(data):
        n = max(RUN_BYTES, len(data)) + 1
        _powers = np.ones((2, n), np.uint64)
        for row, base in zip(_powers, (_BASE, _BASE_INVERSE)):
            row[1:] = base
            np.multiply.accumulate(row, out=row)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0, :len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1, starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of each window of ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * _BASE + hashes[k:k + n]
    return mix(total)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all members of ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges as an Arrow text column."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[ranges(starts, lengths)]))])


def per_row(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` texts."""
    return np.bincount(rows, values, minlength=n)
