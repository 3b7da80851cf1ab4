"""Words of whole batches of text as NumPy arrays.

A word is a longest run of characters other than the space and the control
characters tab to carriage return. Hashes of words and of word sequences are
64-bit values that depend on nothing but the characters, so any two tasks
agree on them. No function here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C17
_FIXED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _FIXED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


@dataclass
class Words:
    """The words of a slice of rows, in order."""

    rows: np.ndarray     # row of each word
    hashes: np.ndarray   # unsigned 64-bit hash of each word
    starts: np.ndarray   # first byte of each word in ``data``
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # first word of each row, with one entry more than there are rows
    data: np.ndarray     # the bytes of all texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, min(2 * len(_powers[base]), SLICE_BYTES + 1)), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each run, from one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=total[1:])
    unshift = _powers_of(pow(_BASE, -1, 2**64), len(values) + 1)[starts]
    return mix((total[ends] - total[starts]) * unshift)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; with ``lower``, A-Z hash like a-z."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets -= offsets[0]
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(WHITE[data], out=solid[:-1])
    before = np.concatenate([[False], solid[:-1]])
    edges = solid != before
    # Where one row's last word touches the next row's first, a word ends and another starts.
    inner = np.unique(offsets[1:-1])
    touching = inner[solid[inner] & before[inner]]
    edges = np.flatnonzero(edges)
    if len(touching):
        touching = np.repeat(touching, 2)
        edges = np.insert(edges, np.searchsorted(edges, touching), touching)
    starts, ends = edges[::2], edges[1::2]
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    first = np.searchsorted(starts, offsets)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), _run_hashes(values, starts, ends), starts, ends, first, data)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one row."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.rows[:n - size + 1] == words.rows[size - 1:])
    return at, _run_hashes(words.hashes, at, at + size)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive pieces of ``texts`` of about ``limit`` bytes, with their
    first row; a longer text is a piece of its own. Nulls become empty."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as a column that Spark can hold."""
    return pa.array(x.view(np.int64))


class Tally:
    """Sums counts by 64-bit key inside a task, so that a frequent key leaves
    the task as few rows. Counts are summed when ``limit`` of them have come
    together, and sent on if their keys then fill half of that, which bounds memory."""

    def __init__(self, emit: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], limit: int = 1 << 20):
        self.emit, self.limit = emit, limit
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(np.unique(keys, return_counts=True))
        if sum(len(keys) for keys, _ in self.held) >= self.limit:
            self._sum()
            if len(self.held[0][0]) >= self.limit // 2:
                yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        self._sum()
        if self.held and len(self.held[0][0]):
            yield self.emit(*self.held[0])
        self.held = []

    def _sum(self) -> None:
        if len(self.held) > 1:
            keys, counts = (np.concatenate(x) for x in zip(*self.held))
            keys, at = np.unique(keys, return_inverse=True)
            self.held = [(keys, np.bincount(at, counts, len(keys)).astype(np.int64))]


def distinct_by_row(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of row and hash, by row."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
