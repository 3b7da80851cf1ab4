"""Stretches of text that repeat with a period, found by seeds on diagonals.

In a run with period q, at least max(least - q, q) words equal the word q places
on. A block of half as many words, at a multiple of its own length, lies within
them, so blocks of 2, 4, 8, ... words are indexed and each is a seed for the
periods that guarantee it. Every block looks up its own copies at these distances,
which are pairs of places on one diagonal (a lag).

For each lag, a table of the furthest word that earlier seeds cover drops those
that would extend the same stretch again. The others are extended to both sides
until the words differ. A text of n words gives some n seeds for each
block length at most, even if it is a single word throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from belegfluss.llm.words import WHITE, Words, mix, slices, split_words

#: Texts of about this many bytes are handled at once.
_BYTES = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _named(keys: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """A number for each place, the same for equal keys; places ``at`` whose key is unique, and all others, get one of their own."""
    names = -1 - np.arange(n)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    names[at[again]] = which[again]
    return names


def _block_names(words: Words) -> list[np.ndarray]:
    """Names of the blocks of 1, 2, 4, ... words from each word on, as long as any
    occurs twice in a row of its own. Unique blocks have negative names."""
    n = len(words.hashes)
    levels = [_named(mix(words.hashes + mix(words.rows.astype(np.uint64))), np.arange(n), n)]
    while (levels[-1] >= 0).any():
        last, size = levels[-1], 1 << (len(levels) - 1)
        at = np.flatnonzero((last[:max(0, n - size)] >= 0) & (last[size:] >= 0))
        levels.append(_named(last[at] * n + last[at + size], at, n))
    return levels


def _seeds(names: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks and lags from ``low`` below ``high`` at which the block occurs again."""
    stride = len(names) + high
    at = np.flatnonzero(names >= 0)
    index = np.sort(names[at] * stride + at)
    at = at[at % size == 0]
    first, last = (np.searchsorted(index, names[at] * stride + at + lag) for lag in (low, high))
    n = last - first
    places = np.repeat(at, n)
    found = index[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]
    lags = found % stride - places
    order = np.argsort(lags * stride + places)
    places, lags = places[order], lags[order]
    # The furthest word that the seed before has shown to be equal on the same lag.
    covered = np.concatenate([[-1], np.where(lags[1:] == lags[:-1], places[:-1] + size, -1)])[:len(places)]
    new = places > covered
    return places[new], lags[new]


def _extended(levels: list[np.ndarray], places: np.ndarray, lags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word, and end, of the stretch in which words equal those ``lags`` places on."""
    n = len(levels[0])
    right, left = places.copy(), places.copy()
    for k in range(len(levels) - 1, -1, -1):
        size = 1 << k
        there = right + lags
        more = (there + size <= n) & (levels[k][np.minimum(right, n - 1)] == levels[k][np.minimum(there, n - 1)])
        right += size * more
        before = left - size
        more = (before >= 0) & (levels[k][np.maximum(before, 0)] == levels[k][np.maximum(before + lags, 0)])
        left -= size * more
    return left, right + lags


def runs_of(words: Words, least: int) -> np.ndarray:
    """Start, end and period of each run, by start and period. Words count over all rows."""
    levels = _block_names(words)
    found = [np.zeros((0, 3), np.int64)]
    for k in range(1, len(levels)):
        size = 1 << k
        # Two words are enough for periods below 8: at least six of the twelve words are equal.
        places, lags = _seeds(levels[k], size, 1 if k == 1 else 2 * size, 4 * size)
        start, end = _extended(levels, places, lags)
        runs = np.stack([start, end, lags], axis=1)
        found.append(runs[end - start >= np.maximum(least, 2 * lags)])
    runs = np.concatenate(found)
    # The same stretch also has all multiples of its period that fit in twice.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(words: Words, runs: np.ndarray) -> np.ndarray:
    """Words outside all runs or among the first period of each run that has them."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return np.flatnonzero(np.cumsum(change)[:-1] == 0)


def _joined(words: Words, kept: np.ndarray, n_rows: int) -> pa.Array:
    """The kept words of each row, with one space between them."""
    rows = words.rows[kept]
    more = np.append(rows[1:] == rows[:-1], False)
    change = np.zeros(len(words.data) + 2, np.int8)
    change[words.starts[kept]] += 1
    # The character after a word is white space if the row goes on.
    np.add.at(change, words.ends[kept] + more, -1)
    used = np.cumsum(change[:len(words.data)], dtype=np.int8) > 0
    text = words.data[used]
    text[WHITE[text]] = 0x20
    sizes = np.bincount(rows, words.ends[kept] + more - words.starts[kept], n_rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(n_rows, pa.py_buffer(offsets), pa.py_buffer(text))


def find_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """One row for each row: the key; n_words; runs, a list of start (from 0),
    length and smallest period, by start and period; and collapsed_text, the words that
    no run repeats, with one space between them.

    A run is a stretch of consecutive words that equal the word a period before,
    has twice the period and ``least`` words or more (12 at the least), and that neither neighbour
    extends. Of each run, the first period stays in the text. Null and empty texts have no
    words and no runs. Repeated rows have one result each. Other columns are not read."""
    if least < 12:
        raise ValueError("runs have 12 words or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in slices(batch.column(1), _BYTES):
                words = split_words(piece)
                runs = runs_of(words, least)
                of = words.rows[runs[:, 0]]
                each = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - words.first[of], runs[:, 1] - runs[:, 0], runs[:, 2])],
                                                  fields=list(_RUN))
                ends = pa.array(np.searchsorted(of, np.arange(len(piece) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(piece)), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(ends, each),
                     _joined(words, _kept(words, runs), len(piece))], ["key", "n_words", "runs", "collapsed_text"])

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
            .withColumnRenamed("key", key))
