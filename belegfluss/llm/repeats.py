"""Removal of word sequences that an earlier document already has.

A window is a run of ``size`` consecutive words. Posting every window would
move several times the corpus, so the search starts from anchors: shorter
runs of words that start at positions which, modulo ``PERIOD``, lie in
``COVER``. The differences of COVER's members make up every remainder, so two
equal windows, wherever they start, share an anchor at the same distance from
their starts. Only windows around an anchor that occurs twice are then hashed
in full, and the smallest document id that has each of them decides.

A task reports an anchor or window that many of its documents share once, and
settles its own documents itself. So a passage in a third of all documents
brings one row from each batch of rows to the others, not one from each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from belegfluss.llm.storage import settle
from belegfluss.llm.words import Words, mix, signed, slices, split_words, window_hashes
from belegfluss.workspace import run_dir

#: Start positions of anchors, modulo PERIOD.
PERIOD, COVER = 7, (0, 1, 3)

#: The column that varies most comes first and rows keep the order of the text, which halves what a row takes on its way.
_POSTED = "route long, at int, known boolean, doc long"
#: Bits of an anchor's hash. A rare false match costs a few windows to look at.
ANCHOR_BITS = 48


def _posted(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray, other: bool) -> pa.RecordBatch:
    """Rows that meet by hash. Where the batch itself has the answer, a row
    goes its own way as ``known``: with ``other``, any other document with the
    same hash is an answer, else only one with a smaller id."""
    drop = np.uint64(64 - ANCHOR_BITS if other else 0)
    hashes = hashes >> drop
    order = np.lexsort((docs, hashes))
    hashes, docs, at = hashes[order], docs[order], at[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    smallest = docs[first]
    if other:
        last = np.append(first[1:], len(hashes)) - 1
        known = (docs[last] != smallest)[group] if len(first) else np.zeros(0, bool)
    else:
        known = docs != smallest[group] if len(first) else np.zeros(0, bool)
    route = np.where(known, mix(hashes ^ mix(docs.view(np.uint64) + at.astype(np.uint64))) >> drop, hashes)
    # One row speaks for the documents that are known already; it has no position.
    spoken = first[known[first]]
    back = np.argsort(order)
    join = lambda a, b: np.concatenate([a[back], b])
    return pa.RecordBatch.from_arrays(
        [signed(join(route, hashes[spoken])), pa.array(join(at, np.full(len(spoken), -1)).astype(np.int32)),
         pa.array(join(known, np.zeros(len(spoken), bool))), pa.array(join(docs, docs[spoken]))],
        ["route", "at", "known", "doc"])


def _gathered(pieces: list[tuple]) -> tuple:
    return tuple(np.concatenate(x) for x in zip(*pieces)) if pieces else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for start, piece in slices(batch.column(1)):
                words = split_words(piece)
                at, hashes = window_hashes(words, size)
                row = words.rows[at]
                place = at - words.first[row]
                on = np.isin(place % PERIOD, COVER)
                found.append((hashes[on], ids[start + row[on]], place[on]))
            yield _posted(*_gathered(found), other=True)
    return run


def _marked(words: Words, places: pa.ListArray) -> np.ndarray:
    """One flag a word: is its place in its row's list?"""
    flags = np.zeros(len(words.hashes) + 1, bool)
    places = pc.fill_null(places, pa.scalar([], places.type))
    row = pc.list_parent_indices(places).to_numpy()
    flags[words.first[row] + pc.list_flatten(places).to_numpy()] = True
    return flags[:-1]


def _near(flags: np.ndarray, before: int) -> np.ndarray:
    """Is any of the ``before`` + 1 flags from here on set?"""
    total = np.concatenate([[0], np.cumsum(flags)])
    here = np.arange(len(flags))
    return total[np.minimum(here + before + 1, len(flags))] > total[here]


def _windows(size: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for start, piece in slices(batch.column(1)):
                words = split_words(piece)
                at, hashes = window_hashes(words, size)
                on = _near(_marked(words, batch.column(2).slice(start, len(piece))), size - anchor)[at]
                at, row = at[on], words.rows[at[on]]
                found.append((hashes[on], ids[start + row], at - words.first[row]))
            yield _posted(*_gathered(found), other=False)
    return run


def _kept_text(words: Words, gone: np.ndarray, rows: int) -> pa.Array:
    """Texts of the words that stay, joined by one space."""
    stay = np.flatnonzero(~gone)
    data = np.concatenate([words.data, np.full(1, 0x20, np.uint8)])
    # Mark the bytes of each word that stays and one byte after it, which becomes the space.
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.starts[stay]] += 1
    edge[words.ends[stay]] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    lengths = words.ends[stay] - words.starts[stay]
    row = words.rows[stay]
    gap = np.concatenate([row[1:] == row[:-1], [False]])[:len(stay)].astype(np.int64)
    ends = np.cumsum(lengths + gap)
    out = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    blank = np.zeros(len(out), bool)
    blank[(ends - 1)[gap > 0]] = True
    out[~blank] = data[inside]
    sizes = np.bincount(row, lengths + gap, rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out.tobytes()))


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in slices(batch.column(1)):
                words = split_words(piece)
                flags = _marked(words, batch.column(2).slice(start, len(piece)))
                # A word goes when a window that is gone starts at it or up to size - 1 words before it.
                gone = _near(flags[::-1], size - 1)[::-1]
                count = lambda rows: pa.array(np.bincount(rows, minlength=len(piece)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(piece)), count(words.rows), count(words.rows[gone]),
                     _kept_text(words, gone, len(piece))], ["doc", "n_words", "n_removed", "kept_text"])
    return run


def _places(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("at") >= 0).groupBy("doc").agg(F.collect_list("at").alias("places"))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """Remove each word inside a window of ``size`` words that also starts in
    a document with a smaller id; windows are judged on the given texts.

    Returns the key (an integer), n_words, n_removed and kept_text: the words
    that stay, joined by one space. Null and empty texts, and texts without
    words, have no windows and an empty kept_text. A null key counts as the
    smallest id. Rows that share a key are taken as copies of one document.
    Other columns are not read. ``size`` must be at least PERIOD + 1."""
    anchor = size - PERIOD + 1
    if anchor < 2:
        raise ValueError(f"size must be at least {PERIOD + 1}")
    least = F.lit(-2**63)
    docs = documents.select(F.coalesce(F.col(key).cast("long"), least).alias("doc"), F.col(text).alias("text"))
    with_places = lambda places: docs.join(places, "doc", "left").select("doc", "text", "places")
    same = Window.partitionBy("route")
    shared = (docs.mapInArrow(_anchors(anchor), _POSTED).withColumn("rows", F.count("*").over(same))
              .where("known or rows > 1"))
    anchored = settle(_places(shared), f"{run_dir(documents.sparkSession, 'repeats')}/anchored")
    repeated = (with_places(anchored).mapInArrow(_windows(size, anchor), _POSTED)
                .withColumn("smallest", F.min("doc").over(same)).where("known or smallest < doc"))
    kept = with_places(_places(repeated)).mapInArrow(
        _cut(size), "doc long, n_words long, n_removed long, kept_text string")
    return kept.select(F.nullif("doc", least).cast(documents.schema[key].dataType).alias(key),
                       "n_words", "n_removed", "kept_text")
