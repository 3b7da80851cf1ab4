"""Packing of tokenized documents by reciprocal capacity classes.

A piece longer than capacity / (k + 1) and at most capacity / k is of class k,
and a sequence of that class takes exactly k pieces. So a task needs no search
and no other task's sequences. A length that would leave much of its class's
sequences empty is cut: the head gets exactly the length of the next class, and
the rest is classed again. What a task has left in unfinished sequences at its
end is strung together and cut at the capacity, so one sequence a task is short.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from belegfluss.llm.token_ids import documents_of, vocabulary_folder

SCHEMA = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
_FLUSH = 4096


def cut_lengths(length: int, capacity: int, slack: int) -> list[int]:
    """Lengths of the pieces of a document; each leaves at most ``slack``
    tokens of its class's sequences empty."""
    pieces = [capacity] * (length // capacity)
    length %= capacity
    while length:
        k = capacity // length
        head = length if capacity - k * length <= slack else capacity // (k + 1)
        pieces.append(head)
        length -= head
    return pieces


class _Sequences:
    """Finished sequences of one task, given out in batches."""

    def __init__(self, kind: pa.DataType):
        self.kind, self.rows = kind, []
        self.next_id = TaskContext.get().partitionId() << 33

    def add(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.rows.append((key, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [self.kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          ["key", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])


def pack_harmonic(documents: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                  slack: int = 32, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row a piece: the key, start (tokens of its document before it), length,
    token_ids (unsigned 32-bit, little-endian), doc_tokens, sequence_id and
    offset in the sequence. Every token, the closing one included, is in exactly
    one piece. Null and empty texts are a closing token alone. Repeated rows are
    packed once each. Other columns are not read. A task that runs again gives
    the same sequence ids."""
    folder = vocabulary_folder(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        done, waiting = _Sequences(first.column(0).type), defaultdict(list)

        def all_batches():
            yield first
            yield from batches

        for doc, ids in documents_of(all_batches(), folder):
            start = 0
            for length in cut_lengths(len(ids), capacity, slack):
                k = capacity // length
                waiting[k].append((doc, start, ids[start:start + length], len(ids)))
                start += length
                if len(waiting[k]) == k:
                    done.add(waiting.pop(k))
            if len(done.rows) >= _FLUSH:
                yield done.take()
        sequence, room = [], capacity
        for doc, start, ids, total in (piece for k in sorted(waiting) for piece in waiting[k]):
            while len(ids):
                sequence.append((doc, start, ids[:room], total))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if not room:
                    done.add(sequence)
                    sequence, room = [], capacity
        if sequence:
            done.add(sequence)
        yield done.take()

    kind = documents.schema[key].dataType.simpleString()
    packed = documents.select(key, text).mapInArrow(run, f"key {kind}, {SCHEMA}")
    return packed.select(F.col("key").alias(key), *packed.columns[1:])
