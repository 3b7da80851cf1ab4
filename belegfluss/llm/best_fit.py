"""Best-fit-decreasing packing of tokenized documents into an id matrix.

Each task gathers pieces until their tokens make up a block, places them from
the longest to the shortest, and writes the block's rows. A segment tree over
the room left finds the fullest row that still takes a piece in log(capacity)
steps. A block bounds a task's memory whatever the size of its input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from belegfluss.llm.token_ids import documents_of, vocabulary_folder


class RoomTree:
    """Rows by the room they have left; finds the least room that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)      # rows below each node
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of a row with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.filled[node]:
            while node & 1 or not self.filled[node + 1]:   # up, until a right neighbour has rows
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node *= 2
                node += not self.filled[node]
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += by
            node >>= 1


def fill_rows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each row, longest pieces first."""
    tree, rows = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = tree.take(lengths[i]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        tree.put(room - lengths[i], row)
    return rows


def pack_best_fit(documents: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                  pad_id: int = 0, block_tokens: int = 1 << 22, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack whole documents into rows of exactly ``capacity`` token ids.

    Columns: sequence_id; doc_ids and starts (document of each segment and its
    tokens before the segment); cumulative_lengths (from 0 to the row's tokens
    without padding); position_resets (offsets at which position ids start again
    at 0: every segment, and the padding if there is any); input_ids (unsigned
    16-bit, little-endian, padded with ``pad_id``). Stack the input_ids of many rows
    for the matrix.

    Documents longer than a row are split, and no token is lost. Null and empty
    texts are a closing token alone. Repeated rows are packed once each. Other
    columns are not read."""
    folder = vocabulary_folder(tokenizer_dir)

    def packed(pieces: list[tuple], first_id: int, kind: pa.DataType) -> pa.RecordBatch:
        rows = fill_rows([len(ids) for _, _, ids in pieces], capacity)
        matrix = np.full((len(rows), capacity), pad_id, "<u2")
        ends, resets = [], []
        for row, members in zip(matrix, rows):
            at = np.cumsum([0, *(len(pieces[i][2]) for i in members)])
            row[:at[-1]] = np.concatenate([pieces[i][2] for i in members])
            ends.append(at)
            resets.append(at if at[-1] < capacity else at[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(first_id, first_id + len(rows))),
             pa.array([[pieces[i][0] for i in m] for m in rows], pa.list_(kind)),
             pa.array([[pieces[i][1] for i in m] for m in rows], pa.list_(pa.int64())),
             pa.array(ends, pa.list_(pa.int32())), pa.array(resets, pa.list_(pa.int32())),
             pa.array([row.tobytes() for row in matrix], pa.binary())],
            ["sequence_id", "doc_ids", "starts", "cumulative_lengths", "position_resets", "input_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, pieces, size, kind = TaskContext.get().partitionId() << 33, [], 0, pa.int64()
        for doc, ids in documents_of(batches, folder):
            for start in range(0, len(ids), capacity):
                pieces.append((doc, start, ids[start:start + capacity].astype("<u2")))
            size += len(ids)
            if size >= block_tokens:
                out = packed(pieces, next_id, kind)
                yield out
                next_id, pieces, size = next_id + out.num_rows, [], 0
        if pieces:
            yield packed(pieces, next_id, kind)

    return documents.select(F.col(key).cast("long"), text).mapInArrow(
        run, "sequence_id long, doc_ids array<long>, starts array<long>, cumulative_lengths array<int>, "
             "position_resets array<int>, input_ids binary")
