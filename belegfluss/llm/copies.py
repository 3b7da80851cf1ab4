"""Groups of documents with the same text, by a tree of merges of sorted digests.

Every task sorts the digests of its documents into a run, in which equal ones
are neighbours and become one row: the id to keep and the number of documents.
Every round then merges FAN_IN runs into one, cut by digest over many tasks. So
a text that a third of all documents share is merged in thousands of places
first, and no task gets it whole. Sorting spills to disk, and merging holds
one batch of rows. Only digests and ids move, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

FAN_IN, ROUNDS = 16, 3


def _merge_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a sorted run: its first id, and the sum of the group sizes."""
    last = None  # may go on in the next batch
    for batch in batches:
        if last is not None:
            batch = pa.concat_batches([last, batch])
        if not batch.num_rows:
            continue
        first = np.ones(batch.num_rows, bool)
        first[1:] = np.any([pc.not_equal(batch[c][1:], batch[c][:-1]).to_numpy(zero_copy_only=False)
                            for c in ("digest", "bytes", "run")], axis=0)
        starts = np.flatnonzero(first)
        merged = batch.take(pa.array(starts))
        sizes = pa.array(np.add.reduceat(batch["group_size"].to_numpy(), starts))
        merged = pa.RecordBatch.from_arrays([sizes if c == "group_size" else merged[c] for c in batch.schema.names], schema=batch.schema)
        yield merged[:-1]
        last = merged[-1:]
    if last is not None:
        yield last


def _merge_runs(runs: DataFrame, best_first: Column) -> DataFrame:
    return runs.sortWithinPartitions("digest", "bytes", "run", best_first).mapInArrow(_merge_neighbours, runs.schema)


def mark_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row for each row: the key, keep_id (the ``smallest`` or ``largest``
    key with the same text), group_size (rows with that text), kept (is it this
    row's key?) and text_sha256.

    Texts are equal if identical; null counts as empty. Rows that repeat a key
    and its text share their result. A null key is kept only if no other row has
    its text, and is then its own keep_id. Other columns are not read."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    best_first = F.asc_nulls_last("keep_id") if keep == "smallest" else F.desc_nulls_last("keep_id")
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # The length confirms the digest.
    rows = documents.select(F.col(key).alias("doc"), F.unhex(F.sha2(whole, 256)).alias("digest"), F.length(whole).alias("bytes"))
    runs = _merge_runs(rows.select("digest", "bytes", (F.spark_partition_id() % FAN_IN**ROUNDS).alias("run"),
                                   F.col("doc").alias("keep_id"), F.lit(1).cast("long").alias("group_size")), best_first)
    for _ in range(ROUNDS):
        merged = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        runs = _merge_runs(merged.repartition("digest", "run"), best_first)
    return (rows.join(runs.drop("run"), ["digest", "bytes"])
            .select(F.col("doc").alias(key), "keep_id", "group_size", F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def keep_marked(documents: DataFrame, marks: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``documents``, with all their columns, whose key ``marks`` keeps.
    Of rows that repeat a key and its text, one stays, even if other columns differ."""
    kept = marks.where("kept").select(F.col(key).alias("kept"))
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("own"))
    # The row's fields are out of reach of the names here.
    return (rows.join(kept, F.col("key").eqNullSafe(F.col("kept")), "left_semi").dropDuplicates(["key", "own"])
            .select(*[F.col("row")[c].alias(c) for c in documents.columns]))
