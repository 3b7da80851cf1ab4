"""The whole preparation of a corpus on small made-up rows with nulls, repeated rows and columns that the stages use themselves."""

from __future__ import annotations

import uuid

import corpus_pipeline
from belegfluss.workspace import shared_dir
from pyspark.sql import functions as F

NAMES = ["kept_key", "kept", "key", "own", "row", "group"]


def text(i):
    return " ".join(f"w{i}x{k}" for k in range(60))


def test_stages_on_odd_rows(spark):
    near = text(1).split()
    near[30] = "anders"
    rows = [(1, text(1)), (2, text(1)), (3, " ".join(near)), (4, None), (5, ""), (6, "zu kurz"), (7, text(7)), (7, text(7)), (None, text(8)), (9, " ".join(map(text, range(100, 300))))]
    docs = spark.createDataFrame([(i, t, "de", "s" if t else None, len(t or ""), *range(len(NAMES))) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in NAMES))
    ids = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        ids.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert ids == [[1, 2, 3, 7, 7, 9, None], [1, 3, 7, 9, None], [1, 7, 9, None]]


def test_run_over_a_folder(spark):
    folder = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    docs = spark.createDataFrame([(i, text(i), "de", f"s{i % 3}", 1) for i in range(60)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty() and not packed.isEmpty()
    docs.where("false").write.parquet(f"{folder}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/empty").isEmpty()
