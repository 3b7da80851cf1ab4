"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept, written as Parquet and read
again, so a failed run can go on from its last finished stage. All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from belegfluss.llm import copies, harmonic, lines, mixing, near_copies
from belegfluss.llm.storage import settle
from belegfluss.workspace import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or made of lines that their whole source shares, and such lines in the others."""
    good = lines.keep_good(docs)
    return good.withColumns({c: F.length("text").cast(kind) for c, kind in docs.dtypes if c == "n_chars"})


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return copies.keep_marked(docs, copies.mark_copies(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of documents that share four fifths of their five-word shingles."""
    return copies.keep_marked(docs, near_copies.group_near_copies(docs))


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources and thin out large ones."""
    return mixing.mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into sequences of at most 2048 tokens."""
    return harmonic.pack_harmonic(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_copies", exact_copies),
    ("near_duplicates", near_duplicates),
    ("source_weights", source_weights),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
