"""Jobs over a folder of tables: each reads its whole table and returns the
operator's result with checksums in place of long texts and id lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from belegfluss.llm import (best_fit, copies, harmonic, lines, mixing, near_copies, private_data,
                            repeats, suffix_tree, warc, whitening)
from belegfluss.llm.storage import settle
from belegfluss.workspace import run_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """A seventh of all documents, chosen by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a suffix tree learned from those that are not held out."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    tree, vocabulary = suffix_tree.learn(docs.where(~held_out(F.col("doc_id"))))
    return suffix_tree.score(docs, tree, vocabulary).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that a document with a smaller id has."""
    kept = repeats.remove_repeats(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their distinct word pairs."""
    return near_copies.group_near_copies(_documents(spark, tables_dir), size=2, percent=80)


def pack_best_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into a matrix of 2048 token ids a row."""
    return best_fit.pack_best_fit(_documents(spark, tables_dir))


def pack_harmonic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = harmonic.pack_harmonic(_documents(spark, tables_dir))
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def mark_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with identical texts; the latest one stays."""
    return copies.mark_copies(_documents(spark, tables_dir), keep="largest")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring every source to a share that grows with the square root of its size."""
    return mixing.mix_sources(_documents(spark, tables_dir))


def find_private_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document, as counts and a list of spans."""
    base = ("email", "ip", "card", "phone")
    found = private_data.find_private_data(_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(kind) for kind in base],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def judge_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether it is good enough to keep."""
    return lines.judge_quality(_documents(spark, tables_dir))


def whiten_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every usable embedding on the eight directions of most variance: one row for each
    embedding and component, with the deviation of the whole embedding from the mean and a check of the result."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    model = whitening.fit(embeddings)
    placed = settle(whitening.apply(embeddings, model), f"{run_dir(spark, 'whitening')}/placed")
    error = whitening.identity_error(placed, len(model.explained))
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long"),
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list what the archives hold."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = f"{run_dir(spark, 'archives')}/pages"
    warc.write_archives(pages, folder)
    key = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder, payloads=False).select(
        F.col("page").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(key))
