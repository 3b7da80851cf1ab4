"""Streaming versions equal their batch counterparts under availableNow."""

from __future__ import annotations

from pyspark.sql import functions as F
from belegfluss.operators.learn import learn_rules, normalize_reviews
from belegfluss.plans import jobs
from tests.compare import rows_of


def tables_of_parts(spark, schemas_from, folder, **tables):
    """A folder of tables with the given rows, each table being a folder of several files."""
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{schemas_from}/{name}.parquet").schema
        rows = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_documents_stream_from_a_table_of_several_files(spark, sf0001, tmp_path):
    # Made-up documents.
    docs = [{"seq": i, "doc_id": i, "filename": f"{i}.pdf", "text": f"Muster GmbH\nRechnungs-Nr.: RE-{i}\nGesamt 1{i},00 €"} for i in range(9)]
    folder = tables_of_parts(spark, sf0001, tmp_path, doc_text=docs, correction_rules=[], exclusion_terms=[])
    got = jobs.stream_invoices_job(spark, folder).collect()
    assert sorted((r.seq, int(r.total_amount)) for r in got) == [(i, 10 + i) for i in range(9)]


def test_reviews_stream_from_a_table_of_several_files(spark, sf0001, tmp_path):
    # Made-up reviews; the first is already in the ledger.
    reviews = [{"seq": i, "doc_id": i, "filename": f"{i}.pdf", "company": "Muster GmbH", "number": f"RE-{i}", "date": "2025-01-02",
                "description": "Tee", "net_amount": "10.00", "tax_rate": "19.0", "total_amount": "11.90"} for i in range(9)]
    folder = tables_of_parts(spark, sf0001, tmp_path, reviews=reviews, invoices=[{"seq": 0, "doc_id": 0}])
    got = jobs.stream_reviews_job(spark, folder).collect()
    assert sorted((r.seq, r.number) for r in got) == [(i, f"RE-{i}") for i in range(1, 9)]


def test_reviews_stream_from_a_table_partitioned_by_a_column(spark, sf0001, tmp_path):
    for name in ("reviews", "invoices"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.withColumn("part", F.col("seq") % 3).write.partitionBy("part").parquet(f"{tmp_path}/{name}.parquet")
    got = jobs.stream_reviews_job(spark, str(tmp_path))
    want = jobs.stream_reviews_job(spark, sf0001)
    assert want.count() and sorted(rows_of(got), key=str) == sorted(rows_of(want), key=str)
