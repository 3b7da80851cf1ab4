"""Table names, schemas of derived tables and the table-folder reader.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FIELDS = ["company", "number", "date", "service_date", "description",
          "net_amount", "tax_rate", "total_amount"]
"""The eight reviewable invoice fields, in their rank order 0-7."""

TEXT_FIELDS = ["company", "number", "date", "service_date", "description"]
NUMERIC_FIELDS = ["net_amount", "tax_rate", "total_amount"]
DATE_FIELDS = ["date", "service_date"]
RULE_FIELDS = [f for f in FIELDS if f != "company"]
"""Fields that rules correct; the vendor name is never replaced."""

FIELD_TYPES = {
    "company": "string", "number": "string", "date": "date", "service_date": "date",
    "description": "string", "net_amount": "decimal(18,2)", "tax_rate": "decimal(5,2)",
    "total_amount": "decimal(18,2)",
}

LEDGER_COLUMNS = ["seq", "doc_id", "record_kind", "filename", "invoice_type", *FIELDS,
                  "recorded_at"]

RULE_COLUMNS = ["rule_seq", "field_type", "original_text", "corrected_text",
                "company_context", "correction_count", "confidence_score", "last_seq",
                "updated_at"]

EVENT_COLUMNS = ["seq", "field_rank", "field_type", "original_text", "corrected_text",
                 "company_context", "created_at"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))
