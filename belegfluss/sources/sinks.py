"""Exports: one JSON Lines dataset per table, and the ledger as CSV.

JSON timestamps are written with microseconds and an offset so that a
read-back with the table's schema returns identical values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TS_FORMAT, "encoding": "UTF-8",
}


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("timestampFormat", TS_FORMAT).json(path)


def read_json_lines(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TS_FORMAT).json(path)


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """(rows, sum of row hashes): equal for the same multiset of rows,
    whatever the order. One aggregation pass with no shuffle, so a round
    trip of a very large table costs one extra read, not a join."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h")).first()
    return int(r["n"]), int(r["h"])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both DataFrames hold the same rows (by fingerprint)."""
    return fingerprint(a) == fingerprint(b.select(*a.columns))


def export_json(tables: dict[str, DataFrame], folder: str, verify: bool = True) -> DataFrame:
    """Write each table as a JSON Lines folder ``folder/<name>``; returns
    (dataset, rows_written). With ``verify``, each folder is read back with
    the table's schema and must hold the same rows."""
    spark = next(iter(tables.values())).sparkSession
    out = []
    for name, df in tables.items():
        path = f"{folder}/{name}"
        write_json_lines(df, path)
        back = read_json_lines(spark, path, df.schema)
        n, h = fingerprint(back)
        if verify and (n, h) != fingerprint(df):
            raise RuntimeError(f"JSON round trip of {name} changed its rows")
        out.append((name, n))
    return spark.createDataFrame(out, "dataset string, rows_written bigint")


def export_csv(ledger: DataFrame, path: str, verify: bool = True) -> DataFrame:
    """Write the ledger with a derived ``amount`` (= total_amount) as CSV
    with a header; values with commas, quotes or newlines are quoted with
    doubled quotes and surrounding spaces are kept. Returns rows_written."""
    df = ledger.withColumn("amount", F.col("total_amount"))
    as_text = df.select(*[F.col(c).cast("string").alias(c) if t != "timestamp"
                          else F.date_format(c, TS_FORMAT).alias(c) for c, t in df.dtypes])
    as_text.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    spark = ledger.sparkSession
    back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    if verify:
        norm = as_text.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in as_text.columns])
        got = back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in as_text.columns])
        if not same_rows(norm, got):
            raise RuntimeError("CSV round trip changed the ledger rows")
    return spark.createDataFrame([(fingerprint(back)[0],)], "rows_written bigint")
