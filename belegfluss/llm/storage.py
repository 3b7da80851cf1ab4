"""Intermediate results on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from belegfluss.workspace import materialize

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The shuffle files that led to
    it are of no more use and are deleted at once, so a job of several steps
    holds only one step's on disk."""
    spark = df.sparkSession
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        return materialize(df, path)
    finally:
        spark.conf.set(_CLEAN_UP, before)


def release(spark: SparkSession, path: str) -> None:
    """Empty a table of this run that nothing reads any more."""
    spark.range(0).write.mode("overwrite").parquet(path)
