"""Positions and running sizes over many ranges, with range boundaries sampled
as coarsely as possible."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from belegfluss.operators.learn import learning_checkpoints

SAMPLE = "spark.sql.execution.rangeExchange.sampleSizePerPartition"


@pytest.fixture
def coarse(spark, tmp_path):
    spark.conf.set(SAMPLE, "1")
    path = str(tmp_path / "rows")
    spark.range(20_000).select(F.xxhash64("id").alias("k"), "id", F.sha2(F.col("id").cast("string"), 256).alias("payload")
                               ).repartition(8).write.parquet(path)
    yield spark.read.parquet(path)
    spark.conf.unset(SAMPLE)


def test_checkpoint_sizes_match_a_running_count(coarse):
    changes = coarse.select((F.col("id") * 3).alias("seq"), F.when(F.col("id") % 7 == 6, "deleted").when(
        F.col("id") % 2 == 0, "extracted").otherwise("reviewed").alias("kind"),
        F.when(F.col("id") % 7 == 6, (F.col("id") - 6) * 3).otherwise(F.col("id") * 3).alias("target_seq"))
    size, expected = 0, {}
    for i in range(20_000):
        size += -1 if i % 7 == 6 else 1
        if i % 7 != 6 and i % 2 and size % 5 == 0:
            expected[i * 3] = size
    assert {r.seq: r.ledger_size for r in learning_checkpoints(changes).collect()} == expected
