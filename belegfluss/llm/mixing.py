"""Mixing sources to target weights by Poisson replication.

Each source gets a mean number of repetitions that brings it to its share of
the whole. A document's own number is that Poisson distribution inverted at a
hash of its id, so it never depends on the other rows or on how they are
partitioned. Copies are dealt to partitions and ordered by hashes as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from belegfluss.llm.columns import let, total

#: Sources up to this number travel to every task (about 600 bytes each); more are joined by a shuffle.
BROADCAST_SOURCES = 10_000
#: A larger mean is a sum of independent draws of at most this mean each.
LARGEST_MEAN = 16.0
_TERMS = 80


def _steps(mean: Column) -> Column:
    """P(X <= k) for k from 0, for a mean of at most LARGEST_MEAN."""
    def add(state: Column, k: Column) -> Column:
        return let(state["p"] * mean / k, lambda p: F.struct(
            p.alias("p"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + p)).alias("steps")))
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add)["steps"]


def repetition_rates(documents: DataFrame, source: str, text: str, weight: Column, volume: float) -> DataFrame:
    """Per source: its size in characters and its mean number of repetitions.
    ``weight`` is an expression over the columns source and size."""
    sizes = (documents.groupBy(F.col(source).alias("source"))
             .agg(F.sum(F.length(F.coalesce(F.col(text), F.lit(""))) + 1).alias("size")))
    weighed = sizes.withColumn("weight", weight.cast("double"))
    whole = weighed.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    return weighed.crossJoin(F.broadcast(whole)).select(
        "source", "size", (F.lit(volume) * F.col("all") * F.col("weight") / F.col("weights") / F.col("size")).alias("mean"))


def mix_sources(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weight: Column | None = None, volume: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that each source makes up its weight's
    share of ``volume`` times the given text, and shuffle the result globally.

    Without ``weight``, a source weighs the square root of its size, which
    lifts small sources. Returns the documents' own columns, whatever their
    names. Documents without a source form a source; null and empty texts count
    as one character. Rows that share a key are repeated alike. An empty table
    stays empty."""
    weight = F.sqrt("size") if weight is None else weight
    rates = repetition_rates(documents, source, text, weight, volume)
    draws = F.greatest(F.ceil(F.col("mean") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = rates.select(F.col("source").alias("rate_source"), draws.alias("draws"), _steps(F.col("mean") / draws).alias("steps"))
    if documents.select(source).distinct().limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = documents.select(F.struct("*").alias("row"), F.col(source).alias("row_source"), F.col(key).alias("row_key"))
    joined = rows.join(rates, F.col("row_source").eqNullSafe(F.col("rate_source")))

    def drawn(i: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed), i), 11) / F.lit(float(2**53))
        return F.size(F.filter("steps", lambda step: step <= uniform)).cast("long")

    copies = total(F.transform(F.sequence(F.lit(1), F.col("draws")), drawn))
    return (joined.withColumn("copies", copies).where("copies > 0")
            .select("row", "row_key", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .withColumn("place", F.xxhash64("row_key", "copy", F.lit(seed + 1)))
            .repartition("place").sortWithinPartitions("place").select("row.*"))
