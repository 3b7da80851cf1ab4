"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from belegfluss.llm.storage import settle


def connect(links: DataFrame, folder: str) -> DataFrame:
    """Smallest id that each linked id reaches: columns id and component.

    ``links`` has the long columns a and b. Every round takes the smallest
    component among neighbours and then that component's own, so the distance
    covered doubles; each round is written below ``folder``, which cuts the
    lineage. No links give an empty table."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = settle(both, f"{folder}/links")
    found = settle(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("id"), F.least("a", "b").alias("component")), f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        nearer = found.join(near, "id").select("id", F.col("component").alias("before"),
                                               F.least("component", "near").alias("component"))
        far = found.select(F.col("id").alias("component"), F.col("component").alias("far"))
        step = settle(nearer.join(far, "component", "left")
                           .select("id", "before", F.least("component", "far").alias("component")), f"{folder}/{turn}")
        found = step.select("id", "component")
        if step.where("component < before").isEmpty():
            return found


def connect_more(found: DataFrame | None, links: DataFrame, folder: str) -> DataFrame:
    """What ``connect`` gives for ``links`` and those that led to ``found``, its
    result so far. Only the new links are followed, from component to component."""
    if found is None:
        return connect(links, folder)
    at = lambda end: found.select(F.col("id").alias(end), F.col("component").alias(f"at_{end}"))
    between = (links.join(at("a"), "a", "left").join(at("b"), "b", "left")
               .select(F.coalesce("at_a", "a").alias("a"), F.coalesce("at_b", "b").alias("b")))
    joined = connect(between, f"{folder}/between")
    moved = found.join(joined.select(F.col("id").alias("component"), F.col("component").alias("to")), "component", "left")
    return settle(moved.select("id", F.coalesce("to", "component").alias("component"))
                  .unionByName(joined.join(found, "id", "left_anti")), f"{folder}/all")
