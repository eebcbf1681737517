"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.work import written


def _pointed(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours, or its larger or smaller ones, at the smallest node around it."""
    both = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    if larger_only:
        both = both.union(links.select(F.col("a").alias("node"), F.col("b").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    # The node itself is pointed too, except where only its larger neighbours are.
    near = both.where("near > node") if larger_only else both.union(least.select("node", F.col("node").alias("near")))
    return near.join(least, "node").where("near <> least").select(F.col("least").alias("a"), F.col("near").alias("b")).distinct()


def components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach: (id, component).

    ``links`` has columns a and b. Alternating two steps that point
    neighbours at the smallest node known turns every component into a star
    in a number of rounds that grows with the logarithm of its size; each
    round is written out. Links of a node with itself and repeated links
    count for nothing; nodes without other links are not returned.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    links, before = written(links, "links"), None
    for _ in range(rounds):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
                links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
            )
        before = state
        links = written(_pointed(_pointed(links, True), False), "links")
    raise RuntimeError(f"links did not settle in {rounds} rounds")
