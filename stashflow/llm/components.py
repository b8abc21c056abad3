"""Connected components of a link table, without holding a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of ``links`` (a, b) above its root.

    Each round hooks neighbours onto the smallest neighbour, first from above
    (large star), then from below (small star), until nothing changes. The
    rounds needed grow with the logarithm of a component's size. Every round is
    cut with ``checkpoint()``, so that a lost executor costs one round at most.
    Joins are merges: links and nodes never pass through the driver.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = edges.checkpoint()
    before = state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        low = smallest(both).select("u", F.least("u", "m").alias("m"))
        large = both.join(low.hint("merge"), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = smallest(large)
        small = (large.join(low.hint("merge"), "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", "m")).distinct())
        edges = small.checkpoint()
        after = state(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
