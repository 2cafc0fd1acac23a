"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skyfold.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns a, b) the smallest node of its component: columns node, root.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Every
    component ends as a star around its smallest node after a number of rounds
    that grows with the logarithm of its size.  Links stay distributed: only
    their number and a checksum reach the driver.  Links with a null end are
    ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, seen = checkpoint(edges.distinct()), None
    while seen != (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())):
        seen = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        large = both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(lowest, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).union(lowest)
        edges = checkpoint(small.where("high != low").distinct())
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(edges.select("low", "low").distinct())
