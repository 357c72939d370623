"""Connected components of a graph given as links, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); component is its smallest reachable node.

    Each round ties the neighbours of every node to the smallest among them,
    first the larger ones, then the smaller ones, until every component is a
    star around its smallest node. The number of rounds grows with the
    logarithm of a component's width, and links never multiply. Rounds are
    checkpointed, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    larger_first = lambda d: d.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = larger_first(links).checkpoint(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = larger_first(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = larger_first(small).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
