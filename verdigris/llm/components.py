"""Connected components of a graph of any size, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigris.storage import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, other); a component is named by its smallest node.

    Two steps alternate until nothing changes.  The first links the larger
    neighbours of every node to its smallest neighbour; the second does so with
    the smaller ones.  Each keeps the components and never adds edges, and a few
    rounds turn every component into a star.  Minima are taken before the
    joins, so no task gathers the neighbours of a node in memory.  The joins do deal
    them out by node; Spark's handling of skewed joins splits a very large one.
    """
    edges = materialize(links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    before = None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.join(_to_smallest(both), "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        larger = materialize(larger, "links")
        least = _to_smallest(larger)
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = materialize(smaller.unionByName(least.select("node", F.col("least").alias("other"))).distinct(), "links")
    roots = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
