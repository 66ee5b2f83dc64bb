"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm.tables import written


def _neighbour_min(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``m``, the smallest node among a and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("m"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it can reach, as (node, root).

    Alternates two steps until nothing changes: link all larger neighbours of
    a node to its smallest neighbour, then all smaller ones. Both are a
    grouped minimum and a join, so a node with very many links is combined
    before the shuffle and split after it. The number of rounds grows with
    the logarithm of the graph's size.
    """
    current = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _neighbour_min(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _neighbour_min(large)
        links = small.select("a", F.col("m").alias("b")).union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        current = written(links.where("a != b").distinct(), "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(current.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
