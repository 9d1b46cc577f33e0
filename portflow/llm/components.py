"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import staged


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``; the second key keeps a hub's partition splittable."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("place", F.xxhash64("a"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest node next to it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = both.withColumn("place", F.xxhash64("a")).join(_nearest(both), ["place", "a"])
    return joined.filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    joined = edges.withColumn("place", F.xxhash64("a")).join(_nearest(edges), ["place", "a"])
    moved = joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("e"))
    return moved.select("e.*").filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges``; component is its smallest reachable node.

    ``edges`` has two columns of one comparable type; direction, repeats, loops
    and rows with a null do not matter.  Nodes with loops only are left out, as
    are nodes without edges; no edges give no rows.
    """
    a, b = edges.columns
    now = staged(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(), "star-edges"
    )
    state = None
    while True:
        now = staged(_small_star(_large_star(now)), "star-edges")
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
