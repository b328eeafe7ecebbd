"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    """`edges` (u, v) with the smallest v of each u, or u itself if smaller, as `low`."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").withColumn("low", F.least("u", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of `edges` (two columns of one orderable type): node,
    component. A component is named by its smallest node.

    Each round hangs every larger neighbour of a node under the node's smallest
    one, and then the smaller neighbours too. Paths shrink by a factor each
    round, so the rounds grow with the logarithm of the longest path. Rows are
    checkpointed between rounds; nothing but a count and a hash sum reaches the
    Spark driver. Edges with a null end are ignored."""
    a, b = edges.columns[:2]
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = pairs.where(pairs[2]).select("u", "v").distinct().checkpoint()
    nodes = pairs
    pairs = pairs.where("u <> v")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _smallest(large)
        hung = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        pairs = hung.where("u <> v").distinct().checkpoint()
        hashes = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        now = tuple(pairs.agg(F.count(F.lit(1)), hashes).first())
        if now == before:
            break
        before = now
    alone = nodes.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return alone.join(pairs.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
