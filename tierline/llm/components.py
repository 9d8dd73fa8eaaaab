"""Connected components of a link table, by repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.text import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two columns of node ids; direction, order and repeats don't
    matter, and links with a null or from a node to itself are left out.
    Returns (node, component) for each node that has a link.

    Every round first ties each node's larger neighbours to its smallest one,
    then each node and its smaller neighbours to the smallest of them.  Chains
    shorten fast, the number of links never grows, and a node with very many
    links only meets aggregations and joins that Spark can split.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
        tied = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = tied.groupBy("u").agg(F.min("v").alias("m"))
        moved = tied.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(moved.union(least).distinct())
        before, now = now, _state(edges)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the links, to see whether a round changed any."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())
