"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.session import reuse


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per node of ``links``: ``node`` and ``component``, the smallest node that it can reach.

    Alternates two steps until nothing changes. The large star ties a node's
    larger neighbours to its smallest one; the small star ties its smaller
    neighbours, and the node itself, to their smallest. The number of links
    never grows, and both steps group with partial aggregation, so a hub with
    many neighbours is no problem. Links that contain a null, and links of a
    node to itself, are ignored.
    """
    pair = [F.greatest(a, b).alias("node"), F.least(a, b).alias("to")]
    edges = reuse(links.where(F.col(a) != F.col(b)).select(*pair).distinct())
    seen = None
    while (now := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("root"))
        large = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("root").alias("to")).distinct()
        smallest = large.groupBy("node").agg(F.min("to").alias("root"))
        below = large.join(smallest, "node").where("to > root").select(F.col("to").alias("node"), F.col("root").alias("to"))
        edges = reuse(below.unionByName(smallest.select("node", F.col("root").alias("to"))).distinct())
    roots = edges.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.withColumnRenamed("to", "component").unionByName(roots)
