"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stage


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours to the smallest node around: the larger neighbours, or the smaller and the node."""
    least = stage(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "star")
    near = pairs.join(least, "a")
    moved = near.filter("b > a").select(F.col("b").alias("a"), "least") if larger else near.select("b", "a", "least").select(F.explode(F.array("a", "b")).alias("a"), "least")
    return moved.filter("a <> least").select("a", F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) of every node in ``links`` (a, b).

    Alternates stars over larger and over smaller neighbours until nothing moves, which takes
    about as many turns as the logarithm of the longest chain.  No node's links meet in one
    task: joins with a node that has very many are split by adaptive execution.
    """
    edges = stage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stage(_star(stage(_star(both, True), "large-star"), False), "small-star")
