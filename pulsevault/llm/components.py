"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsevault.operators.sinks import materialize


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``); the component is its smallest node.

    Large-star and small-star steps alternate until nothing changes. Each
    step links the neighbours of a node to the smallest of them, so the
    table never holds more than the edges it began with, and a node with very
    many neighbours is only met in a minimum and in a join that can be split.
    """
    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    before = None
    while (now := _summary(links)) != before:
        before = now
        both = links.union(links.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "component").distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = materialize(small.union(least).distinct())
    roots = links.select(F.col("component").alias("node"), "component").distinct()
    return links.union(roots)
