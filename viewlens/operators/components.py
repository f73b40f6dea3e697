"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (u, v) is connected with, as rows (node, component).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each
    step keeps the components and flattens the graph towards stars.
    """
    edges = saved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct(), "edges")
    state = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_smallest(large)
        small = small.select("u", F.col("least").alias("v")).unionAll(small.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v")))
        edges = saved(small.distinct(), "edges")
        if state == (state := _state(edges)):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select("v", "v").distinct())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Add to each edge the smallest of the node u and all its neighbours."""
    return edges.join(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
