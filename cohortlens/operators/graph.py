"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; ``component`` is its smallest reachable node.

    Each round hangs every node's larger neighbours on the smallest node it knows, then its
    smaller ones, so paths shrink to stars in a number of rounds that grows with the
    logarithm of their length. A round is two aggregations, combined before the shuffle,
    joined back to the edges. It ends when a round changes no edge. Each round is written to
    the shared checkpoint folder.
    """
    edges = materialize(edges.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(nearest, "u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u")
        edges = materialize(small.select("u", F.col("m").alias("v"))
                            .union(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                            .distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())
