"""Connected components of an undirected graph given as an edge table.

Every round replaces the edges of each node by edges to the smallest node it
knows: first from the node's larger neighbours (large star), then from its smaller
ones (small star). The graph shrinks towards one star per component, so a chain of
n nodes needs about log(n) rounds instead of n. Minima are combined before each
shuffle and joined back, so a node with very many neighbours is never gathered in
one task; each round is written to the shared folder, so a lost executor repeats
one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotless.session import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Join to each edge (u, v) the smallest of u and all its v, as m."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """One row per node that has an edge to another node: ``node`` and ``component``,
    the smallest node reachable from it.

    NULL ends and edges from a node to itself link nothing and are ignored; repeated
    edges count once. An edge table without links gives an empty result.
    """
    ends = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u != v")
    state = stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    before = None
    while True:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _smallest_neighbour(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").unionByName(
            small.select("u", F.col("m").alias("v"))
        )
        state = stored(small.distinct(), "components")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
