"""Near-duplicate records: candidate pairs, transitive clusters, one survivor each.

Names a few edits apart are found without comparing all pairs of a block. A name is cut
into one piece more than the edits allowed, so at least one piece is untouched in any
name that near, and stands at most a few places from where it was. An equi-join on
(block, name length, piece) therefore yields all true pairs and few others, which are
confirmed with ``levenshtein``. Equal names are matched once for all their records.
A name has many pieces, which Spark's size estimates don't count, so these joins ask to be
merge joins: broadcast, all pieces would have to fit into the driver and every executor.

Clusters are the connected components of the pair graph.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from spotless.functions.values import collapse_ws
from spotless.operators.components import connected_components
from spotless.session import stored


def nfc(c: Column) -> Column:
    """Unicode NFC normal form of text (an Arrow-batched helper)."""

    def normalize(s: pd.Series) -> pd.Series:
        import unicodedata

        return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))

    return pandas_udf(normalize, T.StringType())(c)


def normalized_name(c: Column) -> Column:
    """NFC, trimmed, inner white space collapsed to one space, lower case."""
    return F.lower(collapse_ws(nfc(c)))


def _pieces(length: Column, edits: int, i: int) -> tuple[Column, Column]:
    """Start (from 0) and size of piece ``i`` of a name of ``length`` letters."""
    size, larger = F.floor(length / (edits + 1)), length % (edits + 1)
    extra = F.greatest(F.lit(0), i - (edits + 1 - larger))
    return size * i + extra, size + F.when(larger > edits - i, 1).otherwise(0)


def near_names(names: DataFrame, name: str, block_by: Sequence[str], max_distance: int) -> DataFrame:
    """Pairs of different names of a block at most ``max_distance`` edits apart.

    ``names`` holds each (block, name) once. Columns: the block's, ``name_a``, ``name_b`` and
    ``distance``; each pair once. An edit inserts, deletes or replaces one character.
    """
    text, own = F.col(name), F.length(name)

    def piece(length: Column, i: int, shift: int) -> Column:
        start, size = _pieces(length, max_distance, i)
        found = F.struct(length.alias("n"), F.lit(i).alias("i"), text.substr((start + shift + 1).cast("int"), size.cast("int")).alias("t"))
        return F.when((length >= 0) & (start + shift >= 0) & (start + shift + size <= own), found)

    # The i pieces before an untouched one, and those behind it, hold an edit each: a piece
    # can't have moved further than their number, seen from either end.
    sought = [
        piece(own - less, i, shift)
        for less in range(max_distance + 1) for i in range(max_distance + 1)
        for shift in range(max(-i, less - (max_distance - i)), min(i, less + max_distance - i) + 1)
    ]
    held = [piece(own, i, 0) for i in range(max_distance + 1)]
    keys = lambda pieces, out: names.select(*block_by, text.alias(out), F.explode(F.array_compact(F.array(*pieces))).alias("piece"))
    pairs = keys(held, "short").hint("merge").join(keys(sought, "long"), [*block_by, "piece"])
    pairs = pairs.where((F.length("short") < F.length("long")) | (F.col("short") < F.col("long"))).select(*block_by, "short", "long").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("short", "long", max_distance)).where("distance >= 0")
    return pairs.select(*block_by, F.col("short").alias("name_a"), F.col("long").alias("name_b"), "distance")


def _named(df: DataFrame, key: str, name_col: str, block_by: Sequence[str]) -> DataFrame:
    """Each present (key, block, normalized name) once."""
    named = df.select(F.col(key).alias("_key"), *block_by, normalized_name(F.col(name_col)).alias("_name"))
    return stored(named.dropna().distinct(), "near_duplicates")


def near_duplicates(df: DataFrame, key: str, name_col: str, block_by: Sequence[str], max_distance: int = 1) -> DataFrame:
    """Pairs of distinct keys a < b in the same block whose normalized names are at
    most ``max_distance`` edits apart. key_a, key_b, distance."""
    block_by = list(block_by)
    named = _named(df, key, name_col, block_by)
    names = named.select(*block_by, F.col("_name").alias("name_a")).distinct()
    near = near_names(names, "name_a", block_by, max_distance)
    near = near.unionByName(names.select(*block_by, "name_a", F.col("name_a").alias("name_b"), F.lit(0).alias("distance")))
    side = lambda x: named.select(*block_by, F.col("_key").alias(x), F.col("_name").alias(f"name_{x}"))
    pairs = near.join(side("a").hint("merge"), [*block_by, "name_a"]).join(side("b").hint("merge"), [*block_by, "name_b"])
    pairs = pairs.where((F.col("a") < F.col("b")) | ((F.col("a") > F.col("b")) & (F.col("distance") > 0)))
    return pairs.groupBy(F.least("a", "b").alias(f"{key}_a"), F.greatest("a", "b").alias(f"{key}_b")).agg(F.min("distance").cast("int").alias("distance"))


def near_links(df: DataFrame, key: str, name_col: str, block_by: Sequence[str], max_distance: int = 1) -> DataFrame:
    """Links that connect the same keys as all pairs of ``near_duplicates``, but far fewer:
    records of one name are linked to the lowest key with it only. key_a, key_b."""
    block_by = list(block_by)
    named = _named(df, key, name_col, block_by)
    first = named.groupBy(*block_by, "_name").agg(F.min("_key").alias("_first"))
    same = named.join(first, [*block_by, "_name"]).where("_key != _first").select(F.col("_first").alias("a"), F.col("_key").alias("b"))
    near = near_names(first, "_name", block_by, max_distance)
    side = lambda x: first.select(*block_by, F.col("_name").alias(f"name_{x}"), F.col("_first").alias(x))
    near = near.join(side("a").hint("merge"), [*block_by, "name_a"]).join(side("b").hint("merge"), [*block_by, "name_b"]).select("a", "b")
    return same.unionByName(near).select(F.col("a").alias(f"{key}_a"), F.col("b").alias(f"{key}_b"))


def resolve_duplicates(df: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """Map every distinct key to its cluster (the lowest key of its connected group
    of near-duplicate pairs) and the cluster size. Keys without a pair stay out of
    the clustering rounds. key, cluster_id, cluster_size."""
    linked = connected_components(pairs, f"{key}_a", f"{key}_b").withColumnRenamed("node", key)
    nodes = df.select(key).where(F.col(key).isNotNull()).distinct()
    comp = nodes.join(linked, key, "left").select(key, F.coalesce("component", key).alias("cluster_id"))
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster_id").select(key, "cluster_id", "cluster_size")


def dedupe_records(df: DataFrame, key: str, clusters: DataFrame) -> DataFrame:
    """One record per cluster: the record with the lowest key (ties between differing
    records with that key broken by the smallest record), plus ``member_ids``: the
    sorted distinct keys of the cluster."""
    cols = df.columns
    d = df.distinct().join(clusters.select(key, "cluster_id"), key)
    agg = d.groupBy("cluster_id").agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_r"), F.array_sort(F.collect_set(key)).alias("member_ids")
    )
    return agg.select("_r.*", "member_ids")
