"""Links among many near copies, found by what sets each apart from one of them.

Near copies share most of their shingles, so lists of the documents that hold one
shingle are long and say little. Here each long list is compared with one member, its
hub, and every document near the hub is described by its differences: the shingles that
only one of the two has. Two documents differ in exactly the differences that they do
not share. So they are similar either because both have few, and then both are similar to
the one with the fewest, or because they share some. Differences are mostly a
document's own, and joining the rarest brings few others together.

By the triangle inequality of the Jaccard distance, all that is similar to a document
close to the hub is still near the hub. Close documents are thus finished and leave the
list; the others choose the next hub.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spotless.llm import words as W
from spotless.session import stored


def shingle_hashes(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of blocks of rows, and the number before each row."""
    for _, data, offsets in W.blocks(texts):
        starts, ends, bounds = W.words(data, offsets, W.NOT_SPACE)
        yield W.shingles(W.word_hashes(data, starts, ends), bounds, n)


def pairs_of_sets(left: pa.Array, right: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingle sets of two columns of texts, row by row."""
    for at in range(0, len(left), 200):
        sides = []
        for texts in (left.slice(at, 200), right.slice(at, 200)):
            sides.append([np.unique(h[a:b]) for h, before in shingle_hashes(texts, n) for a, b in zip(before, before[1:])])
        yield from zip(*sides)


def _differences(left: pa.Array, right: pa.Array, n: int, percent: int) -> pa.Array:
    """What only one of two sets holds; NULL if less than half of ``percent`` is in common."""
    out = []
    for a, b in pairs_of_sets(left, right, n):
        apart, both = np.setxor1d(a, b, assume_unique=True), len(a) + len(b)
        out.append(apart.view(np.int64) if 200 * (both - len(apart)) >= percent * (both + len(apart)) else None)
    return pa.array(out, pa.list_(pa.int64()))


def _may_share_enough(near: DataFrame, percent: int) -> DataFrame:
    """Rows (hub, x, y) for differences that documents of different groups share, if the
    two may share as many as they must to be similar."""
    # The first shared difference, rarest first, has at most the others' number before it.
    # From there on, each document must have as many left as the two have to share.
    each = 2 * (100 + percent)
    parts = near.where(f"slack + least.slack <= {each} * size").select("hub", "doc", "g", "n", "size", "slack", "least", F.explode("apart").alias("d"))
    common = parts.groupBy("hub", "d").agg(F.count("*").alias("f")).where("f > 1")
    own = Window.partitionBy("hub", "doc")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("f", "d"))
    most = F.floor(F.col("n") * (100 - percent) / percent)
    parts = parts.join(common, ["hub", "d"]).withColumns({"place": place, "most": most}).where("place <= most + 1")
    parts = parts.withColumn("rest", F.col("size") - F.col("place") + 1).where(f"slack + least.slack <= {each} * rest")
    side = lambda c: [F.col("doc").alias(c), *[F.col(x).alias(f"{x}{c}") for x in ("g", "n", "size", "slack", "rest")]]
    smaller = parts.where("place <= floor(most / 2) + 1").select("hub", "d", *side("x"))
    both = smaller.join(parts.select("hub", "d", *side("y")), ["hub", "d"])
    both = both.where("gx != gy AND (sizex < sizey OR sizex = sizey AND x < y)")
    both = both.where(f"100 * least(nx, ny) >= {percent} * greatest(nx, ny) AND slackx + slacky <= {each} * least(restx, resty)")
    return both.select("hub", "x", "y")


def _links_around_hubs(near: DataFrame, percent: int) -> DataFrame:
    """All similar pairs of different groups among the documents near one hub."""
    # Two sets are similar if (100 + percent) * differences <= (100 - percent) * (both sizes).
    slack = (100 + percent) * F.size("apart") - (100 - percent) * F.col("n")
    near = near.withColumns({"slack": slack, "size": F.size("apart")})
    near = near.join(near.groupBy("hub").agg(F.min(F.struct("slack", "doc")).alias("least")), "hub")
    few = near.where("slack + least.slack <= 0 AND doc != least.doc").select(F.col("least.doc").alias("x"), F.col("doc").alias("y"))
    both = _may_share_enough(near, percent).distinct()
    described = lambda c: near.select("hub", F.col("doc").alias(c), F.col("slack").alias(f"slack{c}"), F.col("apart").alias(f"apart{c}"))
    both = both.join(described("x"), ["hub", "x"]).join(described("y"), ["hub", "y"])
    shared = F.size(F.array_intersect("apartx", "aparty"))
    return few.unionByName(both.where(F.col("slackx") + F.col("slacky") <= 2 * (100 + percent) * shared).select("x", "y"))


def links_in_long_lists(
    lists: DataFrame, texts: DataFrame, n: int, percent: int, long: int = 16, turns: int = 6
) -> tuple[DataFrame | None, DataFrame]:
    """Similar pairs (x, y) within lists of over ``long`` documents, and the list entries
    whose pairs are still to be compared.

    ``lists`` has a row per shingle ``w`` and document ``doc`` with its set size ``n``, its
    group ``g`` (pairs within one are not needed) and ``single``, whether its key stands for
    one text; lists with other keys are left as they are. ``texts`` has ``id`` and ``t``.
    After ``turns`` hubs a list, what is left is returned with the short lists.
    """

    def differences(left: pa.Array, right: pa.Array) -> pa.Array:
        return _differences(left, right, n, percent)

    links, aside = [], []
    for _ in range(turns):
        held = lists.groupBy("w").agg(
            F.min(F.struct("doc", "n", "g")).alias("h"), F.count("*").alias("c"), F.min("g").alias("low"), F.max("g").alias("high"), F.min("single").alias("s")
        )
        held = stored(held.where(f"low < high AND c > {long} AND s").select("w", "h"), "near_copies")
        if held.isEmpty():
            break
        aside.append(lists.join(held, "w", "left_anti"))
        lists = lists.join(held, "w").withColumn("hub", F.col("h.doc"))
        pairs = lists.where(f"doc != hub AND 200 * least(n, h.n) >= {percent} * greatest(n, h.n)").select("hub", "doc", "n", "g").distinct()
        pairs = pairs.join(texts.select(F.col("id").alias("hub"), F.col("t").alias("th")), "hub")
        pairs = pairs.join(texts.select(F.col("id").alias("doc"), F.col("t").alias("td")), "doc")
        near = pairs.select("hub", "doc", "n", "g", arrow_udf(differences, "array<bigint>")("th", "td").alias("apart")).where("apart IS NOT NULL")
        hubs = held.select("h.*").distinct().select(F.col("doc").alias("hub"), "doc", "n", "g", F.array().cast("array<bigint>").alias("apart"))
        near = stored(near.unionByName(hubs), "near_copies")
        links.append(stored(_links_around_hubs(near, percent), "near_copies"))
        sizes = near.join(hubs.select("hub", F.col("n").alias("hn")), "hub").withColumn("both", F.col("n") + F.col("hn"))
        close = sizes.where(f"200 * (both - size(apart)) >= {200 - percent} * (both + size(apart))").select("hub", "doc")
        lists = stored(lists.join(close, ["hub", "doc"], "left_anti").drop("hub", "h"), "near_copies")
    return (reduce(DataFrame.unionByName, links) if links else None), reduce(DataFrame.unionByName, aside, lists)
