"""Mix sources to target weights by a threshold on each document's hash.

Only DataFrame expressions are used. Sizes are summed by source and hash bucket; the
threshold of a source lies in the bucket where the running sum passes its target.
That bucket alone is summed again by the next bits of the hash. Documents are then
kept by comparing their hash, so nothing is sorted, and a larger target keeps all
that a smaller one kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotless.session import stored


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size per source: s, size, target.

    ``sizes`` has a row per source (s, size). Sources in code point order, NULL
    last, weigh ``weights``, repeated in turn, and divide ``share`` of the total size
    by weight. None gets more than ``most`` times its size; what is above goes to the
    others by weight, until none is above. So a source is either full or gets the
    same amount per weight, and filling them in order of capacity per weight finds
    that amount. One row per source passes through the windows.
    """
    turn = F.row_number().over(Window.orderBy(F.col("s").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w = sizes.withColumns({"w": weight, "room": F.col("size") * F.lit(float(most)), "budget": F.sum("size").over(every) * F.lit(float(share))})
    order = Window.orderBy(F.col("room") / F.col("w"), F.col("s").asc_nulls_last())
    full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    per_weight = (F.col("budget") - full) / rest
    w = w.withColumn("rate", F.when(per_weight * F.col("w") < F.col("room"), per_weight))
    rate = F.first("rate", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return w.select("s", "size", F.coalesce(rate * F.col("w"), F.col("room")).alias("target"))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    bits: Sequence[int] = (12, 12, 12),
) -> DataFrame:
    """``docs`` with ``mix_size`` (words), ``mix_source_size``, ``mix_target`` (see
    ``source_targets``) and ``mix_copies``: how often the mix takes the document.

    Each document is taken the whole number of times that its source's target allows,
    and once more if its hash lies below the source's threshold. The threshold is
    refined by as many levels as ``bits`` has and ends at the nearer side of the last
    boundary bucket. The hash covers key and text, so rows with equal key and text
    are taken together. NULL is a source of its own; empty and NULL texts have size 0;
    columns named ``mix_...`` are replaced.
    """
    mark = F.shiftrightunsigned(F.xxhash64(F.lit(17), key, text), 64 - sum(bits))
    docs = docs.drop("mix_source_size", "mix_target", "mix_copies").withColumns({"mix_size": word_count(text), "_mark": mark})
    sizes = stored(docs.select(F.col(source).alias("s"), F.col("mix_size").alias("n"), F.col("_mark").alias("m")), "mix_sources")
    cut = source_targets(sizes.groupBy("s").agg(F.sum("n").alias("size")), weights, share, most)
    times = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(F.lit(0))
    cut = cut.withColumn("times", times).withColumn("left", F.col("target") - F.col("times") * F.col("size"))
    cut = stored(cut.withColumn("at", F.lit(0).cast("long")), "mix_sources")
    running = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    used = 0
    for level in bits:
        used += level
        known, low = sum(bits) - used + level, sum(bits) - used
        inside = sizes.join(cut.select(F.col("s").alias("_s"), "at"), F.col("s").eqNullSafe(F.col("_s")))
        inside = inside.where(F.shiftright("m", known) == F.col("at"))
        sums = inside.groupBy("s", F.shiftright("m", low).alias("b")).agg(F.sum("n").alias("n"))
        sums = sums.withColumn("upto", F.sum("n").over(running))
        found = sums.join(cut.select(F.col("s").alias("_s"), F.col("left").alias("_left")), F.col("s").eqNullSafe(F.col("_s")))
        found = found.where("upto > _left").groupBy("s").agg(
            F.min_by(F.struct("b", (F.col("upto") - F.col("n")).alias("before"), "n"), "b").alias("hit")
        )
        cut = cut.join(found.withColumnRenamed("s", "_s"), F.col("s").eqNullSafe(F.col("_s")), "left")
        next_at = F.coalesce("hit.b", F.shiftleft(F.col("at") + 1, level))
        left = F.col("left") - F.coalesce("hit.before", F.lit(0))
        cut = stored(cut.select("s", "size", "target", "times", next_at.alias("at"), left.alias("left"), F.coalesce("hit.n", F.lit(0)).alias("n")), "mix_sources")
    below = F.col("at") + F.when(F.col("left") * 2 >= F.col("n"), 1).otherwise(0)
    cut = cut.select(F.col("s").alias("_s"), F.col("size").alias("mix_source_size"), F.col("target").alias("mix_target"), F.col("times").alias("_times"), below.alias("_below"))
    kept = docs.join(cut, F.col(source).eqNullSafe(F.col("_s")))
    more = F.when((F.col("_times") < most) & (F.col("_mark") < F.col("_below")), 1).otherwise(0)
    return kept.withColumn("mix_copies", (F.col("_times") + more).cast("int")).drop("_s", "_mark", "_times", "_below")


def document_mix(spark, data_dir: str) -> DataFrame:
    """Per document, the words that the mix of all sources takes from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )
