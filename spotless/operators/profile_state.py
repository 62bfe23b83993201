"""Mergeable profile states: profile chunks separately, combine without rescanning.

A state holds per column the counts, bounds, the count, mean and sum of squared
deviations of present values (merged with the parallel variance formula), and an
HLL sketch of distinct values. Merging is associative and commutative, so chunks
can be profiled in any order or grouping and give the same whole-table row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotless.functions.temporal import epoch_seconds
from spotless.functions.values import is_temporal, missing, present
from spotless.operators.profile import LG_K, _lit, _q, _stack, sketch_input


def profile_states(df: DataFrame, chunk_col: str, cols: Sequence[str]) -> DataFrame:
    """One state per (chunk, column): chunk_col, column_name, n_rows, n_missing,
    n_present, min_value, max_value, mean, m2, sketch."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        x = F.col(_q(c))
        num = epoch_seconds(x, dt) if is_temporal(dt) else x.cast("double")
        pv = F.when(present(x, dt), num)
        aggs += [
            F.count_if(missing(x, dt)).alias(f"m{i}"),
            F.count(pv).alias(f"p{i}"),
            F.min(pv).alias(f"lo{i}"),
            F.max(pv).alias(f"hi{i}"),
            F.avg(pv).alias(f"av{i}"),
            (F.var_pop(pv) * F.count(pv)).alias(f"m2{i}"),
            F.hll_sketch_agg(sketch_input(df, c), LG_K).alias(f"sk{i}"),
        ]
    wide = df.groupBy(chunk_col).agg(*aggs)
    return _stack(
        wide, [chunk_col, "n_rows"],
        [[_lit(c), f"m{i}", f"p{i}", f"lo{i}", f"hi{i}", f"av{i}", f"m2{i}", f"sk{i}"] for i, c in enumerate(cols)],
        ["column_name", "n_missing", "n_present", "min_value", "max_value", "mean", "m2", "sketch"],
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one whole-table row per column: column_name, n_rows,
    n_missing, min_value, max_value, mean, stddev (sample), n_distinct_est."""
    first = states.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("n_present").alias("n_present"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.try_divide(F.sum(F.col("n_present") * F.coalesce(F.col("mean"), F.lit(0.0))), F.sum("n_present")).alias("mean"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("n_distinct_est"),
    )
    dev = states.join(first.select("column_name", F.col("mean").alias("_all_mean")), "column_name").groupBy("column_name").agg(
        F.sum(
            F.when(
                F.col("n_present") > 0,
                F.col("m2") + F.col("n_present") * (F.col("mean") - F.col("_all_mean")) * (F.col("mean") - F.col("_all_mean")),
            )
        ).alias("_m2")
    )
    out = first.join(dev, "column_name")
    stddev = F.when(F.col("n_present") >= 2, F.sqrt(F.col("_m2") / (F.col("n_present") - 1)))
    return out.select(
        "column_name", F.col("n_rows").cast("bigint"), F.col("n_missing").cast("bigint"), "min_value", "max_value",
        "mean", stddev.alias("stddev"), F.col("n_distinct_est").cast("bigint"),
    )
