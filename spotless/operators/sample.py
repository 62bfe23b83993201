"""Repeatable samples, sample fidelity, chunking and model context.

Every sample ranks rows by a seeded MD5 of the row key, so the same input gives
the same sample on any cluster and partitioning. Per-stratum samples rank only
the hash buckets that can reach the quota, so a 1% sample of a huge stratum sorts
about 1% of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.ordering import _join_on, lowest_per_group, running_sum, top_k_per_group
from spotless.functions.values import is_numeric, is_temporal, missing, present, shape, sql_text, trim_ws, type_name
from spotless.operators.profile import INFERABLE_TYPES, _q, effective_type, inferred_type, kind_of, outliers, text_fits

HASH = "_spl_h"


def row_hash(key: str, seed: int = 0) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 0) -> DataFrame:
    """The ``n`` rows lowest by (hash, key): a repeatable uniform sample.

    A distributed top-n: each task keeps its n best rows, one task merges them.
    """
    return df.withColumn(HASH, row_hash(key, seed)).orderBy(HASH, key).limit(n).drop(HASH)


def stratified_sample(
    df: DataFrame,
    key: str,
    strata: Sequence[str] | Column,
    fraction: float,
    min_rows: int = 1,
    seed: int = 0,
    stratum_name: str = "_spl_stratum",
) -> DataFrame:
    """Per stratum of N rows, its m = max(min_rows, ceil(fraction * N)) rows lowest
    by (hash, key), with ``sample_weight`` = N / m. A NULL stratum is a stratum."""
    if isinstance(strata, Column):
        d = df.withColumn(stratum_name, strata)
        by = [stratum_name]
    else:
        d = df
        by = list(strata)
    d = d.withColumn(HASH, row_hash(key, seed))
    take = F.greatest(F.lit(min_rows), F.ceil(F.lit(fraction) * F.col("_spl_n")))
    s = lowest_per_group(d, by, [HASH, key], take, F.substring(F.col(HASH), 1, 2))
    return s.withColumn("sample_weight", F.col("_spl_n") / F.col("_spl_take")).drop(HASH, "_spl_n", "_spl_take")


def rare_sample(
    df: DataFrame,
    key: str,
    outlier_col: str,
    shape_col: str,
    gap_cols: Sequence[str],
    per_class: int = 20,
    fraction: float = 0.01,
    seed: int = 0,
    k: float = 1.5,
    max_share: float = 0.01,
) -> DataFrame:
    """A sample in which outliers, rare text shapes and rows with gaps surely appear.

    Each row takes the first stratum that fits: 'outlier' (beyond ``k`` IQR of
    exact quartiles), 'rare_shape' (its shape holds under ``max_share`` of present
    values), 'gap' (any of ``gap_cols`` missing), else 'common'. The three rare
    strata give ``per_class`` rows each, common max(1, ceil(fraction * N)).
    key, stratum, sample_weight.
    """
    out_rows = outliers(df, key, [outlier_col], k).select(key, F.lit(True).alias("_spl_out"))
    shapes = df.where(F.col(shape_col).isNotNull()).groupBy(shape(F.col(shape_col)).alias("_spl_shape")).agg(
        F.count(F.lit(1)).alias("_spl_sn")
    )
    tot = shapes.agg(F.sum("_spl_sn").alias("_spl_st"))
    rare = _join_on(shapes, tot, []).where(F.col("_spl_sn") < F.lit(max_share) * F.col("_spl_st")).select(
        "_spl_shape", F.lit(True).alias("_spl_rare")
    )
    d = df.select(key, outlier_col, shape_col, *[c for c in gap_cols if c not in (key, outlier_col, shape_col)])
    d = d.join(out_rows, key, "left").withColumn("_spl_shape", shape(F.col(shape_col)))
    d = d.join(rare, "_spl_shape", "left")
    gap = F.lit(False)
    for c in gap_cols:
        gap = gap | missing(F.col(c), df.schema[c].dataType)
    stratum = (
        F.when(F.coalesce(F.col("_spl_out"), F.lit(False)), "outlier")
        .when(F.col(shape_col).isNotNull() & F.coalesce(F.col("_spl_rare"), F.lit(False)), "rare_shape")
        .when(gap, "gap")
        .otherwise("common")
    )
    d = d.select(key, stratum.alias("stratum")).withColumn(HASH, row_hash(key, seed))
    take = F.when(F.col("stratum") == "common", F.greatest(F.lit(1), F.ceil(F.lit(fraction) * F.col("_spl_n")))).otherwise(
        F.lit(per_class)
    )
    s = lowest_per_group(d, ["stratum"], [HASH, key], F.least(take, F.col("_spl_n")), F.substring(F.col(HASH), 1, 2))
    return s.select(key, "stratum", (F.col("_spl_n") / F.col("_spl_take")).alias("sample_weight"))


def category_shares(df: DataFrame, cols: dict[str, Column], weight: Column | None = None) -> DataFrame:
    """Share of rows (or of weight) per (column, category): column_name, category, p."""
    w = weight if weight is not None else F.lit(1.0)
    cells = df.select(
        w.cast("double").alias("_w"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), e.alias("category")) for n, e in cols.items()])).alias("_c"),
    ).select("_w", "_c.*")
    sums = cells.groupBy("column_name", "category").agg(F.sum("_w").alias("_s"))
    tot = cells.groupBy("column_name").agg(F.sum("_w").alias("_t"))
    return sums.join(tot, "column_name").select("column_name", "category", (F.col("_s") / F.col("_t")).alias("p"))


def total_variation(table_shares: DataFrame, sample_shares: DataFrame) -> DataFrame:
    """Half the summed absolute share difference per column; categories present on
    one side only count with share 0 on the other. column_name, tvd."""
    a = table_shares.select("column_name", "category", F.col("p").alias("_p"))
    b = sample_shares.select("column_name", "category", F.col("p").alias("_q"))
    cond = (a["column_name"] == b["column_name"]) & a["category"].eqNullSafe(b["category"])
    j = a.join(b, cond, "full").select(
        F.coalesce(a["column_name"], b["column_name"]).alias("column_name"),
        F.abs(F.coalesce(F.col("_p"), F.lit(0.0)) - F.coalesce(F.col("_q"), F.lit(0.0))).alias("_d"),
    )
    return j.groupBy("column_name").agg((F.sum("_d") / 2).alias("tvd"))


def chunk_rows(df: DataFrame, key: str, group_by: Sequence[str], text_col: str, budget: int) -> DataFrame:
    """Split each group's texts, in key order, into chunks of about ``budget``
    characters: chunk_no = floor(characters of earlier rows in the group / budget).
    No chunk mixes groups. key, group columns, n_chars, chunk_no."""
    d = df.where(F.col(text_col).isNotNull()).select(key, *group_by, F.length(text_col).alias("n_chars"))
    d = running_sum(d, key, F.col("n_chars").cast("bigint"), "_spl_before", by=list(group_by))
    return d.select(key, *group_by, "n_chars", F.floor(F.col("_spl_before") / budget).cast("int").alias("chunk_no"))


def column_context(df: DataFrame, k: int = 5, min_share: float = 0.95) -> DataFrame:
    """Per column, the evidence a rule-proposing model needs: kind, missing count,
    the k commonest and k rarest present values (as text, ties by value), and all of
    it as one JSON object. column_name, kind, n_missing, top_values, rare_values,
    context.

    The values of all columns are counted in one scan, and all else follows from these
    counts. Values stay in their own type, which also orders them; only those shown
    become text, and only different texts are matched against types."""
    own = [f.dataType if is_numeric(f.dataType) or is_temporal(f.dataType) or isinstance(f.dataType, T.BooleanType) else T.StringType() for f in df.schema.fields]
    types = list(dict.fromkeys([T.StringType(), *own]))
    held = [f"v{j}" for j in range(len(types))]

    def cell(i: int, f: T.StructField) -> Column:
        x = F.when(present(F.col(_q(f.name)), f.dataType), F.col(_q(f.name)).cast(own[i]))
        return F.struct(F.lit(i).alias("c"), *[(x if t == own[i] else F.lit(None).cast(t)).alias(v) for t, v in zip(types, held)])

    cells = df.select(F.explode(F.array(*[cell(i, f) for i, f in enumerate(df.schema.fields)])).alias("_c")).select("_c.*")
    counts = cells.where(F.coalesce(*[F.when(F.col(v).isNotNull(), True) for v in held])).groupBy("c", *held).agg(F.count(F.lit(1)).alias("times"))

    def first(order: Column, out: str) -> DataFrame:
        best = top_k_per_group(counts, ["c"], [order, *[F.col(v).asc() for v in held]], k, "r")
        shown = F.struct("r", F.coalesce(*[sql_text(F.col(v), t) for t, v in zip(types, held)]).alias("v"))
        return best.groupBy("c").agg(F.transform(F.sort_array(F.collect_list(shown)), lambda s: s["v"]).alias(out))

    text = trim_ws(F.col(held[0]))
    filled = F.col(held[0]).isNotNull() & (text != "")
    times = lambda fits: F.sum(F.when(fits, F.col("times")).otherwise(0))
    stats = counts.groupBy("c").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum("times").alias("n_present"), times(filled).alias("n"),
        *[times(filled & text_fits(text, t)).alias(f"f_{t}") for t in INFERABLE_TYPES],
    )
    names = [F.struct(F.lit(i).alias("c"), F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("declared_type")) for i, f in enumerate(df.schema.fields)]
    columns = df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.inline(F.array(*names)))
    j = columns.join(stats, "c", "left").na.fill(0).withColumn("inferred_type", inferred_type(min_share)[0])
    j = j.join(first(F.col("times").desc(), "top_values"), "c", "left").join(first(F.col("times").asc(), "rare_values"), "c", "left")
    j = j.select(
        "column_name", kind_of(effective_type(), F.col("n_distinct")).alias("kind"), (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        F.coalesce(F.col("top_values"), F.array().cast("array<string>")).alias("top_values"),
        F.coalesce(F.col("rare_values"), F.array().cast("array<string>")).alias("rare_values"),
    )
    ctx = F.to_json(F.struct("column_name", "kind", "n_missing", "top_values", "rare_values"))
    return j.withColumn("context", ctx)
