"""Order-dependent computations that stay distributed.

A window with no partition (or with one hot partition) runs in a single task.
These helpers cut the order key into ranges ("buckets") whose bounds come from
approximate quantiles, run the window inside each (group, bucket), and carry the
state from one bucket to the next through a small per-bucket summary table. The
summary has at most ``groups x buckets`` rows and is joined back; with no groups it
has ``buckets`` rows and is broadcast, a size bounded by a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_spl_bucket"


def default_buckets(df: DataFrame) -> int:
    """Buckets per order range: the session's shuffle partitions, within [8, 4096]."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, min(4096, n))


def order_number(df: DataFrame, col: str) -> Column:
    """The order key as a double with the same order (times as epoch seconds)."""
    from spotless.functions.temporal import epoch_seconds

    return epoch_seconds(F.col(col), df.schema[col].dataType)


def range_bounds(df: DataFrame, col: str, n_buckets: int) -> list[float]:
    """Approximate quantile cut points of ``col`` (as double), sorted and distinct.

    One small aggregate job; the result has at most ``n_buckets - 1`` values.
    """
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = (
        df.where(F.col(col).isNotNull())
        .agg(F.percentile_approx(order_number(df, col), probs, 10000).alias("q"))
        .first()
    )
    qs = row["q"] if row is not None and row["q"] is not None else []
    out: list[float] = []
    for q in qs:
        if q is not None and q == q and (not out or q > out[-1]):
            out.append(float(q))
    return out


def bucket_expr(x: Column, bounds: Sequence[float]) -> Column:
    """Bucket index of the double ``x``: 0 below bounds[0], i for
    bounds[i-1] <= x < bounds[i].

    A binary search over one literal array: the index grows by each power of two, from
    the largest, for which the bound there isn't above ``x``. NULL order keys go to
    bucket 0.
    """
    if not bounds:
        return F.lit(0)
    steps = [2**i for i in reversed(range(len(bounds).bit_length()))]
    table = F.lit([float(b) for b in bounds])

    def move(at: Column, step: Column) -> Column:
        return F.when(F.get(table, at + step - 1) <= x, at + step).otherwise(at)

    return F.aggregate(F.lit(steps), F.lit(0), move)


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on keys with NULL matching NULL, keeping one copy of each key.

    With no keys the right side must be a one-row summary; it is attached to every
    left row by a constant key.
    """
    if not keys:
        one = F.lit(0)
        return left.withColumn("_spl_one", one).join(
            F.broadcast(right.withColumn("_spl_one", one)), on="_spl_one", how=how
        ).drop("_spl_one")
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, on=cond, how=how)
    return out.drop(*[f"_r_{k}" for k in keys])


def with_buckets(df: DataFrame, order_col: str, n_buckets: int | None = None) -> DataFrame:
    n = n_buckets or default_buckets(df)
    bounds = range_bounds(df, order_col, n)
    return df.withColumn(_BUCKET, bucket_expr(order_number(df, order_col), bounds))


#: Groups with more rows than this are cut into ranges; one task can order the others.
HEAVY_ROWS = 500_000


def previous_present(
    df: DataFrame,
    order_col: str,
    values: dict[str, Column],
    by: Sequence[str] = (),
    n_buckets: int | None = None,
    heavy_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """Add ``prev_<name>``: the value of the nearest earlier row (by ``order_col``,
    within ``by``) where the expression is not NULL.

    ``values`` maps an output name to an expression that is NULL where the row has
    no usable value. Neither a global order nor a group of more than ``heavy_rows`` rows
    lands in one task: these are cut into ranges, whose last values are carried over.
    Smaller groups stay whole and need no ranges and no summary.
    """
    by = list(by)
    vcols = {n: f"_spl_v_{n}" for n in values}
    heavy = None
    if by:
        heavy = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_spl_heavy")).where(F.col("_spl_heavy") > heavy_rows)
        if heavy.isEmpty():
            w = Window.partitionBy(*by).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
            d = df.withColumns({vcols[n]: e for n, e in values.items()})
            return d.withColumns({f"prev_{n}": F.last(c, ignorenulls=True).over(w) for n, c in vcols.items()}).drop(*vcols.values())
    d = with_buckets(df, order_col, n_buckets)
    if heavy is not None:
        d = _join_on(d, heavy, by).withColumn(_BUCKET, F.when(F.col("_spl_heavy").isNotNull(), F.col(_BUCKET)).otherwise(0))
    d = d.withColumns({vcols[n]: e for n, e in values.items()})
    w = Window.partitionBy(*by, _BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    cut = d if heavy is None else d.where(F.col("_spl_heavy").isNotNull())
    d = d.withColumns({f"_spl_in_{n}": F.last(vcols[n], ignorenulls=True).over(w) for n in values})
    last_in_bucket = cut.groupBy(*by, _BUCKET).agg(
        *[
            F.max_by(F.col(vcols[n]), F.when(F.col(vcols[n]).isNotNull(), F.col(order_col))).alias(f"_spl_last_{n}")
            for n in values
        ]
    )
    ws = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(
        *by, _BUCKET, *[F.last(f"_spl_last_{n}", ignorenulls=True).over(ws).alias(f"_spl_carry_{n}") for n in values]
    )
    if not by:
        carry = F.broadcast(carry)
    out = _join_on(d, carry, [*by, _BUCKET])
    out = out.withColumns(
        {f"prev_{n}": F.coalesce(F.col(f"_spl_in_{n}"), F.col(f"_spl_carry_{n}")) for n in values}
    )
    drop = [_BUCKET, "_spl_heavy", *vcols.values()] + [f"_spl_in_{n}" for n in values] + [f"_spl_carry_{n}" for n in values]
    return out.drop(*drop)


def running_sum(
    df: DataFrame,
    order_col: str,
    value: Column,
    out: str,
    by: Sequence[str] = (),
    inclusive: bool = False,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the group in order
    (the row itself too when ``inclusive``); 0 for the first row."""
    by = list(by)
    d = with_buckets(df, order_col, n_buckets).withColumn("_spl_val", value)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*by, _BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_spl_in", F.coalesce(F.sum("_spl_val").over(w), F.lit(0)))
    totals = d.groupBy(*by, _BUCKET).agg(F.sum("_spl_val").alias("_spl_tot"))
    ws = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select(*by, _BUCKET, F.coalesce(F.sum("_spl_tot").over(ws), F.lit(0)).alias("_spl_off"))
    if not by:
        offs = F.broadcast(offs)
    res = _join_on(d, offs, [*by, _BUCKET])
    return res.withColumn(out, F.col("_spl_off") + F.col("_spl_in")).drop(_BUCKET, "_spl_val", "_spl_in", "_spl_off")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    method: str = "linear",
    n_buckets: int | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles of the non-NULL values of ``value`` per group.

    ``method='linear'`` interpolates between closest ranks (the usual continuous
    percentile, a double); ``method='nearest'`` returns the smallest value with at
    least a share ``p`` of values at or below it, in the value's own type.

    Values are first counted per distinct value (a hot value becomes one row), then
    ranked by bucketed running sums; no group's values are buffered in one task.
    Returns one row per group with ``n`` and one column per probability.
    """
    by = list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_spl_c"))
    # The value counts are read three times (range bounds, ranks, totals):
    # materialize them once in the shared checkpoint folder, which also cuts the
    # lineage so a lost executor does not recompute the input scan.
    from spotless.session import shared_dir

    shared_dir(df.sparkSession)
    vc = vc.checkpoint()
    ranked = running_sum(vc, value, F.col("_spl_c"), "_spl_before", by=by, n_buckets=n_buckets)
    tot = vc.groupBy(*by).agg(F.sum("_spl_c").alias("n"))
    ranked = _join_on(ranked, tot, by)
    aggs = []
    for p, nm in zip(probs, names):
        if method == "nearest":
            rank = F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("n")))
            hit = (F.col("_spl_before") < rank) & (rank <= F.col("_spl_before") + F.col("_spl_c"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(nm))
        else:
            h = F.lit(p) * (F.col("n") - 1)
            r1 = F.floor(h) + 1
            r2 = F.least(r1 + 1, F.col("n"))
            hit1 = (F.col("_spl_before") < r1) & (r1 <= F.col("_spl_before") + F.col("_spl_c"))
            hit2 = (F.col("_spl_before") < r2) & (r2 <= F.col("_spl_before") + F.col("_spl_c"))
            aggs.append(F.max(F.when(hit1, F.col(value).cast("double"))).alias(f"_lo_{nm}"))
            aggs.append(F.max(F.when(hit2, F.col(value).cast("double"))).alias(f"_hi_{nm}"))
            aggs.append(F.first(h - F.floor(h)).alias(f"_fr_{nm}"))
    res = ranked.groupBy(*by).agg(F.first("n").alias("n"), *aggs)
    if method != "nearest":
        res = res.select(
            *by,
            "n",
            *[
                (F.col(f"_lo_{nm}") + F.col(f"_fr_{nm}") * (F.col(f"_hi_{nm}") - F.col(f"_lo_{nm}"))).alias(nm)
                for nm in names
            ],
        )
    return res


def lowest_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    take: Column,
    bucket: Column,
) -> DataFrame:
    """Keep, per group, the ``take`` rows lowest in ``order_cols``.

    ``take`` is an expression of the group size ``_spl_n``. ``bucket`` must be a
    coarse, order-compatible prefix of the order (for example the first hex digits
    of a hash that leads the order). Only buckets that can still hold one of the
    first ``take`` rows of their group are ranked, so a 1% sample of a huge group
    sorts about 1% of it, and no group is ranked in a single task.
    """
    by = list(by)
    d = df.withColumn(_BUCKET, bucket)
    counts = d.groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias("_spl_bn"))
    wg = Window.partitionBy(*by)
    ws = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *by,
        _BUCKET,
        F.sum("_spl_bn").over(wg).alias("_spl_n"),
        F.coalesce(F.sum("_spl_bn").over(ws), F.lit(0)).alias("_spl_off"),
    ).withColumn("_spl_take", take)
    useful = counts.where(F.col("_spl_off") < F.col("_spl_take"))
    d = _join_on(d, useful, [*by, _BUCKET], how="inner")
    w = Window.partitionBy(*by, _BUCKET).orderBy(*order_cols)
    d = d.withColumn("_spl_rank", F.col("_spl_off") + F.row_number().over(w))
    return d.where(F.col("_spl_rank") <= F.col("_spl_take")).drop(_BUCKET, "_spl_bn", "_spl_off", "_spl_rank")


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, out: str = "rank", spread: Column | None = None) -> DataFrame:
    """The ``k`` first rows of each group in ``order``, numbered 1..k in ``out``.

    Two rounds: rows are first ranked inside (group, spread) slices, keeping ``k``
    per slice, then the survivors (at most ``k`` x slices per group) are ranked per
    group. A group with millions of distinct values is never sorted in one task.
    """
    by = list(by)
    sp = spread if spread is not None else F.pmod(F.xxhash64(*[c for c in df.columns]), F.lit(64))
    d = df.withColumn("_spl_slice", sp)
    w1 = Window.partitionBy(*by, "_spl_slice").orderBy(*order)
    d = d.withColumn("_spl_r1", F.row_number().over(w1)).where(F.col("_spl_r1") <= k)
    w2 = Window.partitionBy(*by).orderBy(*order)
    return d.withColumn(out, F.row_number().over(w2)).where(F.col(out) <= k).drop("_spl_slice", "_spl_r1")
