"""Fixes: DataFrame-to-DataFrame repairs that keep each column's type.

Row-local fixes are single projections (no shuffle). Fills from group statistics
aggregate once and join the small per-group table back; deduplication aggregates
with map-side partial aggregation, so a hot key never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.dates import DEFAULT_DATE_FORMATS, parse_mixed_date
from spotless.functions.ordering import _join_on, exact_quantiles
from spotless.functions.values import qcol, collapse_ws, is_float, is_integral, missing, present, trim_ws


def _dt(df: DataFrame, c: str) -> T.DataType:
    return df.schema[c].dataType


def abs_expr(c: Column, dt: T.DataType) -> Column:
    """Absolute value of negatives in the column's own type; the integer minimum,
    which has no absolute value in its type, becomes NULL."""
    if is_integral(dt):
        return F.when(c < 0, F.try_subtract(F.lit(0).cast(dt), c).cast(dt)).otherwise(c)
    return F.when(c < 0, (-c).cast(dt)).otherwise(c)


def clip_expr(c: Column, dt: T.DataType, lo: Any = None, hi: Any = None) -> Column:
    """Move values outside [lo, hi] to the nearer bound; NULL and NaN stay."""
    out = F.when(c.isNull(), c)
    if is_float(dt):
        out = out.when(F.isnan(c), c)
    num = isinstance(dt, T.NumericType)
    if lo is not None:
        out = out.when(c < (F.lit(lo) if num else F.lit(lo).cast(dt)), F.lit(lo).cast(dt))
    if hi is not None:
        out = out.when(c > (F.lit(hi) if num else F.lit(hi).cast(dt)), F.lit(hi).cast(dt))
    return out.otherwise(c)


def text_expr(c: Column, case: str | None = None, mapping: dict[str, str] | None = None) -> Column:
    """Trim, collapse inner white space, change case, then map known variants."""
    v = collapse_ws(c)
    if case == "lower":
        v = F.lower(v)
    elif case == "upper":
        v = F.upper(v)
    if mapping:
        m = F.when(v.isNull(), v)
        for k, val in mapping.items():
            m = m.when(v == F.lit(k), F.lit(val))
        v = m.otherwise(v)
    return v


def int_text_expr(c: Column, dtype: str = "int") -> Column:
    """Text to an integer type when the trimmed text is an optional sign and digits
    that fit the type; anything else gives NULL."""
    v = trim_ws(c)
    return F.when(v.rlike(r"^[+-]?\d+$"), (v).try_cast(dtype))


def abs_negatives(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace negative values by their absolute value, keeping each column's type."""
    return df.withColumns({c: abs_expr(qcol(c), _dt(df, c)) for c in cols})


def clip(df: DataFrame, col: str, lo: Any = None, hi: Any = None) -> DataFrame:
    """Clip into [lo, hi]; missing values stay missing. Idempotent."""
    return df.withColumn(col, clip_expr(qcol(col), _dt(df, col), lo, hi))


def fix_order(df: DataFrame, left: str, right: str, action: str = "swap") -> DataFrame:
    """Repair rows whose ``right`` precedes ``left``.

    ``swap`` exchanges the two values, ``null`` clears ``right``, ``drop`` removes the
    row. Equal values cannot be repaired by a swap and stay.
    """
    l, r = qcol(left), qcol(right)
    bad = F.coalesce(r < l, F.lit(False))
    if action == "drop":
        return df.where(~F.coalesce(~(l < r), F.lit(False)))
    if action == "null":
        return df.withColumn(right, F.when(bad, F.lit(None).cast(_dt(df, right))).otherwise(r))
    return df.withColumns({left: F.when(bad, r).otherwise(l), right: F.when(bad, l).otherwise(r)})


def drop_nulls(df: DataFrame, cols: Sequence[str], how: str = "any", placeholders: Sequence[str] = ()) -> DataFrame:
    """Drop rows with missing values (NULL, NaN, listed placeholders) in ``cols``."""
    flags = [missing(qcol(c), _dt(df, c), tuple(placeholders)) for c in cols]
    if how == "all":
        cond = flags[0]
        for f in flags[1:]:
            cond = cond & f
    else:
        cond = flags[0]
        for f in flags[1:]:
            cond = cond | f
    return df.where(~cond)


def group_stat(df: DataFrame, col: str, strategy: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group, the statistic used to fill: mean, median (exact) or mode of the
    present values (mode ties to the smallest value). Column ``_spl_fill``."""
    by = list(by)
    dt = _dt(df, col)
    pv = F.when(present(qcol(col), dt), qcol(col))
    d = df.select(*by, pv.alias("_spl_x"))
    if strategy == "mean":
        return d.groupBy(*by).agg(F.avg("_spl_x").alias("_spl_fill"))
    if strategy == "median":
        q = exact_quantiles(d, "_spl_x", [0.5], by=by, names=["_spl_fill"])
        return q.select(*by, "_spl_fill")
    if strategy == "mode":
        counts = d.where(F.col("_spl_x").isNotNull()).groupBy(*by, "_spl_x").agg(F.count(F.lit(1)).alias("_spl_n"))
        return counts.groupBy(*by).agg(
            F.min_by(F.col("_spl_x"), F.struct(-F.col("_spl_n"), F.col("_spl_x"))).alias("_spl_fill")
        )
    raise ValueError(f"unknown fill strategy {strategy!r}")


def fill_nulls(
    df: DataFrame, col: str, strategy: str = "constant", value: Any = None, by: Sequence[str] = ()
) -> DataFrame:
    """Fill missing values (NULL, NaN) with a constant or a group statistic.

    Groups with no present value keep their gaps. A NULL group key is a group.
    """
    dt = _dt(df, col)
    c = qcol(col)
    gap = missing(c, dt)
    if strategy == "constant":
        return df.withColumn(col, F.when(gap, F.lit(value).cast(dt)).otherwise(c))
    stats = group_stat(df, col, strategy, by)
    j = _join_on(df, stats, list(by))
    return j.withColumn(col, F.when(gap, F.col("_spl_fill").cast(dt)).otherwise(c)).drop("_spl_fill")


def standardize_text(df: DataFrame, cols: dict[str, dict[str, Any]]) -> DataFrame:
    """Normalize white space, case and known variants; ``cols`` maps a column to its
    options ``case`` ('lower' / 'upper') and ``mapping`` (variant to value)."""
    return df.withColumns(
        {c: text_expr(qcol(c), o.get("case"), o.get("mapping")) for c, o in cols.items()}
    )


def standardize_dates(df: DataFrame, col: str, out: str, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Parse mixed-format date text into a new date column; no fit gives NULL."""
    return df.withColumn(out, parse_mixed_date(qcol(col), tuple(formats)))


def coerce_type(df: DataFrame, col: str, out: str, dtype: str = "int") -> tuple[DataFrame, DataFrame]:
    """Convert integer text into ``out``; returns the table and the log of present
    raw values that became NULL (column, row values)."""
    res = df.withColumn(out, int_text_expr(qcol(col), dtype))
    log = res.where(qcol(col).isNotNull() & qcol(out).isNull())
    return res, log


def drop_duplicates(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Keep, from each set of records equal in ``cols``, the one with the lowest key.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. ``min_by`` is
    partially aggregated before the shuffle, so repeated records collapse map-side.
    """
    others = [c for c in df.columns]
    best = df.groupBy(*[qcol(c) for c in cols]).agg(
        F.min_by(F.struct(*[qcol(c) for c in others]), qcol(key)).alias("_spl_row")
    )
    return best.select("_spl_row.*")
