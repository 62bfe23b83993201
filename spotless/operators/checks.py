"""Checks: append a boolean verdict per row.

``true`` is a violation, ``false`` a pass and NULL means the rule does not apply
(a value it needs is missing). Row-local checks are plain expressions; checks that
compare rows (unique, dependency, monotonic, allowed-from-a-table) add one
aggregate and one join, or a bucketed window, and never gather a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.ordering import _join_on, previous_present
from spotless.functions.values import missing, present, qcol, sql_string
from spotless.operators.rules import Rule


def _dtype(df: DataFrame, c: str):
    return df.schema[c].dataType


def _lit_as(v: Any, dt) -> Column:
    return F.lit(v).cast(dt)


def not_null_expr(df: DataFrame, col: str, placeholders: Sequence[str] = ()) -> Column:
    return missing(qcol(col), _dtype(df, col), tuple(placeholders))


def non_negative_expr(df: DataFrame, col: str) -> Column:
    c = qcol(col)
    return F.when(present(c, _dtype(df, col)), c < 0)


def bound(v: Any, dt) -> Column:
    """A bound to compare a column with: numbers compare as numbers (no truncation
    of 0.5 for an integer column); other bounds take the column's type."""
    if isinstance(v, (int, float)) and not isinstance(v, bool) and isinstance(dt, T.NumericType):
        return F.lit(v)
    return _lit_as(v, dt)


def range_expr(df: DataFrame, col: str, lo: Any = None, hi: Any = None) -> Column:
    c = qcol(col)
    dt = _dtype(df, col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < bound(lo, dt))
    if hi is not None:
        bad = bad | (c > bound(hi, dt))
    return F.when(present(c, dt), bad)


def order_expr(df: DataFrame, left: str, right: str, strict: bool = True) -> Column:
    l, r = qcol(left), qcol(right)
    ok = (l < r) if strict else (l <= r)
    return F.when(present(l, _dtype(df, left)) & present(r, _dtype(df, right)), ~ok)


def format_expr(df: DataFrame, col: str, regex: str) -> Column:
    c = qcol(col)
    return F.when(present(c, _dtype(df, col)), ~c.rlike(rf"^(?:{regex})\z"))


def allowed_expr(df: DataFrame, col: str, values: Sequence[Any]) -> Column:
    c = qcol(col)
    return F.when(present(c, _dtype(df, col)), ~c.isin(list(values)))


def check_not_null(df: DataFrame, col: str, placeholders: Sequence[str] = (), out: str = "violation") -> DataFrame:
    """Flag missing values: NULL, NaN and the given placeholder strings. Never NULL."""
    return df.withColumn(out, not_null_expr(df, col, placeholders))


def check_non_negative(df: DataFrame, col: str, out: str = "violation") -> DataFrame:
    """Flag values below zero (-0.0 is not)."""
    return df.withColumn(out, non_negative_expr(df, col))


def check_range(df: DataFrame, col: str, lo: Any = None, hi: Any = None, out: str = "violation") -> DataFrame:
    """Flag values outside the inclusive bounds; a missing bound is open."""
    return df.withColumn(out, range_expr(df, col, lo, hi))


def check_order(df: DataFrame, left: str, right: str, strict: bool = True, out: str = "violation") -> DataFrame:
    """Flag rows where ``left`` is not before ``right`` (or not at most, if not strict)."""
    return df.withColumn(out, order_expr(df, left, right, strict))


def check_format(df: DataFrame, col: str, regex: str, out: str = "violation") -> DataFrame:
    """Flag values that do not wholly match ``regex``."""
    return df.withColumn(out, format_expr(df, col, regex))


def check_allowed(
    df: DataFrame,
    col: str,
    values: Sequence[Any] | None = None,
    lookup: DataFrame | None = None,
    lookup_col: str | None = None,
    out: str = "violation",
) -> DataFrame:
    """Flag values outside an allowed list, or absent from a lookup table's column.

    A lookup table is reduced to its distinct values and joined; the join strategy
    is left to adaptive execution, which broadcasts it when it is measured small.
    """
    if lookup is None:
        return df.withColumn(out, allowed_expr(df, col, values or []))
    lc = lookup_col or col
    known = lookup.select(qcol(lc).alias("_spl_known")).where(F.col("_spl_known").isNotNull()).distinct()
    known = known.withColumn("_spl_hit", F.lit(True))
    j = df.join(known, df[col] == known["_spl_known"], "left")
    c = qcol(col)
    return j.withColumn(
        out, F.when(present(c, _dtype(df, col)), F.col("_spl_hit").isNull())
    ).drop("_spl_known", "_spl_hit")


def check_unique(df: DataFrame, cols: Sequence[str], out: str = "violation", count_col: str | None = None) -> DataFrame:
    """Flag every row whose key occurs more than once, the first one included.

    Counts per key are aggregated map-side, then joined back; a hot key costs one
    partial count per task, and adaptive execution splits a skewed join partition.
    Rows with a missing key column are not judged.
    """
    cols = list(cols)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_spl_n"))
    j = _join_on(df, counts, cols)
    applies = F.lit(True)
    for c in cols:
        applies = applies & present(qcol(c), _dtype(df, c))
    j = j.withColumn(out, F.when(applies, F.col("_spl_n") > 1))
    if count_col:
        return j.withColumnRenamed("_spl_n", count_col)
    return j.drop("_spl_n")


def commonest(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Per ``lhs`` value, the commonest ``rhs`` value; ties to the smallest value.

    Rows missing either value are left out. One row per lhs value.
    """
    d = df.where(present(qcol(lhs), _dtype(df, lhs)) & present(qcol(rhs), _dtype(df, rhs)))
    pair = d.groupBy(lhs, rhs).agg(F.count(F.lit(1)).alias("_spl_n"))
    return pair.groupBy(lhs).agg(
        F.min_by(qcol(rhs), F.struct(-F.col("_spl_n"), qcol(rhs))).alias("_spl_mode"),
        F.max("_spl_n").alias("_spl_mode_n"),
        F.sum("_spl_n").alias("_spl_group_n"),
    )


def check_dependency(df: DataFrame, lhs: str, rhs: str, out: str = "violation") -> DataFrame:
    """Flag rows whose ``rhs`` differs from the commonest ``rhs`` of their ``lhs``."""
    modes = commonest(df, lhs, rhs).select(lhs, "_spl_mode")
    j = _join_on(df, modes, [lhs])
    applies = present(qcol(lhs), _dtype(df, lhs)) & present(qcol(rhs), _dtype(df, rhs))
    return j.withColumn(out, F.when(applies, qcol(rhs) != F.col("_spl_mode"))).drop("_spl_mode")


def check_conflict(df: DataFrame, lhs: str, rhs: str, ignore: Sequence[Any] = (), out: str = "violation") -> DataFrame:
    """Flag all rows of an ``lhs`` value that comes with several ``rhs`` values, those
    without one included. ``lhs`` values in ``ignore`` stand for no one thing and aren't judged."""
    judged = present(qcol(lhs), _dtype(df, lhs)) & ~qcol(lhs).isin(list(ignore))
    # Only the values in conflict come back to the rows, so an ignored hot one costs nothing.
    found = df.where(judged).groupBy(lhs).agg(F.min(rhs).alias("_spl_low"), F.max(rhs).alias("_spl_high")).where("_spl_low < _spl_high")
    j = _join_on(df, found.select(lhs, F.lit(True).alias("_spl_conflict")), [lhs])
    return j.withColumn(out, F.when(judged, F.col("_spl_conflict").isNotNull())).drop("_spl_conflict")


def check_order_with(
    df: DataFrame, key: str, right: str, lookup: DataFrame, lookup_key: str, left: str, strict: bool = True, out: str = "violation"
) -> DataFrame:
    """Flag rows whose ``right`` isn't after ``left`` of the row's ``key`` in another table.

    A key that repeats there counts with its least value. NULL where either value, or the
    key itself, is missing. One join on the key.
    """
    known = lookup.where(present(qcol(left), _dtype(lookup, left))).groupBy(qcol(lookup_key).alias("_spl_key")).agg(F.min(left).alias("_spl_left"))
    j = df.join(known, qcol(key) == F.col("_spl_key"), "left")
    return j.withColumn(out, order_expr(j, "_spl_left", right, strict)).drop("_spl_key", "_spl_left")


def check_monotonic(
    df: DataFrame,
    col: str,
    order_by: str,
    by: Sequence[str] = (),
    increasing: bool = True,
    strict: bool = False,
    out: str = "violation",
    n_buckets: int | None = None,
) -> DataFrame:
    """Flag a row whose value steps the wrong way from the previous present value of
    its group, in ``order_by`` order. NULL for missing values and for the first
    present value of a group."""
    c = qcol(col)
    dt = _dtype(df, col)
    pv = F.when(present(c, dt), c)
    d = previous_present(df, order_by, {"_spl_m": pv}, by=by, n_buckets=n_buckets)
    prev = F.col("prev__spl_m")
    if increasing:
        bad = (c <= prev) if strict else (c < prev)
    else:
        bad = (c >= prev) if strict else (c > prev)
    return d.withColumn(out, F.when(present(c, dt) & prev.isNotNull(), bad)).drop("prev__spl_m")


def check_previous_row(df: DataFrame, col: str, order_by: str, out: str = "violation", n_buckets: int | None = None) -> DataFrame:
    """Flag rows whose value is below the value of the immediately previous row in
    ``order_by`` order over the whole table; NULL for the first row. Exact whatever
    the partitioning: the order is cut into ranges and the last row of each range is
    carried to the next."""
    marker = F.struct(qcol(col).alias("v"))
    d = previous_present(df, order_by, {"_spl_r": marker}, n_buckets=n_buckets)
    prev = F.col("prev__spl_r.v")
    return d.withColumn(
        out, F.when(F.col("prev__spl_r").isNotNull(), F.coalesce(qcol(col) < prev, F.lit(False)))
    ).drop("prev__spl_r")


def flag(df: DataFrame, rule: Rule, out: str = "violation", lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Append the verdict of ``rule`` as column ``out``."""
    p = rule.params
    cols = list(rule.columns)
    ch = rule.check
    if ch == "not_null":
        return df.withColumn(out, not_null_expr(df, cols[0], p.get("placeholders", ())))
    if ch == "non_negative":
        return df.withColumn(out, non_negative_expr(df, cols[0]))
    if ch == "range":
        return df.withColumn(out, range_expr(df, cols[0], p.get("lo"), p.get("hi")))
    if ch == "order" and "lookup" in p:
        other = (lookups or {})[p["lookup"]]
        return check_order_with(df, cols[0], cols[1], other, p["lookup_key"], p["lookup_column"], bool(p.get("strict", True)), out)
    if ch == "order":
        return df.withColumn(out, order_expr(df, cols[0], cols[1], bool(p.get("strict", True))))
    if ch == "format":
        return df.withColumn(out, format_expr(df, cols[0], p["regex"]))
    if ch == "allowed":
        if "lookup" in p and lookups and p["lookup"] in lookups:
            return check_allowed(df, cols[0], lookup=lookups[p["lookup"]], lookup_col=p.get("lookup_column"), out=out)
        return df.withColumn(out, allowed_expr(df, cols[0], p.get("values", [])))
    if ch == "unique":
        return check_unique(df, cols, out=out)
    if ch == "dependency" and p.get("conflict"):
        return check_conflict(df, cols[0], cols[1], p.get("ignore", ()), out)
    if ch == "dependency":
        return check_dependency(df, cols[0], cols[1], out=out)
    if ch == "monotonic":
        order_by = p.get("order_by") or []
        if isinstance(order_by, str):
            order_by = [order_by]
        return check_monotonic(
            df, cols[0], order_by[0], by=p.get("by", []), increasing=bool(p.get("increasing", True)),
            strict=bool(p.get("strict", False)), out=out,
        )
    raise ValueError(f"unknown check {ch!r}")


def validate(df: DataFrame, rules: Sequence[Rule], lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate a rule set and report per rule: n_rows, n_applicable, n_violations.

    All verdicts are appended to the same rows and counted in one aggregate, so
    row-local rules cost a single scan; each cross-row rule adds its own shuffle. Rules
    of uniqueness are read off the counts of their keys, which never return to the rows.
    """
    reports = []
    own = [r for r in rules if r.check != "unique"]
    if own:
        d = df
        for i, r in enumerate(own):
            d = flag(d, r, out=f"_spl_v{i}", lookups=lookups)
        counts = [c for i in range(len(own)) for c in (F.count(f"_spl_v{i}").alias(f"a{i}"), F.count_if(F.col(f"_spl_v{i}")).alias(f"v{i}"))]
        stack = ", ".join(f"{sql_string(r.name)}, a{i}, v{i}" for i, r in enumerate(own))
        wide = d.agg(F.count(F.lit(1)).alias("n_rows"), *counts)
        reports.append(wide.selectExpr("n_rows", f"stack({len(own)}, {stack}) as (rule_id, n_applicable, n_violations)"))
    for r in rules:
        if r.check == "unique":
            keys = df.groupBy(*[qcol(c) for c in r.columns]).agg(F.count(F.lit(1)).alias("_spl_n"))
            applies = reduce(Column.__and__, [present(qcol(c), _dtype(df, c)) for c in r.columns])
            total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_spl_n"))), F.lit(0))
            reports.append(keys.agg(
                total(F.lit(True)).alias("n_rows"), F.lit(r.name).alias("rule_id"), total(applies).alias("n_applicable"),
                total(applies & (F.col("_spl_n") > 1)).alias("n_violations"),
            ))
    return reduce(DataFrame.unionByName, reports).select("rule_id", "n_rows", "n_applicable", "n_violations")
