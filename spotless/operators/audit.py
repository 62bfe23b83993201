"""Before-and-after metrics of a cleaning run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotless.functions.values import missing, qcol, sql_string
from spotless.operators.checks import flag
from spotless.operators.rules import Rule


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n_rows, n_missing (NULL or NaN), min, max and mean of present
    values as doubles. One scan, one row per column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        pv = F.when(~missing(qcol(c), dt), qcol(c).cast("double"))
        aggs += [
            F.count_if(missing(qcol(c), dt)).alias(f"m{i}"),
            F.min(pv).alias(f"lo{i}"),
            F.max(pv).alias(f"hi{i}"),
            F.avg(pv).alias(f"av{i}"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', m{i}, lo{i}, hi{i}, av{i}" for i, c in enumerate(cols))
    return wide.selectExpr("n_rows", f"stack({len(cols)}, {stack}) as (column_name, n_missing, min, max, mean)")


def compare_profiles(before: DataFrame, after: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The numeric summary of both tables side by side, one row per column."""
    b = numeric_summary(before, cols).select(
        "column_name", *[qcol(c).alias(f"{c}_before") for c in ("n_rows", "n_missing", "min", "max", "mean")]
    )
    a = numeric_summary(after, cols).select(
        "column_name", *[qcol(c).alias(f"{c}_after") for c in ("n_rows", "n_missing", "min", "max", "mean")]
    )
    j = b.join(a, "column_name", "full")
    return j.select(
        "column_name", "n_rows_before", "n_rows_after", "n_missing_before", "n_missing_after",
        "min_before", "min_after", "max_before", "max_after", "mean_before", "mean_after",
    )


def violation_counts(df: DataFrame, checks: Sequence[Rule]) -> DataFrame:
    """Rows violating each check, and the table's row count (one scan)."""
    d = df
    for i, r in enumerate(checks):
        d = flag(d, r, out=f"_v{i}")
    wide = d.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f"_v{i}")).alias(f"v{i}") for i in range(len(checks))])
    stack = ", ".join(f"{sql_string(r.name)}, v{i}" for i, r in enumerate(checks))
    return wide.selectExpr("rows", f"stack({len(checks)}, {stack}) as (check_name, violations)")


def violations_removed(before: DataFrame, after: DataFrame, checks: Sequence[Rule]) -> DataFrame:
    """Per check: violations before and after, the percentage removed
    (100 * (before - after) / before, NULL when there were none) and row counts."""
    b = violation_counts(before, checks).select(
        "check_name", F.col("violations").alias("violations_before"), F.col("rows").alias("rows_before")
    )
    a = violation_counts(after, checks).select(
        "check_name", F.col("violations").alias("violations_after"), F.col("rows").alias("rows_after")
    )
    j = b.join(a, "check_name", "full")
    pct = F.when(
        F.col("violations_before") > 0,
        F.lit(100.0) * (F.col("violations_before") - F.col("violations_after")) / F.col("violations_before"),
    )
    return j.select(
        "check_name", "violations_before", "violations_after", pct.alias("pct_removed"), "rows_before", "rows_after"
    )


def removal_report(tables: dict[str, tuple[DataFrame, DataFrame, Sequence[Rule]]]) -> DataFrame:
    """How many anomalies cleaning removed from each table, and from ``all`` together.

    ``tables`` maps a name to the table before and after cleaning and the checks that
    count as anomalies. Columns: table_name, rows_before, rows_dropped,
    violations_before, violations_after and pct_removed, NULL where there were none. A row
    that fails several checks counts once for each. Each table is read once.
    """
    parts = []
    for name, (before, after, checks) in tables.items():
        for df, is_before in ((before, True), (after, False)):
            d = df
            for i, r in enumerate(checks):
                d = flag(d, r, out=f"_v{i}")
            found = reduce(Column.__add__, [F.count_if(F.col(f"_v{i}")) for i in range(len(checks))])
            counted = d.agg(F.count(F.lit(1)).alias("rows"), found.alias("violations"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(is_before).alias("before"), "rows", "violations"))
    counts = reduce(DataFrame.unionByName, parts)
    counts = counts.withColumn("table_name", F.explode(F.array("table_name", F.lit("all"))))
    of = lambda column, before: F.sum(F.when(F.col("before") == before, F.col(column)))
    before, after = F.col("violations_before"), F.col("violations_after")
    return counts.groupBy("table_name").agg(
        of("rows", True).alias("rows_before"), (of("rows", True) - of("rows", False)).alias("rows_dropped"),
        of("violations", True).alias("violations_before"), of("violations", False).alias("violations_after"),
    ).withColumn("pct_removed", F.when(before > 0, F.lit(100.0) * (before - after) / before))
