"""Fit the fill values of rules on one table, and apply them to others unchanged.

A rule that fills gaps with a mean, median or mode learns its values from the table it is
fitted on. Saved with the rules, they stay as they are: a later delivery is cleaned by
what the first one taught, so a row's result never depends on what else was delivered
with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.functions.values import qcol
from spotless.operators.engine import CleaningRun, FrozenFill, apply_rules, fill_target
from spotless.operators.fixes import group_stat
from spotless.operators.rules import Rule, rules_from_table
from spotless.session import stored
from spotless.sources.rule_files import FITTED_FILE_SCHEMA, load_fitted, save_fitted

FITTED_FIXES = ("fill_mean", "fill_median", "fill_mode")


def fit_rules(df: DataFrame, rules: Sequence[Rule], key: str, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """``rules`` as the rows of a fitted rule file.

    Each fill learns from the rows of ``df`` as the rules before it leave them. With the
    fix parameter ``"otherwise": "all"``, a group without a value takes the statistic of
    all rows; without it, the gaps of such a group stay.
    """
    spark = df.sparkSession
    ordered = sorted(rules, key=lambda r: (r.step, r.name))
    out = spark.createDataFrame([{**r.to_row(), "fill_group": None, "fill_value": None} for r in ordered], FITTED_FILE_SCHEMA)
    fills: dict[str, FrozenFill] = {}
    for i, rule in enumerate(ordered):
        if rule.fix not in FITTED_FIXES:
            continue
        by, col = fill_target(rule)
        live = apply_rules(df, ordered[:i], key, lookups, fills).cleaned
        strategy = rule.fix.split("_", 1)[1]
        learned = group_stat(live, col, strategy, by)
        if by and rule.fix_params.get("otherwise") == "all":
            overall = group_stat(live, col, strategy).select(F.lit("{}").alias("fill_group"), F.col("_spl_fill").cast("string").alias("fill_value"))
        else:
            overall = spark.createDataFrame([], "fill_group string, fill_value string")
        group = F.to_json(F.struct(*[qcol(c) for c in by]), {"ignoreNullFields": "false"}) if by else F.lit("{}")
        learned = learned.select(group.alias("fill_group"), F.col("_spl_fill").cast("string").alias("fill_value"))
        learned = stored(learned.unionByName(overall).where("fill_value IS NOT NULL").withColumn("rule", F.lit(rule.name)), "fitted_fills")
        fills[rule.name] = frozen_fill(learned, rule, df)
        out = out.unionByName(learned, allowMissingColumns=True)
    return out


def frozen_fill(fitted: DataFrame, rule: Rule, df: DataFrame) -> FrozenFill:
    """The saved fill values of ``rule``, typed like the columns of ``df``."""
    by, col = fill_target(rule)
    own = fitted.where((F.col("rule") == rule.name) & F.col("fill_group").isNotNull())
    kind = df.schema[col].dataType
    if rule.fix == "fill_mode":
        value = F.col("fill_value").cast(kind)
    else:  # means and medians of integers may have a fraction until they are filled in
        value = F.col("fill_value").cast("double")
    everywhere = own.where("fill_group = '{}'").select(value.alias("v")).first()
    groups = own.where("fill_group != '{}'")
    shape = ", ".join(f"`{c.replace('`', '``')}` {df.schema[c].dataType.simpleString()}" for c in by)
    if by:
        values = groups.select(F.from_json("fill_group", shape).alias("g"), value.alias("fill")).select("g.*", "fill")
    else:
        values = own.select(value.alias("fill"))
    return FrozenFill(values, everywhere["v"] if everywhere and by else None)


def replay_rules(spark: SparkSession, path: str, df: DataFrame, key: str, lookups: dict[str, DataFrame] | None = None) -> CleaningRun:
    """Apply the rule file at ``path`` to ``df``, with its fill values as they were saved.

    Rules on columns that ``df`` doesn't have are left out, so one file can serve tables
    that share some columns.
    """
    fitted = load_fitted(spark, path)
    rules = [r for r in rules_from_table(fitted.where("fill_group IS NULL"), "rule") if {*r.columns, *r.fix_params.get("by", [])} <= {*df.columns}]
    fills = {r.name: frozen_fill(fitted, r, df) for r in rules if r.fix in FITTED_FIXES}
    return apply_rules(df, rules, key, lookups, fills)


def fit_and_save(df: DataFrame, rules: Sequence[Rule], key: str, path: str) -> None:
    """Fit ``rules`` on ``df`` and write them as a rule file; fails if ``path`` exists."""
    save_fitted(fit_rules(df, rules, key), path)
