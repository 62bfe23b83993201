"""The rule engine: apply accepted rules in step order and keep an audit trail.

One chain of projections applies every step. Before a step runs, the columns it
may change are snapshotted; a row dropped by a rule is only marked (``dropped at
step s``) and meets no later rule. From the single chain come:

* ``cleaned`` - the kept rows with their final values;
* ``changes`` - one row per changed cell (old and new value as text) and per
  dropped row;
* ``undo``    - one row per step and touched row with the typed before-image of
  the whole row, from which any step can be rolled back;
* ``impact``  - which rows each rule changed or dropped.

Row-local steps add no shuffle; a fill from group statistics or a deduplication
adds one aggregate and one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.dates import DEFAULT_DATE_FORMATS, parse_mixed_date
from spotless.functions.ordering import _join_on
from spotless.functions.values import missing, qcol, same_value, sql_string, sql_text
from spotless.operators import checks
from spotless.operators.fixes import abs_expr, clip_expr, group_stat, int_text_expr, text_expr
from spotless.operators.rules import Rule
from spotless.session import stored

DROPPED = "_spl_dropped_step"


@dataclass
class _Step:
    index: int
    rule: Rule
    touched: list[str]
    pre: dict[str, str]


@dataclass
class CleaningRun:
    """All outputs of one engine run; every member is a lazy DataFrame."""

    traced: DataFrame
    columns: list[str]
    key: str
    steps: list[_Step]
    base_columns: list[str]

    @property
    def cleaned(self) -> DataFrame:
        return self.cleaned_of(self.traced)

    def cleaned_of(self, traced: DataFrame) -> DataFrame:
        """The kept rows with their final values, taken from ``traced`` (the run's
        trace, possibly wrapped, e.g. observed)."""
        return traced.where(qcol(DROPPED).isNull()).select(*[qcol(c) for c in self.columns])

    def _value_after(self, i: int, c: str) -> Column:
        for s in self.steps[i + 1:]:
            if c in s.pre:
                return F.col(s.pre[c])
        return qcol(c)

    def _value_before(self, i: int, c: str) -> Column:
        for s in self.steps[i:]:
            if c in s.pre:
                return F.col(s.pre[c])
        return qcol(c)

    def _changed(self, s: _Step, c: str) -> Column:
        dt = self.traced.schema[c].dataType
        return ~same_value(F.col(s.pre[c]), self._value_after(s.index, c), dt)

    def _dropped_here(self, s: _Step) -> Column:
        return F.coalesce(qcol(DROPPED) == F.lit(s.index + 1), F.lit(False))

    def _updated_here(self, s: _Step) -> Column:
        out = F.lit(False)
        for c in s.touched:
            out = out | self._changed(s, c)
        return out & ~self._dropped_here(s)

    @property
    def changes(self) -> DataFrame:
        """step, rule, key, column_name, action, old_value, new_value."""
        items = []
        t = self.traced.schema
        for s in self.steps:
            for c in s.touched:
                dt = t[c].dataType
                items.append(
                    F.when(
                        self._changed(s, c) & ~self._dropped_here(s),
                        F.struct(
                            F.lit(s.rule.step).alias("step"),
                            F.lit(s.rule.name).alias("rule"),
                            F.lit(c).alias("column_name"),
                            F.lit("update").alias("action"),
                            sql_text(F.col(s.pre[c]), dt).alias("old_value"),
                            sql_text(self._value_after(s.index, c), dt).alias("new_value"),
                        ),
                    )
                )
            items.append(
                F.when(
                    self._dropped_here(s),
                    F.struct(
                        F.lit(s.rule.step).alias("step"),
                        F.lit(s.rule.name).alias("rule"),
                        F.lit(None).cast("string").alias("column_name"),
                        F.lit("delete").alias("action"),
                        F.lit(None).cast("string").alias("old_value"),
                        F.lit(None).cast("string").alias("new_value"),
                    ),
                )
            )
        d = self.traced.select(F.col(self.key), F.explode(F.array_compact(F.array(*items))).alias("_c"))
        return d.select(
            F.col("_c.step").cast("int").alias("step"), "_c.rule", F.col(self.key), "_c.column_name",
            "_c.action", "_c.old_value", "_c.new_value",
        )

    @property
    def impact(self) -> DataFrame:
        """step, rule, key, action ('update' or 'delete')."""
        items = []
        for s in self.steps:
            items.append(F.when(self._dropped_here(s), F.struct(F.lit(s.rule.step).alias("step"), F.lit(s.rule.name).alias("rule"), F.lit("delete").alias("action"))))
            items.append(F.when(self._updated_here(s), F.struct(F.lit(s.rule.step).alias("step"), F.lit(s.rule.name).alias("rule"), F.lit("update").alias("action"))))
        d = self.traced.select(F.col(self.key), F.explode(F.array_compact(F.array(*items))).alias("_c"))
        return d.select(F.col("_c.step").cast("int").alias("step"), "_c.rule", F.col(self.key), "_c.action")

    @property
    def undo(self) -> DataFrame:
        """step, seq (position in the run), key, before: the typed whole row as it
        was before the step, for every row the step changed or dropped."""
        items = []
        for s in self.steps:
            before = F.struct(*[self._value_before(s.index, c).alias(c) for c in self.base_columns])
            touched = self._dropped_here(s) | self._updated_here(s)
            items.append(
                F.when(
                    touched,
                    F.struct(F.lit(s.rule.step).alias("step"), F.lit(s.index + 1).alias("seq"), before.alias("before")),
                )
            )
        d = self.traced.select(F.col(self.key), F.explode(F.array_compact(F.array(*items))).alias("_u"))
        return d.select(
            F.col("_u.step").cast("int").alias("step"), F.col("_u.seq").cast("int").alias("seq"), F.col(self.key),
            F.col("_u.before").alias("before"),
        )

    def touched_rows(self) -> CleaningRun:
        """The run over the rows that a step changed or dropped; no others have changes or
        undo rows. For a stored trace: from a lazy one, each condition repeats all steps."""
        hit = qcol(DROPPED).isNotNull()
        for s in self.steps:
            for c in s.touched:
                hit = hit | self._changed(s, c)
        return replace(self, traced=self.traced.where(hit))

    def log_aggregates(self) -> list[Column]:
        """Counts behind the rule log, usable in an aggregate or an observation."""
        aggs = []
        for s in self.steps:
            aggs.append(F.count_if(self._updated_here(s)).alias(f"u{s.index}"))
            aggs.append(F.count_if(self._dropped_here(s)).alias(f"d{s.index}"))
        return aggs

    def log_rows(self, counts: dict) -> list[tuple]:
        """Rule log rows from observed counts (see ``log_aggregates``)."""
        return [(s.rule.step, s.rule.name, int(counts[f"u{s.index}"]), int(counts[f"d{s.index}"])) for s in self.steps]

    def rule_log(self) -> DataFrame:
        """Per rule: step, rule, rows_updated, rows_dropped, zeros included."""
        wide = self.traced.agg(*self.log_aggregates())
        stack = ", ".join(
            f"{s.rule.step}, {sql_string(s.rule.name)}, u{s.index}, d{s.index}" for s in self.steps
        )
        return wide.selectExpr(f"stack({len(self.steps)}, {stack}) as (step, rule, rows_updated, rows_dropped)").select(
            F.col("step").cast("int"), "rule", "rows_updated", "rows_dropped"
        )


def _touched(rule: Rule) -> list[str]:
    if rule.fix in (None, "drop", "dedupe"):
        return []
    if rule.fix == "swap":
        return list(rule.columns[:2])
    if rule.fix in ("standardize_dates", "coerce"):
        return []
    if rule.check == "dependency" and rule.fix.startswith("fill_m"):
        return [rule.columns[1]]
    return [rule.columns[0]]


@dataclass
class FrozenFill:
    """Fill values fitted before: one row per group in ``values`` (the group's columns
    and ``fill``), and the value for groups that have none."""

    values: DataFrame
    otherwise: Any = None


def fill_target(rule: Rule) -> tuple[list[str], str]:
    """The grouping columns and the filled column of a fill from group statistics."""
    if rule.check == "dependency":  # the second column follows from the first
        return [rule.columns[0]], rule.columns[1]
    return list(rule.fix_params.get("by", [])), rule.columns[0]


def _with_fill(d: DataFrame, rule: Rule, frozen: FrozenFill | None) -> DataFrame:
    """Append ``_spl_fill``, the frozen value of the row's group or else its statistic."""
    by, col = fill_target(rule)
    if frozen is not None:
        d = _join_on(d, frozen.values.withColumnRenamed("fill", "_spl_fill"), by)
        return d.withColumn("_spl_fill", F.coalesce("_spl_fill", F.lit(frozen.otherwise)))
    live, strategy = d.where(qcol(DROPPED).isNull()), rule.fix.split("_", 1)[1]
    d = _join_on(d, group_stat(live, col, strategy, by), by)
    if rule.fix_params.get("otherwise") == "all":
        d = _join_on(d, group_stat(live, col, strategy).withColumnRenamed("_spl_fill", "_spl_all"), [])
        d = d.withColumn("_spl_fill", F.coalesce("_spl_fill", "_spl_all")).drop("_spl_all")
    return d


def _apply_step(
    d: DataFrame, rule: Rule, key: str, lookups: dict[str, DataFrame] | None, seq: int, frozen: FrozenFill | None = None
) -> DataFrame:
    alive = qcol(DROPPED).isNull()
    fix = rule.fix
    fp = rule.fix_params or {}
    p = rule.params or {}
    cols = list(rule.columns)
    c0 = cols[0]
    dt = d.schema[c0].dataType
    if fix is None:
        return d
    if fix == "dedupe":
        keep = fp.get("keep", "first")
        agg = F.min(key) if keep == "first" else F.max(key)
        live = d.where(alive)
        kept = live.groupBy(*cols).agg(agg.alias("_spl_keep"))
        j = _join_on(d, kept, cols)
        dup = alive & F.col("_spl_keep").isNotNull() & (qcol(key) != F.col("_spl_keep"))
        return j.withColumn(DROPPED, F.when(dup, F.lit(seq)).otherwise(qcol(DROPPED))).drop("_spl_keep")
    if fix == "standardize_dates":
        out = fp.get("out", f"{c0}_date")
        return d.withColumn(out, parse_mixed_date(qcol(c0), tuple(fp.get("formats", DEFAULT_DATE_FORMATS))))
    if fix == "coerce":
        out = fp.get("out", f"{c0}_{fp.get('dtype', 'int')}")
        return d.withColumn(out, int_text_expr(qcol(c0), fp.get("dtype", "int")))
    # Verdict of the rule's own check on the current values. Checks across rows take a
    # missing value out of the comparison, so rows dropped before are hidden that way.
    across = cols if rule.check in ("unique", "dependency", "monotonic") else []
    d = d.withColumns({f"_spl_own_{i}": qcol(c) for i, c in enumerate(across)})
    d = d.withColumns({c: F.when(alive, qcol(c)) for c in across})
    d = checks.flag(d, rule, out="_spl_viol", lookups=lookups)
    d = d.withColumns({c: F.col(f"_spl_own_{i}") for i, c in enumerate(across)}).drop(*[f"_spl_own_{i}" for i in range(len(across))])
    viol = F.coalesce(F.col("_spl_viol"), F.lit(False)) & alive
    if fix == "drop":
        d = d.withColumn(DROPPED, F.when(viol, F.lit(seq)).otherwise(qcol(DROPPED)))
    elif fix == "abs":
        d = d.withColumn(c0, F.when(alive, abs_expr(qcol(c0), dt)).otherwise(qcol(c0)))
    elif fix == "clip":
        lo, hi = fp.get("lo", p.get("lo")), fp.get("hi", p.get("hi"))
        d = d.withColumn(c0, F.when(alive, clip_expr(qcol(c0), dt, lo, hi)).otherwise(qcol(c0)))
    elif fix == "null_value":
        d = d.withColumn(c0, F.when(viol, F.lit(None).cast(dt)).otherwise(qcol(c0)))
    elif fix == "fill_constant":
        gap = alive & missing(qcol(c0), dt)
        d = d.withColumn(c0, F.when(gap, F.lit(fp.get("value")).cast(dt)).otherwise(qcol(c0)))
    elif fix in ("fill_mean", "fill_median", "fill_mode"):
        c0 = fill_target(rule)[1]
        dt = d.schema[c0].dataType
        d = _with_fill(d, rule, frozen)
        gap = alive & missing(qcol(c0), dt)
        d = d.withColumn(c0, F.when(gap, F.col("_spl_fill").cast(dt)).otherwise(qcol(c0))).drop("_spl_fill")
    elif fix == "swap":
        l, r = qcol(cols[0]), qcol(cols[1])
        bad = alive & F.coalesce(r < l, F.lit(False))
        d = d.withColumns({cols[0]: F.when(bad, r).otherwise(l), cols[1]: F.when(bad, l).otherwise(r)})
    elif fix == "standardize_text":
        d = d.withColumn(c0, F.when(alive, text_expr(qcol(c0), fp.get("case"), fp.get("mapping"))).otherwise(qcol(c0)))
    else:
        raise ValueError(f"unknown fix {fix!r}")
    return d.drop("_spl_viol")


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    key: str,
    lookups: dict[str, DataFrame] | None = None,
    fills: dict[str, FrozenFill] | None = None,
) -> CleaningRun:
    """Apply ``rules`` in step order to the whole table.

    Fills from group statistics take them from this table, or, for the rules named in
    ``fills``, from values fitted before (see ``operators.fitted``).

    ``key`` must be a unique row key that no rule changes. Rules with no fix only
    report. Rules sharing a step number run in name order. Returns a ``CleaningRun`` whose members are lazy DataFrames.
    """
    ordered = sorted(rules, key=lambda r: (r.step, r.name))
    columns = list(df.columns)
    d = df.withColumn(DROPPED, F.lit(None).cast(T.IntegerType()))
    steps: list[_Step] = []
    for i, rule in enumerate(ordered):
        touched = _touched(rule)
        pre = {c: f"_spl_pre{i}_{c}" for c in touched}
        if pre:
            d = d.withColumns({name: qcol(c) for c, name in pre.items()})
        d = _apply_step(d, rule, key, lookups, i + 1, (fills or {}).get(rule.name))
        new_cols = [c for c in d.columns if c not in columns and not c.startswith("_spl_")]
        columns.extend(new_cols)
        steps.append(_Step(i, rule, touched, pre))
    return CleaningRun(traced=d, columns=columns, key=key, steps=steps, base_columns=list(df.columns))


LOG_SCHEMA = "step int, rule string, rows_updated bigint, rows_dropped bigint"


def export_run(run: CleaningRun, base: str) -> dict[str, str]:
    """Write a run: the cleaned table (fails if it exists), the rule log, the change log
    (appended) and the typed undo rows. Returns the paths of the four tables.

    The steps are applied once: their trace is stored, the rule log is counted on the way
    by an observation, and only touched rows are searched for changes."""
    spark = run.traced.sparkSession
    paths = {k: f"{base}/{k}" for k in ("cleaned", "changes", "undo", "rule_log")}
    obs = Observation("rule_log")
    run = replace(run, traced=stored(run.traced.observe(obs, *run.log_aggregates()), "trace"))
    run.cleaned.write.mode("errorifexists").parquet(paths["cleaned"])
    spark.createDataFrame(run.log_rows(obs.get), LOG_SCHEMA).coalesce(1).write.parquet(paths["rule_log"])
    touched = run.touched_rows()
    touched.changes.write.mode("append").parquet(paths["changes"])
    touched.undo.write.mode("errorifexists").parquet(paths["undo"])
    return paths


def read_changes(spark, path: str, key: str) -> DataFrame:
    """The change log written by ``export_run``."""
    return spark.read.parquet(path).select("step", "rule", key, "column_name", "action", "old_value", "new_value")


def read_undo(spark, path: str, key: str) -> DataFrame:
    """The undo rows written by ``export_run``."""
    return spark.read.parquet(path).select("step", "seq", key, "before")


def preview(run: CleaningRun, n: int = 20) -> DataFrame:
    """Before and after values of the first ``n`` changed or dropped rows (by key),
    one row per changed cell, or one row for a dropped row; nothing is written."""
    key = run.key
    t = run.traced
    touched_cols = sorted({c for s in run.steps for c in s.touched})
    first = {c: run._value_before(0, c) for c in touched_cols}
    changed_any = qcol(DROPPED).isNotNull()
    for c in touched_cols:
        changed_any = changed_any | ~same_value(first[c], qcol(c), t.schema[c].dataType)
    rows = t.where(changed_any).orderBy(key).limit(n)
    items = []
    for c in touched_cols:
        dt = t.schema[c].dataType
        items.append(
            F.when(
                qcol(DROPPED).isNull() & ~same_value(first[c], qcol(c), dt),
                F.struct(
                    F.lit(c).alias("column_name"), sql_text(first[c], dt).alias("old_value"),
                    sql_text(qcol(c), dt).alias("new_value"), F.lit(False).alias("dropped"),
                ),
            )
        )
    items.append(
        F.when(
            qcol(DROPPED).isNotNull(),
            F.struct(
                F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("old_value"),
                F.lit(None).cast("string").alias("new_value"), F.lit(True).alias("dropped"),
            ),
        )
    )
    return rows.select(qcol(key), F.explode(F.array_compact(F.array(*items))).alias("_p")).select(
        key, "_p.column_name", "_p.old_value", "_p.new_value", "_p.dropped"
    )


def rollback(cleaned: DataFrame, undo: DataFrame, key: str, to_step: int = 0) -> DataFrame:
    """Restore the table as it was after step ``to_step`` (0: before cleaning).

    Rows touched by a later step come back from their earliest later before-image,
    dropped rows included; the rest are the cleaned rows. One shuffle on the key.
    """
    later = undo.where(F.col("step") > F.lit(to_step))
    first_images = later.groupBy(key).agg(F.min_by(F.col("before"), F.col("seq")).alias("before"))
    restored = first_images.select("before.*")
    cols = restored.columns
    kept = cleaned.join(first_images.select(key), on=key, how="left_anti").select(*[qcol(c) for c in cols])
    return kept.unionByName(restored)
