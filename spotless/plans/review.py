"""Jobs of the discover-and-review flow: merge proposals, score and trial them,
apply reviewer decisions, save and replay the accepted rules."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.values import same_value
from spotless.operators import discover as D
from spotless.operators import fixes, refine
from spotless.operators import review as R
from spotless.operators.checks import flag
from spotless.operators.engine import apply_rules as run_rules
from spotless.operators.engine import export_run
from spotless.operators.fitted import fit_and_save, replay_rules
from spotless.operators.rules import CROSS_ROW_CHECKS, Rule, rules_from_table
from spotless.plans.deliveries import split_deliveries
from spotless.plans.sampling import zone_sample
from spotless.session import run_dir
from spotless.sources.rule_files import load_rules, save_rules
from spotless.sources.tables import read_table

TARGET_TABLES = ["trips", "riders", "payments"]
TABLE_KEYS = {"trips": "record_id", "payments": "payment_id"}
ROW_ID = "row_id"


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in TARGET_TABLES}


def _inputs(spark: SparkSession, data_dir: str):
    tables = _tables(spark, data_dir)
    proposals = read_table(spark, data_dir, "rule_proposals")
    catalog = R.column_catalog(spark, tables)
    return tables, proposals, catalog


def merge_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic and model proposals combined into one rule list, invalid ones marked."""
    _, proposals, catalog = _inputs(spark, data_dir)
    return R.merge_proposals(proposals, catalog)


def rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all proposing sources behind each valid rule."""
    _, proposals, catalog = _inputs(spark, data_dir)
    return R.rule_agreement(proposals, catalog)


def rival_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows judged differently by rival rules on the same columns."""
    tables, proposals, catalog = _inputs(spark, data_dir)
    return R.rival_disagreement(proposals, catalog, tables)


def score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, consistency, agreement and confidence of each valid rule."""
    tables, proposals, catalog = _inputs(spark, data_dir)
    return R.score_rules(proposals, catalog, tables)


def review_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reviewer decision per valid rule, edited rules re-scored."""
    tables, proposals, catalog = _inputs(spark, data_dir)
    decisions = read_table(spark, data_dir, "rule_decisions")
    return R.review_rules(proposals, decisions, catalog, tables)


def accepted_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, proposals, catalog = _inputs(spark, data_dir)
    decisions = read_table(spark, data_dir, "rule_decisions")
    return R.approve_rules(proposals, decisions, catalog)


def approve_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted rule set, saved as a JSON rule file and returned as read back."""
    path = f"{run_dir(spark, 'approve_rules')}/rules"
    save_rules(accepted_rules(spark, data_dir), path)
    return load_rules(spark, path)


def _rules_for(rule_table: DataFrame, table: str) -> list[Rule]:
    """The rules of one target table, with readable unique names."""
    rules = rules_from_table(rule_table.where(F.col("target_table") == table))
    seen: dict[str, int] = {}
    for r in rules:
        base = re.sub(r"[^A-Za-z0-9_]", "_", f"{r.check}_{'_'.join(r.columns)}")
        seen[base] = seen.get(base, 0) + 1
        r.name = base if seen[base] == 1 else f"{base}_{seen[base]}"
    return rules


def keyed(spark: SparkSession, df: DataFrame, table: str, base: str) -> tuple[DataFrame, str]:
    """The table with a unique row key: its own key, or for tables without one a
    generated ``row_id`` written once so that every later read sees the same ids."""
    if table in TABLE_KEYS:
        return df, TABLE_KEYS[table]
    path = f"{base}/{table}_keyed"
    df.withColumn(ROW_ID, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), ROW_ID


def apply_rule_table(spark: SparkSession, tables: dict[str, DataFrame], rule_table: DataFrame, job: str) -> DataFrame:
    """Apply an accepted rule table to every table it names, writing per table the
    cleaned table, change log and undo rows; returns the per-rule log of all."""
    base = run_dir(spark, job)
    logs = []
    names = [r["target_table"] for r in rule_table.select("target_table").distinct().collect()]
    for t in sorted(names):
        if t not in tables:
            continue
        rules = _rules_for(rule_table, t)
        df, key = keyed(spark, tables[t], t, base)
        run = run_rules(df, rules, key)
        paths = export_run(run, f"{base}/{t}")
        logs.append(spark.read.parquet(paths["rule_log"]).select(F.lit(t).alias("table_name"), "*"))
    out = logs[0]
    for lg in logs[1:]:
        out = out.unionByName(lg)
    return out


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the accepted rules to trips, riders and payments in step order; the
    cleaned tables, change logs and undo rows are written, the rule log returned."""
    return apply_rule_table(spark, _tables(spark, data_dir), accepted_rules(spark, data_dir), "apply_rules")


def replay_saved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the accepted rules of each table with the fill values they learn from its first
    delivery, then clean the later ones from the saved file; returns the replay's rule log.

    Trips arrive month by month. Riders and payments are single exports, which the saved
    file cleans as a whole."""
    base = run_dir(spark, "replay_saved_rules")
    save_rules(accepted_rules(spark, data_dir), f"{base}/accepted")
    accepted = load_rules(spark, f"{base}/accepted")
    logs = []
    for t, table in _tables(spark, data_dir).items():
        rules = _rules_for(accepted, t)
        if not rules:
            continue
        df, key = keyed(spark, table, t, base)
        first, later = split_deliveries(df) if t == "trips" else (df, df)
        fit_and_save(first, rules, key, f"{base}/{t}_rules")
        paths = export_run(replay_rules(spark, f"{base}/{t}_rules", later, key), f"{base}/{t}")
        logs.append(spark.read.parquet(paths["rule_log"]).select(F.lit(t).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, logs)


# Candidate fare fixes tried on the sample before the whole table: name -> fix.
FARE_TRIALS = {
    "fare_abs": ("abs", None, None),
    "fare_clip_200": ("clip", 0, 200),
    "fare_clip_1": ("clip", 0, 1),
}


def trial_rules(spark: SparkSession, data_dir: str, max_impact: float = 0.1) -> DataFrame:
    """Each fare fix's weighted share of changed rows on the zone sample and its
    share on the whole table; fixes above ``max_impact`` on the sample are blocked."""
    t = read_table(spark, data_dir, "trips")
    s = zone_sample(t)
    dt = t.schema["fare"].dataType

    def changed(kind, lo, hi):
        c = F.col("fare")
        new = fixes.abs_expr(c, dt) if kind == "abs" else fixes.clip_expr(c, dt, lo, hi)
        return ~same_value(c, new, dt)

    sa = s.agg(
        *[(F.sum(F.when(changed(*v), F.col("sample_weight")).otherwise(0.0)) / F.sum("sample_weight")).alias(k) for k, v in FARE_TRIALS.items()]
    )
    ta = t.agg(*[(F.count_if(changed(*v)) / F.count(F.lit(1))).alias(k) for k, v in FARE_TRIALS.items()])
    body = ", ".join(f"'{k}', `{k}`" for k in FARE_TRIALS)
    sr = sa.selectExpr(f"stack({len(FARE_TRIALS)}, {body}) as (rule, sample_rate)")
    tr = ta.selectExpr(f"stack({len(FARE_TRIALS)}, {body}) as (rule, table_rate)")
    return sr.join(tr, "rule").select("rule", "sample_rate", "table_rate", (F.col("sample_rate") > max_impact).alias("blocked"))


# Rules whose support is followed file by file as landing files arrive.
REFINED_RULES = [
    Rule("fare_non_negative", "non_negative", ("fare",)),
    Rule("fare_max_200", "range", ("fare",), {"hi": 200}),
    Rule("start_before_end", "order", ("start_time", "end_time"), {"strict": True}),
]


# Trips columns whose value ranges are learned as files arrive.
RANGE_COLUMNS = ["fare", "distance_km", "tip_amount", "pickup_lat", "pickup_lon"]


def _landed(trips: DataFrame) -> list[DataFrame]:
    """The trips as two calls see them: the files there halfway through, then all files."""
    epoch = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    middle = trips.agg(((F.min(epoch) + F.max(epoch)) / 2).alias("t")).first()["t"]
    half = trips.where(epoch <= F.lit(middle)).agg(F.max("source_file")).first()[0]
    return [trips.where(F.col("source_file") <= F.lit(half)), trips]


def refine_rules(spark: SparkSession, data_dir: str, min_support: float = 0.95) -> DataFrame:
    """Per landing file (in name order), cumulative support of each rule over that
    file and all earlier ones; a rule is retired from the first file after which its
    support falls below ``min_support``. The second call reads the files that are new."""
    state = f"{run_dir(spark, 'refine_rules')}/state"
    for trips in _landed(read_table(spark, data_dir, "trips")):
        found = refine.refine_rules(trips, state, REFINED_RULES, min_support=min_support)
    return found.withColumnRenamed("file", "source_file")


def refine_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file (in name order), the bounds that 98 % of the values so far keep,
    and the file's own values outside the bounds before it, learned in two calls."""
    state = f"{run_dir(spark, 'refine_ranges')}/state"
    for trips in _landed(read_table(spark, data_dir, "trips")):
        found = refine.refine_ranges(trips, state, RANGE_COLUMNS)
    return found.withColumnRenamed("file", "source_file").drop("sketch")


def heuristic_proposals(trips: DataFrame) -> DataFrame:
    """Rules suggested from the profile of trips, shaped like proposal rows."""
    sanity = D.suggest_sanity(trips).select(
        F.col("check_name"), F.array("column_name").alias("rule_columns"), F.lit("{}").alias("params")
    )
    numbers = [f.name for f in trips.schema.fields if isinstance(f.dataType, T.NumericType)]
    bounds = F.to_json(F.struct(F.col("hi").cast("double").alias("hi"), F.col("lo").cast("double").alias("lo")))
    ranges = D.suggest_ranges(trips.select(*numbers), 0.01).select(
        F.lit("range").alias("check_name"), F.array("column_name").alias("rule_columns"),
        F.regexp_replace(bounds, r"\.0(?=[,}])", "").alias("params"),
    )
    order = D.suggest_order(trips, ["start_time", "end_time", "ingested_at"]).select(
        F.lit("order").alias("check_name"), F.array("left_column", "right_column").alias("rule_columns"), F.lit('{"strict":true}').alias("params")
    )
    out = sanity.unionByName(ranges).unionByName(order)
    return out.select(
        (-F.monotonically_increasing_id() - 1).alias("proposal_id"), F.lit("profile").alias("source"),
        F.lit("trips").alias("target_table"), "check_name", "rule_columns", "params",
    )


def discover_trip_rules(spark: SparkSession, data_dir: str, max_impact: float = 0.1) -> DataFrame:
    """Suggest trips rules from the profile, add the model proposals for trips, score
    every valid rule on the whole table and trial the row-local ones on the zone
    sample: rules that would flag more than ``max_impact`` of the weighted sample
    are marked blocked."""
    tables, proposals, catalog = _inputs(spark, data_dir)
    trips = tables["trips"]
    model = proposals.where(F.col("target_table") == "trips").select(
        "proposal_id", "source", "target_table", "check_name", "rule_columns", "params"
    )
    cands = heuristic_proposals(trips).unionByName(model)
    path = f"{run_dir(spark, 'discover_trip_rules')}/candidates"
    cands.write.parquet(path)
    cands = spark.read.parquet(path)
    merged = R.merge_proposals(cands, catalog).where(F.col("status") == "proposed").checkpoint()
    scored = R.score_merged(merged, R.all_sources(cands), {"trips": trips}).join(
        merged.select(*R.RULE_KEY, "sources"), R.RULE_KEY
    )
    rows = scored.select(*R.RULE_KEY).collect()
    rules = R.to_rules(rows)
    # The sample is drawn once and stored; only row-local rules are tried on it,
    # since uniqueness, order along rows and dependencies of a sample say little
    # about the table.
    sample = zone_sample(trips).checkpoint()
    local = [i for i, r in enumerate(rules) if r.check not in CROSS_ROW_CHECKS]
    d = sample
    for i in local:
        d = flag(d, rules[i], out=f"_v{i}")
    wide = d.agg(
        F.lit(0).alias("_none"),
        *[(F.sum(F.when(F.col(f"_v{i}"), F.col("sample_weight")).otherwise(0.0)) / F.sum("sample_weight")).alias(f"s{i}") for i in local],
    ).first()
    trial = spark.createDataFrame(
        [
            (r["target_table"], r["check_name"], list(r["rule_columns"]), r["params"], float(wide[f"s{i}"] or 0.0) if i in local else None)
            for i, r in enumerate(rows)
        ],
        "target_table string, check_name string, rule_columns array<string>, params string, sample_violation_rate double",
    )
    out = scored.join(trial, R.RULE_KEY, "left")
    return out.select(
        *R.RULE_KEY, "sources", "n_rows", "n_applicable", "n_violations", "coverage", "consistency", "agreement", "confidence",
        "sample_violation_rate", (F.col("sample_violation_rate") > max_impact).alias("blocked"),
    )
