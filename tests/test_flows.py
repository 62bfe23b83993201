"""End-to-end flows: discovery output, saved-rule replay, JSON profile documents
and tail ranges against brute force."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import functions as F

from spotless.operators.engine import apply_rules as run_rules
from spotless.operators.fitted import fit_and_save, replay_rules
from spotless.plans import discovery, profiling, review
from spotless.plans.deliveries import split_deliveries


def test_replayed_rule_file_gives_the_same_log_as_direct_apply(spark, sf_dir, tmp_path):
    """On the table it was fitted on, a saved file does what its rules do directly."""
    direct = review.apply_rules(spark, sf_dir)
    tables = {r[0] for r in direct.select("table_name").distinct().collect()}
    assert tables == {"trips", "riders", "payments"}
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    dropped = direct.where("table_name = 'trips'").agg(F.sum("rows_dropped")).first()[0]
    assert dropped >= trips.where("start_time IS NULL").count()
    direct = {tuple(r) for r in direct.collect()}
    rules = review._rules_for(review.accepted_rules(spark, sf_dir), "trips")
    fit_and_save(trips, rules, "record_id", f"{tmp_path}/rules")
    again = {("trips", *r) for r in replay_rules(spark, f"{tmp_path}/rules", trips, "record_id").rule_log().collect()}
    assert again == {r for r in direct if r[0] == "trips"}
    replay = {tuple(r) for r in review.replay_saved_rules(spark, sf_dir).collect()}
    assert {r for r in replay if r[0] != "trips"} == {r for r in direct if r[0] != "trips"}
    later = run_rules(split_deliveries(trips)[1], [r for r in rules if r.row_local], "record_id").rule_log()
    assert len(again) == len([r for r in replay if r[0] == "trips"])
    before_fits = min((r.step for r in rules if not r.row_local), default=10**9)
    assert {("trips", *r) for r in later.collect() if r[0] < before_fits} <= replay


def test_discovery_scores_and_trials_every_candidate(spark, sf_dir):
    d = discovery.suggest_sanity(spark, sf_dir)
    assert d.count() > 0
    out = review.discover_trip_rules(spark, sf_dir)
    rows = out.collect()
    assert rows and all(0.0 <= (r["sample_violation_rate"] or 0.0) <= 1.0 for r in rows)
    blocked = {(r["check_name"], tuple(r["rule_columns"]), r["params"]) for r in rows if r["blocked"]}
    assert ("range", ("fare",), '{"hi":1,"lo":0}') in blocked


def test_rule_families_by_kind(spark, sf_dir):
    rows = discovery.suggest_by_kind(spark, sf_dir).collect()
    kinds = {r["kind"] for r in rows}
    assert {"numerical", "temporal", "categorical"} <= kinds
    for r in rows:
        json.loads(r["params"])
        assert r["support"] >= 0.95


def test_profile_documents_hold_the_profile(spark, sf_dir):
    docs = {r["column_name"]: json.loads(r["profile"]) for r in profiling.profile_json(spark, sf_dir).collect()}
    prof = {r["column_name"]: r for r in profiling.profile_trips(spark, sf_dir).collect()}
    assert set(docs) == set(prof)
    for c, d in docs.items():
        assert d["n_rows"] == prof[c]["n_rows"] and d["kind"] == prof[c]["kind"]
        if d["kind"] in ("numerical", "temporal"):
            assert [b["bin"] for b in d["histogram"]] == list(range(1, 11))
        elif d["kind"] == "categorical":
            assert 0 < len(d["histogram"]) <= 20
        else:
            assert d["histogram"] == []
    hist = profiling.histogram(spark, sf_dir).collect()
    for c in ("fare", "start_time", "tip_amount"):
        exp = sorted((r["bin"], r["n"]) for r in hist if r["column_name"] == c)
        assert sorted((b["bin"], b["n"]) for b in docs[c]["histogram"]) == exp


def test_tail_ranges_match_nearest_rank(spark, sf_dir):
    rows = {r["column_name"]: r for r in discovery.suggest_ranges(spark, sf_dir).collect()}
    fare = spark.read.parquet(f"{sf_dir}/trips.parquet").where("fare IS NOT NULL AND NOT isnan(fare)").select("fare").toPandas()["fare"].to_numpy()
    s = np.sort(fare)
    lo = s[max(1, math.ceil(0.01 * s.size)) - 1]
    hi = s[max(1, math.ceil(0.99 * s.size)) - 1]
    if "fare" in rows:
        assert float(rows["fare"]["lo"]) == lo and float(rows["fare"]["hi"]) == hi
        assert rows["fare"]["n_applicable"] == s.size
    assert "record_id" in rows and rows["record_id"]["support"] >= 0.95
