"""Proposal merging, validation, scoring, review and approval on the rule tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from spotless.plans import review


def _rows(df, *cols):
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.select(*cols).collect()}


def test_merge_marks_invalid_and_unites_equal_rules(spark, sf_dir):
    m = review.merge_proposals(spark, sf_dir)
    rows = {(r["target_table"], r["check_name"], tuple(r["rule_columns"]), r["params"]): r for r in m.collect()}
    # Different spellings of the same bounds are one rule with both sources.
    r = rows[("trips", "range", ("fare",), '{"hi":200,"lo":0}')]
    assert r["sources"] == ["heuristic", "model_c"] and r["status"] == "proposed"
    # Unknown check, unknown column, wrong case of table and column, text column
    # under a numeric check: all invalid.
    assert rows[("trips", "is_positive", ("fare",), "{}")]["status"] == "invalid"
    assert rows[("trips", "not_null", ("tip",), "{}")]["status"] == "invalid"
    assert rows[("Trips", "range", ("Fare",), '{"hi":200,"lo":0}')]["status"] == "invalid"
    assert rows[("trips", "non_negative", ("payment_type",), "{}")]["status"] == "invalid"
    # Empty objects written with spaces are the same params.
    assert rows[("trips", "non_negative", ("fare",), "{}")]["n_sources"] == 3


def test_params_are_canonical_json(spark, sf_dir):
    for r in review.merge_proposals(spark, sf_dir).collect():
        assert r["params"] == json.dumps(json.loads(r["params"]), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_agreement_is_share_of_all_sources(spark, sf_dir):
    a = review.rule_agreement(spark, sf_dir)
    n_all = spark.read.parquet(f"{sf_dir}/rule_proposals.parquet").select("source").distinct().count()
    for r in a.collect():
        assert abs(r["agreement"] - r["n_sources"] / n_all) < 1e-12


def test_scores_follow_their_definitions(spark, sf_dir):
    s = review.score_rules(spark, sf_dir)
    for r in s.collect():
        if r["check_name"] in ("monotonic", "dependency"):
            assert r["confidence"] is None
            continue
        assert abs(r["coverage"] - r["n_applicable"] / r["n_rows"]) < 1e-12
        exp = (r["n_applicable"] - r["n_violations"]) / r["n_applicable"] if r["n_applicable"] else 0.0
        assert abs(r["consistency"] - exp) < 1e-12
        assert abs(r["confidence"] - r["coverage"] * r["consistency"] * r["agreement"]) < 1e-12
    fare = s.where((F.col("check_name") == "non_negative") & (F.array_contains("rule_columns", "fare"))).first()
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    assert fare["n_violations"] == trips.where("fare < 0").count()


def test_review_applies_latest_decision(spark, sf_dir):
    r = {(x["check_name"], tuple(x["rule_columns"]), x["params"]): x for x in review.review_rules(spark, sf_dir).collect()}
    # Three decisions on the fill rule: the last one (accept, any case) counts.
    assert r[("not_null", ("fare",), "{}")]["status"] == "accepted"
    # Two decisions with the same time: the higher decision id (reject) wins.
    assert r[("order", ("start_time", "end_time"), '{"strict":false}')]["status"] == "rejected"
    edited = r[("range", ("distance_km",), '{"hi":300,"lo":0}')]
    assert edited["status"] == "edited" and edited["final_params"] == '{"hi":150,"lo":0}'
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    assert edited["n_violations"] == trips.where("NOT isnan(distance_km) AND (distance_km < 0 OR distance_km > 150)").count()
    assert r[("unique", ("trip_id",), "{}")]["status"] == "pending"


def test_approved_rules_round_trip_through_the_rule_file(spark, sf_dir):
    a = review.approve_rules(spark, sf_dir)
    keys = [(r["target_table"], r["check_name"], tuple(r["rule_columns"]), r["params"]) for r in a.collect()]
    assert len(keys) == len(set(keys))
    assert all(r["decision"] in ("accept", "edit") for r in a.collect())
    fare = [r for r in a.collect() if r["check_name"] == "range" and r["rule_columns"] == ["fare"]]
    # The edited [0, 250] rule coincides with the accepted [0, 200] rule; the later decision wins.
    assert len(fare) == 1 and fare[0]["params"] == '{"hi":200,"lo":0}' and fare[0]["decision"] == "accept"


def test_trial_blocks_destructive_fix(spark, sf_dir):
    t = {r["rule"]: r for r in review.trial_rules(spark, sf_dir).collect()}
    assert t["fare_clip_1"]["blocked"] and not t["fare_abs"]["blocked"]
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    assert abs(t["fare_abs"]["table_rate"] - trips.where("fare < 0").count() / trips.count()) < 1e-12


def test_refine_retires_rules_for_good(spark, sf_dir):
    rows = review.refine_rules(spark, sf_dir).orderBy("rule", "source_file").collect()
    by_rule: dict[str, list] = {}
    for r in rows:
        by_rule.setdefault(r["rule"], []).append(r)
    for seq in by_rule.values():
        retired = False
        for r in seq:
            if r["support"] is not None and r["support"] < 0.95:
                retired = True
            assert (r["status"] == "retired") == retired
    files = spark.read.parquet(f"{sf_dir}/trips.parquet").select("source_file").distinct().count()
    assert len(rows) == 3 * files
