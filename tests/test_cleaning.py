"""Cleaning jobs compared with reference SQL, plus the properties the cleaning
flow promises: rollback restores the input, a second run changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spotless.operators.engine import apply_rules, rollback
from spotless.plans import cleaning, ingest
from spotless.plans.trip_rules import TRIP_KEY, TRIP_RULES
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("clean_trips", cleaning.clean_trips, cleaning.CLEAN_TRIPS_SQL),
    ("rule_log", cleaning.rule_log, cleaning.RULE_LOG_SQL),
    ("rule_impact", cleaning.rule_impact, cleaning.RULE_IMPACT_SQL),
    ("verify_trips_cleaning", cleaning.verify_trips_cleaning, cleaning.VERIFY_TRIPS_CLEANING_SQL),
    ("compare_profiles", cleaning.compare_profiles, cleaning.COMPARE_PROFILES_SQL),
    ("fare_cleaning_summary", cleaning.fare_cleaning_summary, cleaning.FARE_CLEANING_SUMMARY_SQL),
    ("clip_values", cleaning.clip_values, cleaning.CLIP_VALUES_SQL),
    ("fill_nulls", cleaning.fill_nulls, cleaning.FILL_NULLS_SQL),
    ("drop_nulls", cleaning.drop_nulls, cleaning.DROP_NULLS_SQL),
    ("abs_negatives", cleaning.abs_negatives, cleaning.ABS_NEGATIVES_SQL),
    ("fix_order", cleaning.fix_order, cleaning.FIX_ORDER_SQL),
    ("standardize_text", cleaning.standardize_text, cleaning.STANDARDIZE_TEXT_SQL),
    ("coerce_type", cleaning.coerce_passengers, cleaning.COERCE_TYPE_SQL),
    ("standardize_dates", cleaning.standardize_dates, cleaning.STANDARDIZE_DATES_SQL),
    ("drop_duplicates", cleaning.drop_duplicate_trips, cleaning.DROP_DUPLICATES_SQL),
    ("latest_trip_versions", ingest.latest_trip_versions, ingest.LATEST_TRIP_VERSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_odd, sql))


def test_rollback_restores_every_step(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    run = apply_rules(trips, TRIP_RULES, TRIP_KEY)
    cleaned = run.cleaned.cache()
    undo = run.undo.cache()
    assert rollback(cleaned, undo, TRIP_KEY, 0).exceptAll(trips).count() == 0
    assert trips.exceptAll(rollback(cleaned, undo, TRIP_KEY, 0)).count() == 0
    for k in (3, 8):
        partial = apply_rules(trips, [r for r in TRIP_RULES if r.step <= k], TRIP_KEY).cleaned
        back = rollback(cleaned, undo, TRIP_KEY, k)
        assert back.exceptAll(partial).count() == 0 and partial.exceptAll(back).count() == 0


def test_cleaning_is_idempotent(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    once = apply_rules(trips, TRIP_RULES, TRIP_KEY).cleaned
    again = apply_rules(once, TRIP_RULES, TRIP_KEY)
    assert again.changes.count() == 0
    assert again.cleaned.exceptAll(once).count() == 0


def test_change_log_matches_impact(spark, sf_dir):
    run = cleaning.trips_run(spark, sf_dir)
    changed = run.changes.select("step", TRIP_KEY).distinct()
    impact = run.impact.select("step", TRIP_KEY)
    assert changed.exceptAll(impact).count() == 0 and impact.exceptAll(changed).count() == 0


def test_preview_lists_first_twenty_changed_rows(spark, sf_dir):
    p = cleaning.preview_changes(spark, sf_dir)
    ids = [r[0] for r in p.select(TRIP_KEY).distinct().orderBy(TRIP_KEY).collect()]
    assert len(ids) == 20
    first = cleaning.trips_run(spark, sf_dir).impact.select(TRIP_KEY).distinct().orderBy(TRIP_KEY).limit(20)
    assert ids == [r[0] for r in first.collect()]
    dropped = p.where("dropped")
    assert dropped.where(F.col("column_name").isNotNull()).count() == 0
