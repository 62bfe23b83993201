"""Plan properties: row-local work adds no shuffle, no Python runs per row in the
cleaning and checking jobs, and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from spotless.operators import checks as C
from spotless.operators import fixes
from spotless.operators.engine import apply_rules
from spotless.plans import checking, cleaning
from spotless.plans.trip_rules import TRIP_KEY, TRIP_RULES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def trips(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/trips.parquet")


def test_row_local_fixes_and_checks_do_not_shuffle(trips):
    d = fixes.clip(trips, "fare", 0, 200)
    d = fixes.abs_negatives(d, ["distance_km", "tip_amount"])
    d = C.check_range(d, "pickup_lat", -90, 90)
    d = C.check_order(d, "start_time", "end_time", out="bad_order")
    assert "Exchange" not in plan(d)


def test_rule_engine_is_one_pass_for_row_local_rules(trips):
    run = apply_rules(trips, TRIP_RULES, TRIP_KEY)
    for df in (run.cleaned, run.changes, run.undo):
        p = plan(df)
        assert "Exchange" not in p and "EvalPython" not in p


@pytest.mark.parametrize(
    "job", [cleaning.fare_cleaning_summary, cleaning.fill_nulls, checking.check_monotonic_global, checking.validate_rules]
)
def test_jobs_run_without_python(spark, sf_dir, job):
    assert "EvalPython" not in plan(job(spark, sf_dir))


def test_scans_read_only_needed_columns(spark, sf_dir):
    p = plan(checking.check_range(spark, sf_dir))
    assert "ReadSchema: struct<record_id:bigint,pickup_lat:double>" in p
