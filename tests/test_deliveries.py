"""Rules fitted once: later deliveries keep the first one's fill values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spotless.operators.engine import apply_rules
from spotless.operators.fitted import fit_and_save, replay_rules
from spotless.operators.rules import Rule
from spotless.plans.deliveries import CLEAN_LATER_DELIVERIES_SQL, DELIVERY_RULES, clean_delivery, clean_later_deliveries, split_deliveries
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_matches_reference_sql(spark, sf_dir, duck):
    assert_same_rows(spark_rows(clean_later_deliveries(spark, sf_dir)), duck_rows(duck, CLEAN_LATER_DELIVERIES_SQL))


def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(spark_rows(clean_later_deliveries(spark, odd_dir)), duck_rows(duck_odd, CLEAN_LATER_DELIVERIES_SQL))


def test_deliveries_one_by_one_equal_all_together(spark, sf_dir, tmp_path):
    first, later = split_deliveries(spark.read.parquet(f"{sf_dir}/trips.parquet"))
    fit_and_save(first, DELIVERY_RULES, "record_id", f"{tmp_path}/rules")
    together = clean_delivery(spark, f"{tmp_path}/rules", later, f"{tmp_path}/all")
    months = [r["m"] for r in later.select(F.date_trunc("month", "ingested_at").alias("m")).distinct().orderBy(F.desc("m")).collect()]
    assert len(months) > 2
    apart = None
    for i, month in enumerate(months):
        one = clean_delivery(spark, f"{tmp_path}/rules", later.where(F.date_trunc("month", "ingested_at") == F.lit(month)), f"{tmp_path}/{i}")
        apart = one if apart is None else apart.unionByName(one)
    assert apart.exceptAll(together).count() == 0 and together.exceptAll(apart).count() == 0


ROWS = "id bigint, zone int, size int, kind string, fare double"


@pytest.fixture
def fitted(spark, tmp_path):
    first = spark.createDataFrame(
        [(1, 1, 3, "a", 10.0), (2, 1, 4, "b", 20.0), (3, None, 1, "b", 0.1 + 0.2), (4, 2, None, None, float("nan")), (5, 1, 3, "b", -4.0)], ROWS
    )
    rules = [
        Rule("drop_negative", "non_negative", ("fare",), {}, "drop", {}, 1),
        Rule("fare", "not_null", ("fare",), {}, "fill_median", {"by": ["zone"], "otherwise": "all"}, 2),
        Rule("size", "not_null", ("size",), {}, "fill_mean", {"by": ["zone"]}, 3),
        Rule("kind", "not_null", ("kind",), {}, "fill_mode", {}, 4),
    ]
    fit_and_save(first, rules, "id", f"{tmp_path}/rules")
    return first, rules, f"{tmp_path}/rules"


def test_fill_values_stay_those_of_the_first_table(spark, fitted):
    _, _, path = fitted
    later = spark.createDataFrame(
        [(1, 1, None, "c", None), (2, 1, 90, "c", 500.0), (3, None, None, None, None), (4, 2, None, "c", None), (5, 7, 5, "c", float("nan"))], ROWS
    )
    got = {r["id"]: (r["size"], r["kind"], r["fare"]) for r in replay_rules(spark, path, later, "id").cleaned.collect()}
    # Zone 1 learned 15 and a size of 3.5, cut to an integer; zones 2 and 7 take the median of all fares.
    assert got == {1: (3, "c", 15.0), 2: (90, "c", 500.0), 3: (1, "b", 0.1 + 0.2), 4: (None, "c", 10.0), 5: (5, "c", 10.0)}


def test_replay_on_the_same_table_equals_fitting_in_place(spark, fitted):
    first, rules, path = fitted
    replayed, direct = replay_rules(spark, path, first, "id").cleaned, apply_rules(first, rules, "id").cleaned
    assert_same_rows(spark_rows(replayed), spark_rows(direct))


def test_rules_without_their_columns_are_left_out(spark, fitted):
    _, _, path = fitted
    other = spark.createDataFrame([(1, None), (2, "x")], "id bigint, kind string")
    assert sorted(tuple(r) for r in replay_rules(spark, path, other, "id").cleaned.collect()) == [(1, "b"), (2, "x")]
