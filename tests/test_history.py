"""Several cleaning runs in one history, and the table before each of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spotless.operators.engine import apply_rules
from spotless.operators.history import read_history, record_run, restore
from spotless.operators.rules import Rule
from spotless.plans import cleaning


def same(a, b) -> bool:
    """Equal rows, told apart by their text so that -0.0 isn't 0.0."""
    a, b = (x.select(F.to_json(F.struct(*a.columns), {"ignoreNullFields": "false"})) for x in (a, b))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_before_each_run(spark, data_root, folder):
    trips = spark.read.parquet(f"{data_root}/{folder}/trips.parquet")
    got = cleaning.restore_earlier_runs(spark, f"{data_root}/{folder}")
    assert got.columns == ["before_run", *trips.columns]
    assert [f.dataType for f in got.drop("before_run").schema] == [f.dataType for f in trips.schema]
    assert same(got.where("before_run = 1").drop("before_run"), trips)
    assert same(got.where("before_run = 2").drop("before_run"), apply_rules(trips, cleaning.FIRST_RUN_RULES, "record_id").cleaned)


def test_a_history_grows_and_leads_back_over_new_columns(spark, tmp_path):
    first = spark.createDataFrame([(1, -1.0, "2"), (2, -0.0, "x"), (3, float("nan"), None), (4, None, "4"), (5, 7.0, "5")], "id int, x double, t string")
    steps = [
        [Rule("abs", "non_negative", ("x",), {}, "abs", {}, 1), Rule("t", "not_null", ("t",), {}, "coerce", {"out": "n", "dtype": "int"}, 2)],
        [Rule("drop", "not_null", ("n",), {}, "drop", {}, 1), Rule("clip", "range", ("x",), {"hi": 3}, "clip", {}, 2)],
        [Rule("fill", "not_null", ("x",), {}, "fill_constant", {"value": 9}, 1)],
    ]
    tables, logged = [first], 0
    for i, rules in enumerate(steps):
        run = apply_rules(tables[-1], rules, "id")
        assert record_run(run, f"{tmp_path}/history") == i + 1
        run.cleaned.write.parquet(f"{tmp_path}/{i}")
        tables.append(spark.read.parquet(f"{tmp_path}/{i}"))
        changes = read_history(spark, f"{tmp_path}/history")
        assert changes.where(F.col("run") <= i).count() == logged < changes.count()
        logged = changes.count()
    for i, table in enumerate(tables[:-1]):
        assert same(restore(tables[-1], f"{tmp_path}/history", "id", i + 1), table)


def test_an_interrupted_run_leaves_no_trace(spark, tmp_path):
    df = spark.createDataFrame([(1, -1.0), (2, 2.0)], "id int, x double")
    run = apply_rules(df, [Rule("abs", "non_negative", ("x",), {}, "abs", {}, 1)], "id")
    assert record_run(run, f"{tmp_path}/h") == 1
    run.changes.write.parquet(f"{tmp_path}/h/changes/run=2")  # and no more: as if the job was lost here
    assert read_history(spark, f"{tmp_path}/h").count() == 1
    assert record_run(run, f"{tmp_path}/h") == 3
    assert {r["run"] for r in read_history(spark, f"{tmp_path}/h").collect()} == {1, 3}
    assert same(restore(run.cleaned, f"{tmp_path}/h", "id", 1), df)
