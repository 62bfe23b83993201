"""Cases that once lost rows, failed on long input or gave wrong rules. All rows are
made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from spotless.functions.ordering import bucket_expr
from spotless.operators import checks, discover, engine
from spotless.operators.rules import Rule
from spotless.plans import ingest
from spotless.sources.csv_lines import well_formed


def test_dropped_rows_take_no_part_in_later_checks(spark):
    df = spark.createDataFrame([(1, 7, None), (2, 7, "x"), (3, 8, "y"), (4, 8, "z")], "id int, k int, v string")
    rules = [Rule("gap", "not_null", ("v",), {}, "drop", {}, 1), Rule("twice", "unique", ("k",), {}, "drop", {}, 2)]
    assert [r["id"] for r in engine.apply_rules(df, rules, key="id").cleaned.collect()] == [2]


def test_dependency_fill_repairs_the_dependent_column(spark):
    df = spark.createDataFrame([(1, 5, "a"), (2, 5, "a"), (3, 5, None), (4, 6, "b"), (5, 6, None)], "id int, zone int, name string")
    rule = Rule("name", "dependency", ("zone", "name"), {}, "fill_mode", {}, 1)
    out = engine.apply_rules(df, [rule], key="id").cleaned.orderBy("id").collect()
    assert [(r["zone"], r["name"]) for r in out] == [(5, "a")] * 3 + [(6, "b")] * 2


def test_a_very_long_quoted_field_parses(spark):
    lines = [('1,"' + 'a, ""b"" ' * 20_000 + '"',), ('1,"open',), ("1,2,3",), ("1,2\n",)]
    df = spark.createDataFrame(lines, "line string")
    assert [r[0] for r in df.select(well_formed(F.col("line"), 2)).collect()] == [True, False, False, True]


def test_a_format_must_match_the_whole_value(spark):
    df = spark.createDataFrame([("a@b.com",), ("a@b.com\n",)], "e string")
    assert [r[0] for r in df.select(checks.format_expr(df, "e", r"[a-z@.]+")).collect()] == [False, True]


def test_suggested_rules_hold_on_the_data(spark):
    df = spark.range(4000).select(
        F.concat(F.lit("v"), F.col("id") % 40).alias("kind"), F.format_string("in/%04d-x.csv", "id").alias("file")
    )
    found = {r["column_name"]: r for r in discover.suggest_by_kind(df).collect()}
    assert found["kind"]["check_name"] == "allowed" and found["kind"]["params"].count('"v') == 41
    pattern = spark.range(1).select(F.get_json_object(F.lit(found["file"]["params"]), "$.regex")).first()[0]
    assert df.where(~F.col("file").rlike(pattern)).count() == 0


def test_bucket_search_over_many_bounds(spark):
    bounds = [x / 2 for x in range(2000)]
    df = spark.range(1500).select((F.col("id") * 0.75 - 3).alias("x")).unionByName(spark.sql("SELECT CAST(NULL AS double) AS x"))
    for r in df.withColumn("b", bucket_expr(F.col("x"), bounds)).collect():
        assert r["b"] == (0 if r["x"] is None else sum(b <= r["x"] for b in bounds))


def test_later_halves_merge_into_the_current_table(spark, sf_dir, tmp_path):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    halves = {"a": trips.where("record_id % 2 = 0"), "b": trips.where("record_id % 2 = 1")}
    for name, half in halves.items():
        half.write.parquet(f"{tmp_path}/{name}/trips.parquet")
    whole = ingest.latest_trip_versions(spark, sf_dir)
    for order in ("aba", "ba"):
        current = None
        for name in order:
            merged = ingest.latest_trip_versions(spark, f"{tmp_path}/{name}", current)
            current = merged.inputFiles()[0].rsplit("/", 1)[0]
        assert merged.exceptAll(whole).count() == 0 and merged.count() == whole.count()
