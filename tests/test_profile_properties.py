"""Profiles, sketches and samples: error bounds against exact answers, merged
states against one pass, and repeatability whatever the partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spotless.functions.values import present
from spotless.operators import profile as P
from spotless.operators.profile_state import merge_states, profile_states
from spotless.operators.sample import column_context, sample_rows, stratified_sample
from spotless.plans import profiling, sampling


def test_sketch_distinct_counts_within_five_percent(spark, sf_dir):
    approx = profiling.distinct_counts_approx(spark, sf_dir).collect()
    for table in ("trips", "riders"):
        df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
        exact = {r["column_name"]: r["n_distinct"] for r in P.distinct_counts(df).collect()}
        est = {r["column_name"]: r["n_distinct_est"] for r in approx if r["table_name"] == table}
        assert set(est) == set(exact)
        for c, n in exact.items():
            if n < 100:
                assert est[c] == n, (table, c)
            else:
                assert abs(est[c] - n) <= 0.05 * n, (table, c)


def test_profile_within_bounds_of_exact_profile(spark, sf_dir):
    prof = {r["column_name"]: r for r in profiling.profile_trips(spark, sf_dir).collect()}
    exact = {r["column_name"]: r for r in P.profile_exact(spark.read.parquet(f"{sf_dir}/trips.parquet")).collect()}
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    for c, r in prof.items():
        e = exact[c]
        if r["dtype"] != "double":
            assert r["n_missing"] == e["n_missing"], c
        if r["kind"] == "numerical":
            assert math.isclose(r["mean"], e["mean"], rel_tol=1e-9), c
            for q in ("q1", "median", "q3"):
                n = trips.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).count()
                x = F.col(c).cast("double")
                below = trips.where(x < r[q]).count()
                upto = trips.where(x <= r[q]).count()
                target = {"q1": 0.25, "median": 0.5, "q3": 0.75}[q] * n
                assert below - 0.01 * n - 1 <= target <= upto + 0.01 * n + 1, (c, q)
    assert prof["fare"]["kind"] == "numerical" and prof["vendor"]["kind"] == "categorical"
    assert prof["driver_note"]["kind"] == "textual" and prof["start_time"]["kind"] == "temporal"


def test_merged_file_states_equal_whole_table(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    cols = ["fare", "distance_km", "tip_amount", "start_time"]
    merged = {r["column_name"]: r for r in profiling.merge_profiles(spark, sf_dir).collect()}
    whole = {r["column_name"]: r for r in merge_states(profile_states(trips.withColumn("_one", F.lit(1)), "_one", cols)).collect()}
    # Files merged in a different grouping: states per ingest month merged again.
    by_month = profile_states(trips.withColumn("_m", F.substring("source_file", 15, 7)), "_m", cols)
    regrouped = {r["column_name"]: r for r in merge_states(by_month).collect()}
    for c in cols:
        for other in (whole, regrouped):
            a, b = merged[c], other[c]
            assert a["n_rows"] == b["n_rows"] and a["n_missing"] == b["n_missing"]
            assert a["min_value"] == b["min_value"] and a["max_value"] == b["max_value"]
            assert math.isclose(a["mean"], b["mean"], rel_tol=1e-9) and math.isclose(a["stddev"], b["stddev"], rel_tol=1e-9)
        exact = trips.where(present(F.col(c), trips.schema[c].dataType)).select(c).distinct().count()
        assert abs(merged[c]["n_distinct_est"] - exact) <= 0.05 * exact


def test_samples_do_not_depend_on_partitioning(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    a = sample_rows(trips, "record_id", 1000)
    b = sample_rows(trips.repartition(7), "record_id", 1000)
    assert a.exceptAll(b).count() == 0 and a.count() == 1000
    s1 = stratified_sample(trips, "record_id", ["pickup_zone_id"], 0.01)
    s2 = stratified_sample(trips.repartition(5, "vendor"), "record_id", ["pickup_zone_id"], 0.01)
    assert s1.exceptAll(s2).count() == 0


def test_stratified_weights_add_up_to_the_table(spark, sf_dir):
    s = sampling.stratified_sample(spark, sf_dir)
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    total = s.agg(F.sum("sample_weight")).first()[0]
    assert abs(total - trips.count()) < 1e-6
    zones = trips.select("pickup_zone_id").distinct().count()
    assert s.select("pickup_zone_id").distinct().count() == zones


def test_rare_sample_holds_every_stratum(spark, sf_dir):
    s = sampling.rare_sample(spark, sf_dir)
    counts = {r[0]: r[1] for r in s.groupBy("stratum").count().collect()}
    assert set(counts) == {"outlier", "rare_shape", "gap", "common"}
    assert counts["outlier"] == 20 and counts["gap"] == 20
    assert s.select("record_id").distinct().count() == s.count()


def test_sample_fidelity_is_a_distance(spark, sf_dir):
    rows = {r[0]: r[1] for r in sampling.sample_fidelity(spark, sf_dir).collect()}
    assert set(rows) == {"payment_type", "vendor", "fare"}
    assert all(0 <= v <= 1 for v in rows.values())


def test_column_types_and_kinds(spark, sf_dir):
    t = {r[0]: r for r in profiling.column_types(spark, sf_dir).collect()}
    assert t["passengers_raw"]["inferred_type"] == "bigint" and t["passengers_raw"]["fit_share"] >= 0.95
    assert t["fare"]["declared_type"] == "double" and t["fare"]["fit_share"] is None
    assert t["tip_amount"]["declared_type"] == "decimal(9,2)"
    k = {r[0]: r for r in profiling.column_kinds(spark, sf_dir).collect()}
    assert k["passengers_raw"]["kind"] == "numerical" and k["vendor"]["kind"] == "categorical"
    assert k["ingested_at"]["kind"] == "temporal" and k["driver_note"]["kind"] == "textual"


def test_min_max_compare_in_own_type(spark, sf_dir):
    mm = {r[0]: r for r in profiling.min_max(spark, sf_dir).collect()}
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    lo = trips.where(~F.isnan("fare")).agg(F.min("fare")).first()[0]
    assert float(mm["fare"]["min_value"]) == lo
    assert mm["record_id"]["min_value"] == str(trips.agg(F.min("record_id")).first()[0])
    assert mm["start_time"]["min_value"] == "1970-01-01 00:00:00"


def test_type_conflicts_flag_minor_classes(spark, sf_dir):
    rows = profiling.type_conflicts(spark, sf_dir).collect()
    pas = {r["apparent_type"]: r for r in rows if r["column_name"] == "passengers_raw"}
    assert not pas["integer"]["is_conflict"] and pas["text"]["is_conflict"] and not pas["missing"]["is_conflict"]
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    assert sum(r["n"] for r in pas.values()) == trips.count()


def test_column_context_lists_values(spark, sf_dir):
    rows = {r["column_name"]: r for r in sampling.column_context(spark, sf_dir).collect()}
    v = rows["vendor"]
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    top = trips.groupBy("vendor").count().orderBy(F.desc("count"), "vendor").first()[0]
    assert v["top_values"][0] == top and len(v["top_values"]) == 5
    assert rows["record_id"]["n_missing"] == 0 and len(rows["record_id"]["rare_values"]) == 5


def test_column_context_orders_values_by_their_own_type(spark):
    rows = [(10, 9.5, True, " 7"), (9, -0.0, False, "8"), (9, 0.0, None, ""), (10, float("nan"), True, None), (None, 10.0, False, "8")]
    found = {r["column_name"]: r for r in column_context(spark.createDataFrame(rows, "i int, d double, b boolean, t string"), 2).collect()}
    assert [found[c]["top_values"] for c in "idbt"] == [["9", "10"], ["0.0", "9.5"], ["false", "true"], ["8", ""]]
    assert [found[c]["rare_values"] for c in "idbt"] == [["9", "10"], ["9.5", "10.0"], ["false", "true"], ["", " 7"]]
    assert [found[c]["n_missing"] for c in "idbt"] == [1, 1, 1, 1]
    assert [found[c]["kind"] for c in "idbt"] == ["numerical", "numerical", "categorical", "numerical"]


def test_column_context_reads_each_value_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(x):
        read.add(1)
        return f"v{x % 7}"

    column_context(spark.range(100).select("id", F.udf(seen)("id").alias("v"))).collect()
    assert read.value == 100


def test_rider_profile_covers_every_column(spark, sf_dir):
    prof = {r["column_name"]: r for r in profiling.profile_riders(spark, sf_dir).collect()}
    riders = spark.read.parquet(f"{sf_dir}/riders.parquet")
    assert set(prof) == set(riders.columns)
    assert prof["email"]["n_missing"] == riders.where("email IS NULL").count()
    assert prof["balance"]["kind"] == "numerical" and prof["signup_at"]["kind"] == "temporal"
    assert prof["marketing_opt_in"]["kind"] == "categorical"
