"""Healthcare and e-commerce rules agree with the jobs that judge those tables, and
orders within groups hold however large a group is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spotless.functions.ordering import previous_present
from spotless.operators.checks import check_unique, validate
from spotless.operators.rules import Rule
from spotless.plans import orders, stays
from spotless.plans.checking import check_domain_rules


def _violations(report):
    return {r["rule"]: r["n_violations"] for r in report.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_e_commerce_rules_agree_with_the_order_job(spark, data_root, folder):
    read = lambda t: spark.read.parquet(f"{data_root}/{folder}/{t}.parquet")
    names = {"quantity": "l_quantity", "price": "l_extendedprice", "order": "l_orderkey", "shipped": "l_shipdate", "orders_key": "o_orderkey", "ordered": "o_orderdate"}
    early = read("lineitem").withColumn("l_shipdate", F.when(F.col("l_orderkey") % 50 == 0, F.col("l_shipdate") - F.expr("interval 400 days")).otherwise(F.col("l_shipdate")))
    got = _violations(check_domain_rules(read("lineitem"), "e-commerce", names, "lineitem", {"orders": read("orders")}))
    job = orders.check_orders(spark, f"{data_root}/{folder}").agg(F.sum("n_bad_quantity"), F.sum("n_bad_price"), F.sum("n_shipped_early")).first()
    assert [got[r] for r in ("ec_quantity", "ec_price", "ec_shipped")] == list(job)
    moved = _violations(check_domain_rules(early, "e-commerce", names, "lineitem", {"orders": read("orders")}))
    assert moved["ec_shipped"] > got["ec_shipped"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_healthcare_rules_agree_with_the_stay_job(spark, data_root, folder):
    judged = stays.judged_stays(spark.read.parquet(f"{data_root}/{folder}/patient_stays.parquet"))
    names = {
        "age": "age", "admitted": "admitted_at", "discharged": "discharged_at", "diagnosis": "diagnosis_code", "patient": "patient_id",
        "birth_date": "birth_date", "unidentified": [stays.UNIDENTIFIED_PATIENT],
    }
    got = _violations(check_domain_rules(judged.drop("broken_rules"), "healthcare", names, "patient_stays"))
    job = {r[0]: r[1] for r in judged.select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().collect()}
    pairs = {"hc_age": "age_range", "hc_stay_order": "stay_order", "hc_diagnosis": "code_format", "hc_birth_date": "birth_date_conflict"}
    assert got == {ours: job.get(theirs, 0) for ours, theirs in pairs.items()} and sum(got.values()) > 0


def test_uniqueness_report_equals_the_verdicts(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (1, float("nan")), (None, 1.0), (2, 2.0), (3, None)], "a int, b double")
    for columns in (("a",), ("a", "b")):
        flagged = check_unique(df, columns)
        want = [("u", 6, flagged.where("violation IS NOT NULL").count(), flagged.where("violation").count())]
        assert [tuple(r) for r in validate(df, [Rule("u", "unique", columns)]).collect()] == want
    assert [tuple(r) for r in validate(df.limit(0), [Rule("u", "unique", ("a",))]).collect()] == [("u", 0, 0, 0)]


@pytest.mark.parametrize("heavy_rows", [10, 200, 10**6])
def test_previous_values_with_heavy_and_small_groups(spark, heavy_rows):
    rows = [(i, None if i % 7 == 0 else i % 5 if i % 3 else 99, i * 37 % 1000 if i % 4 else None) for i in range(900)]
    df = spark.createDataFrame(rows, "t int, g int, v int")
    got = {r["t"]: r["prev_v"] for r in previous_present(df, "t", {"v": F.col("v")}, by=["g"], n_buckets=9, heavy_rows=heavy_rows).collect()}
    last, want = {}, {}
    for t, g, v in rows:
        want[t] = last.get(g)
        last[g] = v if v is not None else last.get(g)
    assert got == want
