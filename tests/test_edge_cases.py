"""Operators on a small hand-built table with odd values: NaN, infinities, -0.0,
the integer minimum, empty and tab-padded text, non-ASCII text, three date
layouts and an ambiguous date; and on the same table with no rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.dates import parse_mixed_date
from spotless.functions.ordering import exact_quantiles, previous_present, running_sum
from spotless.operators import checks as C
from spotless.operators import discover as D
from spotless.operators import fixes
from spotless.operators import profile as P
from spotless.operators.discover import suggest_monotonic, suggest_unique
from spotless.operators.engine import apply_rules, export_run, rollback
from spotless.operators.rules import Rule

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("d", T.DecimalType(10, 2)),
        T.StructField("s", T.StringType()),
        T.StructField("t", T.TimestampNTZType()),
        T.StructField("all_null", T.DoubleType()),
        T.StructField("constant", T.IntegerType()),
        T.StructField("a.b c", T.StringType()),
    ]
)
NAN, INF = float("nan"), float("inf")
ROWS = [
    (1, -(2**31), -5.0, Decimal("-1.50"), "2024-01-15", dt.datetime(2024, 1, 1, 8), None, 7, "x"),
    (2, 3, NAN, Decimal("2.00"), "01/15/2024", dt.datetime(2024, 1, 1, 9), None, 7, ""),
    (3, None, INF, None, "15-jan-2024", None, None, 7, "\tpad\t"),
    (4, 0, -0.0, Decimal("0.00"), "01/02/2024", dt.datetime(2024, 1, 1, 7), None, 7, "ñandú"),
    (5, 12, -INF, Decimal("-0.01"), "", dt.datetime(2024, 1, 2, 0), None, 7, None),
    (6, -1, None, Decimal("9.99"), "2024-02-30", dt.datetime(2024, 1, 1, 7), None, 7, "N/A"),
    (7, 5, 250.0, Decimal("3.00"), None, dt.datetime(2024, 1, 3, 0), None, 7, "  x  "),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def test_checks_on_odd_values(edge):
    nn = by_id(C.check_non_negative(edge, "x"), "violation")
    assert nn == {1: True, 2: None, 3: False, 4: False, 5: True, 6: None, 7: False}
    rg = by_id(C.check_range(edge, "x", 0, 100), "violation")
    assert rg[3] is True and rg[4] is False and rg[2] is None and rg[7] is True
    miss = by_id(C.check_not_null(edge, "a.b c", ("", "n/a")), "violation")
    assert miss == {1: False, 2: True, 3: False, 4: False, 5: True, 6: True, 7: False}
    o = by_id(C.check_order(edge.withColumn("u", F.col("t") + F.expr("INTERVAL 1 HOUR")), "t", "u"), "violation")
    assert o[3] is None and o[1] is False


def test_fixes_keep_types_and_missing_values(edge):
    a = fixes.abs_negatives(edge, ["n", "x", "d"])
    assert dict(a.dtypes)["n"] == "int" and dict(a.dtypes)["d"] == "decimal(10,2)"
    assert by_id(a, "n")[1] is None
    assert by_id(a, "x")[5] == INF and math.isnan(by_id(a, "x")[2])
    assert by_id(a, "d")[1] == Decimal("1.50")
    c = fixes.clip(edge, "x", 0, 200)
    cx = by_id(c, "x")
    assert cx[1] == 0.0 and cx[3] == 200.0 and cx[5] == 0.0 and math.isnan(cx[2]) and cx[6] is None
    assert fixes.clip(c, "x", 0, 200).exceptAll(c).count() == 0
    f = by_id(fixes.fill_nulls(edge, "x", "constant", 1.0), "x")
    assert f[2] == 1.0 and f[6] == 1.0 and f[4] == 0.0


def test_dates_first_format_wins(edge):
    d = by_id(edge.withColumn("p", parse_mixed_date(F.col("s"))), "p")
    assert d[1] == d[2] == d[3] == dt.date(2024, 1, 15)
    assert d[4] == dt.date(2024, 1, 2)
    assert d[5] is None and d[6] is None and d[7] is None


def test_profile_of_odd_and_empty_tables(edge, empty):
    p = {r["column_name"]: r for r in P.profile(edge).collect()}
    assert p["all_null"]["n_missing"] == 7 and p["all_null"]["min_value"] is None
    assert p["x"]["n_missing"] == 2 and p["x"]["min_value"] == "-Infinity"
    assert p["constant"]["stddev"] == 0.0 and p["a.b c"]["n_distinct"] == 6
    e = {r["column_name"]: r for r in P.profile(empty).collect()}
    assert e["x"]["n_rows"] == 0 and e["x"]["pct_missing"] is None
    assert P.missing_rates(empty).where("n_missing > 0").count() == 0
    assert P.histogram(empty, ["x", "t"]).count() == 0
    h = P.histogram(edge, ["constant"]).where("n > 0").collect()
    assert len(h) == 1 and h[0]["bin"] == 1 and h[0]["n"] == 7


def test_correlation_of_constant_column_is_null(edge):
    c = P.correlations(edge, ["constant", "n"]).first()
    assert c["corr"] is None and c["n_pairs"] == 6


def test_min_max_ignores_nan_and_folds_negative_zero(spark):
    df = spark.createDataFrame([(1, -0.0), (2, 0.0), (3, NAN)], "id long, x double")
    r = P.min_max(df, ["x"]).first()
    assert r["min_value"] == "0.0" and r["max_value"] == "0.0"


def test_engine_on_odd_rows_rolls_back_exactly(edge):
    rules = [
        Rule("abs_x", "non_negative", ("x",), {}, "abs", {}, 1),
        Rule("clip_x", "range", ("x",), {"lo": 0, "hi": 100}, "clip", {}, 2),
        Rule("fill_x", "not_null", ("x",), {}, "fill_constant", {"value": 0}, 3),
        Rule("drop_t", "not_null", ("t",), {}, "drop", {}, 4),
        Rule("abs_n", "non_negative", ("n",), {}, "abs", {}, 5),
    ]
    run = apply_rules(edge, rules, "id")
    assert run.cleaned.count() == 6
    back = rollback(run.cleaned, run.undo, "id", 0)
    assert back.exceptAll(edge).count() == 0 and edge.exceptAll(back).count() == 0
    log = {r["rule"]: (r["rows_updated"], r["rows_dropped"]) for r in run.rule_log().collect()}
    assert log["drop_t"] == (0, 1) and log["abs_x"][0] == 2


def test_engine_on_empty_table(empty):
    run = apply_rules(empty, [Rule("abs_x", "non_negative", ("x",), {}, "abs", {}, 1)], "id")
    assert run.cleaned.count() == 0 and run.changes.count() == 0
    assert [r["rows_updated"] for r in run.rule_log().collect()] == [0]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(2000, 3.0)])
    groups = rng.integers(0, 3, size=vals.size)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g long, v double")
    q = {r["g"]: r for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"], n_buckets=5).collect()}
    for g in range(3):
        sel = vals[groups == g]
        for i, p in enumerate([0.1, 0.5, 0.9]):
            assert math.isclose(q[g][f"q{i}"], float(np.quantile(sel, p)), rel_tol=1e-12, abs_tol=1e-12)
    near = exact_quantiles(df, "v", [0.3], method="nearest", n_buckets=4).first()
    s = np.sort(vals)
    assert near["q0"] == s[max(1, math.ceil(0.3 * s.size)) - 1]


def test_order_helpers_are_exact_across_buckets(spark):
    rng = np.random.default_rng(3)
    n = 2000
    vals = [None if rng.random() < 0.2 else float(rng.integers(0, 50)) for _ in range(n)]
    grp = [int(rng.integers(0, 3)) for _ in range(n)]
    df = spark.createDataFrame([(i, grp[i], vals[i]) for i in range(n)], "k long, g long, v double")
    out = {r["k"]: r["prev_v"] for r in previous_present(df, "k", {"v": F.col("v")}, by=["g"], n_buckets=7).collect()}
    last: dict[int, float] = {}
    for i in range(n):
        assert out[i] == last.get(grp[i]), i
        if vals[i] is not None:
            last[grp[i]] = vals[i]
    rs = {r["k"]: r["acc"] for r in running_sum(df, "k", F.coalesce(F.col("v"), F.lit(0.0)), "acc", n_buckets=6).collect()}
    acc = 0.0
    for i in range(n):
        assert rs[i] == acc
        acc += vals[i] or 0.0


def test_global_previous_row_check_with_many_buckets(spark):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=(i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz")
    got = by_id(C.check_previous_row(df.withColumnRenamed("k", "id"), "t", "id", n_buckets=9), "violation")
    assert got[0] is None
    for i in range(1, 500):
        assert got[i] == (rows[i][1] < rows[i - 1][1])


def test_suggest_unique_equals_brute_force(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet").select("record_id", "trip_id", "driver_id", "vendor", "rating", "fare")
    got = {tuple(r["rule_columns"]): (r["n_distinct"], r["support"]) for r in suggest_unique(trips).collect()}
    pdf = trips.toPandas()
    n = len(pdf)

    def stats(cols):
        key = pdf[list(cols)].astype(str).agg("|".join, axis=1)
        counts = key.map(key.value_counts())
        return key.nunique(), float((counts == 1).sum()) / n

    exp = {}
    singles = {}
    for c in pdf.columns:
        singles[c] = stats([c])
        if singles[c][1] >= 0.95:
            exp[(c,)] = singles[c]
    cols = list(pdf.columns)
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            if (a,) in exp or (b,) in exp:
                continue
            st = stats(sorted([a, b]))
            if st[1] >= 0.95:
                exp[tuple(sorted([a, b]))] = st
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k][0] == v[0] and math.isclose(got[k][1], v[1])


def test_exported_audit_belongs_to_the_exported_table(spark, tmp_path):
    """The steps are applied once, so the change log agrees with the cleaned table even where
    computing the rows again gives other values."""
    drawn = F.udf(lambda i: random.uniform(-9, 9), "double").asNondeterministic()
    df = spark.range(50).withColumn("x", drawn("id"))
    paths = export_run(apply_rules(df, [Rule("abs_x", "non_negative", ["x"], fix="abs")], "id"), str(tmp_path))
    cleaned, changes, undo, log = (spark.read.parquet(paths[k]).collect() for k in ("cleaned", "changes", "undo", "rule_log"))
    values = {r["id"]: r["x"] for r in cleaned}
    assert len(values) == 50 and 0 < len(changes) < 50
    assert all(float(r["new_value"]) == values[r["id"]] for r in changes)
    assert {r["id"]: -r["before"]["x"] for r in undo} == {r["id"]: values[r["id"]] for r in changes}
    assert [r["rows_updated"] for r in log] == [len(changes)]


def test_tuples_are_counted_over_ranges_of_hashes(spark, monkeypatch):
    """Rows are sent packed, by column set and range; a tuple in half of them doesn't add any."""
    monkeypatch.setattr(D, "TUPLES_AT_ONCE", 90)
    monkeypatch.setattr(D, "TUPLES_AT_FIRST", 100)
    rows = [(i % 20, i // 20, None, i if i % 2 else -1) for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, c string, d int").coalesce(1)
    assert [tuple(r) for r in suggest_unique(df).collect()] == [(["a", "b"], 400, 1.0)]
    got = {r["set_id"]: (r["n_distinct"], r["n_once"]) for r in D._set_stats(D._fingerprints(df), [[3], [0, 2], [0, 1]], 5, 5).collect()}
    assert got == {0: (201, 200), 1: (20, 0), 2: (400, 400)}
    sent = D._packed(iter(D._fingerprints(df).toArrow().to_batches()), [[3], [0, 1]], 5, 5)
    lengths = [len(a) for batch in sent for a in batch.column("a").to_pylist()]
    assert len(lengths) <= 10 * 4 and sum(lengths) <= 400 + 200 + 2 * 4


def test_suggest_monotonic_matches_definition(spark):
    rows = [(i, float(i) if i % 5 else None, float(100 - i), float((i * 7) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, up double, down double, noise double")
    got = {(r["column_name"], r["direction"]): r for r in suggest_monotonic(df, "k").collect()}
    assert ("up", "increasing") in got and ("down", "decreasing") in got
    assert ("noise", "increasing") not in got
    assert got[("up", "increasing")]["n_steps"] == sum(1 for i in range(300) if i % 5) - 1


def test_rule_names_with_quotes(edge):
    rules = [Rule("it's \\ odd", "non_negative", ("x",), {}, "abs", {}, 1)]
    rep = C.validate(edge, rules).first()
    assert rep["rule_id"] == "it's \\ odd" and rep["n_violations"] == 2
    log = apply_rules(edge, rules, "id").rule_log().first()
    assert log["rule"] == "it's \\ odd" and log["rows_updated"] == 2
