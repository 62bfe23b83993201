"""Rule support and value ranges learned over several calls."""

from __future__ import annotations

import numpy as np
import pytest

from spotless.operators.refine import refine_ranges, refine_rules
from spotless.plans import review


def test_support_is_the_same_however_files_are_spread_over_calls(spark, sf_dir, tmp_path):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    once = {tuple(r) for r in refine_rules(trips, f"{tmp_path}/once", review.REFINED_RULES).collect()}
    for last in (files[3], files[3], files[-2], files[-1]):
        found = refine_rules(trips.where(trips.source_file <= last), f"{tmp_path}/often", review.REFINED_RULES)
    assert {tuple(r) for r in found.collect()} == once == {tuple(r) for r in review.refine_rules(spark, sf_dir).collect()}
    assert len(once) == 3 * len(files)


def test_a_retired_rule_stays_retired(spark, tmp_path):
    rows = [("a", -1.0), ("a", 1.0), ("b", 1.0), ("c", None)] + [("d", 1.0)] * 97
    df = spark.createDataFrame(rows, "source_file string, fare double")
    for last in "abd":
        got = refine_rules(df.where(df.source_file <= last), f"{tmp_path}/s", review.REFINED_RULES[:1])
    assert sorted((r["file"], r["n_applicable"], r["n_passing"], r["status"]) for r in got.collect()) == [
        ("a", 2, 1, "retired"), ("b", 3, 2, "retired"), ("c", 3, 2, "retired"), ("d", 100, 99, "retired")
    ]


def holds(rows, values):
    """The promised bounds for every file, recounted from all values."""
    before = None
    seen = np.zeros(0)
    for r in sorted(rows, key=lambda r: r["source_file"]):
        own = values.get(r["source_file"], np.zeros(0))
        seen = np.concatenate([seen, own])
        assert r["n_present"] == len(seen)
        if len(seen):
            assert r["lo"] in seen and r["hi"] in seen
            assert (seen < r["lo"]).mean() <= 0.015 and (seen <= r["lo"]).mean() >= 0.005
            assert (seen > r["hi"]).mean() <= 0.015 and (seen >= r["hi"]).mean() >= 0.005
        else:
            assert r["lo"] is None and r["hi"] is None
        known = before is not None and before[0] is not None
        assert r["n_outside"] == (int(((own < before[0]) | (own > before[1])).sum()) if known else None)
        before = r["lo"], r["hi"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_hold_for_every_file(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/trips.parquet").select("source_file", *review.RANGE_COLUMNS).toPandas()
    got = review.refine_ranges(spark, f"{data_root}/{folder}").collect()
    assert len(got) == table["source_file"].nunique() * len(review.RANGE_COLUMNS)
    for c in review.RANGE_COLUMNS:
        known = table[["source_file", c]].astype({c: float}).dropna()
        holds([r for r in got if r["column_name"] == c], {f: g[c].to_numpy() for f, g in known.groupby("source_file")})


def test_later_files_never_change_earlier_rows(spark, tmp_path):
    rows = [("a", None), ("b", float("nan"))] + [(f, float(i)) for i in range(300) for f in "cdf"]
    df = spark.createDataFrame(rows, "source_file string, fare double")
    seen = set()
    for last in ("a", "c", "c", "f"):
        got = {tuple(r)[:-1] for r in refine_ranges(df.where(df.source_file <= last), f"{tmp_path}/s", ["fare"]).collect()}
        assert seen <= got
        seen = got
    assert sorted(r[:3] for r in seen) == [("a", "fare", 0), ("b", "fare", 0), ("c", "fare", 300), ("d", "fare", 600), ("f", "fare", 900)]
    outside = {r[0]: r[5] for r in seen}
    assert outside["a"] is outside["b"] is outside["c"] is None and 2 <= outside["d"] <= 9 and 2 <= outside["f"] <= 9
