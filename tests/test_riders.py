"""Near-duplicate riders against a brute-force comparison of all pairs, and
transitive clustering."""

from __future__ import annotations

import unicodedata

from spotless.operators import dedupe
from spotless.plans import riders


def _norm(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


def _lev1(a: str, b: str) -> int | None:
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    if len(a) > len(b):
        a, b = b, a
    for i in range(len(b)):
        if b[:i] + b[i + 1:] == a:
            return 1
    return None


def brute_pairs(rows):
    recs = {(r["rider_id"], r["home_zone_id"], _norm(r["full_name"])) for r in rows}
    recs = [x for x in recs if x[1] is not None and x[2] is not None]
    out = {}
    for i, (ia, za, na) in enumerate(recs):
        for ib, zb, nb in recs[i + 1:]:
            if za != zb or ia == ib:
                continue
            d = _lev1(na, nb)
            if d is not None:
                k = (min(ia, ib), max(ia, ib))
                out[k] = min(d, out.get(k, 2))
    return out


def test_near_duplicates_equal_brute_force(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/riders.parquet").collect()
    got = {(r[0], r[1]): r[2] for r in riders.near_duplicates(spark, sf_dir).collect()}
    assert got == brute_pairs(rows)
    assert got


def test_near_duplicates_on_odd_rows(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/riders.parquet").collect()
    got = {(r[0], r[1]): r[2] for r in riders.near_duplicates(spark, odd_dir).collect()}
    assert got == brute_pairs(rows)


def _components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list[int]] = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_are_transitive_components(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/riders.parquet").collect()
    nodes = sorted({r["rider_id"] for r in rows})
    exp = _components(nodes, brute_pairs(rows).keys())
    got = {r[0]: (r[1], r[2]) for r in riders.resolve_duplicates(spark, sf_dir).collect()}
    assert got == exp
    assert any(size >= 3 for _, size in got.values())


def test_dedupe_keeps_one_record_per_cluster(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/riders.parquet").collect()
    nodes = sorted({r["rider_id"] for r in rows})
    comp = _components(nodes, brute_pairs(rows).keys())
    out = riders.dedupe_riders(spark, sf_dir).collect()
    assert sorted(r["rider_id"] for r in out) == sorted({c for c, _ in comp.values()})
    for r in out:
        assert r["member_ids"] == sorted(n for n, (c, _) in comp.items() if c == r["rider_id"])


def test_pieces_of_names_are_not_broadcast(spark):
    names = spark.createDataFrame([("z", "anna berg"), ("z", "ana berg"), ("y", "anna berg")], "zone string, name string")
    near = dedupe.near_names(names, "name", ["zone"], 3)
    assert [tuple(r) for r in near.collect()] == [("z", "ana berg", "anna berg", 1)]
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
