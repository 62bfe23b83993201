"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from spotless.llm.differences import _may_share_enough, links_in_long_lists
from spotless.llm.similar import _odd_buckets, one_of_each_group, similar_groups


def _expected(docs, n, percent):
    sets = {}
    for key, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    group = {k: k for k in sets}
    keys = sorted(k for k in sets if sets[k])
    changed = True
    while changed:
        changed = False
        for x in keys:
            for y in keys:
                if group[x] < group[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                    group[y], changed = group[x], True
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80), (1, 50)])
def test_equals_all_pairs(spark, n, percent):
    rng = random.Random(n)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "two words"), (6, "é é é é é é é"), (7, "é é é é")]
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([5, 30, 90, 200]))
        for _ in range(12):
            copy = [w if rng.random() > 0.02 else rng.choice(vocabulary) for w in words]
            docs.append((len(docs) * 7 % 1009 + 10, " ".join(copy)))
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS n", "2 AS id", "3 AS component_id")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(df, n=n, percent=percent).collect()}
    assert got == _expected(docs, n, percent)


@pytest.mark.parametrize("n,percent,edits", [(4, 85, 4), (5, 80, 4), (1, 50, 40)])
def test_many_near_copies_equal_all_pairs(spark, n, percent, edits):
    """Copies of which only some are similar to each other, in lists too long to pair up."""
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(120)]
    docs = []
    for key in range(150):
        copy = list(words)
        for _ in range(rng.randint(edits - 2, edits)):
            copy[rng.randrange(120)] = f"x{rng.randrange(400)}"
        docs.append((key * 7 % 150, " ".join(copy)))
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(df, n=n, percent=percent).collect()}
    expected = _expected(docs, n, percent)
    assert 1 < len({c for _, c in expected.values()}) < 150
    assert got == expected


def test_links_through_differences_equal_all_pairs(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(w if rng.random() > 0.05 else f"x{rng.randrange(90)}" for w in (f"w{j}" for j in range(80)))) for i in range(70)]
    texts = spark.createDataFrame(docs, "id bigint, t string")
    sets = {k: {tuple(t.split()[i : i + 3]) for i in range(78)} for k, t in docs}
    lists = spark.createDataFrame([(1, k, len(s), k, True) for k, s in sets.items()], "w bigint, doc bigint, n bigint, g bigint, single boolean")
    links, rest = links_in_long_lists(lists, texts, 3, 60, long=1, turns=4)
    similar = {(x, y) for x in sets for y in sets if x < y and 100 * len(sets[x] & sets[y]) >= 60 * len(sets[x] | sets[y])}
    found = {(min(r), max(r)) for r in links.collect()}
    assert found <= similar and 0 < len(similar) < 70 * 69 / 2
    left = {r["doc"] for r in rest.collect()}
    assert len(left) <= 66
    groups = lambda pairs: {k: min(c) for c in _joined(sets, pairs) for k in c}
    assert groups(found | {(x, y) for x, y in similar if x in left and y in left}) == groups(similar)


def test_documents_that_share_too_few_differences_are_not_paired(spark):
    """All share three differences, where a pair must share four; only two share more."""
    apart = {doc: [1, 2, 3, *range(100 * doc, 100 * doc + 12)] for doc in range(1, 41)}
    apart[8][3:9] = apart[7][3:9]
    rows = [(0, doc, doc, 100, 15, 700, (700, 1), d) for doc, d in apart.items()]
    near = spark.createDataFrame(rows, "hub int, doc int, g int, n int, size int, slack int, least struct<slack:int,doc:int>, apart array<int>")
    assert {(r["x"], r["y"]) for r in _may_share_enough(near, 80).collect()} == {(7, 8)}


def _joined(keys, pairs):
    groups = {k: {k} for k in keys}
    for x, y in pairs:
        if groups[x] is not groups[y]:
            groups[x] |= groups[y]
            for k in groups[y]:
                groups[k] = groups[x]
    return groups.values()


def test_repeated_and_missing_keys(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "q r s t u v"), (2, "a b c d e f"), (None, "a b c d e f"), (3, "q r s t u v")]
    docs = spark.createDataFrame(rows, "k int, body string")
    got = sorted(similar_groups(docs, "k", "body").select("k", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == sorted([(1, 1)] * 3 + [(2, 1), (3, 1), (None, None)], key=lambda x: f"Row(k={x[0]}")
    kept = one_of_each_group(docs, "k", "body")
    assert kept.columns == ["k", "body"] and sorted({str(r["k"]) for r in kept.collect()}) == ["1", "None"]
    assert similar_groups(docs.limit(0), "k", "body").count() == 0


def test_sets_differ_at_least_in_the_odd_buckets_that_differ():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 2**63, 300).astype(np.uint64)
    left = np.concatenate([shared, rng.integers(0, 2**63, 20).astype(np.uint64)])
    right = np.concatenate([shared[:280], rng.integers(0, 2**63, 5).astype(np.uint64)])
    before = np.array([0, len(left), len(left), len(left) + len(right)])
    a, none, b = _odd_buckets(np.concatenate([left, right]), before).reshape(3, -1)
    differ = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
    assert not none.any()
    assert 30 <= differ <= 45 and differ % 2 == 45 % 2
