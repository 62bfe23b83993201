"""Connected components against a union-find over small made-up graphs."""

from __future__ import annotations

import random

from spotless.operators import components


def _by_union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        if u is not None and v is not None and u != v:
            a, b = sorted((root(u), root(v)))
            parent[b] = a
    return {x: root(x) for x in parent}


def _found(spark, edges):
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    return {r["node"]: r["component"] for r in components.connected_components(df, "a", "b").collect()}


def test_random_graphs_stars_and_odd_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [(1000, x) for x in range(1001, 1200)] + [(None, 3), (7, None), (5, 5), (1000, 1001)]
    assert _found(spark, edges) == _by_union_find(edges)
    assert _found(spark, [(4, 4), (None, 1)]) == {}


def test_a_chain_of_500_takes_few_rounds(spark, monkeypatch):
    rounds = []
    keep = components.stored
    monkeypatch.setattr(components, "stored", lambda df, job: rounds.append(job) or keep(df, job))
    ids = list(range(500))
    random.Random(3).shuffle(ids)
    assert set(_found(spark, list(zip(ids, ids[1:]))).values()) == {0}
    assert len(rounds) <= 20
