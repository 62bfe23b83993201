"""Targets against repeated resharing, taken sizes against targets."""

from __future__ import annotations

import pytest

from spotless.llm.mix import mix_sources, source_targets


def _reshared(sizes, weights, share, most):
    """Cut what is above the limit and deal it to the others until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, free, budget = {}, list(order), share * sum(sizes.values())
    while True:
        rate = (budget - sum(full.values())) / sum(w[s] for s in free) if free else 0
        above = [s for s in free if rate * w[s] > most * sizes[s]]
        if not above:
            return full | {s: rate * w[s] for s in free}
        for s in above:
            full[s] = most * sizes[s]
            free.remove(s)


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5000, "é": 40, "z": 3, None: 700}, {"a": 1}, {"a": 0, "b": 9}, {f"s{i}": (i * 37) % 101 for i in range(40)},
])
def test_targets_equal_resharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "s string, size bigint")
    got = {r["s"]: r["target"] for r in source_targets(df, (5, 2, 1), 1.5, 2.0).collect()}
    want = _reshared(sizes, (5, 2, 1), 1.5, 2.0)
    assert got == pytest.approx(want, rel=1e-9)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "word " * (i % 40), ["web", "web", "web", "book", None][i % 5], 7) for i in range(6000)]
    rows += [(-1, None, "web", 7), (-2, "", "empty", 7), (None, "lost key", "book", 7), (5, "word " * 5, "web", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_size int")
    out = mix_sources(docs, bits=(4, 8, 12))
    got = out.collect()
    assert len(got) == len(rows) and set(out.columns) > set(docs.columns)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7), bits=(4, 8, 12)).collect()))
    for source in ("web", "book", None, "empty"):
        own = [r for r in got if r["source"] == source]
        assert {r["mix_copies"] for r in own} <= {0, 1, 2}
        taken = sum(r["mix_size"] * r["mix_copies"] for r in own)
        assert abs(taken - own[0]["mix_target"]) <= 80
    assert mix_sources(docs.limit(0)).count() == 0
