"""Hard negatives against all pairs, the curve's steps and the bounds of boxes."""

from __future__ import annotations

import numpy as np
import pytest

from spotless.llm.hard_negatives import hard_negatives, hilbert_keys, score_bounds


@pytest.mark.parametrize("bits,dimensions", [(4, 2), (2, 4), (1, 6)])
def test_the_curve_visits_every_cell_by_single_steps(bits, dimensions):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
    along = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert set(np.abs(np.diff(along, axis=0)).sum(1)) == {1}


def test_bounds_hold_every_score():
    draw = np.random.default_rng(2)
    rows, anchors = draw.normal(size=(50, 6)), draw.normal(size=(20, 6))
    low, high = score_bounds(anchors, rows.min(0)[None], rows.max(0)[None])
    scores = anchors @ rows.T
    assert (low <= scores + 1e-9).all() and (high >= scores - 1e-9).all()


def expected(rows, anchors, k):
    """All pairs: (anchor, positive, rank, negative, positive score, negative score)."""
    pool = sorted({(i, tuple(int(np.floor(256.0 * x)) for x in v), y) for i, v, y in rows})
    found = []
    for i, v, y in pool:
        if i not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), j, z) for j, w, z in pool if j != i)
        for positive, p, _ in [s for s in scored if s[2] == y][:k]:
            fits = [s for s in scored if s[2] != y and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:k]
            found += [(i, p, rank + 1, n, -positive, -s) for rank, (s, n, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("clusters", [0, 12])
def test_equals_all_pairs(spark, clusters):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(700, 8)) / 8
    if clusters:
        vectors = vectors / 8 + draw.normal(size=(clusters, 8))[draw.integers(clusters, size=700)] / 2
    vectors[:150] = vectors[0]  # many copies, so many ties
    vectors = vectors.astype(np.float32).astype(float)
    rows = [(int(i), v.tolist(), int(draw.integers(3)) if i % 11 else 3) for i, v in zip(draw.permutation(700), vectors)]
    odd = [(900, None, 1), (901, [0.1] * 8, None), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (None, [0.1] * 8, 1), (904, [float("inf")] * 8, 1)]
    df = spark.createDataFrame([(*r, "clash") for r in rows + odd + rows[:40]], "vec_id bigint, embedding array<float>, label int, block string")
    anchors = df.where("vec_id % 10 = 0")
    got = hard_negatives(df, anchors, block_rows=16, turn_anchors=30, positives=4, negatives=4)
    want = expected(rows, {r[0] for r in rows if r[0] % 10 == 0}, 4)
    assert len(want) > 100 and sorted(tuple(r) for r in got.collect()) == want


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [1.0, 0.5], "a"), (3, [0.9, 0.0], "b")], "vec_id int, embedding array<double>, label string")
    assert [tuple(r) for r in hard_negatives(df, df.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 256 * 256, 230 * 256)]
    assert hard_negatives(df.limit(0), df).count() == 0 and hard_negatives(df, df.limit(0)).count() == 0
