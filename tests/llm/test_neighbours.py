"""Recall against all pairs, exact scores, odd vectors and many copies."""

from __future__ import annotations

import numpy as np

from spotless.llm.neighbours import nearest


def test_recall_and_order(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    same = [float(x) for x in np.ones(64) / 8]
    odd = [(9000 + i, same) for i in range(60)] + [(9100, None), (9101, [0.0] * 64), (9102, [float("nan")] * 64), (9103, [None] * 64), (None, same)]
    vectors = rows.unionByName(spark.createDataFrame(odd, rows.schema)).unionByName(rows.limit(5))
    got = {}
    for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), block_rows=150, block_queries=20).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    pool = {r["vec_id"]: np.array(r["embedding"], float) for r in vectors.where("vec_id < 9100").collect()}
    ids = np.array(sorted(pool))
    matrix = np.stack([pool[i] for i in ids])
    assert set(got) == {i for i in pool if i % 20 == 0}
    found = 0
    for q, rows in got.items():
        score = matrix @ pool[q]
        order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != q][:20]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 21)) and q not in [r[1] for r in rows]
        assert all(abs(s - pool[v] @ pool[q]) < 1e-12 for _, v, s in rows)
        found += len({r[1] for r in rows} & set(ids[order]))
        if q >= 9000:
            assert [r[1] for r in rows] == [i for i in range(9000, 9022) if i != q][:20]
    assert found >= 0.9 * 20 * len(got)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])], "vec_id int, embedding array<float>")
    got = nearest(df, df.where("vec_id = 1")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 0.5), (1, 2, 3, 0.0)]
    assert nearest(df.limit(0), df).count() == 0 and nearest(df, df.limit(0)).count() == 0


def test_ties_among_different_vectors_go_to_the_smallest_keys(spark):
    rows = [(i * 7 % 400, [1.0, float(i)]) for i in range(1, 400)] + [(0, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = nearest(df, df.where("vec_id = 0"), rerank=1.0, block_rows=150).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, 1.0) for i in range(1, 21)]
