"""Quality rules: held-out ranking, odd texts, one label only."""

from __future__ import annotations

import pytest

from spotless.llm.quality import document_quality, learn_quality, with_quality


def test_held_out_documents_rank_by_label(spark, data_root):
    path = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, path).where("held_out").join(labels, "doc_id").collect()
    good = [r["score"] for r in rows if r["quality"] == 1]
    bad = [r["score"] for r in rows if r["quality"] == 0]
    ahead = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert len(bad) > 50 and ahead > 0.95
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.95 * len(rows)


def test_odd_rows_and_labels(spark):
    texts = [None, "", "x", "word " * 50_000, "ab" * 100_000, "fine text here."]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id int, text string, words double")
    labels = docs.selectExpr("doc_id", "1 AS quality", "text")
    only = learn_quality(docs, labels)
    got = with_quality(docs, only, into="words").collect()
    assert len(got) == len(texts) and {round(r["words"], 6) for r in got} == {0.875}
    assert with_quality(docs.limit(0), only).count() == 0
    with pytest.raises(ValueError):
        learn_quality(docs, labels.selectExpr("doc_id", "cast(null as int) quality"))
