"""The whole corpus pipeline and the table jobs on odd, empty and unlabelled documents."""

from __future__ import annotations

import random

import corpus_pipeline
from spotless.llm.language import document_languages
from spotless.llm.mix import mix_sources
from spotless.llm.quality import document_quality

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _tables(spark, folder, docs):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    leak = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), leak


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(5)  # texts made up for the test, in two invented languages
    say = lambda letters, n: " ".join("".join(draw.choices(letters, k=draw.randrange(2, 8))) for _ in range(n))
    docs = [(i, say("aeiost" if i % 2 else "bdrunk", 80), "x" if i % 2 else "y", "s", 1) for i in range(60)]
    docs += [(100 + i, docs[i][1], docs[i][2], "s", 1) for i in range(10)]  # copies
    folder, leak = _tables(spark, tmp_path, docs + [(200, "12 34 !", None, "s", 1), (201, None, None, None, None), (202, say("aeiost", 40) + " " + "one two three four five six seven eight nine ten eleven", "x", "s", 1)])
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    kept = [r["doc_id"] for r in got.collect()]
    assert set(kept) <= set(range(60)) and len(set(kept)) > 50
    assert len(kept) > 1.2 * len(set(kept)) and max(kept.count(i) for i in kept) <= 2


def test_empty_and_unlabelled_tables(spark, tmp_path):
    empty, _ = _tables(spark, tmp_path / "empty", [])
    assert corpus_pipeline.run(spark, empty).count() == document_quality(spark, empty).count() == document_languages(spark, empty).count() == 0
    bare, _ = _tables(spark, tmp_path / "bare", [(1, "some text", None, None, None), (2, None, None, "a", None)])
    assert {(r["doc_id"], r["score"], r["predicted"]) for r in document_quality(spark, bare).collect()} == {(1, 0.5, 1), (2, 0.5, 1)}
    assert {(r["doc_id"], r["lang_pred"], r["score"]) for r in document_languages(spark, bare).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}


def test_mixing_replaces_or_keeps_columns_of_like_names(spark):
    rows = [(i, "a b c", "s", i, 5.0, 1, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, times int, mix_target double, mix_copies int, left int")
    got = mix_sources(df).collect()
    assert {(r["doc_id"], r["times"], r["left"], r["mix_target"]) for r in got} == {(i, i, 1, 90.0) for i in range(20)}
