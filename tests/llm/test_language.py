"""Language by compression: accuracy on held-out documents and odd rows."""

from __future__ import annotations

import pytest

from spotless.llm.language import document_languages, in_known_language, language, learn_languages


def test_held_out_accuracy(spark, sf_dir):
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf_dir).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 150 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_odd_texts_and_rejection(spark):
    long = "the cat sat on the mat with the hat and then that other thing " * 3000
    known = [("en", "the cat and the dog went with them to that other thing"), ("en", "then they thought that through"),
             ("de", "und der hund ging nicht mit ihnen zu dem anderen ding"), ("xx", None), (None, "ignored text"), ("yy", "12 34")]
    learned = learn_languages(spark.createDataFrame(known, "lang string, text string"))
    assert learned.names == ("en", "de")
    rows = [(1, None, 5), (2, "", 5), (3, "1234 !!", 5), (4, long, 5), (5, "ich ging nicht mit dem hund zu ihnen", 5), (None, "ж", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, margin int")
    got = {r["doc_id"]: r["l"]["lang"] for r in docs.select("doc_id", language("text", learned).alias("l")).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", None: "en"}
    kept = in_known_language(docs, learned)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.orderBy("doc_id").collect()] == [4, 5]
    assert in_known_language(docs.limit(0), learned).count() == 0
    with pytest.raises(ValueError):
        learn_languages(docs.selectExpr("text", "cast(null as string) lang"))


def test_shared_header_does_not_fill_the_sample(spark):
    header = "licensed to whom it may concern under the terms of this licence "
    rows = [("de", header + " ".join(f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + j)}" for j in range(26)) * 4) for i in range(300)]
    known = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert known.samples[0].count(b"licensed") < 30 < known.samples[0].count(b"wort")
