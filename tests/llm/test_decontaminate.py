"""Benchmark matches against a search window by window, over made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from spotless.llm.decontaminate import benchmark_overlap, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window=10):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        own = _words(passage)
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if own else []:
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add("null" if item is None else str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(1)
    draw = lambda n: [rng.choice(["the", "of", "été", "a1", "sea", "Sun", "ox"]) for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([3, 9, 10, 14, 40])))) for i in range(12)]
    items += [(3, items[3][1]), (None, items[4][1]), (90, None), (91, "-- !"), (92, items[5][1].upper())]
    docs = [None, "", "...", "ox", items[4][1], "x " * 3000 + items[5][1] + " y" * 3000]
    for _ in range(60):
        words = draw(rng.randrange(0, 80))
        at = rng.randrange(len(words) + 1)
        part = (rng.choice(items)[1] or "").split()[rng.randrange(3) :]
        docs.append((", " if rng.random() < 0.5 else " ").join(words[:at] + part + words[at:]))
    return list(enumerate(docs + docs[-2:])), items


@pytest.mark.parametrize("block_bytes", [16_000_000, 600])
def test_equals_search_by_window(spark, tables, block_bytes):
    docs, items = tables
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS overlap", "text AS item_id")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r["doc_id"]: r for r in benchmark_overlap(df, bench, block_bytes=block_bytes).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        o = got[doc_id]["overlap"]
        assert (o["n_words"], o["n_hit"], o["items"]) == _expected(text, items), text
        for m in o["matches"]:
            own = [_words(t) for i, t in items if str(i) == m["item"] or i is None and m["item"] == "null"]
            assert _words(text)[m["word"] : m["word"] + m["length"]] in [w[m["item_word"] : m["item_word"] + m["length"]] for w in own]


def test_longest_match_and_removal(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "so " + passage + " it"), (2, "clean text"), (3, None)], "doc_id int, text string")
    bench = spark.createDataFrame([(7, "a b " + passage)], "item_id int, text string")
    m = benchmark_overlap(docs, bench).where("doc_id = 1").first()["overlap"]["matches"]
    assert [(x["item"], x["item_word"], x["word"], x["length"]) for x in m] == [("7", 2, 1, 30)]
    kept = without_benchmark(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3}
    assert without_benchmark(docs, bench.limit(0)).count() == 3
    assert without_benchmark(docs.limit(0), bench).count() == 0
