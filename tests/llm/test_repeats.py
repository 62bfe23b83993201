"""Removed bytes against a dictionary of all strings seen so far."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from spotless.llm import repeats
from spotless.llm.repeats import without_repeats


def _expected(docs, length):
    seen, out = set(), {}
    for key, text in sorted(docs):
        data = (text or "").encode()
        hit = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                hit[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        cuts = []
        for i, h in enumerate(hit):
            if h and cuts and cuts[-1][1] == i:
                cuts[-1][1] = i + 1
            elif h:
                cuts.append([i, i + 1])
        out[key] = (len(data), cuts, bytes(b for b, h in zip(data, hit) if not h))
    return out


@pytest.mark.parametrize("length", [100, 40])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    word = lambda: rng.choice(["the", "sea", "été", "of", "storm", "a", "𝄞x"])
    shared = [" ".join(word() for _ in range(n)) for n in (12, 30, 60, 200)]
    docs = [(0, None), (1, ""), (2, "short"), (3, "ab" * 300), (4, "x" * 1000), (5, shared[3]), (6, shared[3]), (7, shared[3][1:])]
    for _ in range(60):
        text = " ".join(word() for _ in range(rng.randrange(60)))
        for _ in range(rng.randrange(3)):
            part = rng.choice(shared)
            cut = rng.randrange(len(part) // 2)
            text += rng.choice(["", " ", "é"]) + part[cut : cut + rng.randrange(30, 700)] + " ".join(word() for _ in range(rng.randrange(9)))
        docs.append((len(docs), text))
    rng.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 AS id", "2 AS rest", "3 AS start")
    out = without_repeats(df, length=length)
    got = {r["doc_id"]: (r["rest"]["n_bytes"], [list(c) for c in r["rest"]["cuts"]], bytes(r["rest"]["left"])) for r in out.collect()}
    assert got == _expected(docs, length)
    assert without_repeats(df.limit(0)).count() == 0


def test_periodic_text_repeats_itself(spark):
    rng = random.Random(5)
    docs = []
    for i in range(400):
        unit = "".join(rng.choices("ab -=é", k=rng.randrange(1, 90)))
        docs.append((i, "".join(rng.choices("xyz ", k=rng.randrange(60))) + (unit * 200)[: rng.randrange(90, 300)]))
    out = without_repeats(spark.createDataFrame(docs, "doc_id int, text string"))
    got = {r["doc_id"]: (r["rest"]["n_bytes"], [list(c) for c in r["rest"]["cuts"]], bytes(r["rest"]["left"])) for r in out.collect()}
    assert got == _expected(docs, 100)


def test_common_line_in_many_documents(spark, monkeypatch):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    line, docs = " all rights reserved by the authors of this page, who ask to be told of any copy ", []
    for i in range(8000):
        behind = docs[-1][1][-90:] if i % 10 == 9 else text(90)
        docs.append((i, text(90) + line + behind))
    found, most = repeats._found, repeats.SORTED_AT_ONCE

    def bounded(batches, length):
        batches, sizes = list(batches), Counter()
        for b in batches:
            for g, piece in zip(b.column("g").to_pylist(), b.column("p").to_pylist()):
                sizes[g] += len(piece)
        assert max(sizes.values(), default=0) <= most
        return found(iter(batches), length)

    monkeypatch.setattr(repeats, "_found", bounded)
    out = without_repeats(spark.createDataFrame(docs, "doc_id int, text string"))
    got = {r["doc_id"]: (r["rest"]["n_bytes"], [list(c) for c in r["rest"]["cuts"]], bytes(r["rest"]["left"])) for r in out.collect()}
    assert got == _expected(docs, 100)
    assert sum(len(cuts) for _, cuts, _ in got.values()) == 800
