"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from spotless.llm.spelling import spelling_forms, word_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_forms(words: list[str], least: int, often: int, ratio: int) -> list[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least and n >= often}
    forms, near = {}, {}
    for w in counts:
        near[w] = [x for x in counts if one_edit(w, x)]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while forms[root] is not None:
            root = forms[root]
        rows.append((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return sorted(rows)


def misspelled(seed: int) -> list[str]:
    """Words made up for the test: stems with random letters changed, dropped or added."""
    draw = random.Random(seed)
    stems = ["".join(draw.choices("abcdeéßøx", k=draw.randrange(3, 9))) for _ in range(25)]
    words = []
    for stem in stems:
        w = stem
        for n in (draw.choice([400, 90]), 30, 8, 5, 3, 1):
            words += [w] * n
            at = draw.randrange(max(1, len(w)))
            w = w[:at] + draw.choice(["", draw.choice("abé"), w[at : at + 1] + "a"]) + w[at + 1 :]
    return words


@pytest.mark.parametrize("cell_words", [50_000, 12])
def test_forms_equal_all_pairs(spark, cell_words):
    words = misspelled(3) + misspelled(4) + ["abcabc"] * 40 + ["bcaabc", "abcabd", "xbcabc"] * 8 + [""] * 9
    df = spark.createDataFrame([(w, "clash") for w in words] + [(None, None)] * 9, "w string, form string")
    got = spelling_forms(df, "w", least=4, often=3, ratio=2, cell_words=cell_words)
    assert sorted(tuple(r) for r in got.collect()) == expected_forms(words, 4, 3, 2)
    assert spelling_forms(df.limit(0), "w").count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ünit ÜBER-all, x1y łÉcole ÉCOLE"), (2, None), (3, ""), (4, "12 !")], "doc_id int, text string")
    got = sorted(r["word"] for r in word_runs(docs).collect())
    assert got == sorted(["Ünit", "Über", "all", "x", "y", "École", "École"])
