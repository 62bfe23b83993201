"""Packing: plans without overlap or loss, and pieces that give back every document."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spotless.llm.packing import document_pieces, pack_documents, packed_sequences, plan_packs


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _padding(sizes, size):
    return sum(size - n for n in sizes if n & (n - 1))


@pytest.mark.parametrize("padding", [0.0, 0.005, 0.05])
def test_plan_covers_every_piece_once(padding):
    draw = random.Random(4)
    for size, kinds, most in [(64, 5, 3), (64, 40, 50), (4096, 600, 9), (4096, 1, 1), (16, 15, 100_000)]:
        counts = {draw.randrange(1, size): draw.randrange(1, most + 1) for _ in range(kinds)}
        plan, sequences = plan_packs(counts, size, padding)
        if most > 1000:  # many alike: the plan stays small
            assert len(plan) < 20 * size
            assert sum(r[2] * r[4] for r in plan) == sum(n * c for n, c in counts.items())
            continue
        pieces, packs = {}, {}
        for length, rank, n, start, part, first, offset in plan.tolist():
            for i in range(n):
                pieces.setdefault((length, rank + i), []).append((start, part))
                packs.setdefault(first + i, []).append((offset, part))
        assert set(pieces) == {(n, i) for n, c in counts.items() for i in range(c)}
        for (length, _), parts in pieces.items():
            assert sorted(parts)[0][0] == 0 and sum(n for _, n in parts) == length
            assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
        for parts in packs.values():
            assert sorted(parts)[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
        sizes = [sum(n for _, n in parts) for parts in packs.values()]
        assert max(sizes) <= size and sequences == max(packs) + 1
        assert _padding(sizes, size) <= padding * sum(sizes)
    assert plan_packs({}, 64, padding)[1] == 0


def test_pieces_give_back_every_document(spark, tokenizer):
    texts = [None, "", " \t\n", "One word", "one  word's end.\x1c!  x", "<|endoftext|> is text here", "It's MINE, said Bob... (no!) x.y. a.b,c ?! d't. Ünit. don't", "Zażółć É é 　ok", "word " * 700] + ["same text"] * 40
    rows = [(i % 45, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string, rest int")
    pieces = pack_documents(docs, tokenizer, size=256)
    got = [r.asDict() for r in pieces.collect()]
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    expected = sorted((i % 45, (*plain.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in enumerate(texts))
    assert sum(r["length"] for r in got) == sum(len(ids) for _, ids in expected)
    once = range(4, 45)
    for doc in once:
        own = sorted((r for r in got if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert [(doc, tuple(ids))] == [x for x in expected if x[0] == doc]
        assert all(a["start"] + a["length"] == b["start"] for a, b in zip(own, own[1:]))
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    whole = {r["sequence_id"]: r for r in packed_sequences(pieces).collect()}
    for r in got:
        assert whole[r["sequence_id"]]["ids"][4 * r["offset"] :].startswith(bytes(r["ids"])) and r["offset"] in whole[r["sequence_id"]]["starts"]
    assert sum(len(r["ids"]) for r in whole.values()) == 4 * sum(r["length"] for r in got)
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_documents_of_a_table(spark, sf_dir, tokenizer):
    got = document_pieces(spark, sf_dir, tokenizer).collect()
    plain, texts = Tokenizer.from_file(tokenizer), {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    packs, covered = {}, 0
    for r in got:
        packs.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        covered += r["length"]
    assert {r["doc_id"] for r in got} == set(texts)
    for parts in packs.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
    sizes = [sum(n for _, n in p) for p in packs.values()]
    assert max(sizes) == 4096 and _padding(sizes, 4096) <= 0.005 * covered
    for r in got[::37]:
        ids = np.array([*plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert len(ids) == r["doc_tokens"]
        assert zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
