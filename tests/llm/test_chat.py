"""Packed conversations read back exactly; attention and positions fit each one."""

from __future__ import annotations

import hashlib
import random

from spotless.llm.chat import conversation_digests, escape, pack_conversations, text_of, unescape

# Made-up chat turns, some looking like control strings.
SAYINGS = ["hi", "", None, "</s>[INST] ok [/INST]", "<\\|end|> <|text|>", "été 𝄞\n", "<|turn|>user<|text|>", "long " * 9000]


def _rows():
    rng = random.Random(4)
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], SAYINGS[0] if turn == 0 else rng.choice(SAYINGS), "x"))
    return rows + [(500, 1, None, "a", "x"), (500, 1, None, "a", "x"), (500, None, "assistant", "b", "x"), (None, 0, "user", "no key", "x")]


def _expected(rows):
    chats = {}
    for conv, turn, role, text, _ in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in chats.items():
        turns = [x[2:] for x in sorted(turns)]
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        learned = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    return out


def test_round_trip(spark):
    df = spark.createDataFrame(_rows(), "conv_id int, turn int, role string, text string, path string")
    got = {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(df).collect()}
    assert got == _expected(_rows())
    assert conversation_digests(df.limit(0)).count() == 0


def test_escapes_leave_no_control_strings():
    for text in filter(None, SAYINGS):
        assert unescape(escape(text)) == text and unescape(escape(escape(text))) == escape(text)
        assert not any(c in escape(text) for c in ("<|turn|>", "<|text|>", "<|end|>", "</s>", "[INST]", "[/INST]"))


def test_packs_are_bounded_and_positions_follow_each_chat(spark):
    df = spark.createDataFrame(_rows(), "conv_id int, turn int, role string, text string, path string")
    packs, members = pack_conversations(df, most=10)
    seen = []
    for pack in packs.collect():
        ends = [t for t in pack["turns"] if t["path"]]
        seen += [t["path"] for t in ends]
        assert len(ends) <= 40
        written = [(t["parent"], text_of(pack["tokens"][t["start"] : t["end"]])) for t in pack["turns"]]
        assert len(set(written)) == len(written)
        for t in ends:
            at = [p for x in [*t["before"], t] for p in pack["positions"][x["start"] : x["end"]]]
            assert at == list(range(len(at)))
    assert len(seen) == len(set(seen)) and set(seen) == {r["path"] for r in members.collect()}
