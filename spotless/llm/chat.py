"""Format chats for training with shared beginnings written once.

Conversations that start with the same turns form a prefix tree. A pack writes the
tree's turns depth first, each once. Position ids count along a token's own
conversation, and each turn lists the intervals of the turns before it, which its
tokens may attend to besides their own turn. So one pass over a pack trains on all of
its conversations as if each stood alone.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings that occur in
a role or text get a backslash after their first character, and one more where there
are some, so reading takes back exactly what was written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spotless.session import stored

_REST = r"(\|turn\|>|\|text\|>|\|end\|>|/s>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)
INTERVALS = "array<struct<start:int,end:int>>"
PACK = (
    "pack string, tokens array<int>, positions array<int>, "
    f"turns array<struct<start:int,end:int,loss_start:int,loss_end:int,before:{INTERVALS},parent:int,path:string>>"
)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)


def text_of(tokens: np.ndarray) -> str:
    return np.asarray(tokens, np.int32).tobytes().decode("utf-32-le", "surrogatepass")


def _tree(paths: list[tuple[str, list[tuple[str, str]]]], learn: str, encode: Callable[[str], np.ndarray]) -> tuple[list, list, list]:
    """Tokens, position ids and turns of the prefix tree of some conversations."""
    tokens, positions, turns = [], [], []
    at, open_turns, last = 0, [], []
    for path, own in sorted(paths, key=lambda x: x[1]):
        shared = 0
        while shared < min(len(own), len(last)) and own[shared] == last[shared]:
            shared += 1
        del open_turns[shared:]
        for role, text in own[shared:]:
            parts = [encode(f"<|turn|>{escape(role)}<|text|>"), encode(escape(text)), encode("<|end|>")]
            size = sum(map(len, parts))
            above = turns[open_turns[-1]] if open_turns else None
            before = [dict(x) for x in above["before"]] if above else []
            if above and before and before[-1]["end"] == above["start"]:
                before[-1]["end"] = above["end"]
            elif above:
                before.append({"start": above["start"], "end": above["end"]})
            depth = sum(x["end"] - x["start"] for x in before)
            text_at = at + len(parts[0])
            taught = text_at + (len(parts[1]) if role == learn else 0)
            turns.append({"start": at, "end": at + size, "loss_start": text_at, "loss_end": taught, "before": before, "parent": open_turns[-1] if open_turns else -1, "path": None})
            open_turns.append(len(turns) - 1)
            tokens += parts
            positions.append(np.arange(depth, depth + size, dtype=np.int32))
            at += size
        turns[open_turns[-1]]["path"] = path
        last = own
    return np.concatenate(tokens), np.concatenate(positions), turns


def pack_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant",
    most: int = 200, encode: Callable[[str], np.ndarray] = code_points,
) -> tuple[DataFrame, DataFrame]:
    """Packs of conversations, and the ``path`` of each conversation (``key``, ``path``).

    A pack has ``tokens``, ``positions`` and its ``turns``: the interval of a turn, of the
    text to learn (empty unless the role is ``learn``), of all turns ``before`` it, its
    ``parent`` turn, and the ``path`` of the conversations that end there. Equal
    conversations share a path. ``encode`` turns written text into token ids; by
    default these are code points.

    Rows of a conversation are ordered by turn, role and text, NULL first; NULL roles
    and texts are written as empty ones, and rows repeating another count too. Rows
    without key form a conversation. A tree with more than ``most`` different
    conversations is cut below its deepest shared turns that have too many, so no pack
    grows with the data; the turns above a cut are written once in each pack.
    """
    row = F.struct(F.col(turn).alias("i"), F.col(role).alias("r"), F.col(text).alias("t"))
    whole = turns.groupBy(F.col(key).alias("id")).agg(F.array_sort(F.collect_list(row)).alias("s"))
    whole = whole.select("id", F.transform("s", lambda x: F.struct(F.coalesce(x.r, F.lit("")).alias("r"), F.coalesce(x.t, F.lit("")).alias("t"))).alias("s"))

    def beginnings(chats: pa.Array) -> pa.Array:
        """A hash of each beginning of a conversation; the last names all of it."""
        out = []
        for chat in chats.to_pylist():
            state, names = hashlib.blake2b(digest_size=16), []
            for x in chat:
                for part in (x["r"], x["t"]):
                    part = part.encode("utf-8", "surrogatepass")
                    state.update(len(part).to_bytes(8, "little") + part)
                names.append(state.hexdigest())
            out.append(names)
        return pa.array(out, pa.list_(pa.string()))

    whole = stored(whole.withColumn("b", arrow_udf(beginnings, "array<string>")("s")).withColumn("path", F.element_at("b", -1)), "chats")
    paths = whole.select("path", "b", "s").dropDuplicates(["path"])
    every = paths.select("path", "b", F.posexplode("b").alias("depth", "begin"))
    large = every.groupBy("begin").count().where(F.col("count") > most)
    cut = every.join(large, "begin").groupBy("path").agg(F.max_by(F.struct("depth", "begin", "count"), "depth").alias("cut"))
    below = F.coalesce(F.get("b", F.col("cut.depth") + 1), F.lit(""))
    part = F.pmod(F.xxhash64(below), F.ceil(F.col("cut.count") / most))
    placed = paths.join(cut, "path", "left").withColumn("pack", F.when(F.col("cut").isNull(), F.get("b", F.lit(0))).otherwise(F.concat_ws("-", "cut.begin", part)))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        chats = [(p, [(x["r"], x["t"]) for x in s]) for p, s in zip(rows["path"], rows["s"])]
        tokens, positions, tree = _tree(chats, learn, encode)
        return pd.DataFrame({"pack": [rows["pack"].iloc[0]], "tokens": [tokens], "positions": [positions], "turns": [tree]})

    packs = placed.select("pack", "path", "s").groupBy("pack").applyInPandas(build, PACK)
    return packs, whole.select(F.col("id").alias(key), "path")


def _read(tokens: np.ndarray, turns: list) -> list[tuple]:
    """What each conversation of a pack of code points says, from the pack alone."""
    out = []
    for last in turns:
        if last["path"] is None:
            continue
        spans = [*last["before"], last]
        written = "".join(text_of(tokens[x["start"] : x["end"]]) for x in spans)
        said = "".join(f"{unescape(r)}\n{unescape(t)}\n" for r, t in re.findall(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", written, re.S))
        taught, n, x = [], 0, last
        while x is not None:
            taught.append(unescape(text_of(tokens[x["loss_start"] : x["loss_end"]])))
            n, x = n + 1, turns[x["parent"]] if x["parent"] >= 0 else None
        learned = "".join(reversed(taught))
        digest = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        out.append((last["path"], n, digest(said), len(learned), digest(learned), len(written)))
    return out


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Check sums of every conversation as read back from its pack: number of turns,
    all roles and texts, the texts to learn, and the characters written."""
    packs, members = pack_conversations(turns, key)
    kind = "path string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def read(batches):
        for batch in batches:
            found = [x for tokens, tree in zip(batch["tokens"], batch["turns"]) for x in _read(tokens, list(tree))]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in kind.split(", ")])

    return members.join(packs.select("tokens", "turns").mapInPandas(read, kind), "path").drop("path")
