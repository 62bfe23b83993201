"""Pack tokenized documents into training sequences of one size with little padding.

Documents longer than a sequence are cut; every full stretch is a sequence of its own.
What is left of each document is planned by length alone. Shortest-pack-first takes the
lengths from the longest to the shortest and puts each piece into the sequence that
holds least so far, or a new one if it fits nowhere. All sequences filled alike move
as one count, so the plan's size depends on the number of lengths, not of documents. It
is a list of rank intervals: which pieces of a length go to which sequences. The pieces
of each length are numbered in parallel and look up their place by that number.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from spotless.llm.shard import numbered
from spotless.session import stored

MOST_RUNS = 400_000
GROUP_CHARACTERS = 1_000_000
STOPS = ".,;:!?"
_STUCK = re.compile(r"(?:[^\w\s]|_)[.,] ")


class RunEncoder:
    """Token ids of texts, for tokenizers that cut texts at white space and drop it.

    The ids of a text are then those of its runs between spaces, and a run seen before
    isn't encoded again. Most new runs are plain words, perhaps with a stop: where the
    tokenizer cuts before stops and lowers case, such words go straight to its model.
    Control strings in texts are text.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        before, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain_words = before and cut and [x for x, _ in cut.pre_tokenize_str(before.normalize_str("Ab5é."))] == ["ab", "5", "Ã©", "."]

    def _learn(self, runs: set[str]) -> None:
        if len(self.known) > MOST_RUNS:
            self.known.clear()
        known, model, words, whole = self.known, self.tokenizer.model, [], {*STOPS}
        for run in runs.difference(known):
            word = run.rstrip(STOPS)
            if self.plain_words and word.isascii() and word.isalpha():
                words.append((run, word.lower(), run[len(word) :]))
                whole.add(run[len(word) :])
            else:
                whole.add(run)
        whole = [run for run in whole if run not in known]
        for run, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            known[run] = np.array(found.ids, "<u4").tobytes()
        for run, word, stops in words:
            if word not in known:
                known[word] = np.array([x.id for x in model.tokenize(word)], "<u4").tobytes()
            known[run] = known[word] + known[stops]

    def encode(self, texts: Iterator[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        group, size = [], 0
        for text in texts:
            group.append(self._runs(text))
            size += len(text)
            if size > GROUP_CHARACTERS:
                yield from self._encoded(group)
                group, size = [], 0
        yield from self._encoded(group)

    def _runs(self, text: str) -> list[str]:
        text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        # A stop right behind a word is a token of its own; apart, the word is known sooner.
        if self.plain_words and not _STUCK.search(text):
            text = text.replace(", ", " , ").replace(". ", " . ")
        return text.split(" ")

    def _encoded(self, group: list[list[str]]) -> Iterator[bytes]:
        self._learn({run for runs in group for run in runs})
        for runs in group:
            yield b"".join(map(self.known.__getitem__, runs))


_ENCODERS: dict[int, RunEncoder] = {}


def _encoder(tokenizer: str) -> RunEncoder:
    """One encoder for each tokenizer in a process, so later tasks know its runs."""
    name = hash(tokenizer)
    if name not in _ENCODERS:
        _ENCODERS[name] = RunEncoder(tokenizer)
    return _ENCODERS[name]


def plan_packs(counts: dict[int, int], size: int, padding: float) -> tuple[np.ndarray, int]:
    """Place ``counts`` of pieces by length into sequences of ``size`` tokens.

    Returns the number of sequences and the plan, a row for each interval: length of
    the pieces, first rank, number, start and length of the part meant, first sequence
    and offset in it; the next piece goes to the next sequence. At most the share
    ``padding`` of all places stays empty: once so many sequences are open, a piece that
    fits nowhere is cut. Where that share is less than one sequence, there is no padding
    at all: the last tokens fill shorter sequences, whose sizes are powers of two.
    """
    total = sum(length * n for length, n in counts.items())
    most, rest = divmod(total, size)
    packs: list[tuple[int, int, int, int]] = []  # free places (negative), first sequence, number, places
    if int(total * padding) >= size:
        most, rest = int(total * (1 + padding)) // size, 0
    short = [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1]
    waiting = [(-length, length, 0, n, 0) for length, n in counts.items() if length and n]
    heapq.heapify(waiting)
    plan, opened = [], 0
    while waiting:
        left, length, rank, n, start = heapq.heappop(waiting)
        left = -left
        if not packs or -packs[0][0] < left:
            if opened < most:
                new = min(n, most - opened)
                heapq.heappush(packs, (-size, opened, new, size))
                opened += new
            elif short:
                for i, places in enumerate(short):
                    heapq.heappush(packs, (-places, most + i, 1, places))
                short = []
        free, first, alike, places = heapq.heappop(packs)
        free = -free
        placed, part = min(n, alike), min(left, free)
        plan.append((length, rank, placed, start, part, first, places - free))
        if free > part:
            heapq.heappush(packs, (part - free, first, placed, places))
        if alike > placed:
            heapq.heappush(packs, (-free, first + placed, alike - placed, places))
        if n > placed:
            heapq.heappush(waiting, (-left, length, rank + placed, n - placed, start))
        if left > part:
            heapq.heappush(waiting, (part - left, length, rank, placed, start + part))
    plan = np.array(sorted(plan), np.int64).reshape(-1, 7)
    return plan, int((plan[:, 5] + plan[:, 2]).max()) if len(plan) else 0


def pack_documents(
    docs: DataFrame, tokenizer: str, end: int = 2, size: int = 4096, padding: float = 0.005, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``docs`` as pieces of sequences of at most ``size`` tokens.

    One row for each piece: ``key``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset``, its place in the sequence. ``tokenizer`` is the path of
    a tokenizer file, which the driver reads; ``end`` follows each document. A NULL or
    empty text has just that token. Repeated rows and keys are documents of their own.
    ``size`` must be a power of two; see ``plan_packs`` for ``padding``.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end], "<u4").tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = bytearray(), [0]  # one buffer, so that no batch is held twice
        for own in _encoder(sent.value).encode(t.as_py() or "" for t in texts):
            ids += own
            ids += last
            ends.append(len(ids))
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(ids)])

    tokens = docs.select(F.col(key).alias("doc"), arrow_udf(encode, "binary")(F.col(text)).alias("ids"))
    tokens = stored(tokens.withColumn("n", (F.octet_length("ids") / 4).cast("bigint")), "tokens")
    tokens = tokens.withColumn("rest", F.col("n") % size)
    rests = tokens.where("rest > 0")
    counts = {r["rest"]: r["count"] for r in rests.groupBy("rest").count().collect()}
    plan, sequences = plan_packs(counts, size, padding)
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def parts(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        """The parts of each piece, from the plan's rows of its length and rank."""
        plan = shared.value
        length, first, n = plan[:, 0], plan[:, 1], plan[:, 2]
        found = []
        for own, rank in zip(lengths.to_pylist(), ranks.to_pylist()):
            low, high = np.searchsorted(length, [own, own + 1])
            high = low + np.searchsorted(first[low:high], rank, "right")
            rows = plan[low:high][first[low:high] + n[low:high] > rank]
            found.append([{"at": r[3], "length": r[4], "sequence": r[5] + rank - r[1], "offset": r[6]} for r in rows.tolist()])
        return pa.array(found, pa.list_(pa.struct([(x, pa.int64()) for x in ("at", "length", "sequence", "offset")])))

    placed = numbered(rests, "rest", "doc", "rank")
    kind = "array<struct<at:bigint,length:bigint,sequence:bigint,offset:bigint>>"
    placed = placed.withColumn("part", F.explode(arrow_udf(parts, kind)("rest", "rank"))).select(
        "doc", "ids", "n", (F.col("n") - F.col("rest") + F.col("part.at")).alias("from"), "part.length", "part.sequence", "part.offset"
    )
    # A full stretch needs no plan and no shuffle, only a number of its own.
    full = tokens.where(F.col("n") >= size).withColumn("i", F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / size) - 1))).select(
        "doc", "ids", "n", (F.col("i") * size).alias("from"), F.lit(size).cast("bigint").alias("length"),
        (F.monotonically_increasing_id() + sequences).alias("sequence"), F.lit(0).cast("bigint").alias("offset"),
    )
    return placed.unionByName(full).select(
        F.col("doc").alias(key), F.col("from").alias("start"), "length",
        F.col("ids").substr((F.col("from") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        F.col("n").alias("doc_tokens"), F.col("sequence").alias("sequence_id"), "offset",
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from ``pack_documents``: ``sequence_id``, ``ids`` and ``starts``, the
    offsets where a document, or a further part of one, begins."""
    whole = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("p"))
    joined = F.aggregate("p", F.lit(b""), lambda ids, x: F.concat(ids, x["ids"]))
    return whole.select("sequence_id", joined.alias("ids"), F.col("p.offset").alias("starts"))


def document_pieces(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a check sum of its token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
