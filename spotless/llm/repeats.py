"""Remove long byte strings that occurred before, wherever they start.

Every string of 100 bytes falls to the group of the least hash among its short
substrings, so equal strings meet in one group, and neighbouring ones mostly share
theirs. Each document thus becomes runs of string starts. A run whose bytes equal an
earlier run's repeats all of its strings. Where runs of a group differ, a suffix array
brings the equal strings together; the earliest of each stays. Its symbols are eight
bytes each, counted from the group's substring, as equal strings have that at the same
place; the few bytes before the first and behind the last whole symbol are compared
besides. A group too large for one array, as around a short line that many documents
have, is dealt out again by the hash of each whole string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spotless.llm import words as W
from spotless.llm.suffix_array import suffix_array
from spotless.session import stored

SHORT = 20
SORTED_AT_ONCE = 500_000


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[: len(x) - width + step], x[width - step :]) if width > step else x


def _runs(texts: pa.Array, length: int) -> pa.Array:
    """Runs of neighbouring string starts of one group: group, hash of all their
    bytes, first start, number of starts, and whether the group's substring occurs more
    than once in them, without which no string can repeat within the run."""
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    counts, wide = [], length - SHORT + 1
    for _, data, offsets in W.blocks(texts):
        n = np.maximum(np.diff(offsets) - length + 1, 0)
        if len(data) < length:
            counts.append(np.zeros(len(n), np.int64))
            continue
        at = np.arange(len(data) - SHORT + 1)
        short = W.span_hashes(data, at, at + SHORT)
        group = _least(short, wide)
        marks = np.flatnonzero(~_least(~np.pad(group, wide - 1), wide) == short)
        row = np.repeat(np.arange(len(n)), n)
        start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[:-1], n)
        group = group[start]
        new = np.ones(len(start), bool)
        new[1:] = (group[1:] != group[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        many = np.diff(np.append(first, len(start)))
        begin = start[first]
        same = W.mix(W.span_hashes(data, begin, begin + many + length - 1) + many.astype(np.uint64))
        before = np.searchsorted(marks, begin)
        inside = np.searchsorted(marks, begin + many + wide - 1) - before
        run = np.repeat(np.arange(len(begin)), inside)
        mark = marks[np.arange(len(run)) + (before - np.cumsum(inside) + inside)[run]]
        twice = np.bincount(run[short[mark] == group[first][run]], minlength=len(begin)) > 1
        for c, x in zip(columns, (group[first], same, begin - offsets[row[first]], many, twice)):
            c.append(x.astype(np.uint64).view(np.int64))
        counts.append(np.bincount(row[first], minlength=len(n)))
    before = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))])
    flat = [pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in columns]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
    runs = pa.StructArray.from_arrays([c.cast(k) for c, k in zip(flat, kinds)], ["g", "h", "at", "n", "twice"])
    return pa.ListArray.from_arrays(pa.array(before, pa.int32()), runs)


def _cut(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    """The bytes of some runs of each text."""
    out = []
    for text, own in zip(texts, runs):
        data = text.as_py().encode("utf-8", "surrogatepass")
        out.append([data[r["at"] : r["at"] + r["n"] + length - 1] for r in own.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def _strings(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    """Group, hash and start of each string in some runs of each text."""
    many = runs.value_lengths().to_numpy(zero_copy_only=False)
    group, at, n = (runs.flatten().field(f).to_numpy() for f in ("g", "at", "n"))
    run = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(run)) - (np.cumsum(n) - n)[run] + at[run]
    row = np.repeat(np.arange(len(many)), many)[run]
    before = np.searchsorted(row, np.arange(len(many) + 1))
    hashes = [np.zeros(0, np.uint64)]
    for first, data, offsets in W.blocks(texts):
        mine = slice(before[first], before[first + len(offsets) - 1])
        begin = start[mine] + offsets[row[mine] - first]
        hashes.append(W.span_hashes(data, begin, begin + length))
    columns = [pa.array(group[run]), pa.array(np.concatenate(hashes).view(np.int64)), pa.array(start, pa.int32())]
    return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.StructArray.from_arrays(columns, ["g", "h", "at"]))


def _repeated(groups: np.ndarray, pieces: list[bytes], length: int) -> np.ndarray:
    """For runs in order of document and start: which strings occurred before, as a mask
    over the bytes of all runs."""
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum(sizes)
    run = np.repeat(np.arange(len(sizes)), sizes)
    eight = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(7, np.uint8)), 8).copy().view(np.uint64).ravel()
    at = np.arange(len(data) - SHORT + 1)
    marks = np.flatnonzero(W.span_hashes(data, at, at + SHORT) == groups.view(np.uint64)[run[: len(at)]])
    start = np.flatnonzero(np.arange(len(data)) + length <= ends[run])
    phase = marks[np.searchsorted(marks, start)] % 8
    lead = (phase - start) % 8

    # A run is written once for each place of the substring modulo eight.
    copy, which = np.unique(run[start] * 8 + phase, return_inverse=True)
    first = (ends - sizes)[copy // 8]
    first = first + (copy % 8 - first) % 8
    count = np.maximum((ends[copy // 8] - first) // 8, 0)
    base = np.cumsum(count + 1) - count - 1
    inner = np.repeat(np.arange(len(copy)), count)
    place = np.arange(len(inner)) + inner  # one separator behind each copy
    symbols = np.zeros(int((count + 1).sum()), np.int64)
    symbols[place] = np.unique(eight[first[inner] + 8 * (place - base[inner])], return_inverse=True)[1] + 1

    array = suffix_array(symbols)
    whole = (length - 7) // 8
    strings = np.lib.stride_tricks.sliding_window_view(np.append(symbols, np.zeros(whole, np.int64)), whole)
    new = np.ones(len(array), bool)
    new[1:] = (strings[array[1:]] != strings[array[:-1]]).any(axis=1)
    kind = np.empty(len(array), np.int64)
    kind[array] = np.cumsum(new)

    own = kind[base[which] + (start + lead - first[which]) // 8]
    keys = (eight[start + length - 8], eight[start + length - 16], eight[start], lead, own)
    order = np.lexsort((start, *keys))
    later = np.zeros(len(start), bool)
    later[1:] = np.all([k[order][1:] == k[order][:-1] for k in keys], axis=0)
    mask = np.zeros(len(data), bool)
    mask[start[order[later]]] = True
    return mask


def _found(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs sorted by group, document and start -> starts of repeated strings."""
    held: list[tuple] = []

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        mask = _repeated(np.array([r[0] for r in rows]), [r[3] for r in rows], length)
        ids, starts, ends, at = [], [], [], 0
        for _, id_, begin, piece in rows:
            edge = np.flatnonzero(np.diff(np.concatenate([[0], mask[at : at + len(piece)], [0]]).astype(np.int8)))
            at += len(piece)
            ids += [id_] * (len(edge) // 2)
            starts += (edge[::2] + begin).tolist()
            ends += (edge[1::2] + begin).tolist()
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["id", "start", "end"])

    size = 0
    for batch in batches:
        kind = batch.schema.field("id").type
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > SORTED_AT_ONCE and row[0] != held[-1][0]:
                yield flush(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield flush(held)


def _removed(texts: pa.Array, spans: pa.Array, length: int) -> pa.Array:
    """What is left of each text without the strings that start in its spans."""
    rows = []
    for text, own in zip(texts, spans):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        cuts: list[list[int]] = []
        for s in sorted((s["start"], s["end"]) for s in own.as_py() or []):
            end = s[1] - 1 + length
            if cuts and s[0] <= cuts[-1][1]:
                cuts[-1][1] = max(cuts[-1][1], end)
            else:
                cuts.append([s[0], end])
        edges = [0, *(x for c in cuts for x in c), len(data)]
        left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append({"n_bytes": len(data), "cuts": [{"start": a, "end": b} for a, b in cuts], "left": left})
    cut = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("cuts", cut), ("left", pa.binary())]))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, into: str = "rest") -> DataFrame:
    """``docs`` with a struct ``into`` (replacing a column of that name): ``n_bytes`` of the
    text in UTF-8, the ``cuts`` (start and end in bytes) and the bytes ``left``.

    Cut is each byte covered by a string of ``length`` bytes that also starts earlier: in
    a row with a smaller key, or before in the same text. Strings are compared in the
    input, not in what is left, and never cross texts. What is left may begin or end
    within a character. NULL is empty; shorter texts stay whole. Keys must be unique:
    rows without key stay whole, and rows repeating a key are cut alike.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("t")).where("id IS NOT NULL")
    runs = rows.select("id", F.explode(arrow_udf(lambda t: _runs(t, length), "array<struct<g:bigint,h:bigint,at:int,n:int,twice:boolean>>")("t")).alias("r"))
    group, equal = Window.partitionBy("g"), Window.partitionBy("g", "h").orderBy("id", "at")
    runs = runs.select("id", "r.*").withColumns({"c": F.count("*").over(group), "l": F.min("h").over(group), "u": F.max("h").over(group)})
    runs = runs.where("c > 1 OR twice").withColumn("i", F.row_number().over(equal))
    runs = runs.withColumn("size", F.sum(F.when(F.col("i") == 1, F.col("n") + length - 1)).over(group))
    runs = stored(runs.select("id", "g", "at", "n", "twice", "i", "size", (F.col("l") < F.col("u")).alias("differ")), "without_repeats")
    whole = runs.where("i > 1").select("id", F.col("at").alias("start"), (F.col("at") + F.col("n")).alias("end"))
    unsure = runs.where("i = 1 AND (differ OR twice)")
    own = lambda some: rows.join(unsure.where(some).groupBy("id").agg(F.collect_list(F.struct("at", "n", "g")).alias("own")), "id")
    pieces = own(f"size <= {SORTED_AT_ONCE}").select("id", "own", arrow_udf(lambda t, r: _cut(t, r, length), "array<binary>")("t", "own").alias("p"))
    pieces = pieces.select("id", F.explode(F.arrays_zip("own", "p")).alias("x")).select(F.col("x.own.g").alias("g"), "id", F.col("x.own.at").alias("at"), F.col("x.p").alias("p"))
    kind = f"id {dict(docs.dtypes)[key]}, start int, end int"
    found = pieces.repartition("g").sortWithinPartitions("g", "id", "at").mapInArrow(lambda b: _found(b, length), kind)
    strings = arrow_udf(lambda t, r: _strings(t, r, length), "array<struct<g:bigint,h:bigint,at:int>>")
    single = own(f"size > {SORTED_AT_ONCE}").select("id", F.explode(strings("t", "own")).alias("s")).select("id", "s.*")
    single = single.withColumn("i", F.row_number().over(equal)).where("i > 1").select("id", F.col("at").alias("start"), (F.col("at") + 1).alias("end"))
    spans = whole.unionByName(found).unionByName(single).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    out = docs.join(spans.withColumnRenamed("id", "_id"), F.col(key) == F.col("_id"), "left")
    kind = "struct<n_bytes:bigint,cuts:array<struct<start:bigint,end:bigint>>,left:binary>"
    return out.withColumn(into, arrow_udf(lambda t, s: _removed(t, s, length), kind)(F.col(text), "_spans")).drop("_id", "_spans")


def document_repeats(spark, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats 100 bytes or more of earlier text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = without_repeats(docs)
    return out.select(
        "doc_id", "rest.n_bytes", (F.col("rest.n_bytes") - F.octet_length("rest.left")).cast("long").alias("n_removed"),
        F.size("rest.cuts").cast("long").alias("n_spans"), F.sha2("rest.left", 256).alias("kept_sha256"),
    )
