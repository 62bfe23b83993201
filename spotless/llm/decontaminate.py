"""Find benchmark passages that occur word for word in training documents.

Each task lays a suffix array over its block of training words and looks up every
suffix of the benchmark in it by binary search, one word deeper at a time. What a
full window of words matches is an occurrence; neighbouring ones join to the longest
verbatim match. The array leaves out suffixes that start with fewer benchmark words
in a row than the shortest window has, as none of them can match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spotless.llm import words as W
from spotless.session import stored

RESULT = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,"
    "matches:array<struct<item:string,item_word:int,word:int,length:int>>>"
)


class Suffixes:
    """The suffixes of a set of benchmark items, each cut to a window of words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.names = np.array([i for i, _ in items], object)
        codes, owner, at, length = [], [], [], []
        row = 0
        for first, data, offsets in W.blocks(pa.array([t for _, t in items], pa.string())):
            s, e, bounds = W.words(data, offsets, W.ALNUM)
            codes.append(W.word_hashes(data, s, e))
            n = np.diff(bounds)
            owner.append(np.repeat(np.arange(first, first + len(n)), n))
            at.append(np.arange(len(s)) - np.repeat(bounds[:-1], n))
            length.append(np.repeat(n, n))
            row += len(n)
        codes, owner, at, length = map(np.concatenate, (codes, owner, at, length))
        self.vocabulary = np.unique(codes)
        ids = np.concatenate([np.searchsorted(self.vocabulary, codes) + 1, np.zeros(window, np.int64)])
        depth = np.minimum(length, window)
        use = np.flatnonzero(at + depth <= length)
        rows = ids[use[:, None] + np.arange(window)] * (np.arange(window) < depth[use, None])
        #: Distinct windows, and for each the items and places that hold it.
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(which, kind="stable")
        self.owner, self.at = owner[use][order], at[use][order]
        self.held = np.searchsorted(which[order], np.arange(len(self.rows) + 1))
        self.depth = (self.rows > 0).sum(axis=1)
        self.shortest = int(self.depth.min()) if len(self.rows) else 0

    def occurrences(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, word) pairs: where in a block of training words a window occurs."""
        none = np.zeros(0, np.int64)
        if not len(self.rows) or not len(codes):
            return none, none
        near = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[near] == codes, near + 1, 0)
        n = len(ids)
        stop = np.zeros(n + 1, bool)
        stop[np.append(np.flatnonzero(ids == 0), bounds)] = True
        stops = np.flatnonzero(stop)
        run = (stops[np.searchsorted(stops, np.arange(n), "right")] - np.arange(n)) * (ids > 0)
        suffix = np.flatnonzero(run >= self.shortest)
        padded = np.concatenate([ids, np.zeros(self.window, np.int64)])
        deep = np.arange(self.window)
        keys = padded[suffix[:, None] + deep] * (deep < run[suffix, None])
        order = np.lexsort(keys.T[::-1])
        array, keys = suffix[order], keys[order]
        low, high = np.zeros(len(self.rows), np.int64), np.full(len(self.rows), len(array))
        group = np.zeros(len(array), np.int64)
        for d in range(self.window):
            on = np.flatnonzero((d < self.depth) & (low < high))
            if not len(on):
                break
            key = (group << 32) | keys[:, d]
            wanted = (group[low[on]] << 32) | self.rows[on, d]
            low[on], high[on] = np.searchsorted(key, wanted, "left"), np.searchsorted(key, wanted, "right")
            group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        count = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(self.rows)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
        return which, array[place]

    def matches(self, which: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest verbatim matches as (item, its word, training word, length)."""
        count = np.diff(self.held)[which]
        hit = np.repeat(np.arange(len(which)), count)
        source = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + self.held[which[hit]]
        item, at, word, depth = self.owner[source], self.at[source], word[hit], self.depth[which[hit]]
        order = np.lexsort((at, word - at, item))
        item, at, word, depth = item[order], at[order], word[order], depth[order]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (word[1:] != word[:-1] + 1) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(item))[: len(first)] - 1
        return item[first], at[first], word[first], word[last] + depth[last] - word[first]


def _overlap(texts: pa.Array, suffixes: Suffixes) -> pa.Array:
    n_words, n_hit, items, matches = [], [], [], []
    for _, data, offsets in W.blocks(texts):
        starts, ends, bounds = W.words(data, offsets, W.ALNUM)
        which, word = suffixes.occurrences(W.word_hashes(data, starts, ends), bounds)
        edge = np.zeros(len(starts) + 1, np.int64)
        np.add.at(edge, word, 1)
        np.add.at(edge, word + suffixes.depth[which], -1)
        hit = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
        n_words.append(np.diff(bounds))
        n_hit.append(np.diff(hit[bounds]))
        item, at, word, length = suffixes.matches(which, word)
        row = np.searchsorted(bounds, word, "right") - 1
        found: list[list] = [[] for _ in range(len(bounds) - 1)]
        for r, i, a, w, n in zip(row, suffixes.names[item], at, word - bounds[row], length):
            found[r].append({"item": i, "item_word": int(a), "word": int(w), "length": int(n)})
        matches += [sorted(m, key=lambda x: (x["word"], x["item"], x["item_word"])) for m in found]
        items += [sorted({x["item"] for x in m}) for m in found]
    kind = pa.struct([("item", pa.string()), ("item_word", pa.int32()), ("word", pa.int32()), ("length", pa.int32())])
    flat = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
    return pa.StructArray.from_arrays(
        [pa.array(flat(n_words)), pa.array(flat(n_hit)), pa.array(items, pa.list_(pa.string())), pa.array(matches, pa.list_(kind))],
        ["n_words", "n_hit", "items", "matches"],
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    into: str = "overlap",
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """``docs`` with a struct ``into`` (replacing a column of that name): ``n_words``,
    ``n_hit`` words inside an occurrence of a window, the ``items`` with occurring
    windows in text order of their ids, and the longest verbatim ``matches``
    (item, its first word, the document's first word, length).

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. A
    window is ``window`` consecutive words of an item; an item with fewer, but some,
    is one window. NULL and wordless texts hold no words and match nothing; repeated
    items all match; items without id are reported as ``null``.

    The benchmark goes to the tasks in blocks of at most ``block_bytes`` of text (a
    longer item is its own block); from the second block on the table so far is
    stored first, so that no task holds two blocks.
    """
    size = F.coalesce(F.octet_length(item_text), F.lit(0))
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("i"), F.col(item_text).alias("t"), size.alias("n"))
    n_blocks = 1 + 2 * int(items.agg(F.sum("n")).first()[0] or 0) // block_bytes
    for b in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n_blocks)) == b)
        suffixes = Suffixes([(r.i, r.t) for r in part.select("i", "t").collect()] or [("", "")], window)
        sent = docs.sparkSession.sparkContext.broadcast(suffixes)
        found = arrow_udf(_applied(sent), RESULT)(F.col(text))
        if b == 0:
            docs = docs.withColumn(into, found)
            continue
        docs = stored(docs, "benchmark_overlap").withColumn("_more", found)
        old, new = F.col(into), F.col("_more")
        covered = "aggregate(array_sort(transform(concat({0}.matches, _more.matches), m -> struct(m.word AS a, m.word + m.length AS b))), struct(0L AS n, 0 AS e), (s, m) -> struct(s.n + greatest(m.b - greatest(m.a, s.e), 0) AS n, greatest(s.e, m.b) AS e), s -> s.n)"
        docs = docs.withColumn(into, F.struct(
            old["n_words"].alias("n_words"), F.expr(covered.format(f"`{into}`")).alias("n_hit"),
            F.array_sort(F.array_union(old["items"], new["items"])).alias("items"),
            F.concat(old["matches"], new["matches"]).alias("matches"),
        )).drop("_more")
    return docs


def _applied(sent):
    def overlap(texts: pa.Array) -> pa.Array:
        return _overlap(texts, sent.value)

    return overlap


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The documents in which no benchmark window occurs; see ``benchmark_overlap``."""
    found = benchmark_overlap(docs, benchmark, into="_overlap", **how)
    return found.where("_overlap.n_hit = 0").drop("_overlap")


def document_leaks(spark, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and whose."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlap(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        F.col("overlap.matches").alias("matches"),
    )
