"""Group spelling variants: rare words one letter away from a much commoner one.

One inserted, deleted or replaced letter changes a word's letter counts by at most two
in total. So the words near a given one lie in a small range around its letter counts.
For each pair of lengths, a k-d tree over the letter counts of one length is searched
with the words of the other: boxes too far away are skipped whole, and the few words
left are compared letter by letter.

The upper part of each tree cuts the words into cells, which are searched in parallel.
Its cuts come from a bounded sample, which decides on the balance of the cells only,
not on what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spotless.session import stored

KINDS = 32
SAMPLE_WORDS = 50_000
LEAF_WORDS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FAR = np.int8(127)


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", letters: str = r"[A-Za-zÀ-ÿ]+") -> DataFrame:
    """Every run of ``letters`` in the texts as ``key`` and ``word``, repeats included, with
    A-Z in lower case. NULL texts have none."""
    lowered = F.translate(F.col(text), UPPER, LOWER)
    return docs.select(F.col(key), F.explode(F.regexp_extract_all(lowered, F.lit(letters), F.lit(0))).alias("word"))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1) if words else np.zeros((0, 1), np.uint32)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each letter a to z; all others share six counts."""
    kind = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % 6).astype(np.intp)
    counts, row = np.zeros((len(letters), KINDS), np.int8), np.arange(len(letters))
    for column in kind.T:
        counts[row, column] += counts[row, column] < _FAR
    return counts


def _apart(counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The distance of letter counts to a box, added up over the letters."""
    return (np.maximum(low, counts) - np.minimum(high, counts)).sum(1, dtype=np.int32)


def _cut(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count at which to halve the words; none if all are alike."""
    letter = int(counts.var(0).argmax())
    column = counts[:, letter]
    at = int(np.median(column))
    if at == column.max():
        at -= 1
    return (letter, at) if at >= column.min() else None


def _cells(sample: np.ndarray, cells: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Boxes that cover all letter counts once, each with a like share of the sample."""
    waiting = [(sample, cells, np.zeros(KINDS, np.int16), np.full(KINDS, _FAR, np.int16))]
    while waiting:
        counts, share, low, high = waiting.pop()
        cut = _cut(counts) if share > 1 and len(counts) > 1 else None
        if cut is None:
            yield low, high
            continue
        letter, at = cut
        below = counts[:, letter] <= at
        upper, lower = low.copy(), high.copy()
        lower[letter], upper[letter] = at, at + 1
        waiting.append((counts[below], share * below.mean(), low, lower))
        waiting.append((counts[~below], share * (~below).mean(), upper, high))


def _signature(counts: np.ndarray) -> np.ndarray:
    """Two bits a letter, for one and for two or more of it: the number of bits in which
    two words differ is at most the distance of their letter counts."""
    bit = np.uint64(1) << np.arange(KINDS, dtype=np.uint64)
    return ((counts > 0) * bit).sum(1, dtype=np.uint64) | (((counts > 1) * bit).sum(1, dtype=np.uint64) << np.uint64(32))


def one_edit_pairs(tree: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (of ``asked``, of ``tree``) of words exactly one edit apart.

    Both hold the letters of words of one length each; ``tree`` words are as long as
    those of ``asked`` or one letter longer.
    """
    reach = 2 if tree.shape[1] == asked.shape[1] else 1
    held, sought = letter_counts(tree).astype(np.int16), letter_counts(asked).astype(np.int16)
    held_bits, sought_bits = _signature(held), _signature(sought)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    waiting = [(np.arange(len(tree)), np.arange(len(asked)))] if len(tree) and len(asked) else []
    while waiting:
        inside, near = waiting.pop()
        counts = held[inside]
        near = near[_apart(sought[near], counts.min(0), counts.max(0)) <= reach]
        if not len(near):
            continue
        cut = _cut(counts) if len(inside) > LEAF_WORDS else None
        if cut is not None:
            below = counts[:, cut[0]] <= cut[1]
            waiting += [(inside[below], near), (inside[~below], near)]
            continue
        step = max(1, 2_000_000 // len(inside))
        for i in range(0, len(near), step):
            bits = sought_bits[near[i : i + step], None] ^ held_bits[inside]
            a, b = np.nonzero(np.bitwise_count(bits) <= reach)
            a, b = near[i + a], inside[b]
            close = _one_edit(asked[a], tree[b])
            found.append((a[close], b[close]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(1) == 1
    same_start = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= size


def _nearest_forms(rows: pd.DataFrame) -> pd.DataFrame:
    """For the words of one cell, and those asked there: words near them, and the commonest."""
    rows = rows.sort_values("word", ignore_index=True)
    size, length = rows["word"].str.len().to_numpy(), rows["tree"].iloc[0]
    letters = lambda at: _letters(rows["word"].iloc[at].tolist())
    tree = np.flatnonzero(rows["held"])
    same, shorter = (np.flatnonzero(~rows["held"] & (size == length - less)) for less in (0, 1))
    a, b = one_edit_pairs(letters(tree), letters(same))
    c, d = one_edit_pairs(letters(tree), letters(shorter))
    word = np.concatenate([same[a], shorter[c], tree[d]])
    near = np.concatenate([tree[b], tree[d], shorter[c]])
    n = rows["n"].to_numpy()
    order = np.lexsort((near, -n[near], word))
    own, first, count = np.unique(word[order], return_index=True, return_counts=True)
    best = near[order[first]]
    text = rows["word"].to_numpy()
    return pd.DataFrame({"word": text[own], "n_near": count, "form": text[best], "form_n": n[best]})


def spelling_forms(words: DataFrame, word: str = "word", least: int = 6, often: int = 5, ratio: int = 5, cell_words: int = 50_000) -> DataFrame:
    """The likely right form of each word in ``words``, a row for each occurrence.

    Takes words of at least ``least`` letters and ``often`` occurrences. Returns ``word``, its
    count ``n``, ``n_near`` (the words one edit away), ``form``, the commonest of these if it
    occurs at least ``ratio`` times as often as the word (ties: the first in code-point
    order), else NULL, ``form_n``, its count, and ``root``, the form at the end of the chain:
    the word itself if it has no form. NULL words are left out.

    No cell holds more than about ``cell_words`` words unless these have the same letters.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as common")
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.where(F.col("n") >= often), "words")
    sizes = {r["size"]: r for r in counted.groupBy(F.length("word").alias("size")).agg(F.count(F.lit(1)).alias("count"), F.max("n").alias("most")).collect()}
    sample: dict[int, list[str]] = {}
    for r in counted.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect():
        sample.setdefault(len(r["word"]), []).append(r["word"])
    cells = {
        size: [np.stack(x) for x in zip(*_cells(letter_counts(_letters(sample.get(size, []))).astype(np.int16), r["count"] / cell_words))]
        for size, r in sizes.items()
    }

    def places(column: pa.Array) -> pa.Array:
        """Where each word stands in a tree, and where it must be sought."""
        texts = column.to_pylist()
        found: list[list[dict]] = [[] for _ in texts]
        size = np.array([len(x) for x in texts])
        for own in np.unique(size).tolist():
            rows = np.flatnonzero(size == own)
            counts = letter_counts(_letters([texts[i] for i in rows])).astype(np.int16)
            for tree, reach, held in ((own, 0, True), (own, 2, False), (own + 1, 1, False)):
                for cell, (low, high) in enumerate(zip(*cells.get(tree, ((), ())))):
                    for i in rows[_apart(counts, low, high) <= reach].tolist():
                        found[i].append({"tree": tree, "cell": cell, "held": held})
        return pa.array(found, pa.list_(pa.struct([("tree", pa.int32()), ("cell", pa.int32()), ("held", pa.bool_())])))

    placed = counted.select("word", "n", F.explode(arrow_udf(places, "array<struct<tree:int,cell:int,held:boolean>>")("word")).alias("p"))
    near = placed.select("word", "n", "p.*").groupBy("tree", "cell").applyInPandas(_nearest_forms, "word string, n_near bigint, form string, form_n bigint")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), F.col("form")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    formed = counted.join(near, "word", "left").withColumn("best", F.when(F.col("best.form_n") >= ratio * F.col("n"), F.col("best")))
    formed = stored(formed.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", "best.form_n"), "forms")
    # Each form is so much commoner that chains are short; every turn doubles the steps taken.
    most = max((r["most"] for r in sizes.values()), default=1)
    chain = max(1, math.ceil(math.log(most / often, ratio) + 1e-9)) if most > often else 1
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(chain))):
        roots = stored(roots, "roots")
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
