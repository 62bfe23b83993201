"""Join documents whose sets of word shingles have a high Jaccard similarity.

The shingles of each document are ordered by corpus frequency, rarest first. With
n shingles, of which at least o must be shared, two similar documents share at least
k of their first n - o + k shingles. A longer prefix costs more to join but asks for
more matches before the sets are compared; each document takes the k for which the
estimated cost is least, and a pair must share as many as the smaller k of the two.

Documents with equal sets are one class from the start. Candidates are first
compared with the first document of each shared shingle's list only. Members of one
group need no further comparison with each other, so a group of near copies costs
about one comparison a member; only pairs across groups are compared after that. In long
lists they are found by what sets documents apart from one of them (``differences``).
Each set also has a bit string: which of its buckets hold an odd number of shingles.
Two sets differ in at least as many shingles as their strings do in bits, so pairs that
differ in too many bits are left out of that join without losing a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spotless.llm import words as W
from spotless.llm.differences import links_in_long_lists, pairs_of_sets, shingle_hashes
from spotless.llm.hashed_counts import hashed_counts
from spotless.operators.components import connected_components
from spotless.session import stored

BITS = 21
MOST_MATCHES = 8
#: Comparing two sets costs about as much as joining this many list entries.
COMPARISON = 20.0
#: 64-bit words of a set's string of odd buckets.
ODD_WORDS = 16


def _ordered(hashes: np.ndarray, before: np.ndarray, load: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each row by load, then hash; the number before each row; loads."""
    row = np.repeat(np.arange(len(before) - 1), np.diff(before))
    own = load[(hashes & np.uint64(len(load) - 1)).astype(np.int64)]
    order = np.lexsort((hashes, own, row))
    hashes, row, own = hashes[order], row[order], own[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(before))), own[new]


def _odd_buckets(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each row ``ODD_WORDS`` words with a bit for each bucket of an odd number of hashes."""
    bits, out = 64 * ODD_WORDS, []
    bucket = (W.mix(hashes) % np.uint64(bits)).astype(np.int64)
    for at in range(0, len(before) - 1, 1000):
        ends = before[at : at + 1001]
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        count = np.bincount(row * bits + bucket[ends[0] : ends[-1]], minlength=(len(ends) - 1) * bits)
        out.append(np.packbits((count & 1).astype(np.uint8)).view(np.int64))
    return np.concatenate([np.zeros(0, np.int64), *out])


def _prefixes(texts: pa.Array, n: int, percent: int, load: np.ndarray) -> pa.Array:
    size, first, second, matches, prefix, odd = [], [], [], [], [], []
    for hashes, before in shingle_hashes(texts, n):
        hashes, before, own = _ordered(hashes, before, load)
        count = np.diff(before)
        spare = count - (percent * count + 99) // 100
        cost = np.concatenate([[0.0], np.cumsum(own, dtype=np.float64)])
        best, k = np.full(len(count), np.inf), np.ones(len(count), np.int64)
        for m in range(1, MOST_MATCHES + 1):
            estimate = (cost[before[:-1] + np.minimum(spare + m, count)] - cost[before[:-1]]) * (1 + COMPARISON / m)
            better = (estimate < best) & ((m <= count - spare) | (m == 1))
            best, k = np.where(better, estimate, best), np.where(better, m, k)
        length = np.minimum(spare + k, count)
        upto = np.concatenate([[0], np.cumsum(length)])
        row = np.repeat(np.arange(len(count)), length)
        prefix.append((hashes[np.arange(upto[-1]) - upto[row] + before[row]].view(np.int64), length))
        for out, seed in ((first, 1), (second, 2)):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(hashes + np.uint64(seed)), dtype=np.uint64)])
            out.append((total[before[1:]] - total[before[:-1]]).view(np.int64))
        odd.append(_odd_buckets(hashes, before))
        size.append(count)
        matches.append(k)
    flat = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
    lengths = flat([p[1] for p in prefix])
    columns = [pa.array(flat(x), pa.int64()) for x in (size, first, second, matches)]
    columns.append(W.lists(flat([p[0] for p in prefix]), np.concatenate([[0], np.cumsum(lengths)]), pa.int64()))
    columns.append(W.lists(flat(odd), np.arange(len(lengths) + 1) * ODD_WORDS, pa.int64()))
    return pa.StructArray.from_arrays(columns, ["n", "a", "b", "k", "prefix", "odd"])


def _similar(left: pa.Array, right: pa.Array, n: int, percent: int) -> pa.Array:
    """Whether two texts' sets have enough in common, pair by pair."""
    out = []
    for a, b in pairs_of_sets(left, right, n):
        both = np.sort(np.concatenate([a, b]))
        common = np.count_nonzero(both[1:] == both[:-1])
        out.append(100 * common >= percent * (len(both) - common))
    return pa.array(out, pa.bool_())


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of ``n``-word shingles.

    Two documents link when their sets have at least ``percent`` % of their union in
    common. Returns a row per row of ``docs``: the key, ``n_shingles`` and
    ``component_id``, the smallest key reachable by links, its own included. Words are
    split at ASCII white space and A-Z are lower-cased; a text with fewer words than
    ``n`` has its whole sequence as one shingle. NULL and empty texts have none and
    link with nothing. Rows with equal keys count as one document; rows without a key
    have no component.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("t"))
    load = hashed_counts(rows.select("t"), lambda batch: (h for h, _ in shingle_hashes(batch.column(0), n)), BITS)
    # What a bucket holds beyond the usual comes from frequent shingles; one is the document's own.
    load = np.maximum(load - np.median(load), 1).astype(np.float32)
    sent = docs.sparkSession.sparkContext.broadcast(load)

    def prefixes(texts: pa.Array) -> pa.Array:
        return _prefixes(texts, n, percent, sent.value)

    def enough(left: pa.Array, right: pa.Array) -> pa.Array:
        return _similar(left, right, n, percent)

    kind = "struct<n:bigint,a:bigint,b:bigint,k:bigint,prefix:array<bigint>,odd:array<bigint>>"
    described = rows.select("id", arrow_udf(prefixes, kind)("t").alias("p"))
    read = stored(described.select("id", "p.n", "p.a", "p.b", "p.k", "p.odd"), "similar_groups")
    classes = read.where("n > 0 AND id IS NOT NULL").groupBy("n", "a", "b").agg(F.min("id").alias("doc"), F.max("k").alias("k"))

    same = Window.partitionBy("w")
    lists = described.where("id IS NOT NULL").select(F.posexplode("p.prefix").alias("i", "w"), F.col("id").alias("doc"))
    lists = lists.withColumns({"hub": F.min("doc").over(same), "last": F.max("doc").over(same)}).where("hub < last").select("w", "i", "doc")
    lists = stored(lists.join(classes.select("doc", "n", "k"), "doc"), "similar_groups")
    lists = lists.withColumns({"hub": F.min("doc").over(same), "last": F.max("doc").over(same), "least": F.min("k").over(same)}).where("hub < last")
    # No pair can share more than all that a document shares with any other.
    shares = lists.groupBy("doc").agg(F.count("*").alias("c"), F.least(F.min("k"), F.min("least")).alias("k")).where("c >= k")
    lists = stored(lists.join(shares.select("doc"), "doc").select("w", "i", "doc", "n", "k", "hub"), "similar_groups")
    texts = stored(rows.join(lists.select(F.col("doc").alias("id")).distinct(), "id", "left_semi"), "similar_groups")

    def compared(pairs: DataFrame, more: tuple = (), possible: str = "true") -> DataFrame:
        """Of rows (x, y) for each shingle that candidates share, the similar pairs."""
        pairs = pairs.where(f"100 * least(nx, ny) >= {percent} * greatest(nx, ny)")
        both = pairs.groupBy("x", "y").agg(F.count("*").alias("c"), F.min(F.least("kx", "ky")).alias("k"), *more).where("c >= k")
        both = both.where(possible).select("x", "y").join(texts.select(F.col("id").alias("x"), F.col("t").alias("tx")), "x")
        both = both.join(texts.select(F.col("id").alias("y"), F.col("t").alias("ty")), "y")
        return both.where(arrow_udf(enough, "boolean")("tx", "ty")).select("x", "y")

    first = classes.select(F.col("doc").alias("x"), F.col("n").alias("nx"), F.col("k").alias("kx"))
    stars = lists.where("doc != hub").select(F.col("hub").alias("x"), F.col("doc").alias("y"), F.col("n").alias("ny"), F.col("k").alias("ky"))
    links = stored(compared(stars.join(first, "x")), "similar_groups")

    groups = connected_components(links, "x", "y").withColumnRenamed("node", "doc")
    grouped = lists.drop("hub").join(groups, "doc", "left").withColumn("g", F.coalesce("component", "doc")).drop("component")
    mixed = grouped.groupBy("w").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high").select("w")
    single = read.groupBy(F.col("id").alias("doc")).agg((F.count("*") == 1).alias("single"))
    grouped = stored(grouped.join(mixed, "w").join(single, "doc"), "similar_groups")
    apart, grouped = links_in_long_lists(grouped, texts, n, percent)
    if apart is not None:
        links = links.unionByName(apart)
    # A group with one document in a list can be told from another by their odd buckets.
    odd = read.join(grouped.select(F.col("doc").alias("id")).distinct(), "id", "left_semi")
    odd = odd.groupBy(F.col("id").alias("doc")).agg(F.when(F.count("*") == 1, F.first("odd")).alias("odd"))
    per_group = grouped.groupBy("w", "g").agg(F.min("doc").alias("doc"), F.max("doc").alias("last"), F.max("n").alias("n")).join(odd, "doc")
    per_group = stored(per_group.select("w", "g", "n", F.when(F.col("doc") == F.col("last"), F.col("odd")).alias("odd")), "similar_groups")
    one = lambda c: per_group.select("w", *[F.col(x).alias(f"{x}{c}") for x in ("g", "n", "odd")])
    apart = sum(F.bit_count(F.get("oddx", F.lit(i)).bitwiseXOR(F.get("oddy", F.lit(i)))) for i in range(ODD_WORDS))
    near = F.coalesce((100 + percent) * apart <= (100 - percent) * (F.col("nx") + F.col("ny")), F.lit(True))
    across = one("x").join(one("y"), "w").where((F.col("gx") < F.col("gy")) & near).select("w", "gx", "gy")
    side = lambda c: grouped.select("w", F.col("g").alias(f"g{c}"), F.col("doc").alias(c), F.col("n").alias(f"n{c}"), F.col("k").alias(f"k{c}"), F.col("i").alias(f"i{c}"))
    pairs = across.join(side("x"), ["w", "gx"]).join(side("y"), ["w", "gy"])
    # All that two sets share up to their last match is counted; behind it, they can share
    # no more than the shorter rest.
    behind = F.least(F.col("nx") - F.col("ix"), F.col("ny") - F.col("iy")) - 1
    rest = (F.min(behind).alias("rest"), F.min(F.col("nx") + F.col("ny")).alias("both"))
    links = links.unionByName(compared(pairs, rest, f"(c + rest) * {100 + percent} >= both * {percent}"))

    final = classes.join(connected_components(links, "x", "y").withColumnRenamed("node", "doc"), "doc", "left")
    final = final.select("n", "a", "b", F.coalesce("component", "doc").alias("c"))
    out = read.select("id", "n", "a", "b").join(final, ["n", "a", "b"], "left")
    own = F.when(F.col("id").isNotNull(), F.coalesce("c", "id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``docs`` without the documents that belong to the group of a smaller key; rows
    without a key stay. See ``similar_groups``."""
    groups = similar_groups(docs, key, text, **how).where(f"`{key}` > component_id")
    return docs.join(groups.select(key), key, "left_anti").select(*docs.columns)


def document_groups(spark, data_dir: str) -> DataFrame:
    """Every document's group of similar ones: four-word shingles, 85 % in common."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), n=4, percent=85)
