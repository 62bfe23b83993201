"""Approximate nearest neighbours by the order of nearest pivots.

Each vector is described by the order in which the pivots lie around it. The inverted
file of a pivot holds its place in the order of every row. A query reads the files and
adds up how far each row's places are from its own, the footrule distance; the rows
with the least are ranked again by their true inner product.

Equal vectors are searched as one: only the smallest ids of each can be among the
nearest, so a vector with very many copies costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spotless.session import stored


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot among those around each vector, 0 for the nearest."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None, :], 1)
    return places


def nearest(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
    pivots: int = 128, rerank: float = 0.05, block_rows: int = 16_000, block_queries: int = 2_000,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each id in ``queries``.

    Returns ``query_id``, ``rank`` from 1, the row's key and ``score``, the inner product
    in double precision; ties go to the smaller key and no row finds itself. ``queries``
    has a column ``key``; ids without a usable vector find nothing. NULL, empty or zero
    vectors, those with NULL, NaN or infinite components, and rows without key take no
    part. All vectors must have one length. Rows repeating a key and vector count once.

    ``pivots`` vectors chosen by hash order all rows. Rows and queries are cut into
    blocks by hash; each block of queries reads the files of each block of rows and
    ranks the share ``rerank`` of it again. On vectors without any clusters, the
    hardest case, the defaults find about 95 % of the true neighbours.
    """
    clean = "size(v) > 0 AND NOT exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf')) AND exists(v, x -> x != 0)"
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")).where("id IS NOT NULL AND v IS NOT NULL").where(clean)
    rows = rows.withColumn("c", F.xxhash64("v")).distinct()
    # k rows and the query itself: of equal vectors, no more can be found.
    first = rows.withColumn("i", F.row_number().over(Window.partitionBy("c", "v").orderBy("id"))).where(F.col("i") <= k + 1)
    first = stored(first, "nearest")
    classes = first.where("i = 1").select("c", "v", F.col("id").alias("low"))
    if pivots > 255:
        raise ValueError("at most 255 pivots")
    chosen = classes.orderBy(F.xxhash64("c"), "c").limit(pivots).toPandas()
    result = f"query_id {dict(vectors.dtypes)[key]}, rank int, {key} {dict(vectors.dtypes)[key]}, score double"
    if chosen.empty:
        return vectors.sparkSession.createDataFrame([], result)
    base = np.stack(chosen["v"].to_numpy()).astype(np.float64)
    sent = vectors.sparkSession.sparkContext.broadcast(base)

    def describe(v: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in _places(_matrix(v), sent.value)], pa.binary())

    rows_in = lambda df, size: max(1, -(-df.count() // size))
    described = stored(classes.withColumn("p", arrow_udf(describe, "binary")("v")), "nearest")
    asked = stored(rows.join(queries.select(F.col(key).alias("id")).distinct(), "id").select("id", "c", "v"), "nearest")
    seeking = stored(described.drop("low").join(asked.select("c", "v").distinct(), ["c", "v"]), "nearest")
    n_rows, n_queries = rows_in(described, block_rows), rows_in(seeking, block_queries)
    block = lambda n: F.pmod(F.xxhash64("c", F.lit(3)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = described.select("*", block(n_rows).alias("row_block"), every(n_queries).alias("query_block"))
    seeking = seeking.select("*", block(n_queries).alias("query_block"), every(n_rows).alias("row_block"))

    kind = dict(vectors.dtypes)[key]

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"q": np.zeros(0, np.int64), "c": np.zeros(0, np.int64), "low": held["low"][:0], "score": np.zeros(0)})]
        if asking.empty or held.empty:
            return found[0]
        unpack = lambda p: np.frombuffer(b"".join(p), np.int16).reshape(len(p), -1)
        held = held.sort_values("low")  # the order among equal scores
        files = np.ascontiguousarray(unpack(held["p"]).T)
        inside, ids, low = np.stack(held["v"].to_numpy()).astype(np.float64), held["c"].to_numpy(), held["low"].to_numpy()
        most = min(len(ids), max(10 * k, int(rerank * len(ids))))
        apart = np.empty(len(ids), np.int16)
        for q, v, own in zip(asking["c"], asking["v"], unpack(asking["p"])):
            footrule = np.zeros(len(ids), np.int16)  # at most half the square of 255 pivots
            for file, place in zip(files, own):
                np.subtract(file, place, out=apart)
                np.abs(apart, out=apart)
                footrule += apart
            best = np.sort(np.argpartition(footrule, most - 1)[:most])
            score = inside[best] @ v.astype(np.float64)
            top = np.argsort(-score, kind="stable")[: k + 1]
            found.append(pd.DataFrame({"q": q, "c": ids[best[top]], "low": low[best[top]], "score": score[top]}))
        return pd.concat(found)

    near = seeking.groupBy("query_block", "row_block").cogroup(held.groupBy("query_block", "row_block"))
    near = near.applyInPandas(search, f"q bigint, c bigint, low {kind}, score double")
    near = near.withColumn("i", F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "low"))).where(F.col("i") <= k + 1)
    pairs = near.select("q", "c", "score").join(first.select("c", F.col("id").alias("found")), "c")
    best = Window.partitionBy("q").orderBy(F.desc("score"), "found")
    pairs = pairs.withColumn("i", F.row_number().over(best)).where(F.col("i") <= k + 1)
    pairs = asked.select(F.col("id").alias("query_id"), F.col("c").alias("q")).join(pairs, "q").where("query_id != found")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(key), "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
