"""Deal documents to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with no
table of ring positions. Appending a shard moves only the documents that the new
shard takes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

_STEP = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: it jumps ahead, by chance that its own random
    sequence sets, until it would leave the range."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * _STEP + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead = np.floor((shard[moving] + 1) * (2.0**31 / draw))
        stays = ahead < shards
        moving = moving[stays]
        shard[moving] = ahead[stays].astype(np.int64)
    return shard


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a bigint key. NULL counts as 0."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def place(keys: pa.Array) -> pa.Array:
        return pa.array(jump(keys.to_numpy(zero_copy_only=False), shards), pa.int32())

    return arrow_udf(place, "int")(F.coalesce(F.col(key) if isinstance(key, str) else key, F.lit(0)).cast("bigint"))


def into_shards(docs: DataFrame, key: str = "doc_id", shards: int = 24, into: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in ``into`` (replacing a column of that
    name). Rows of one key share a shard; text keys must be hashed to a bigint first."""
    return docs.withColumn(into, shard_of(F.xxhash64(key), shards))


def numbered(docs: DataFrame, by: str, key: str, into: str = "slot", slices: int = 4096) -> DataFrame:
    """Number the rows of each ``by`` from 0 without gaps into ``into``.

    Rows are numbered within ``slices`` hash slices of each group, which start where
    the rows of the slices before end; so no group is sorted in one task. The table
    of starts has at most groups x slices rows. ``key`` should be nearly unique.
    """
    sliced = docs.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    before = Window.partitionBy("_by").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(F.col(by).alias("_by"), F.col("_slice").alias("_at")).count().select(
        "_by", "_at", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    inner = F.row_number().over(Window.partitionBy(by, "_slice").orderBy(key)) - 1
    placed = sliced.withColumn("_inner", inner).join(starts, (F.col(by) == F.col("_by")) & (F.col("_slice") == F.col("_at")))
    return placed.withColumn(into, F.col("_start") + F.col("_inner")).drop("_slice", "_inner", "_by", "_at", "_start")


def document_shards(spark, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it, and its shard once another is added."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = into_shards(docs, shards=shards).withColumn("law", F.lit("key"))
    placed = into_shards(placed, shards=shards + 1, into="grown_shard")
    return numbered(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
