"""Jump hashing: few moves, even shards, gapless slots."""

from __future__ import annotations

from pyspark.sql import functions as F

from spotless.llm.shard import into_shards, numbered


def test_a_new_shard_takes_rows_only_into_itself(spark):
    df = into_shards(into_shards(spark.range(20000), "id", 10), "id", 11, "grown")
    moved = df.where("shard != grown")
    assert moved.where("grown != 10").count() == 0
    assert 1400 < moved.count() < 2300
    counts = [r["count"] for r in df.groupBy("shard").count().collect()]
    assert len(counts) == 10 and max(counts) < 1.15 * min(counts)


def test_slots_have_no_gaps_with_repeated_and_missing_keys(spark):
    df = spark.range(500).select(F.when(F.col("id") % 5 > 0, F.col("id") % 90).alias("k"), F.lit("x").alias("shard"))
    out = numbered(into_shards(df, "k", 3), "shard", "k", slices=7)
    assert {len({r["shard"] for r in rows}) for rows in _by(out, "k").values()} == {1}
    for rows in _by(out, "shard").values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert numbered(into_shards(df.limit(0), "k", 3), "shard", "k").count() == 0
    assert into_shards(df, "k", 1).where("shard != 0").count() == 0


def _by(df, key):
    groups = {}
    for r in df.collect():
        groups.setdefault(r[key], []).append(r)
    return groups
