"""Current-state tables kept by upserting re-delivered records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotless.functions.values import qcol


def latest_versions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the record greatest in ``order`` (the last column breaks
    ties). ``max_by`` aggregates partially on every task, so a key delivered very
    often never gathers its records in one place."""
    cols = df.columns
    best = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_r"))
    return best.select("_r.*")


def upsert(current: DataFrame | None, updates: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the current table: new keys are inserted and a key's
    record is replaced when the update is later in ``order``. Idempotent (merging
    the same rows again changes nothing) and independent of batch order."""
    merged = updates if current is None else current.unionByName(updates)
    return latest_versions(merged, key, order)


def changed_columns(df: DataFrame, key: str, order: Sequence[str], row_id: str, ignore: Sequence[str]) -> DataFrame:
    """For each record with an earlier one of the same key: ``row_id``, the key,
    ``previous_<row_id>`` and ``changed_columns``, the sorted names of the columns that
    differ from the record just before in ``order``.

    NULL equals NULL and NaN equals NaN; columns in ``ignore`` are never listed. One
    shuffle by key serves all columns.
    """
    names = sorted(set(df.columns) - set(ignore))
    before = F.lag(F.struct(*[qcol(c) for c in [row_id, *(c for c in names if c != row_id)]]))
    pairs = df.withColumn("_before", before.over(Window.partitionBy(key).orderBy(*order))).where("_before IS NOT NULL")
    changed = [F.when(~qcol(c).eqNullSafe(F.col("_before").getField(c)), F.lit(c)) for c in names]
    return pairs.select(
        row_id, key, F.col("_before").getField(row_id).alias(f"previous_{row_id}"), F.array_compact(F.array(*changed)).alias("changed_columns")
    )
