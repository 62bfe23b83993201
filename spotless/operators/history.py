"""A history of cleaning runs that only grows, and the way back before any of them.

A history is a folder with two Parquet tables. ``changes`` lists every changed cell and
dropped row as text, for people to read; ``undo`` holds the typed rows as they were before
each step. Both are partitioned by ``run``, so a run adds files and touches none of those
written before. One run at a time may write to a history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.functions.values import qcol
from spotless.operators.engine import CleaningRun


def _last_run(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.schema("run int").parquet(path).agg(F.max("run")).first()[0] or 0
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def _complete(rows: DataFrame, history: str) -> DataFrame:
    """Only rows of runs that were recorded to the end."""
    return rows.join(rows.sparkSession.read.schema("run int").parquet(f"{history}/runs"), "run", "left_semi")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All recorded changes: run, step, rule, the key, column_name, action, old_value, new_value."""
    return _complete(spark.read.parquet(f"{history}/changes"), history)


def record_run(run: CleaningRun, history: str) -> int:
    """Add a run's changes and undo rows to ``history``; returns its number, from 1. What an
    interrupted run left behind is never read, and its number isn't given again."""
    spark = run.traced.sparkSession
    number = 1 + max(_last_run(spark, f"{history}/{table}") for table in ("changes", "undo", "runs"))
    run.changes.write.mode("append").parquet(f"{history}/changes/run={number}")
    run.undo.write.mode("append").parquet(f"{history}/undo/run={number}")
    spark.createDataFrame([(number,)], "run int").coalesce(1).write.mode("append").parquet(f"{history}/runs")
    return number


def restore(latest: DataFrame, history: str, key: str, before_run: int) -> DataFrame:
    """The table as it stood before run ``before_run``: same rows, columns and types.

    ``latest`` is what the last recorded run left. Each row that this or a later run
    changed or dropped comes back from its earliest image since; all others are as in
    ``latest``. One shuffle on the key.
    """
    spark = latest.sparkSession
    columns = spark.read.parquet(f"{history}/undo/run={before_run}").schema["before"].dataType.fieldNames()
    undo = _complete(spark.read.option("mergeSchema", "true").parquet(f"{history}/undo").where(F.col("run") >= before_run), history)
    images = undo.groupBy(qcol(key)).agg(F.min_by("before", F.struct("run", "seq")).alias("before"))
    untouched = latest.join(images.select(qcol(key)), key, "left_anti").select(*[qcol(c) for c in columns])
    return untouched.unionByName(images.select(*[F.col("before")[c].alias(c) for c in columns]))
