"""Clean landing files as they arrive, with the same result as one batch run.

Files are read by a file stream source, a bounded number per micro-batch; the
checkpoint records which files each batch id holds before the batch runs. Each
micro-batch is cleaned by the rule engine and written to its own folder named by
the batch id with overwrite, so a batch replayed after a stop or a lost executor
replaces its earlier output instead of duplicating it. Only row-local rules are
accepted: a rule whose verdict depends on other rows (uniqueness, order along
rows, deduplication, group fills) would see one batch at a time and differ from
the batch result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spotless.operators.engine import apply_rules
from spotless.operators.rules import Rule

BATCH_COLUMN = "batch_id"


def refuse_cross_row(rules: Sequence[Rule]) -> None:
    """Raise for any rule that needs rows beyond the one it fixes."""
    bad = [r.name for r in rules if not r.row_local]
    if bad:
        raise ValueError(f"rules spanning rows cannot run incrementally: {', '.join(bad)}")


class StreamStopped(Exception):
    """Raised inside a micro-batch to stop the stream on purpose."""


def clean_landing_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    sink_dir: str,
    checkpoint_dir: str,
    rules: Sequence[Rule],
    key: str,
    max_files_per_trigger: int = 10,
    stop_after_batches: int | None = None,
) -> None:
    """Run the stream over all files available now, resuming from
    ``checkpoint_dir``.

    ``stop_after_batches`` stops the run abruptly right after that many micro-batches
    have written their output but before they are committed, the worst moment for a
    crash; a later run replays the uncommitted batch, whose overwrite replaces its
    first output, so no row is lost or written twice.
    """
    refuse_cross_row(rules)
    rules = list(rules)
    columns = [f.name for f in schema.fields]
    written = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = apply_rules(batch.select(*columns), rules, key).cleaned
        cleaned.write.mode("overwrite").parquet(f"{sink_dir}/{BATCH_COLUMN}={batch_id}")
        written.append(batch_id)
        if stop_after_batches is not None and len(written) >= stop_after_batches:
            raise StreamStopped(f"stopped after batch {batch_id}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        q.awaitTermination()
    except StreamingQueryException:
        if stop_after_batches is None or len(written) < stop_after_batches:
            raise


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The cleaned rows written so far, without the batch id."""
    return spark.read.parquet(sink_dir).drop(BATCH_COLUMN)
