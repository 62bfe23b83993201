"""Table scans and the Parquet export sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet with its own schema; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Scan CSV without losing dirty rows.

    Without a schema every column is read as text (no inference pass), so that odd
    values survive to be profiled. With a schema the scan is PERMISSIVE and keeps a
    ``_corrupt_record`` column holding the raw text of lines that did not fit. Quoted
    fields may hold commas, and a doubled quote stands for one quote.
    """
    reader = spark.read.option("header", header).option("escape", '"').option("mode", "PERMISSIVE")
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is None:
        return reader.option("inferSchema", False).csv(path)
    if CORRUPT_COLUMN not in schema.fieldNames():
        schema = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    # Query the corrupt column together with the data columns: Spark refuses a
    # query of the corrupt column alone on a raw scan, and with column pruning a
    # line is only judged on the columns a query reads.
    return reader.schema(schema).option("columnNameOfCorruptRecord", CORRUPT_COLUMN).csv(path)


def export_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new Parquet table; fails if ``path`` already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
