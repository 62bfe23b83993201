"""Clean the partner's CSV exports by the saved trip rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.dates import parse_mixed_date
from spotless.functions.values import collapse_ws
from spotless.operators.fitted import replay_rules
from spotless.session import run_dir
from spotless.sources.csv_lines import BYTE_ORDER_MARK, DECIMAL_DOT, INTEGER, TIMESTAMP_SECONDS, partner_trip_layout
from spotless.sources.tables import CORRUPT_COLUMN, export_parquet, read_csv

RESULT = ["trip_id", "rider_id", "start_time", "end_time", "fare", "passengers", "pickup_date", "payment_type", "comment"]


def _fitting(name: str, shape: str, value: Column) -> Column:
    return F.when(F.col(name).rlike(shape), value).alias(name)


def scan_partner_trips(spark: SparkSession, path: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Scan the partner's CSV files at ``path``: typed trips, and the lines put aside.

    Blank lines and headers, also those after a byte-order mark, are skipped. A line
    without exactly the expected fields or without an integer trip id is put aside with
    its file's name (``file_name``, ``line``). In all others, a value that doesn't fit its
    type becomes NULL.
    """
    header = partner_trip_layout()[0]
    # Read as a number, a trip id that is none marks its line as corrupt, with its raw text.
    schema = T.StructType([T.StructField(n, T.LongType() if n == "trip_id" else T.StringType()) for n in header])
    # Every line is judged on all its columns, whichever of them a query reads.
    lines = read_csv(spark, path, schema, header=False, columnPruning="false").withColumn("file_name", F.col("_metadata.file_path"))
    raw = F.regexp_replace(CORRUPT_COLUMN, f"^{BYTE_ORDER_MARK}", "")
    lines = lines.where(F.col(CORRUPT_COLUMN).isNull() | ((raw != ",".join(header)) & (F.trim(raw) != "")))
    fits = F.col(CORRUPT_COLUMN).isNull() & F.col("trip_id").isNotNull()
    # The scan keeps no raw text of a line whose trip id is empty: its fields are joined again.
    text = F.coalesce(CORRUPT_COLUMN, F.to_csv(F.struct(*header), {"escape": '"'}))
    aside = lines.where(~fits).select("file_name", text.alias("line"))
    time = lambda name: _fitting(name, TIMESTAMP_SECONDS, F.try_to_timestamp(name, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"))
    typed = lines.where(fits).select(
        "trip_id", _fitting("rider_id", INTEGER, F.col("rider_id").try_cast("bigint")), time("start_time"), time("end_time"),
        _fitting("fare", DECIMAL_DOT, F.col("fare").try_cast("double")), _fitting("passengers", INTEGER, F.col("passengers").try_cast("int")),
        "pickup_date", "payment_type", "comment",
    )
    return typed, aside


def clean_partner_trips(spark: SparkSession, csv_files: str | Sequence[str], rule_file: str) -> DataFrame:
    """Clean the trips in ``csv_files`` by those rules of ``rule_file`` whose columns they
    have; write the cleaned trips and the lines put aside as Parquet and return the trips."""
    trips, aside = scan_partner_trips(spark, csv_files)
    cleaned = replay_rules(spark, rule_file, trips, "trip_id").cleaned
    filled = lambda c: F.nullif(c, F.lit(""))
    cleaned = cleaned.withColumns({
        "pickup_date": parse_mixed_date(F.col("pickup_date")),
        "payment_type": filled(F.lower(collapse_ws(F.col("payment_type")))),
        "comment": filled(F.col("comment")),
    }).select(*RESULT)
    base = run_dir(spark, "clean_partner_trips")
    export_parquet(aside, f"{base}/quarantine")
    export_parquet(cleaned, f"{base}/cleaned")
    return spark.read.schema(cleaned.schema).parquet(f"{base}/cleaned")
