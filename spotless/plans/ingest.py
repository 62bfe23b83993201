"""Landing jobs: parse the partner's CSV export and keep the current trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotless.operators.versions import changed_columns, upsert
from spotless.session import run_dir
from spotless.sources.csv_lines import parse_lines, partner_trip_layout
from spotless.sources.tables import export_parquet, read_table

VERSION_ORDER = ["ingested_at", "record_id"]
# Columns that describe the delivery of a trip record, not the trip.
DELIVERY_COLUMNS = ["record_id", "trip_id", "source_file", "ingested_at"]


def ingest_partner_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the partner's CSV lines with the fixed trip layout; write good rows as
    Parquet and malformed lines (file, line number, raw text) to quarantine, and
    return the good rows as read back."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    header, checks, casts = partner_trip_layout()
    good, bad = parse_lines(lines, header, checks, casts)
    base = run_dir(spark, "ingest_partner_csv")
    export_parquet(good, f"{base}/good")
    export_parquet(bad, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/good")


def latest_trip_versions(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    """Upsert the landed trip records into the current-trips table by trip_id (the
    latest ingested_at wins, then the higher record_id) and return the written
    table. ``current`` is the path of the table so far; it stays as it is, and the next
    version is written to a new folder. The merge is a single partially aggregated shuffle by trip_id; running it
    again, or over the files in several runs in any order, gives the same table."""
    trips = read_table(spark, data_dir, "trips")
    path = f"{run_dir(spark, 'latest_trip_versions')}/current"
    upsert(spark.read.parquet(current) if current else None, trips, "trip_id", VERSION_ORDER).write.parquet(path)
    return spark.read.parquet(path)


def list_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns each re-delivered trip record corrects against the trip's record
    before it; none if it repeats that record."""
    trips = read_table(spark, data_dir, "trips")
    return changed_columns(trips, "trip_id", VERSION_ORDER, "record_id", DELIVERY_COLUMNS)


# Reference SQL (DuckDB dialect): the current table after all merges.
LATEST_TRIP_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, record_id DESC) AS rn FROM trips)
WHERE rn = 1
"""

# Reference SQL: every re-delivered record with the columns it corrects.
TRIP_CORRECTIONS_SQL = """
WITH t AS (
  SELECT record_id, trip_id, lag(record_id) OVER w AS previous_record_id, [{changed}] AS changed
  FROM trips WINDOW w AS (PARTITION BY trip_id ORDER BY ingested_at, record_id))
SELECT record_id, trip_id, previous_record_id, list_filter(changed, lambda x: x IS NOT NULL)
FROM t WHERE previous_record_id IS NOT NULL
""".format(changed=", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in (
        "currency", "distance_km", "driver_id", "driver_note", "dropoff_zone_id", "end_time", "fare", "passengers_raw", "payment_type",
        "pickup_date_raw", "pickup_lat", "pickup_lon", "pickup_zone_id", "rating", "rider_id", "start_time", "tip_amount", "trip_status",
        "vendor", "zone_name",
    )
))
