"""Clean later deliveries of trips by the rules and fill values of the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.operators.fitted import fit_and_save, replay_rules
from spotless.operators.rules import Rule
from spotless.plans.cleaning import TRIP_STEPS_SQL
from spotless.plans.trip_rules import TRIP_KEY, TRIP_RULES
from spotless.session import run_dir
from spotless.sources.tables import export_parquet, read_table

# The reviewed trip rules, but missing fares take the median of their pickup zone.
MEDIAN_FARE = Rule(
    "fill_fare", "not_null", ("fare",), {}, "fill_median", {"by": ["pickup_zone_id"], "otherwise": "all"}, 7, "trips"
)
DELIVERY_RULES = [MEDIAN_FARE if r.name == MEDIAN_FARE.name else r for r in TRIP_RULES]


def split_deliveries(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trips landed in the earliest calendar month, and all later ones."""
    first = trips.agg(F.date_format(F.add_months(F.trunc(F.min("ingested_at"), "month"), 1), "yyyy-MM-dd").alias("end")).first()["end"]
    end = F.lit(first).cast("timestamp_ntz")
    return trips.where(F.col("ingested_at") < end), trips.where(F.col("ingested_at") >= end)


def clean_delivery(spark: SparkSession, rule_file: str, delivery: DataFrame, out: str) -> DataFrame:
    """Clean one or more deliveries by a saved rule file into new Parquet at ``out``."""
    export_parquet(replay_rules(spark, rule_file, delivery, TRIP_KEY).cleaned, out)
    return spark.read.schema(delivery.schema).parquet(out)


def clean_later_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trip rules on the first month's delivery, save them with their fill values
    as a JSON rule file, and clean all later deliveries from that file."""
    first, later = split_deliveries(read_table(spark, data_dir, "trips"))
    base = run_dir(spark, "clean_later_deliveries")
    fit_and_save(first, DELIVERY_RULES, TRIP_KEY, f"{base}/rules")
    return clean_delivery(spark, f"{base}/rules", later, f"{base}/cleaned")


# Reference SQL (DuckDB dialect, tables as views by name).
CLEAN_LATER_DELIVERIES_SQL = TRIP_STEPS_SQL + """
, present AS (
  SELECT pickup_zone_id, f3 FROM steps
  WHERE f3 IS NOT NULL AND NOT isnan(f3) AND date_trunc('month', ingested_at) = (SELECT date_trunc('month', min(ingested_at)) FROM trips)),
fills AS (SELECT pickup_zone_id AS z, quantile_cont(f3, 0.5) AS fill FROM present GROUP BY 1)
SELECT record_id, trip_id, source_file, ingested_at, rider_id, driver_id, vendor, trip_status, start_time, end_time,
       pickup_date_raw, pickup_zone_id, dropoff_zone_id, zone_name,
       CASE WHEN u5 THEN NULL ELSE pickup_lat END AS pickup_lat,
       CASE WHEN u6 THEN NULL ELSE pickup_lon END AS pickup_lon,
       k4 AS distance_km,
       CASE WHEN u7 THEN coalesce(fill, (SELECT quantile_cont(f3, 0.5) FROM present), f3) ELSE f3 END AS fare,
       CASE WHEN u10 THEN -tip_amount ELSE tip_amount END AS tip_amount,
       currency, passengers_raw, payment_type, rating, driver_note
FROM steps LEFT JOIN fills ON pickup_zone_id IS NOT DISTINCT FROM z
WHERE NOT d8 AND NOT d9 AND date_trunc('month', ingested_at) > (SELECT date_trunc('month', min(ingested_at)) FROM trips)
"""
