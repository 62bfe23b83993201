"""Rule discovery jobs over trips: heuristic suggestions by family and by kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.operators import discover as D
from spotless.plans.trip_rules import TRIP_KEY
from spotless.sources.tables import read_table

TIME_COLUMNS = ["start_time", "end_time", "ingested_at"]
CATEGORIES = {
    "trips": ["vendor", "trip_status", "zone_name", "currency", "payment_type"],
    "riders": ["country_code", "city", "account_type"],
    "payments": ["currency", "method", "payment_status"],
}


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def suggest_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and non-negative rules that trips columns nearly always satisfy."""
    return D.suggest_sanity(_trips(spark, data_dir))


def suggest_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds for numeric and time trips columns from their 1% tails."""
    return D.suggest_ranges(_trips(spark, data_dir), 0.01)


def suggest_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal sets of one or two columns that nearly identify trips rows."""
    return D.suggest_unique(_trips(spark, data_dir))


def suggest_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips columns that rise or fall along landing order."""
    return D.suggest_monotonic(_trips(spark, data_dir), TRIP_KEY)


def suggest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trips time columns where one nearly always precedes the other."""
    return D.suggest_order(_trips(spark, data_dir), TIME_COLUMNS)


def suggest_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule families chosen per column kind for trips."""
    return D.suggest_by_kind(_trips(spark, data_dir))


def suggest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spelling for all values of trips, riders and payments categories that differ
    only in case, white space or punctuation, as a mapping for review."""
    found = [
        D.suggest_spellings(read_table(spark, data_dir, t), columns).select(F.lit(t).alias("table_name"), "*")
        for t, columns in CATEGORIES.items()
    ]
    return reduce(DataFrame.unionByName, found)


# Reference SQL (DuckDB dialect, tables as views by name).
SUGGEST_ORDER_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{a}' AS left_column, '{b}' AS right_column,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_applicable,
       count(*) FILTER (WHERE {a} < {b}) / nullif(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL), 0) AS support
FROM trips) WHERE support >= 0.95"""
    for a in TIME_COLUMNS for b in TIME_COLUMNS if a != b
)

_TRIP_NUMERIC = [
    "record_id", "trip_id", "rider_id", "driver_id", "pickup_zone_id", "dropoff_zone_id", "pickup_lat", "pickup_lon",
    "distance_km", "fare", "tip_amount", "rating",
]
_TRIP_COLUMNS = [
    "record_id", "trip_id", "source_file", "ingested_at", "rider_id", "driver_id", "vendor", "trip_status", "start_time",
    "end_time", "pickup_date_raw", "pickup_zone_id", "dropoff_zone_id", "zone_name", "pickup_lat", "pickup_lon",
    "distance_km", "fare", "tip_amount", "currency", "passengers_raw", "payment_type", "rating", "driver_note",
]
_TRIP_DOUBLES = ["pickup_lat", "pickup_lon", "distance_km", "fare"]


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if c in _TRIP_DOUBLES else f"({c} IS NOT NULL)"


SUGGEST_SANITY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, 'not_null' AS check_name, count(*) AS n_applicable, "
        f"count(*) FILTER (WHERE {_present(c)}) / count(*) AS support FROM trips"
        for c in _TRIP_COLUMNS
    ]
    + [
        f"SELECT '{c}', 'non_negative', count(*) FILTER (WHERE {_present(c)}), "
        f"count(*) FILTER (WHERE {_present(c)} AND {c} >= 0) / nullif(count(*) FILTER (WHERE {_present(c)}), 0) FROM trips"
        for c in _TRIP_NUMERIC
    ]
) + ") WHERE n_applicable > 0 AND support >= 0.95"

# Reference SQL (DuckDB dialect): rarer spellings with the commonest of their group.
SUGGEST_SPELLINGS_SQL = r"""
WITH v AS ({values}),
p AS (SELECT *, regexp_replace(lower(nfc_normalize(v)), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS plain FROM v WHERE v IS NOT NULL),
b AS (SELECT *, first(v) OVER w AS suggested, first(n) OVER w AS n_suggested FROM p WHERE plain <> ''
      WINDOW w AS (PARTITION BY t, c, plain ORDER BY n DESC, v))
SELECT t, c, v, n, suggested, n_suggested FROM b WHERE v <> suggested
""".format(values=" UNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, {c} AS v, count(*) AS n FROM {t} GROUP BY {c}" for t, columns in CATEGORIES.items() for c in columns
))
