"""Check jobs: one verdict per row, or a per-rule report, over the raw tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.operators import checks as C
from spotless.operators.rules import Rule
from spotless.plans.trip_rules import TRIP_KEY
from spotless.sources.tables import read_table

# Placeholder texts that mean "no value" in passenger counts (compared trimmed,
# in any case).
PASSENGER_PLACEHOLDERS = ("", "n/a")

# An e-mail address: no '@' or white space around one '@', a dot, and a
# lower-case top-level domain.
EMAIL_FORMAT = r"[^@\s]+@[^@\s]+\.[a-z]+"

# The trips rule set evaluated in one pass by ``validate_rules``.
TRIP_VALIDATION_RULES = [
    Rule("r1", "non_negative", ("fare",)),
    Rule("r2", "range", ("fare",), {"lo": 0, "hi": 200}),
    Rule("r3", "not_null", ("fare",)),
    Rule("r4", "order", ("start_time", "end_time"), {"strict": True}),
    Rule("r5", "unique", ("trip_id",)),
    Rule("r6", "allowed", ("pickup_zone_id",), {"lookup": "zones", "lookup_column": "zone_id"}),
    Rule("r7", "range", ("pickup_lat",), {"lo": -90, "hi": 90}),
]

# Ready-made rule sets for common kinds of data. Geographic: coordinates within
# the globe. Financial: a three-letter upper-case currency code and an amount.
# Healthcare: plausible ages, stays that don't end before they start, diagnosis codes, and one
# birth date a patient. E-commerce: at least one piece, no negative price, and no shipping
# before the order, whose date stands in another table.
DOMAIN_RULES = {
    "geographic": [
        Rule("geo_lat", "range", ("{lat}",), {"lo": -90, "hi": 90}),
        Rule("geo_lon", "range", ("{lon}",), {"lo": -180, "hi": 180}),
    ],
    "financial": [
        Rule("fin_currency", "format", ("{currency}",), {"regex": "[A-Z]{3}"}),
        Rule("fin_amount_present", "not_null", ("{amount}",)),
    ],
    "healthcare": [
        Rule("hc_age", "range", ("{age}",), {"lo": 0, "hi": 120}),
        Rule("hc_stay_order", "order", ("{admitted}", "{discharged}"), {"strict": False}),
        Rule("hc_diagnosis", "format", ("{diagnosis}",), {"regex": r"[A-Z][0-9]{2}(?:\.[0-9]+)?"}),
        Rule("hc_birth_date", "dependency", ("{patient}", "{birth_date}"), {"conflict": True, "ignore": "{unidentified}"}),
    ],
    "e-commerce": [
        Rule("ec_quantity", "range", ("{quantity}",), {"lo": 1}),
        Rule("ec_price", "non_negative", ("{price}",)),
        Rule("ec_shipped", "order", ("{order}", "{shipped}"), {"lookup": "orders", "lookup_key": "{orders_key}", "lookup_column": "{ordered}", "strict": False}),
    ],
}


def domain_rules(domain: str, column_map: dict[str, Any]) -> list[Rule]:
    """The ready-made rules of ``domain`` bound to the caller's column names, and to other
    values that its parameters name."""
    bound = lambda v: column_map[v[1:-1]] if isinstance(v, str) and v.startswith("{") else v
    return [Rule(r.name, r.check, tuple(bound(c) for c in r.columns), {k: bound(v) for k, v in r.params.items()}) for r in DOMAIN_RULES[domain]]


def check_domain_rules(
    df: DataFrame, domain: str, column_map: dict[str, Any], table_name: str, lookups: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Run a ready-made rule set: table_name, rule, n_rows, n_applicable, n_violations."""
    rep = C.validate(df, domain_rules(domain, column_map), lookups)
    return rep.select(F.lit(table_name).alias("table_name"), F.col("rule_id").alias("rule"), "n_rows", "n_applicable", "n_violations")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose passenger count is missing, placeholders included."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "passengers_raw")
    return C.check_not_null(t, "passengers_raw", PASSENGER_PLACEHOLDERS).select(TRIP_KEY, "violation")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a negative fare."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "fare")
    return C.check_non_negative(t, "fare").select(TRIP_KEY, "violation")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup latitude lies outside [-90, 90]."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "pickup_lat")
    return C.check_range(t, "pickup_lat", -90, 90).select(TRIP_KEY, "violation")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trips row whose trip_id occurs more than once, with the repeat count."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "trip_id")
    return C.check_unique(t, ["trip_id"], count_col="n_same").select(TRIP_KEY, "trip_id", "n_same", "violation")


def check_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose start time steps back from the driver's previous present start
    time, in landing order."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "driver_id", "start_time")
    return C.check_monotonic(t, "start_time", TRIP_KEY, by=["driver_id"]).select(TRIP_KEY, "violation")


def check_monotonic_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over the whole table, rows whose landing time is earlier than that of the
    previous row by record id."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "ingested_at")
    return C.check_previous_row(t, "ingested_at", TRIP_KEY).select(TRIP_KEY, "violation")


def check_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose start time is not strictly before the end time."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "start_time", "end_time")
    return C.check_order(t, "start_time", "end_time", strict=True).select(TRIP_KEY, "violation")


def check_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider records whose e-mail breaks the address format."""
    r = read_table(spark, data_dir, "riders").select("rider_id", "email")
    return C.check_format(r, "email", EMAIL_FORMAT).select("rider_id", "email", "violation")


def check_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup zone is not in the zone lookup."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "pickup_zone_id")
    zones = read_table(spark, data_dir, "zones")
    return C.check_allowed(t, "pickup_zone_id", lookup=zones, lookup_col="zone_id").select(TRIP_KEY, "violation")


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose zone name differs from the commonest name of their pickup zone."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "pickup_zone_id", "zone_name")
    return C.check_dependency(t, "pickup_zone_id", "zone_name").select(TRIP_KEY, "violation")


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, applicable rows and violations per rule of the trips rule set."""
    zones = read_table(spark, data_dir, "zones")
    return C.validate(_trips(spark, data_dir), TRIP_VALIDATION_RULES, lookups={"zones": zones})


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographic rules on trips and financial rules on payments."""
    geo = check_domain_rules(_trips(spark, data_dir), "geographic", {"lat": "pickup_lat", "lon": "pickup_lon"}, "trips")
    pay = read_table(spark, data_dir, "payments")
    fin = check_domain_rules(pay, "financial", {"currency": "currency", "amount": "amount"}, "payments")
    return geo.unionByName(fin)


# Reference SQL (DuckDB dialect, tables as views by name) stating what each check
# job returns; the test suite compares the jobs with them.

CHECK_NOT_NULL_SQL = """
SELECT record_id,
       passengers_raw IS NULL
       OR lower(regexp_replace(passengers_raw, '^\\s+|\\s+$', '', 'g')) IN ('', 'n/a') AS violation
FROM trips
"""

CHECK_NON_NEGATIVE_SQL = """
SELECT record_id, CASE WHEN fare IS NULL OR isnan(fare) THEN NULL ELSE fare < 0 END AS violation
FROM trips
"""

CHECK_RANGE_SQL = """
SELECT record_id,
       CASE WHEN pickup_lat IS NULL OR isnan(pickup_lat) THEN NULL
            ELSE pickup_lat < -90 OR pickup_lat > 90 END AS violation
FROM trips
"""

CHECK_UNIQUE_SQL = """
SELECT record_id, trip_id, count(*) OVER (PARTITION BY trip_id) AS n_same,
       count(*) OVER (PARTITION BY trip_id) > 1 AS violation
FROM trips
"""

CHECK_MONOTONIC_SQL = """
SELECT record_id, CASE WHEN start_time IS NULL OR prev IS NULL THEN NULL ELSE start_time < prev END AS violation
FROM (SELECT record_id, start_time,
             last_value(start_time IGNORE NULLS) OVER (
               PARTITION BY driver_id ORDER BY record_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM trips)
"""

CHECK_MONOTONIC_GLOBAL_SQL = """
SELECT record_id, CASE WHEN rn = 1 THEN NULL ELSE coalesce(ingested_at < prev, false) END AS violation
FROM (SELECT record_id, ingested_at,
             lag(ingested_at) OVER (ORDER BY record_id) AS prev,
             row_number() OVER (ORDER BY record_id) AS rn
      FROM trips)
"""

CHECK_ORDER_SQL = """
SELECT record_id,
       CASE WHEN start_time IS NULL OR end_time IS NULL THEN NULL ELSE NOT (start_time < end_time) END AS violation
FROM trips
"""

CHECK_FORMAT_SQL = """
SELECT rider_id, email,
       CASE WHEN email IS NULL THEN NULL ELSE NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[a-z]+') END AS violation
FROM riders
"""

CHECK_ALLOWED_SQL = """
SELECT record_id,
       CASE WHEN pickup_zone_id IS NULL THEN NULL
            ELSE pickup_zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL) END AS violation
FROM trips
"""

CHECK_DEPENDENCY_SQL = """
WITH pairs AS (
  SELECT pickup_zone_id AS z, zone_name AS n, count(*) AS c
  FROM trips WHERE pickup_zone_id IS NOT NULL AND zone_name IS NOT NULL GROUP BY 1, 2),
modes AS (
  SELECT z, n FROM (SELECT z, n, row_number() OVER (PARTITION BY z ORDER BY c DESC, n) AS r FROM pairs) WHERE r = 1)
SELECT t.record_id,
       CASE WHEN t.pickup_zone_id IS NULL OR t.zone_name IS NULL THEN NULL ELSE t.zone_name <> m.n END AS violation
FROM trips t LEFT JOIN modes m ON t.pickup_zone_id = m.z
"""

VALIDATE_RULES_SQL = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY trip_id) AS n_same FROM trips),
f AS (
  SELECT
    CASE WHEN fare IS NULL OR isnan(fare) THEN NULL ELSE fare < 0 END AS r1,
    CASE WHEN fare IS NULL OR isnan(fare) THEN NULL ELSE fare < 0 OR fare > 200 END AS r2,
    fare IS NULL OR isnan(fare) AS r3,
    CASE WHEN start_time IS NULL OR end_time IS NULL THEN NULL ELSE NOT (start_time < end_time) END AS r4,
    n_same > 1 AS r5,
    CASE WHEN pickup_zone_id IS NULL THEN NULL
         ELSE pickup_zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL) END AS r6,
    CASE WHEN pickup_lat IS NULL OR isnan(pickup_lat) THEN NULL ELSE pickup_lat < -90 OR pickup_lat > 90 END AS r7
  FROM t)
SELECT 'r1' AS rule_id, count(*) AS n_rows, count(r1) AS n_applicable, count(*) FILTER (WHERE r1) AS n_violations FROM f
UNION ALL SELECT 'r2', count(*), count(r2), count(*) FILTER (WHERE r2) FROM f
UNION ALL SELECT 'r3', count(*), count(r3), count(*) FILTER (WHERE r3) FROM f
UNION ALL SELECT 'r4', count(*), count(r4), count(*) FILTER (WHERE r4) FROM f
UNION ALL SELECT 'r5', count(*), count(r5), count(*) FILTER (WHERE r5) FROM f
UNION ALL SELECT 'r6', count(*), count(r6), count(*) FILTER (WHERE r6) FROM f
UNION ALL SELECT 'r7', count(*), count(r7), count(*) FILTER (WHERE r7) FROM f
"""

CHECK_DOMAIN_SQL = """
SELECT 'trips' AS table_name, 'geo_lat' AS rule, count(*) AS n_rows,
       count(*) FILTER (WHERE pickup_lat IS NOT NULL AND NOT isnan(pickup_lat)) AS n_applicable,
       count(*) FILTER (WHERE NOT isnan(pickup_lat) AND (pickup_lat < -90 OR pickup_lat > 90)) AS n_violations
FROM trips
UNION ALL
SELECT 'trips', 'geo_lon', count(*),
       count(*) FILTER (WHERE pickup_lon IS NOT NULL AND NOT isnan(pickup_lon)),
       count(*) FILTER (WHERE NOT isnan(pickup_lon) AND (pickup_lon < -180 OR pickup_lon > 180))
FROM trips
UNION ALL
SELECT 'payments', 'fin_currency', count(*), count(currency),
       count(*) FILTER (WHERE currency IS NOT NULL AND NOT regexp_full_match(currency, '[A-Z]{3}'))
FROM payments
UNION ALL
SELECT 'payments', 'fin_amount_present', count(*), count(*), count(*) FILTER (WHERE amount IS NULL)
FROM payments
"""


def check_payment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose trip_id matches no trip: a reference check of payments against
    the whole trips table. The trips side is reduced to its distinct ids and joined;
    adaptive execution picks a broadcast only if it measures that side small."""
    pay = read_table(spark, data_dir, "payments").select("payment_id", "trip_id")
    trips = read_table(spark, data_dir, "trips")
    return C.check_allowed(pay, "trip_id", lookup=trips, lookup_col="trip_id").select("payment_id", "trip_id", "violation")


CHECK_PAYMENT_TRIPS_SQL = """
SELECT payment_id, trip_id,
       CASE WHEN trip_id IS NULL THEN NULL
            ELSE trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) END AS violation
FROM payments
"""
