"""Jobs of the trips cleaning flow: fix, export, log, roll back and verify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.functions.values import missing, same_value
from spotless.operators import fixes
from spotless.operators.audit import compare_profiles as compare_numeric_profiles
from spotless.operators.audit import violations_removed
from spotless.operators.engine import apply_rules, export_run, preview, read_undo, rollback
from spotless.operators.history import read_history, record_run, restore
from spotless.operators.rules import Rule
from spotless.plans.trip_rules import TRIP_KEY, TRIP_RULES, VERIFY_CHECKS
from spotless.session import run_dir
from spotless.sources.tables import export_parquet, read_parquet, read_table

COMPARED_COLUMNS = ["fare", "distance_km", "pickup_lat", "pickup_lon", "tip_amount"]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def trips_run(spark: SparkSession, data_dir: str):
    """The reviewed trip rules applied to the raw trips table (lazy)."""
    return apply_rules(_trips(spark, data_dir), TRIP_RULES, TRIP_KEY)


def write_trips_cleaning(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Clean trips and write the cleaned table, change log, undo rows and rule log
    as new Parquet tables in a fresh run folder. Returns their paths."""
    return export_run(trips_run(spark, data_dir), run_dir(spark, "clean_trips"))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reviewed fare, distance, location, order and tip fixes to all trips,
    export the cleaned table with its change log, undo rows and rule log, and return
    the exported cleaned table as read back."""
    paths = write_trips_cleaning(spark, data_dir)
    return spark.read.parquet(paths["cleaned"])


def change_log(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Every changed cell and dropped row of the trips cleaning, added to the change
    history at the path ``history`` (by default a new one) and read back."""
    history = history or run_dir(spark, "change_log")
    run = record_run(trips_run(spark, data_dir), history)
    return read_history(spark, history).where(F.col("run") == run).drop("run")


# The first of two cleaning runs: negatives lose their sign, swapped times are put right.
FIRST_RUN_RULES = [
    Rule("abs_fare", "non_negative", ("fare",), {}, "abs", {}, 1),
    Rule("abs_distance", "non_negative", ("distance_km",), {}, "abs", {}, 2),
    Rule("abs_tip", "non_negative", ("tip_amount",), {}, "abs", {}, 3),
    Rule("swap_times", "order", ("start_time", "end_time"), {}, "swap", {}, 4),
]


def restore_earlier_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips in two runs that log to one history, then restore the table as it stood
    before each run, from the last cleaned table and the undo rows alone."""
    base = run_dir(spark, "restore_earlier_runs")
    table, runs = _trips(spark, data_dir), []
    for i, rules in enumerate((FIRST_RUN_RULES, TRIP_RULES)):
        run = apply_rules(table, rules, TRIP_KEY)
        export_parquet(run.cleaned, f"{base}/cleaned_{i}")
        runs.append(record_run(run, f"{base}/history"))
        table = read_parquet(spark, f"{base}/cleaned_{i}")
    restored = [restore(table, f"{base}/history", TRIP_KEY, n).select(F.lit(n).alias("before_run"), "*") for n in runs]
    return restored[0].unionByName(restored[1])


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which trips records each cleaning rule changes or drops."""
    return trips_run(spark, data_dir).impact


def rule_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows updated and dropped per cleaning rule, zeros included."""
    return trips_run(spark, data_dir).rule_log()


def preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after values of the first 20 trips the cleaning changes or drops,
    computed without writing anything."""
    return preview(trips_run(spark, data_dir), 20)


def rollback_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore raw trips from the exported cleaned table and its typed undo rows."""
    paths = write_trips_cleaning(spark, data_dir)
    cleaned = spark.read.parquet(paths["cleaned"])
    return rollback(cleaned, read_undo(spark, paths["undo"], TRIP_KEY), TRIP_KEY, to_step=0)


def verify_trips_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-check the exported cleaned trips: violations before and after, and the
    percentage of anomalies removed per check."""
    paths = write_trips_cleaning(spark, data_dir)
    cleaned = spark.read.parquet(paths["cleaned"])
    return violations_removed(_trips(spark, data_dir), cleaned, VERIFY_CHECKS)


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric trips statistics before and after cleaning, side by side."""
    paths = write_trips_cleaning(spark, data_dir)
    cleaned = spark.read.parquet(paths["cleaned"])
    return compare_numeric_profiles(_trips(spark, data_dir), cleaned, COMPARED_COLUMNS)


def fare_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type: bad fares before cleaning, and proof that absolute value,
    clipping to 200 and filling with 0 leave no violation."""
    t = _trips(spark, data_dir)
    dt = t.schema["fare"].dataType
    fare = F.col("fare")
    cleaned = fixes.abs_expr(fare, dt)
    cleaned = fixes.clip_expr(cleaned, dt, None, 200)
    cleaned = F.when(missing(cleaned, dt), F.lit(0.0)).otherwise(cleaned)
    g = F.coalesce(F.lower(F.trim(F.col("payment_type"))), F.lit("missing"))
    d = t.select(g.alias("payment_type"), fare.alias("fare"), cleaned.alias("clean"))
    miss = missing(F.col("fare"), dt)
    bad_after = missing(F.col("clean"), dt) | (F.col("clean") < 0) | (F.col("clean") > 200)
    changed = miss | ~same_value(F.col("fare"), F.col("clean"), dt)
    return d.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(miss).alias("missing"),
        F.count_if(~miss & (F.col("fare") < 0)).alias("negative"),
        F.count_if(~miss & (F.col("fare") > 200)).alias("above_200"),
        F.count_if(bad_after).alias("violations_after"),
        F.count_if(changed).alias("rows_changed"),
    )


def clip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips fares clipped into [0, 200]; missing fares stay missing."""
    return fixes.clip(_trips(spark, data_dir), "fare", 0, 200).select(TRIP_KEY, "fare")


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing trips fares filled with the exact median fare of their pickup zone."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "pickup_zone_id", "fare")
    return fixes.fill_nulls(t, "fare", "median", by=["pickup_zone_id"]).select(TRIP_KEY, "fare")


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips rows with rider, start time, end time and fare all present."""
    return fixes.drop_nulls(_trips(spark, data_dir), ["rider_id", "start_time", "end_time", "fare"])


def abs_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative fares, distances and tips replaced by their absolute value."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "fare", "distance_km", "tip_amount")
    return fixes.abs_negatives(t, ["fare", "distance_km", "tip_amount"])


def fix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose end precedes the start get the two times swapped."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "start_time", "end_time")
    return fixes.fix_order(t, "start_time", "end_time", "swap")


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed-format pickup date text parsed into one date column."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "pickup_date_raw")
    return fixes.standardize_dates(t, "pickup_date_raw", "pickup_date")


# Known spelling variants of trip currency codes and the code they stand for.
CURRENCY_VARIANTS = {"US$": "USD"}


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment type in lower case, vendor and currency in upper case, white space
    normalized, and currency variants mapped to their code."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "payment_type", "vendor", "currency")
    return fixes.standardize_text(
        t,
        {
            "payment_type": {"case": "lower"},
            "vendor": {"case": "upper"},
            "currency": {"case": "upper", "mapping": CURRENCY_VARIANTS},
        },
    )


def coerce_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text passenger counts converted to int; values that do not fit become NULL
    and are logged with their record id in a Parquet table."""
    t = _trips(spark, data_dir).select(TRIP_KEY, "passengers_raw")
    res, log = fixes.coerce_type(t, "passengers_raw", "passengers", "int")
    log.select(TRIP_KEY, "passengers_raw").write.parquet(f"{run_dir(spark, 'coerce_type')}/rejected")
    return res


def drop_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips records that repeat another in every trip field removed, keeping the
    lowest record id; re-deliveries with corrected values are kept."""
    t = _trips(spark, data_dir)
    fields = [c for c in t.columns if c not in ("record_id", "source_file", "ingested_at")]
    return fixes.drop_duplicates(t, TRIP_KEY, fields)


# Reference SQL (DuckDB dialect, tables as views by name) for the cleaning jobs.
# The reviewed trip rules as a chain of steps: u<n> marks a row updated by step n,
# d<n> a row dropped by it.
TRIP_STEPS_SQL = """
WITH a AS (
  SELECT *, coalesce(fare < 0, false) AS u1, CASE WHEN fare < 0 THEN -fare ELSE fare END AS f1,
         coalesce(distance_km < 0, false) AS u2,
         CASE WHEN distance_km < 0 THEN -distance_km ELSE distance_km END AS k2
  FROM trips),
b AS (
  SELECT *, coalesce(NOT isnan(f1) AND f1 > 200, false) AS u3,
         CASE WHEN NOT isnan(f1) AND f1 > 200 THEN 200.0 ELSE f1 END AS f3,
         coalesce(NOT isnan(k2) AND k2 > 150, false) AS u4,
         CASE WHEN NOT isnan(k2) AND k2 > 150 THEN 150.0 ELSE k2 END AS k4,
         coalesce(NOT isnan(pickup_lat) AND (pickup_lat < -90 OR pickup_lat > 90), false) AS u5,
         coalesce(NOT isnan(pickup_lon) AND (pickup_lon < -180 OR pickup_lon > 180), false) AS u6
  FROM a),
c AS (
  SELECT *, f3 IS NULL OR isnan(f3) AS u7, CASE WHEN f3 IS NULL OR isnan(f3) THEN 0.0 ELSE f3 END AS f7,
         start_time IS NULL AS d8
  FROM b),
d AS (SELECT *, NOT d8 AND end_time IS NOT NULL AND NOT (start_time < end_time) AS d9 FROM c),
steps AS (SELECT *, NOT d8 AND NOT d9 AND coalesce(tip_amount < 0, false) AS u10 FROM d)
"""

CLEANED_TRIPS_SQL = TRIP_STEPS_SQL + """
, cleaned AS (
  SELECT record_id, trip_id, source_file, ingested_at, rider_id, driver_id, vendor, trip_status, start_time, end_time,
         pickup_date_raw, pickup_zone_id, dropoff_zone_id, zone_name,
         CASE WHEN u5 THEN NULL ELSE pickup_lat END AS pickup_lat,
         CASE WHEN u6 THEN NULL ELSE pickup_lon END AS pickup_lon,
         k4 AS distance_km, f7 AS fare,
         CASE WHEN u10 THEN -tip_amount ELSE tip_amount END AS tip_amount,
         currency, passengers_raw, payment_type, rating, driver_note
  FROM steps WHERE NOT d8 AND NOT d9)
"""

CLEAN_TRIPS_SQL = CLEANED_TRIPS_SQL + "SELECT * FROM cleaned"

RULE_LOG_SQL = TRIP_STEPS_SQL + """
SELECT 1 AS step, 'abs_fare' AS rule, count(*) FILTER (WHERE u1) AS rows_updated, 0 AS rows_dropped FROM steps
UNION ALL SELECT 2, 'abs_distance', count(*) FILTER (WHERE u2), 0 FROM steps
UNION ALL SELECT 3, 'clip_fare', count(*) FILTER (WHERE u3), 0 FROM steps
UNION ALL SELECT 4, 'clip_distance', count(*) FILTER (WHERE u4), 0 FROM steps
UNION ALL SELECT 5, 'null_lat', count(*) FILTER (WHERE u5), 0 FROM steps
UNION ALL SELECT 6, 'null_lon', count(*) FILTER (WHERE u6), 0 FROM steps
UNION ALL SELECT 7, 'fill_fare', count(*) FILTER (WHERE u7), 0 FROM steps
UNION ALL SELECT 8, 'drop_no_start', 0, count(*) FILTER (WHERE d8) FROM steps
UNION ALL SELECT 9, 'drop_bad_order', 0, count(*) FILTER (WHERE d9) FROM steps
UNION ALL SELECT 10, 'abs_tip', count(*) FILTER (WHERE u10), 0 FROM steps
"""

RULE_IMPACT_SQL = TRIP_STEPS_SQL + """
SELECT 1 AS step, 'abs_fare' AS rule, record_id, 'update' AS action FROM steps WHERE u1
UNION ALL SELECT 2, 'abs_distance', record_id, 'update' FROM steps WHERE u2
UNION ALL SELECT 3, 'clip_fare', record_id, 'update' FROM steps WHERE u3
UNION ALL SELECT 4, 'clip_distance', record_id, 'update' FROM steps WHERE u4
UNION ALL SELECT 5, 'null_lat', record_id, 'update' FROM steps WHERE u5
UNION ALL SELECT 6, 'null_lon', record_id, 'update' FROM steps WHERE u6
UNION ALL SELECT 7, 'fill_fare', record_id, 'update' FROM steps WHERE u7
UNION ALL SELECT 8, 'drop_no_start', record_id, 'delete' FROM steps WHERE d8
UNION ALL SELECT 9, 'drop_bad_order', record_id, 'delete' FROM steps WHERE d9
UNION ALL SELECT 10, 'abs_tip', record_id, 'update' FROM steps WHERE u10
"""

_VIOLATIONS_SQL = """
SELECT '{check}' AS check_name, count(*) FILTER (WHERE {cond}) AS v, count(*) AS n FROM {table}
"""
_VERIFY_CONDITIONS = [
    ("fare_non_negative", "fare < 0"),
    ("fare_max_200", "NOT isnan(fare) AND fare > 200"),
    ("distance_non_negative", "distance_km < 0"),
    ("distance_max_150", "NOT isnan(distance_km) AND distance_km > 150"),
    ("lat_range", "NOT isnan(pickup_lat) AND (pickup_lat < -90 OR pickup_lat > 90)"),
    ("lon_range", "NOT isnan(pickup_lon) AND (pickup_lon < -180 OR pickup_lon > 180)"),
    ("fare_present", "fare IS NULL OR isnan(fare)"),
    ("start_before_end", "start_time IS NOT NULL AND end_time IS NOT NULL AND NOT (start_time < end_time)"),
    ("tip_non_negative", "tip_amount < 0"),
]
VERIFY_TRIPS_CLEANING_SQL = CLEANED_TRIPS_SQL + """
, before AS ({before}),
after AS ({after})
SELECT b.check_name, b.v AS violations_before, a.v AS violations_after,
       CASE WHEN b.v > 0 THEN 100.0 * (b.v - a.v) / b.v END AS pct_removed, b.n AS rows_before, a.n AS rows_after
FROM before b JOIN after a USING (check_name)
""".format(
    before=" UNION ALL ".join(_VIOLATIONS_SQL.format(check=n, cond=c, table="trips") for n, c in _VERIFY_CONDITIONS),
    after=" UNION ALL ".join(_VIOLATIONS_SQL.format(check=n, cond=c, table="cleaned") for n, c in _VERIFY_CONDITIONS),
)

_PROFILE_SQL = """
SELECT '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE)) AS n_missing,
       min({c}::DOUBLE) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS mn,
       max({c}::DOUBLE) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS mx,
       avg({c}::DOUBLE) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS av
FROM {table}
"""
COMPARE_PROFILES_SQL = CLEANED_TRIPS_SQL + """
, before AS ({before}),
after AS ({after})
SELECT b.column_name, b.n_rows AS n_rows_before, a.n_rows AS n_rows_after, b.n_missing AS n_missing_before,
       a.n_missing AS n_missing_after, b.mn AS min_before, a.mn AS min_after, b.mx AS max_before, a.mx AS max_after,
       b.av AS mean_before, a.av AS mean_after
FROM before b JOIN after a USING (column_name)
""".format(
    before=" UNION ALL ".join(_PROFILE_SQL.format(c=c, table="trips") for c in COMPARED_COLUMNS),
    after=" UNION ALL ".join(_PROFILE_SQL.format(c=c, table="cleaned") for c in COMPARED_COLUMNS),
)

FARE_CLEANING_SUMMARY_SQL = """
WITH t AS (
  SELECT coalesce(lower(trim(payment_type)), 'missing') AS payment_type, fare,
         CASE WHEN fare IS NULL OR isnan(fare) THEN 0.0
              WHEN fare < 0 AND -fare > 200 THEN 200.0
              WHEN fare < 0 THEN -fare
              WHEN fare > 200 THEN 200.0 ELSE fare END AS clean
  FROM trips)
SELECT payment_type, count(*) AS rows,
       count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) AS missing,
       count(*) FILTER (WHERE fare < 0) AS negative,
       count(*) FILTER (WHERE NOT isnan(fare) AND fare > 200) AS above_200,
       count(*) FILTER (WHERE clean IS NULL OR isnan(clean) OR clean < 0 OR clean > 200) AS violations_after,
       count(*) FILTER (WHERE fare IS NULL OR isnan(fare) OR fare <> clean) AS rows_changed
FROM t GROUP BY 1
"""

CLIP_VALUES_SQL = """
SELECT record_id,
       CASE WHEN fare IS NULL OR isnan(fare) THEN fare WHEN fare < 0 THEN 0.0 WHEN fare > 200 THEN 200.0 ELSE fare END AS fare
FROM trips
"""

FILL_NULLS_SQL = """
WITH m AS (
  SELECT pickup_zone_id AS z, quantile_cont(fare, 0.5) FILTER (WHERE fare IS NOT NULL AND NOT isnan(fare)) AS med
  FROM trips GROUP BY 1)
SELECT t.record_id, CASE WHEN t.fare IS NULL OR isnan(t.fare) THEN m.med ELSE t.fare END AS fare
FROM trips t LEFT JOIN m ON t.pickup_zone_id IS NOT DISTINCT FROM m.z
"""

DROP_NULLS_SQL = """
SELECT * FROM trips
WHERE rider_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare)
"""

ABS_NEGATIVES_SQL = """
SELECT record_id,
       CASE WHEN fare < 0 THEN -fare ELSE fare END AS fare,
       CASE WHEN distance_km < 0 THEN -distance_km ELSE distance_km END AS distance_km,
       CASE WHEN tip_amount < 0 THEN -tip_amount ELSE tip_amount END AS tip_amount
FROM trips
"""

FIX_ORDER_SQL = """
SELECT record_id,
       CASE WHEN end_time < start_time THEN end_time ELSE start_time END AS start_time,
       CASE WHEN end_time < start_time THEN start_time ELSE end_time END AS end_time
FROM trips
"""

STANDARDIZE_TEXT_SQL = """
WITH n AS (
  SELECT record_id,
         regexp_replace(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS p,
         regexp_replace(regexp_replace(vendor, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS v,
         regexp_replace(regexp_replace(currency, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS c
  FROM trips)
SELECT record_id, lower(p) AS payment_type, upper(v) AS vendor,
       CASE WHEN upper(c) = 'US$' THEN 'USD' ELSE upper(c) END AS currency
FROM n
"""

COERCE_TYPE_SQL = """
SELECT record_id, passengers_raw,
       CASE WHEN regexp_full_match(regexp_replace(passengers_raw, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(passengers_raw, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS passengers
FROM trips
"""

STANDARDIZE_DATES_SQL = """
WITH v AS (SELECT record_id, pickup_date_raw, regexp_replace(pickup_date_raw, '^\\s+|\\s+$', '', 'g') AS s FROM trips)
SELECT record_id, pickup_date_raw,
       coalesce(
         CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
         CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
         CASE WHEN regexp_full_match(s, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
              THEN try_strptime(substr(s, 1, 3) || upper(substr(s, 4, 1)) || lower(substr(s, 5, 2)) || substr(s, 7), '%d-%b-%Y')::DATE END
       ) AS pickup_date
FROM v
"""

DROP_DUPLICATES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id, rider_id, driver_id, vendor, trip_status, start_time, end_time, pickup_date_raw,
                 pickup_zone_id, dropoff_zone_id, zone_name, pickup_lat, pickup_lon, distance_km, fare, tip_amount,
                 currency, passengers_raw, payment_type, rating, driver_note
    ORDER BY record_id) AS rn
  FROM trips)
WHERE rn = 1
"""
