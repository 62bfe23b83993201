"""One report over all cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotless.operators.audit import removal_report
from spotless.plans.cleaning import CLEANED_TRIPS_SQL, clean_trips
from spotless.plans.riders import RIDER_CHECKS, clean_riders
from spotless.plans.trip_rules import VERIFY_CHECKS
from spotless.sources.tables import read_table


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and riders, read the written tables back and report what share of all
    anomalies is gone, with the rows that were dropped beside it."""
    return removal_report({
        "trips": (read_table(spark, data_dir, "trips"), clean_trips(spark, data_dir), VERIFY_CHECKS),
        "riders": (read_table(spark, data_dir, "riders"), clean_riders(spark, data_dir), RIDER_CHECKS),
    })


_TRIP_ANOMALIES = """
SELECT count(*) AS n, coalesce(sum((fare < 0)::INT), 0) + coalesce(sum((NOT isnan(fare) AND fare > 200)::INT), 0)
  + coalesce(sum((distance_km < 0)::INT), 0) + coalesce(sum((NOT isnan(distance_km) AND distance_km > 150)::INT), 0)
  + coalesce(sum((NOT isnan(pickup_lat) AND abs(pickup_lat) > 90)::INT), 0)
  + coalesce(sum((NOT isnan(pickup_lon) AND abs(pickup_lon) > 180)::INT), 0)
  + coalesce(sum((fare IS NULL OR isnan(fare))::INT), 0) + coalesce(sum((NOT (start_time < end_time))::INT), 0)
  + coalesce(sum((tip_amount < 0)::INT), 0) AS v
FROM {table}
"""
_RIDER_ANOMALIES = r"""
SELECT count(*) AS n, coalesce(sum((NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[a-z]+'))::INT), 0)
  + coalesce(sum((NOT regexp_full_match(country_code, '[A-Z][A-Z]'))::INT), 0)
  + coalesce(sum((account_type NOT IN ('personal', 'corporate', 'student'))::INT), 0) AS v
FROM {table}
"""
# Reference SQL (DuckDB dialect, tables as views by name).
CLEANING_REPORT_SQL = CLEANED_TRIPS_SQL + r"""
, tidy AS (
  SELECT lower(regexp_replace(regexp_replace(email, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS email,
         upper(regexp_replace(regexp_replace(country_code, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS country,
         lower(regexp_replace(regexp_replace(account_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS account_type
  FROM riders),
cleaned_riders AS (
  SELECT email, CASE WHEN country IN ('USA', 'U.S.') THEN 'US' ELSE country END AS country_code, account_type FROM tidy),
counts AS (
  SELECT 'trips' AS t, b.n, b.n - a.n AS dropped, b.v AS vb, a.v AS va FROM ({trips}) b, ({cleaned}) a
  UNION ALL SELECT 'riders', b.n, b.n - a.n, b.v, a.v FROM ({riders}) b, ({cleaned_riders}) a),
whole AS (SELECT * FROM counts UNION ALL SELECT 'all', sum(n), sum(dropped), sum(vb), sum(va) FROM counts)
SELECT t, n, dropped, vb, va, CASE WHEN vb > 0 THEN 100.0 * (vb - va) / vb END FROM whole
""".format(
    trips=_TRIP_ANOMALIES.format(table="trips"), cleaned=_TRIP_ANOMALIES.format(table="cleaned"),
    riders=_RIDER_ANOMALIES.format(table="riders"), cleaned_riders=_RIDER_ANOMALIES.format(table="cleaned_riders"),
)
