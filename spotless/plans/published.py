"""Jobs on top of the cleaned trips: the table to publish, payments against fares,
and how the raw columns move from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.dates import parse_mixed_date
from spotless.functions.temporal import epoch_seconds
from spotless.functions.values import missing, trim_ws
from spotless.operators.fixes import abs_expr, clip_expr, int_text_expr, text_expr
from spotless.operators.versions import latest_versions
from spotless.plans.cleaning import CLEANED_TRIPS_SQL, CURRENCY_VARIANTS, trips_run
from spotless.plans.ingest import VERSION_ORDER
from spotless.session import run_dir
from spotless.sources.tables import export_parquet, read_table

# Payments also write the numeric code of the US dollar.
PAYMENT_CURRENCY_VARIANTS = {**CURRENCY_VARIANTS, "840": "USD"}


def publish_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analysis-ready row per trip: the latest record that survives cleaning, with
    standardized text, a pickup date and a numeric passenger count. Written as Parquet
    and returned as read back."""
    cleaned = trips_run(spark, data_dir).cleaned.drop("source_file", "zone_name", "driver_note")
    t = latest_versions(cleaned, "trip_id", VERSION_ORDER)
    out = t.select(
        "trip_id", "record_id", "rider_id", "driver_id", text_expr(F.col("vendor"), "upper").alias("vendor"),
        F.lower(trim_ws(F.col("trip_status"))).alias("trip_status"), "start_time", "end_time",
        parse_mixed_date(F.col("pickup_date_raw")).alias("pickup_date"), "pickup_zone_id", "dropoff_zone_id", "pickup_lat", "pickup_lon",
        "distance_km", "fare", "tip_amount", text_expr(F.col("currency"), "upper", CURRENCY_VARIANTS).alias("currency"),
        int_text_expr(F.col("passengers_raw")).alias("passengers"), text_expr(F.col("payment_type"), "lower").alias("payment_type"), "rating",
    )
    path = f"{run_dir(spark, 'publish_trips')}/trips"
    export_parquet(out, path)
    return spark.read.parquet(path)


def _currency(c: Column) -> Column:
    code = F.upper(trim_ws(c))
    return F.when(code.isin(*PAYMENT_CURRENCY_VARIANTS), F.lit("USD")).otherwise(code)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip, its settled payments against the cleaned fare of its latest record,
    with flags for trips paid twice, unpaid or paid in another currency."""
    trips = read_table(spark, data_dir, "trips").select("trip_id", "ingested_at", "record_id", "fare", "trip_status", "currency")
    fare, kind = F.col("fare"), T.DoubleType()
    cleaned = clip_expr(abs_expr(fare, kind), kind, None, 200)
    trips = latest_versions(trips, "trip_id", VERSION_ORDER).select(
        "trip_id", F.when(missing(fare, kind), F.lit(0.0)).otherwise(cleaned).alias("fare"),
        (F.lower(trim_ws(F.col("trip_status"))) == "completed").alias("completed"), _currency(F.col("currency")).alias("currency"),
    )
    settled = read_table(spark, data_dir, "payments").where(F.lower(trim_ws(F.col("payment_status"))) == "settled")
    settled = settled.groupBy("trip_id").agg(
        F.count("*").alias("n"), F.sum("amount").alias("total"),
        F.min(_currency(F.col("currency"))).alias("first"), F.max(_currency(F.col("currency"))).alias("last"),
    )
    money, n = "decimal(22,2)", F.coalesce("n", F.lit(0))
    total = F.coalesce("total", F.lit(0)).cast(money)
    other = F.coalesce((F.col("first") != F.col("currency")) | (F.col("last") != F.col("currency")), F.lit(False))
    return trips.join(settled, "trip_id", "left").select(
        "trip_id", "fare", n.cast("bigint").alias("n_settled"), total.alias("settled_total"),
        F.when(~other, (total - F.round("fare", 2).cast(money)).cast(money)).alias("difference"),
        (n > 1).alias("paid_twice"), ((n == 0) & F.coalesce("completed", F.lit(False))).alias("unpaid"), other.alias("other_currency"),
    )


def profile_drift(spark: SparkSession, data_dir: str, points: float = 1.0) -> DataFrame:
    """Each landing month's missing share and value range per trips column beside those
    of all months before, flagged where the share moves by more than ``points``
    percentage points or a value leaves the earlier range.

    The rows are read once, into one row per month; only those few rows are ordered.
    """
    trips = read_table(spark, data_dir, "trips")
    aggs, ranged = [F.count("*").alias("rows")], []
    for i, f in enumerate(trips.schema.fields):
        gap = missing(F.col(f.name), f.dataType)
        aggs.append(F.count_if(gap).alias(f"gaps{i}"))
        if not isinstance(f.dataType, T.StringType):
            ranged.append(i)
            aggs += [F.min(F.when(~gap, F.col(f.name))).alias(f"lo{i}"), F.max(F.when(~gap, F.col(f.name))).alias(f"hi{i}")]
    months = trips.groupBy(F.trunc("ingested_at", "month").alias("landing_month")).agg(*aggs)
    before = Window.orderBy("landing_month").rowsBetween(Window.unboundedPreceding, -1)
    total = {c: F.min if c.startswith("lo") else F.max if c.startswith("hi") else F.sum for c in months.columns[1:]}
    months = months.select("*", *[how(c).over(before).alias(f"earlier_{c}") for c, how in total.items()])

    def column(i: int, f: T.StructField) -> Column:
        share, earlier = (100.0 * F.col(f"{e}gaps{i}") / F.col(f"{e}rows") for e in ("", "earlier_"))
        none = F.lit(None).cast("double")
        ends = [F.col(f"{e}{x}{i}") if i in ranged else none for e in ("", "earlier_") for x in ("lo", "hi")]
        lo, hi, earlier_lo, earlier_hi = ends
        moved = F.when(lo.isNull(), False).otherwise(F.coalesce((lo < earlier_lo) | (hi > earlier_hi), F.lit(True)))
        numbers = [epoch_seconds(c, f.dataType) if i in ranged else c for c in ends]
        return F.struct(
            F.lit(f.name).alias("column_name"), share.alias("pct_missing"), earlier.alias("earlier_pct_missing"),
            *[c.alias(name) for c, name in zip(numbers, ("min_value", "max_value", "earlier_min", "earlier_max"))],
            (F.abs(share - earlier) > points).alias("missing_moved"),
            F.when(F.col("earlier_rows").isNotNull() & F.lit(i in ranged), moved).alias("range_moved"),
        )

    each = F.explode(F.array(*[column(i, f) for i, f in enumerate(trips.schema.fields)]))
    return months.select("landing_month", each.alias("c")).select("landing_month", "c.*")


# Reference SQL (DuckDB dialect, tables as views by name).
PUBLISHED_KEYS_SQL = CLEANED_TRIPS_SQL + """
SELECT trip_id, max_by(record_id, (ingested_at, record_id)) AS record_id FROM cleaned GROUP BY 1
"""

RECONCILE_PAYMENTS_SQL = """
WITH t AS (
  SELECT trip_id, CASE WHEN fare IS NULL OR isnan(fare) THEN 0.0 ELSE least(abs(fare), 200.0) END AS fare,
         lower(trim(trip_status)) = 'completed' AS completed, replace(upper(trim(currency)), 'US$', 'USD') AS cur
  FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, record_id DESC) = 1),
p AS (
  SELECT trip_id, amount, CASE WHEN upper(trim(currency)) IN ('US$', '840') THEN 'USD' ELSE upper(trim(currency)) END AS pc
  FROM payments WHERE lower(trim(payment_status)) = 'settled'),
j AS (
  SELECT t.trip_id, any_value(fare) AS fare, count(p.trip_id) AS n, coalesce(sum(amount), 0) AS total,
         any_value(completed) AS completed, coalesce(bool_or(pc <> cur), false) AS other
  FROM t LEFT JOIN p ON t.trip_id = p.trip_id GROUP BY 1)
SELECT trip_id, fare, n, total, CASE WHEN NOT other THEN total - round(fare::VARCHAR::DECIMAL(22,6), 2) END,
       n > 1, n = 0 AND completed, other
FROM j
"""
