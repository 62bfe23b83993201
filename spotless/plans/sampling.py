"""Sampling jobs: quick trial samples, stratified and rare-case samples, their
fidelity, and text chunks and column evidence for rule-proposing models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.functions.values import missing
from spotless.operators import sample as S
from spotless.plans.trip_rules import TRIP_KEY
from spotless.sources.tables import read_table

GAP_COLUMNS = ["rider_id", "start_time", "end_time", "fare"]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable uniform sample of 1,000 trips (seed 0)."""
    return S.sample_rows(_trips(spark, data_dir), TRIP_KEY, 1000, seed=0)


def zone_sample(trips: DataFrame) -> DataFrame:
    """1% of trips per pickup zone, at least one row per zone, with weights."""
    return S.stratified_sample(trips, TRIP_KEY, ["pickup_zone_id"], 0.01, min_rows=1, seed=0)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% sample of trips stratified by pickup zone, with sample weights."""
    return zone_sample(_trips(spark, data_dir))


def rare_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample that surely holds fare outliers, rare passenger formats and gaps."""
    return S.rare_sample(_trips(spark, data_dir), TRIP_KEY, "fare", "passengers_raw", GAP_COLUMNS)


def sample_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total variation distance between the weighted zone sample and all trips for
    payment type, vendor and binned fare."""
    t = _trips(spark, data_dir)
    s = zone_sample(t)
    dt = t.schema["fare"].dataType
    b = t.where(~missing(F.col("fare"), dt)).agg(F.min("fare").alias("_lo"), F.max("fare").alias("_hi"))

    def with_bin(d: DataFrame) -> DataFrame:
        # The fare bounds are a single row, attached to every row by a constant key.
        j = d.withColumn("_k", F.lit(0)).join(F.broadcast(b.withColumn("_k", F.lit(0))), "_k").drop("_k")
        w = (F.col("_hi") - F.col("_lo")) / 10
        raw = F.floor((F.col("fare") - F.col("_lo")) / w).cast("int") + 1
        adj = F.when(F.col("fare") < F.col("_lo") + (raw - 1) * w, raw - 1).when(F.col("fare") >= F.col("_lo") + raw * w, raw + 1).otherwise(raw)
        bin_ = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(F.greatest(adj, F.lit(1)), F.lit(10)))
        cat = F.when(missing(F.col("fare"), dt), F.lit("missing")).otherwise(bin_.cast("string"))
        return j.withColumn("_fare_cat", cat)

    cols = {"payment_type": F.col("payment_type"), "vendor": F.col("vendor"), "fare": F.col("_fare_cat")}
    p = S.category_shares(with_bin(t), cols)
    q = S.category_shares(with_bin(s), cols, weight=F.col("sample_weight"))
    return S.total_variation(p, q)


def chunk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver notes per pickup zone split into ordered chunks of about 4,000
    characters."""
    return S.chunk_rows(_trips(spark, data_dir), TRIP_KEY, ["pickup_zone_id"], "driver_note", 4000)


def column_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trips column: kind, missing count, commonest and rarest values, as the
    context a rule-proposing model is given."""
    return S.column_context(_trips(spark, data_dir), 5)


# Reference SQL (DuckDB dialect, tables as views by name) for the sampling jobs.
SAMPLE_ROWS_SQL = """
SELECT * FROM trips ORDER BY md5('0:' || record_id::VARCHAR), record_id LIMIT 1000
"""

STRATIFIED_SAMPLE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_zone_id ORDER BY md5('0:' || record_id::VARCHAR), record_id) AS rn,
         count(*) OVER (PARTITION BY pickup_zone_id) AS n
  FROM trips),
m AS (SELECT *, greatest(1, ceil(0.01 * n)) AS m FROM r)
SELECT * EXCLUDE (rn, n, m), n / m AS sample_weight FROM m WHERE rn <= m
"""

CHUNK_ROWS_SQL = """
SELECT record_id, pickup_zone_id, length(driver_note)::INT AS n_chars,
       floor(coalesce(sum(length(driver_note)) OVER (
         PARTITION BY pickup_zone_id ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / 4000)::INT
         AS chunk_no
FROM trips WHERE driver_note IS NOT NULL
"""
