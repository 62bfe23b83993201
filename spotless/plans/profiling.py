"""Profiling jobs over the raw ride-hailing tables (flow 1: scan, statistics,
histograms, JSON summaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.temporal import epoch_seconds
from spotless.functions.values import trim_ws
from spotless.operators import profile as P
from spotless.operators.profile_state import merge_states, profile_states
from spotless.plans.trip_rules import TRIP_KEY
from spotless.session import run_dir
from spotless.sources.tables import read_table

RAW_TABLES = ["trips", "riders", "payments", "trip_csv_lines", "zones", "rule_proposals", "rule_decisions"]
HISTOGRAM_COLUMNS = ["fare", "distance_km", "tip_amount", "rating", "start_time", "end_time", "ingested_at"]
CATEGORICAL_COLUMNS = ["vendor", "trip_status", "currency", "passengers_raw", "payment_type"]
CORRELATED_COLUMNS = ["distance_km", "fare", "pickup_lat", "pickup_lon", "rating", "tip_amount"]
PATTERN_COLUMNS = [("riders", "phone"), ("trips", "pickup_date_raw"), ("trips", "currency"), ("payments", "card_last4")]
MIXED_COLUMNS = [("trips", "passengers_raw"), ("trips", "pickup_date_raw"), ("riders", "birth_date_raw"), ("riders", "phone")]
DATE_COLUMNS = [("trips", "pickup_date_raw"), ("riders", "birth_date_raw")]
MISSING_PATTERN_COLUMNS = ["rider_id", "start_time", "end_time", "pickup_zone_id", "pickup_lat", "distance_km", "fare", "passengers_raw"]
DEPENDENCY_PAIRS = [
    ("trips", "pickup_zone_id", "zone_name"),
    ("trips", "zone_name", "pickup_zone_id"),
    ("trips", "trip_id", "fare"),
    ("riders", "home_zone_id", "city"),
]
STATE_COLUMNS = ["fare", "distance_km", "tip_amount", "start_time"]




def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every raw table."""
    return P.row_count({n: _t(spark, data_dir, n) for n in RAW_TABLES})


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type of each trips column and the type most text values fit."""
    return P.column_types(_t(spark, data_dir, "trips"))


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of trips and riders, placeholders included."""
    a = P.missing_rates(_t(spark, data_dir, "trips"), table_name="trips")
    b = P.missing_rates(_t(spark, data_dir, "riders"), table_name="riders")
    return a.unionByName(b)


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest present value of every trips column."""
    return P.min_max(_t(spark, data_dir, "trips"))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins for the numeric and time columns of trips."""
    return P.histogram(_t(spark, data_dir, "trips"), HISTOGRAM_COLUMNS, 10)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 commonest raw values of each categorical trips column."""
    return P.value_counts(_t(spark, data_dir, "trips"), CATEGORICAL_COLUMNS, 20)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct present values of every trips column."""
    return P.distinct_counts(_t(spark, data_dir, "trips"))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct present values for trips and riders."""
    a = P.distinct_counts_approx(_t(spark, data_dir, "trips")).select(F.lit("trips").alias("table_name"), "*")
    b = P.distinct_counts_approx(_t(spark, data_dir, "riders")).select(F.lit("riders").alias("table_name"), "*")
    return a.unionByName(b)


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerical, categorical, temporal or textual label for every trips column."""
    return P.column_kinds(_t(spark, data_dir, "trips"))


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: _t(spark, data_dir, n) for n in names}


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apparent types in mixed text columns, with the minority types flagged."""
    return P.type_conflicts(_tables(spark, data_dir, ["trips", "riders"]), MIXED_COLUMNS)


def pattern_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value shapes of code-like text columns, rare shapes flagged."""
    return P.pattern_anomalies(_tables(spark, data_dir, ["trips", "riders", "payments"]), PATTERN_COLUMNS)


def date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date text per layout, with unparsed, missing and ambiguous values."""
    return P.date_formats(_tables(spark, data_dir, ["trips", "riders"]), DATE_COLUMNS)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of trips that go missing together, per vendor."""
    t = _t(spark, data_dir, "trips")
    out = P.missing_patterns(t, MISSING_PATTERN_COLUMNS, by=F.upper(trim_ws(F.col("vendor"))), by_name="vendor")
    return out.select("vendor", "pattern", "n", "share")


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric trips columns."""
    return P.correlations(_t(spark, data_dir, "trips"), CORRELATED_COLUMNS)


def dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of column-to-column determination for zone, trip and city pairs;
    one scan per table."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, l, r in DEPENDENCY_PAIRS:
        by_table.setdefault(t, []).append((l, r))
    parts = [
        P.dependency_strengths(_t(spark, data_dir, t), pairs).select(F.lit(t).alias("table_name"), "*")
        for t, pairs in by_table.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare or distance lies beyond 1.5 interquartile ranges."""
    return P.outliers(_t(spark, data_dir, "trips"), TRIP_KEY, ["fare", "distance_km"], 1.5)


def profile_payments_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every payments column."""
    return P.profile_exact(_t(spark, data_dir, "payments"))


def profile_documents(trips: DataFrame, prof: DataFrame) -> DataFrame:
    """One JSON summary per column from a computed profile: the profile row plus 10
    bins (numerical, temporal) or the top 20 values (categorical), as a DataFrame
    column_name, profile. ``prof`` is a stored profile (one row per column)."""
    kinds = {r["column_name"]: r["kind"] for r in prof.select("column_name", "kind").collect()}
    binned = [c for c, k in kinds.items() if k in ("numerical", "temporal")]
    cats = [c for c, k in kinds.items() if k == "categorical"]
    d = prof
    if binned:
        # The bounds are the profile's own minimum and maximum, read back as numbers.
        temporal = [c for c in binned if kinds[c] == "temporal"]
        ts_lo = epoch_seconds(F.col("min_value").cast("timestamp_ntz"), T.TimestampNTZType())
        ts_hi = epoch_seconds(F.col("max_value").cast("timestamp_ntz"), T.TimestampNTZType())
        is_ts = F.col("column_name").isin(*temporal) if temporal else F.lit(False)
        bounds = prof.select(
            "column_name",
            F.when(is_ts, ts_lo).otherwise(F.col("min_value").cast("double")).alias("lo"),
            F.when(is_ts, ts_hi).otherwise(F.col("max_value").cast("double")).alias("hi"),
        )
        bins = P.histogram(trips, binned, 10, bounds=bounds).groupBy("column_name").agg(
            F.sort_array(F.collect_list(F.struct("bin", "bin_lo", "bin_hi", "n"))).alias("histogram")
        )
        d = d.join(bins, "column_name", "left")
    else:
        d = d.withColumn("histogram", F.lit(None))
    if cats:
        tops = P.value_counts(trips, cats, 20).groupBy("column_name").agg(
            F.sort_array(F.collect_list(F.struct("value_rank", "value_text", "n", "share"))).alias("top")
        )
        d = d.join(tops, "column_name", "left")
    else:
        d = d.withColumn("top", F.lit(None))
    nulls = {"ignoreNullFields": "false"}
    hist = (
        F.when(F.col("kind").isin("numerical", "temporal"), F.to_json(F.coalesce(F.col("histogram"), F.array()), nulls))
        .when(F.col("kind") == "categorical", F.to_json(F.coalesce(F.col("top"), F.array()), nulls))
        .otherwise(F.lit("[]"))
    )
    body = F.to_json(F.struct(*[F.col(c) for c in prof.columns]), nulls)
    doc = F.concat(F.expr("substring(_body, 1, length(_body) - 1)"), F.lit(',"histogram":'), F.col("_hist"), F.lit("}"))
    return d.select("column_name", body.alias("_body"), hist.alias("_hist")).select("column_name", doc.alias("profile"))


def write_profile(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    """Profile trips in one scan, store the profile table, build the per-column JSON
    documents from it (one more scan each for bins and top values) and write them
    as text, one file per column. Returns the stored profile and the documents path."""
    t = _t(spark, data_dir, "trips")
    base = run_dir(spark, job)
    P.profile(t).write.parquet(f"{base}/profile")
    prof = spark.read.parquet(f"{base}/profile")
    docs = profile_documents(t, prof)
    docs.repartition("column_name").write.partitionBy("column_name").text(f"{base}/documents")
    return prof, f"{base}/documents"


def profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips profile as one JSON text file per column and return the
    documents as read back."""
    _, path = write_profile(spark, data_dir, "profile_json")
    return spark.read.text(path).select("column_name", F.col("value").alias("profile"))


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all trips columns in one scan and write the per-column JSON summaries
    with histograms or top values; returns the stored profile table."""
    prof, _ = write_profile(spark, data_dir, "profile_trips")
    return prof


def merge_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trips per landing file, store the states, and merge the stored states
    into whole-table statistics without reading the rows again."""
    t = _t(spark, data_dir, "trips")
    path = f"{run_dir(spark, 'merge_profiles')}/states"
    profile_states(t, "source_file", STATE_COLUMNS).write.partitionBy("source_file").parquet(path)
    return merge_states(spark.read.parquet(path))


# Reference SQL (DuckDB dialect, tables as views by name) for the profiling jobs.
# Built from the column lists above so the SQL and the jobs profile the same
# columns.
_TRIP_TYPES = {
    "record_id": "bigint", "trip_id": "bigint", "source_file": "string", "ingested_at": "timestamp",
    "rider_id": "bigint", "driver_id": "bigint", "vendor": "string", "trip_status": "string",
    "start_time": "timestamp", "end_time": "timestamp", "pickup_date_raw": "string", "pickup_zone_id": "bigint",
    "dropoff_zone_id": "bigint", "zone_name": "string", "pickup_lat": "double", "pickup_lon": "double",
    "distance_km": "double", "fare": "double", "tip_amount": "decimal", "currency": "string",
    "passengers_raw": "string", "payment_type": "string", "rating": "int", "driver_note": "string",
}
_RIDER_TYPES = {
    "rider_id": "bigint", "full_name": "string", "email": "string", "phone": "string", "birth_date_raw": "string",
    "signup_at": "timestamp", "country_code": "string", "city": "string", "home_zone_id": "bigint",
    "account_type": "string", "balance": "decimal", "marketing_opt_in": "boolean",
}
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _missing_sql(c: str, t: str, placeholders: bool) -> str:
    if t == "double":
        return f"({c} IS NULL OR isnan({c}))"
    if t == "string" and placeholders:
        return f"({c} IS NULL OR lower({_TRIM.format(c=c)}) IN ('', 'n/a'))"
    return f"({c} IS NULL)"


def _present_sql(c: str, t: str) -> str:
    return f"NOT {_missing_sql(c, t, False)}"


ROW_COUNT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in RAW_TABLES)

MISSING_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{tn}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_missing_sql(c, t, True)}) AS n_missing, "
    f"100.0 * count(*) FILTER (WHERE {_missing_sql(c, t, True)}) / count(*) AS pct_missing FROM {tn}"
    for tn, types in (("trips", _TRIP_TYPES), ("riders", _RIDER_TYPES))
    for c, t in types.items()
)


def _num_sql(c: str) -> str:
    return f"epoch_us({c}) / 1e6" if _TRIP_TYPES[c] == "timestamp" else f"{c}::DOUBLE"


HISTOGRAM_SQL = """
WITH v AS ({values}),
s AS (SELECT c, min(x) AS lo, max(x) AS hi FROM v GROUP BY c),
j AS (SELECT v.c, x, lo, hi, (hi - lo) / 10 AS w, floor((x - lo) / ((hi - lo) / 10))::BIGINT + 1 AS raw FROM v JOIN s USING (c)),
b AS (
  SELECT c, CASE WHEN hi = lo THEN 1 ELSE least(greatest(
           CASE WHEN x < lo + (raw - 1) * w THEN raw - 1 WHEN x >= lo + raw * w THEN raw + 1 ELSE raw END, 1), 10) END AS bin
  FROM j),
cnt AS (SELECT c, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT c, lo, hi, unnest(range(1, 11)) AS bin FROM s)
SELECT g.c AS column_name, g.bin::INT AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 AS bin_lo,
       CASE WHEN g.bin = 10 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 10 END AS bin_hi,
       coalesce(cnt.n, 0) AS n
FROM grid g LEFT JOIN cnt ON g.c = cnt.c AND g.bin = cnt.bin
""".format(
    values=" UNION ALL ".join(
        f"SELECT '{c}' AS c, {_num_sql(c)} AS x FROM trips WHERE {_present_sql(c, _TRIP_TYPES[c])}" for c in HISTOGRAM_COLUMNS
    )
)

VALUE_COUNTS_SQL = """
WITH v AS ({values}),
cnt AS (SELECT c, v, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY n DESC, v ASC NULLS LAST) AS rk FROM cnt)
SELECT c AS column_name, rk::INT AS value_rank, v AS value_text, n, n / (SELECT count(*) FROM trips) AS share
FROM r WHERE rk <= 20
""".format(values=" UNION ALL ".join(f"SELECT '{c}' AS c, {c}::VARCHAR AS v FROM trips" for c in CATEGORICAL_COLUMNS))


def _norm_sql(c: str, t: str) -> str:
    return f"CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END" if t == "double" else c


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_present_sql(c, t)}) AS n_present, "
    f"count(DISTINCT {_norm_sql(c, t)}) FILTER (WHERE {_present_sql(c, t)}) AS n_distinct, "
    f"count(DISTINCT {_norm_sql(c, t)}) FILTER (WHERE {_present_sql(c, t)}) / "
    f"nullif(count(*) FILTER (WHERE {_present_sql(c, t)}), 0) AS ratio FROM trips"
    for c, t in _TRIP_TYPES.items()
)

MISSING_PATTERNS_SQL = """
WITH p AS (
  SELECT upper({vendor}) AS vendor, concat_ws(',', {names}) AS pattern FROM trips),
c AS (SELECT vendor, pattern, count(*) AS n FROM p GROUP BY ALL)
SELECT vendor, pattern, n, n / sum(n) OVER (PARTITION BY vendor) AS share FROM c
""".format(
    vendor=_TRIM.format(c="vendor"),
    names=", ".join(f"CASE WHEN {_missing_sql(c, _TRIP_TYPES[c], False)} THEN '{c}' END" for c in MISSING_PATTERN_COLUMNS),
)

_PAIRS = [(a, b) for i, a in enumerate(sorted(CORRELATED_COLUMNS)) for b in sorted(CORRELATED_COLUMNS)[i + 1:]]
CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop({a}::DOUBLE) > 0 AND stddev_pop({b}::DOUBLE) > 0
            THEN covar_pop({a}::DOUBLE, {b}::DOUBLE) / (stddev_pop({a}::DOUBLE) * stddev_pop({b}::DOUBLE)) END AS corr
FROM trips WHERE {_present_sql(a, _TRIP_TYPES[a])} AND {_present_sql(b, _TRIP_TYPES[b])}"""
    for a, b in _PAIRS
)

DEPENDENCIES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{l}' AS lhs, '{r}' AS rhs, coalesce(sum(n), 0) AS n_rows, count(DISTINCT l) AS n_groups,
       sum(mx) / sum(n) AS strength
FROM (SELECT l, sum(c) AS n, max(c) AS mx FROM (
        SELECT {l} AS l, {r} AS r, count(*) AS c FROM {t}
        WHERE {_present_sql(l, (_TRIP_TYPES if t == 'trips' else _RIDER_TYPES)[l])}
          AND {_present_sql(r, (_TRIP_TYPES if t == 'trips' else _RIDER_TYPES)[r])}
        GROUP BY ALL) GROUP BY l)"""
    for t, l, r in DEPENDENCY_PAIRS
)

OUTLIERS_SQL = """
WITH v AS (
  SELECT record_id, 'fare' AS column_name, fare AS x FROM trips WHERE fare IS NOT NULL AND NOT isnan(fare)
  UNION ALL
  SELECT record_id, 'distance_km', distance_km FROM trips WHERE distance_km IS NOT NULL AND NOT isnan(distance_km)),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT record_id, column_name, x AS observed_value, lo, hi FROM v JOIN f USING (column_name) WHERE x < lo OR x > hi
"""

PATTERN_ANOMALIES_SQL = """
WITH v AS ({values}),
c AS (SELECT t, col, shape, count(*) AS n FROM v GROUP BY ALL)
SELECT t AS table_name, col AS column_name, shape, n, n / sum(n) OVER (PARTITION BY t, col) AS share,
       n / sum(n) OVER (PARTITION BY t, col) < 0.01 AS is_rare
FROM c
""".format(
    values=" UNION ALL ".join(
        f"SELECT '{t}' AS t, '{c}' AS col, regexp_replace(regexp_replace({c}, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape "
        f"FROM {t} WHERE {c} IS NOT NULL"
        for t, c in PATTERN_COLUMNS
    )
)

_DATE_LABEL = """CASE
  WHEN {c} IS NULL OR {s} = '' THEN 'missing'
  WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({s}, '%Y-%m-%d') IS NOT NULL THEN 'iso'
  WHEN regexp_full_match({s}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime({s}, '%m/%d/%Y') IS NOT NULL THEN 'us'
  WHEN regexp_full_match({s}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}')
       AND try_strptime(substr({s}, 1, 3) || upper(substr({s}, 4, 1)) || lower(substr({s}, 5, 2)) || substr({s}, 7), '%d-%b-%Y') IS NOT NULL
       THEN 'text'
  ELSE 'unparsed' END"""

DATE_FORMATS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, format, count(*) AS n,
       count(*) FILTER (WHERE format = 'us' AND TRY_CAST(substr(s, 4, 2) AS INT) <= 12
                        AND TRY_CAST(substr(s, 4, 2) AS INT) <> TRY_CAST(substr(s, 1, 2) AS INT)) AS n_ambiguous
FROM (SELECT {_TRIM.format(c=c)} AS s, {_DATE_LABEL.format(c=c, s=_TRIM.format(c=c))} AS format FROM {t})
GROUP BY format"""
    for t, c in DATE_COLUMNS
)

PROFILE_PAYMENTS_EXACT_SQL = """
WITH p AS (SELECT * FROM payments),
n AS (
  SELECT 'payment_id' AS column_name, payment_id::DOUBLE AS x FROM p UNION ALL
  SELECT 'trip_id', trip_id::DOUBLE FROM p UNION ALL
  SELECT 'amount', amount::DOUBLE FROM p),
q AS (SELECT column_name, avg(x) AS mean, stddev_samp(x) AS stddev, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM n GROUP BY 1),
b AS ({bounds})
SELECT b.column_name, b.n_rows, b.n_missing, b.n_distinct, b.min_value, b.max_value, q.mean, q.stddev, q.q1, q.median, q.q3
FROM b LEFT JOIN q USING (column_name)
""".format(
    bounds=" UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
        f"count(DISTINCT {c}) AS n_distinct, min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value FROM p"
        for c in ["payment_id", "trip_id", "paid_at", "amount", "currency", "method", "payment_status", "card_last4"]
    )
)


def profile_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the rider export in one scan (same statistics as the
    trips profile)."""
    return P.profile(_t(spark, data_dir, "riders"))
