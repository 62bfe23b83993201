"""Profiling, sampling and discovery jobs compared with reference SQL."""

from __future__ import annotations

import pytest

from spotless.operators import profile
from spotless.plans import discovery, profiling, riders, sampling
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("row_count", profiling.row_count, profiling.ROW_COUNT_SQL),
    ("missing_rates", profiling.missing_rates, profiling.MISSING_RATES_SQL),
    ("histogram", profiling.histogram, profiling.HISTOGRAM_SQL),
    ("value_counts", profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    ("distinct_counts", profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    ("missing_patterns", profiling.missing_patterns, profiling.MISSING_PATTERNS_SQL),
    ("correlations", profiling.correlations, profiling.CORRELATIONS_SQL),
    ("dependencies", profiling.dependencies, profiling.DEPENDENCIES_SQL),
    ("outliers", profiling.outliers, profiling.OUTLIERS_SQL),
    ("pattern_anomalies", profiling.pattern_anomalies, profiling.PATTERN_ANOMALIES_SQL),
    ("date_formats", profiling.date_formats, profiling.DATE_FORMATS_SQL),
    ("profile_payments_exact", profiling.profile_payments_exact, profiling.PROFILE_PAYMENTS_EXACT_SQL),
    ("sample_rows", sampling.sample_rows, sampling.SAMPLE_ROWS_SQL),
    ("stratified_sample", sampling.stratified_sample, sampling.STRATIFIED_SAMPLE_SQL),
    ("chunk_rows", sampling.chunk_rows, sampling.CHUNK_ROWS_SQL),
    ("standardize_rider_contacts", riders.standardize_rider_contacts, riders.STANDARDIZE_RIDER_CONTACTS_SQL),
    ("suggest_order", discovery.suggest_order, discovery.SUGGEST_ORDER_SQL),
    ("suggest_sanity", discovery.suggest_sanity, discovery.SUGGEST_SANITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_odd, sql))


def test_kinds_alone_count_only_texts_of_few_values(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "id", "concat('c', id % 50) AS fifty", "concat('c', id % 51) AS more", "concat('c', id) AS many", "CAST(id AS string) AS number", "CAST(NULL AS string) AS none",
    )
    expected = {r["column_name"]: r["kind"] for r in profile.column_kinds(df).collect()}
    counted, count = [], profile.distinct_counts
    monkeypatch.setattr(profile, "distinct_counts", lambda d, cols=None: counted.append(cols) or count(d, cols))
    assert {r["column_name"]: r["kind"] for r in profile.kinds_alone(df).collect()} == expected
    assert (expected["fifty"], expected["more"], expected["many"]) == ("categorical", "textual", "textual")
    assert counted == [["fifty", "more", "none"]]
