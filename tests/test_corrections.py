"""Corrections in re-delivered trips, and spellings of one value."""

from __future__ import annotations

import pytest

from spotless.operators.discover import suggest_spellings
from spotless.operators.versions import changed_columns
from spotless.plans import discovery, ingest
from tests.compare import assert_same_rows, duck_rows, spark_rows

JOBS = [(ingest.list_trip_corrections, ingest.TRIP_CORRECTIONS_SQL), (discovery.suggest_spellings, discovery.SUGGEST_SPELLINGS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_equals_reference_sql(spark, sf_dir, odd_dir, duck, duck_odd, job, sql):
    expected = duck_rows(duck, sql)
    assert expected
    assert_same_rows(spark_rows(job(spark, sf_dir)), expected)
    if job is discovery.suggest_spellings:  # records of one id have no order among them
        assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_odd, sql))


def test_changes_against_the_record_before(spark):
    nan = float("nan")
    rows = [(1, 7, 1, 0.0, "a"), (2, 7, 2, -0.0, "a"), (3, 7, 3, nan, None), (4, 7, 4, nan, None), (5, 7, 4, None, "A"), (6, 8, 1, 1.0, "a")]
    df = spark.createDataFrame(rows, "id int, k int, at int, `a.b` double, note string")
    got = changed_columns(df, "k", ["at", "id"], "id", ["id", "k", "at"]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(2, 7, 1, []), (3, 7, 2, ["a.b", "note"]), (4, 7, 3, []), (5, 7, 4, ["a.b", "note"])]


def test_spellings_of_any_script(spark):
    values = ["US", "US", "U.S.", "us ", "USA", None, "--", "", "Caf\u00e9", "cafe\u0301", "b-1", "B1"]
    df = spark.createDataFrame([(v,) for v in values], "`c.d` string")
    got = {tuple(r) for r in suggest_spellings(df, ["c.d"]).collect()}
    assert got == {
        ("c.d", "U.S.", 1, "US", 2), ("c.d", "us ", 1, "US", 2), ("c.d", "cafe\u0301", 1, "Caf\u00e9", 1), ("c.d", "b-1", 1, "B1", 1),
    }
