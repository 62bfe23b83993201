"""Published trips, payments against fares, monthly drift, orders and hospital stays."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from spotless.plans import orders, published, stays
from tests.compare import assert_same_rows, duck_rows, spark_rows


@pytest.fixture(scope="module")
def tables(sf_dir):
    con = duckdb.connect()
    for t in ("trips", "payments", "orders", "lineitem", "patient_stays"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize(
    "job, sql",
    [
        (orders.check_orders, orders.CHECK_ORDERS_SQL),
        (stays.clean_patient_stays, stays.CLEAN_PATIENT_STAYS_SQL),
        (published.reconcile_payments, published.RECONCILE_PAYMENTS_SQL),
    ],
)
def test_job_equals_reference_sql(spark, sf_dir, tables, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(tables, sql))


def test_published_trips_are_the_latest_sound_records(spark, sf_dir, tables):
    out = published.publish_trips(spark, sf_dir)
    assert_same_rows(spark_rows(out.select("trip_id", "record_id")), duck_rows(tables, published.PUBLISHED_KEYS_SQL))
    assert out.where("fare < 0 OR fare > 200 OR fare IS NULL OR vendor != upper(trim(vendor))").count() == 0


def test_drift_compares_with_all_earlier_months(spark, tmp_path):
    day = lambda m: dt.datetime(2024, m, 5)
    rows = [(1, day(1), 1.0, "a"), (2, day(1), 3.0, None), (3, day(2), 2.0, "b"), (4, day(4), float("nan"), "c"), (5, day(4), 3.5, "c")]
    spark.createDataFrame(rows, "record_id long, ingested_at timestamp_ntz, fare double, note string").write.parquet(f"{tmp_path}/trips.parquet")
    got = {(r["landing_month"].month, r["column_name"]): tuple(r)[2:] for r in published.profile_drift(spark, str(tmp_path)).collect()}
    assert len(got) == 12
    assert got[1, "fare"] == (0.0, None, 1.0, 3.0, None, None, None, None)
    assert got[2, "fare"] == (0.0, 0.0, 2.0, 2.0, 1.0, 3.0, False, False)
    assert got[4, "fare"] == (50.0, 0.0, 3.5, 3.5, 1.0, 3.0, True, True)
    assert got[2, "note"] == (0.0, 50.0, None, None, None, None, True, None)
