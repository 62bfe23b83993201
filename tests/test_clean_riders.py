"""The rider rules on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from spotless.plans.riders import clean_riders


def test_riders_are_cleaned_once_and_for_all(spark, tmp_path):
    rows = [(1, " A@B.com", "u.s.", "03/04/1990", "Corporate "), (1, " A@B.com", "u.s.", "03/04/1990", "Corporate "), (2, None, " ca", "1990-02-30", None)]
    names = "rider_id long, email string, country_code string, birth_date_raw string, account_type string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/a/riders.parquet")
    once = clean_riders(spark, f"{tmp_path}/a")
    first = (1, "a@b.com", "US", "03/04/1990", "corporate", dt.date(1990, 3, 4))
    assert sorted(map(tuple, once.collect())) == [first, first, (2, None, "CA", "1990-02-30", None, None)]
    once.write.parquet(f"{tmp_path}/b/riders.parquet")
    assert clean_riders(spark, f"{tmp_path}/b").exceptAll(once).count() == 0
