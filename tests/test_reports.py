"""The share of anomalies removed, over several tables."""

from __future__ import annotations

from spotless.operators.audit import removal_report
from spotless.operators.rules import Rule
from spotless.plans.reports import CLEANING_REPORT_SQL, cleaning_report
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_matches_reference_sql(spark, sf_dir, duck):
    got = cleaning_report(spark, sf_dir)
    assert got.columns == ["table_name", "rows_before", "rows_dropped", "violations_before", "violations_after", "pct_removed"]
    assert_same_rows(spark_rows(got), duck_rows(duck, CLEANING_REPORT_SQL))


def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(spark_rows(cleaning_report(spark, odd_dir)), duck_rows(duck_odd, CLEANING_REPORT_SQL))


def test_clean_and_empty_tables(spark):
    df = spark.createDataFrame([(1, -1), (2, None), (3, 5), (4, -2)], "id int, x int")
    check = [Rule("x", "non_negative", ("x",)), Rule("present", "not_null", ("x",))]
    got = removal_report({"a": (df, df.where("x != -1"), check), "b": (df.where("x = 5"), df.where("x = 5"), check), "c": (df.limit(0), df.limit(0), check)})
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "a": (4, 2, 3, 1, 200 / 3), "b": (1, 0, 0, 0, None), "c": (0, 0, 0, 0, None), "all": (5, 2, 3, 1, 200 / 3)
    }
