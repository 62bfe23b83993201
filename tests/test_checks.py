"""Row-level checks and rule reports, compared with reference SQL."""

from __future__ import annotations

import pytest

from spotless.plans import checking
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("check_not_null", checking.check_not_null, checking.CHECK_NOT_NULL_SQL),
    ("check_non_negative", checking.check_non_negative, checking.CHECK_NON_NEGATIVE_SQL),
    ("check_range", checking.check_range, checking.CHECK_RANGE_SQL),
    ("check_unique", checking.check_unique, checking.CHECK_UNIQUE_SQL),
    ("check_monotonic", checking.check_monotonic, checking.CHECK_MONOTONIC_SQL),
    ("check_monotonic_global", checking.check_monotonic_global, checking.CHECK_MONOTONIC_GLOBAL_SQL),
    ("check_order", checking.check_order, checking.CHECK_ORDER_SQL),
    ("check_format", checking.check_format, checking.CHECK_FORMAT_SQL),
    ("check_allowed", checking.check_allowed, checking.CHECK_ALLOWED_SQL),
    ("check_dependency", checking.check_dependency, checking.CHECK_DEPENDENCY_SQL),
    ("validate_rules", checking.validate_rules, checking.VALIDATE_RULES_SQL),
    ("check_domain", checking.check_domain, checking.CHECK_DOMAIN_SQL),
    ("check_payment_trips", checking.check_payment_trips, checking.CHECK_PAYMENT_TRIPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_odd, sql))
