"""Rider export jobs: contact standardization and duplicate resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.functions.dates import parse_mixed_date
from spotless.functions.values import trim_ws
from spotless.operators import dedupe as DD
from spotless.operators.engine import apply_rules, export_run
from spotless.operators.rules import Rule
from spotless.plans.checking import EMAIL_FORMAT
from spotless.plans.review import keyed
from spotless.session import run_dir, stored
from spotless.sources.tables import read_table

# Country spellings that stand for the ISO code US.
COUNTRY_VARIANTS = {"USA": "US", "U.S.": "US"}
# Columns of a merged record that take the latest value present.
MERGED_COLUMNS = [
    "full_name", "email", "phone_digits", "birth_date", "country_code", "city", "home_zone_id", "account_type", "balance", "marketing_opt_in",
]
LATEST_BIRTH_DATE = "2024-12-31"

RIDER_RULES = [
    Rule("parse_birth_date", "not_null", ("birth_date_raw",), {}, "standardize_dates", {"out": "birth_date"}, 1, "riders"),
    Rule("lower_email", "not_null", ("email",), {}, "standardize_text", {"case": "lower"}, 2, "riders"),
    Rule("iso_country", "not_null", ("country_code",), {}, "standardize_text", {"case": "upper", "mapping": COUNTRY_VARIANTS}, 3, "riders"),
    Rule("lower_account_type", "not_null", ("account_type",), {}, "standardize_text", {"case": "lower"}, 4, "riders"),
]


def _riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "riders")


def phone_digits(c) -> F.Column:
    """The digits of a phone number, a leading country digit 1 dropped from 11
    digits; NULL unless exactly 10 digits remain."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    ten = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(ten) == 10, ten)


def standard_contacts() -> dict[str, Column]:
    """The contact columns of a rider record in their standard form."""
    cc = F.upper(trim_ws(F.col("country_code")))
    mapped = F.when(cc.isNull(), cc)
    for k, v in COUNTRY_VARIANTS.items():
        mapped = mapped.when(cc == k, F.lit(v))
    birth = parse_mixed_date(F.col("birth_date_raw"))
    return {
        "email": F.lower(trim_ws(F.col("email"))),
        "phone_digits": phone_digits(F.col("phone")),
        "country_code": mapped.otherwise(cc),
        "birth_date": F.when(birth <= F.lit(LATEST_BIRTH_DATE).cast("date"), birth),
    }


def standardize_rider_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed lower-case e-mails, digit-only phones, ISO country codes and parsed
    birth dates (future dates dropped), one row per rider record."""
    return _riders(spark, data_dir).select("rider_id", *[c.alias(n) for n, c in standard_contacts().items()])


def clean_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rider rules, export the cleaned table with its change log, undo rows
    and rule log, and return the cleaned riders as read back, repeated rows included."""
    r = _riders(spark, data_dir)
    base = run_dir(spark, "clean_riders")
    rows, key = keyed(spark, r, "riders", base)
    paths = export_run(apply_rules(rows, RIDER_RULES, key), f"{base}/riders")
    return spark.read.parquet(paths["cleaned"]).drop(key)


# What counts as an anomaly in riders, before and after cleaning.
RIDER_CHECKS = [
    Rule("email_format", "format", ("email",), {"regex": EMAIL_FORMAT}),
    Rule("country_format", "format", ("country_code",), {"regex": "[A-Z]{2}"}),
    Rule("account_type_known", "allowed", ("account_type",), {"values": ["personal", "corporate", "student"]}),
]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rider records in the same home zone whose names are one edit apart."""
    return DD.near_duplicates(_riders(spark, data_dir), "rider_id", "full_name", ["home_zone_id"], 1)


def _clusters(riders: DataFrame) -> DataFrame:
    return DD.resolve_duplicates(riders, "rider_id", DD.near_links(riders, "rider_id", "full_name", ["home_zone_id"], 1))


def resolve_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rider mapped to the lowest id of its transitive near-duplicate cluster."""
    return _clusters(_riders(spark, data_dir))


def dedupe_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person: exact repeats and near-duplicate typo variants
    collapsed to the record with the lowest rider id, with all member ids."""
    r = _riders(spark, data_dir)
    return DD.dedupe_records(r, "rider_id", _clusters(r))


def merge_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete record per person, merged from all records of the person.

    Records belong together if they share an id, or a birth date or phone number under
    names at most three edits apart. Each column takes the latest value there is."""
    r = _riders(spark, data_dir).withColumns(standard_contacts()).drop("phone", "birth_date_raw")
    r = stored(r, "merge_riders")
    shared = F.array_compact(F.array(
        F.concat(F.lit("born "), F.col("birth_date").cast("string")), F.concat(F.lit("phone "), F.nullif("phone_digits", F.lit("")))
    ))
    named = r.select("rider_id", F.nullif(F.trim("full_name"), F.lit("")).alias("full_name"), F.explode(shared).alias("shared"))
    people = DD.resolve_duplicates(r, "rider_id", DD.near_links(named, "rider_id", "full_name", ["shared"], 3))
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("signup_at", "rider_id", c)))[c].alias(c)
    merged = r.join(people.select("rider_id", "cluster_id"), "rider_id").groupBy("cluster_id").agg(
        *[latest(c) for c in MERGED_COLUMNS], F.min("signup_at").alias("signup_at"), F.array_sort(F.collect_set("rider_id")).alias("member_ids")
    )
    return merged.select(
        F.col("cluster_id").alias("rider_id"), "full_name", "email", "phone_digits", "birth_date", "signup_at", "country_code",
        "city", "home_zone_id", "account_type", "balance", "marketing_opt_in", "member_ids",
    )


# Reference SQL (DuckDB dialect, tables as views by name).
STANDARDIZE_RIDER_CONTACTS_SQL = """
WITH r AS (
  SELECT rider_id, email, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS d,
         upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g')) AS cc,
         regexp_replace(birth_date_raw, '^\\s+|\\s+$', '', 'g') AS s, phone
  FROM riders),
p AS (
  SELECT *, CASE WHEN length(d) = 11 AND starts_with(d, '1') THEN substr(d, 2) ELSE d END AS ten,
         coalesce(
           CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
           CASE WHEN regexp_full_match(s, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                THEN try_strptime(substr(s, 1, 3) || upper(substr(s, 4, 1)) || lower(substr(s, 5, 2)) || substr(s, 7), '%d-%b-%Y')::DATE END
         ) AS bd
  FROM r)
SELECT rider_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email,
       CASE WHEN phone IS NOT NULL AND length(ten) = 10 THEN ten END AS phone_digits,
       CASE WHEN cc IN ('USA', 'U.S.') THEN 'US' ELSE cc END AS country_code,
       CASE WHEN bd <= DATE '2024-12-31' THEN bd END AS birth_date
FROM p
"""
