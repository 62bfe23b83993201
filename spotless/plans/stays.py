"""Hospital stay jobs: standardize stays and judge them by the healthcare rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotless.functions.dates import parse_mixed_date
from spotless.functions.values import trim_ws
from spotless.session import run_dir
from spotless.sources.tables import export_parquet, read_table

# Stands for every unidentified patient, so its stays say nothing about one person.
UNIDENTIFIED_PATIENT = 19999999
# A letter and two digits, optionally a dot and more digits.
DIAGNOSIS_FORMAT = r"^[A-Z][0-9]{2}(?:\.[0-9]+)?\z"


def judged_stays(stays: DataFrame) -> DataFrame:
    """``stays`` with ``birth_date``, a standardized ``diagnosis_code`` and
    ``broken_rules``, the sorted names of the rules that each stay breaks.

    A rule is not broken where a value it needs is missing. Stays of one patient with
    different birth dates all break ``birth_date_conflict``.
    """
    d = stays.withColumns({"birth_date": parse_mixed_date(F.col("birth_date_raw")), "diagnosis_code": F.upper(trim_ws(F.col("diagnosis_code")))})
    known = d.where(F.col("patient_id") != UNIDENTIFIED_PATIENT)
    conflicts = known.groupBy("patient_id").agg(F.min("birth_date").alias("a"), F.max("birth_date").alias("b")).where("a < b")
    d = d.join(conflicts.select("patient_id", F.lit(True).alias("conflict")), "patient_id", "left")
    broken = {
        "age_range": ~F.col("age").between(0, 120),
        "birth_date_conflict": F.col("conflict"),
        "code_format": ~F.col("diagnosis_code").rlike(DIAGNOSIS_FORMAT),
        "stay_order": F.col("discharged_at") < F.col("admitted_at"),
    }
    names = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))
    return d.withColumn("broken_rules", names).drop("conflict")


def clean_patient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all stays, write the valid ones and, with their reasons, the
    quarantined ones as two Parquet tables, and return both as read back."""
    judged = judged_stays(read_table(spark, data_dir, "patient_stays"))
    base = run_dir(spark, "clean_patient_stays")
    export_parquet(judged.where(F.size("broken_rules") == 0), f"{base}/valid")
    export_parquet(judged.where(F.size("broken_rules") > 0), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/valid", f"{base}/quarantine").select("stay_id", "birth_date", "diagnosis_code", "broken_rules")


# Reference SQL (DuckDB dialect, tables as views by name).
CLEAN_PATIENT_STAYS_SQL = """
WITH t AS (
  SELECT *, regexp_replace(birth_date_raw, '^\\s+|\\s+$', '', 'g') AS s,
         upper(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g')) AS code
  FROM patient_stays),
d AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
    CASE WHEN regexp_full_match(s, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN try_strptime(s, '%d-%b-%Y')::DATE END) AS birth_date
  FROM t),
c AS (SELECT patient_id FROM d WHERE patient_id <> 19999999 GROUP BY 1 HAVING count(DISTINCT birth_date) > 1)
SELECT stay_id, birth_date, code AS diagnosis_code, list_filter([
    CASE WHEN age < 0 OR age > 120 THEN 'age_range' END,
    CASE WHEN patient_id IN (SELECT patient_id FROM c) THEN 'birth_date_conflict' END,
    CASE WHEN NOT regexp_full_match(code, '[A-Z][0-9]{2}(\\.[0-9]+)?') THEN 'code_format' END,
    CASE WHEN discharged_at < admitted_at THEN 'stay_order' END], lambda x: x IS NOT NULL) AS broken_rules
FROM d
"""
