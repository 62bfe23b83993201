"""Partner CSV lines parsed with the fixed layout, checked against Python's csv
module line by line; and the merge behind the current-trips table."""

from __future__ import annotations

import csv
import datetime as dt
import re

from pyspark.sql import functions as F

from spotless.operators.versions import latest_versions, upsert
from spotless.plans import ingest
from spotless.sources.csv_lines import parse_lines, partner_trip_layout
from spotless.sources.tables import read_csv

HEADER = "trip_id,rider_id,start_time,end_time,fare,passengers,pickup_date,payment_type,comment"
INT = re.compile(r"^[+-]?\d+$")
DEC = re.compile(r"^[+-]?\d+(\.\d+)?$")
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
FIELD = re.compile(r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$')


def _ts(s):
    if not TS.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def expected(lines):
    good, bad = {}, set()
    for r in lines:
        text = r["line"]
        if text.endswith("\r"):
            text = text[:-1]
        if text.startswith("\ufeff"):
            text = text[1:]
        if text.strip() == "" or text == HEADER:
            continue
        key = (r["file_name"], r["line_no"])
        fields = next(csv.reader([text])) if FIELD.match(text) else None
        ok = fields is not None and len(fields) == 9
        if ok:
            tid, rid, st, en, fare, pas, pdate, ptype, com = fields
            ok = (
                bool(INT.match(tid)) and -(2**63) <= int(tid) < 2**63
                and (rid == "" or (INT.match(rid) and -(2**63) <= int(rid) < 2**63))
                and _ts(st) is not None and _ts(en) is not None
                and bool(DEC.match(fare)) and bool(INT.match(pas)) and -(2**31) <= int(pas) < 2**31
            )
        if ok:
            good[key] = (int(tid), int(rid) if rid else None, _ts(st), _ts(en), float(fare), int(pas), pdate, ptype, com or None)
        else:
            bad.add(key)
    return good, bad


def test_partner_lines_parse_like_csv(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/trip_csv_lines.parquet")
    exp_good, exp_bad = expected(lines.collect())
    header, checks, casts = partner_trip_layout()
    good, bad = parse_lines(lines, header, checks, casts)
    got = {(r[0], r[1]): tuple(r[2:]) for r in good.collect()}
    assert set(got) == set(exp_good)
    for k, v in exp_good.items():
        assert got[k] == v, k
    assert {(r[0], r[1]) for r in bad.collect()} == exp_bad
    assert exp_bad, "the export has malformed lines"


def test_ingest_job_returns_good_rows(spark, sf_dir):
    out = ingest.ingest_partner_csv(spark, sf_dir)
    exp_good, _ = expected(spark.read.parquet(f"{sf_dir}/trip_csv_lines.parquet").collect())
    assert out.count() == len(exp_good)


def test_malformed_csv_rows_are_kept(spark, tmp_path):
    p = tmp_path / "m.csv"
    p.write_text("a,b\n1,x\nzz,y\n3\n4,w,extra\n")
    assert read_csv(spark, str(p)).count() == 4
    from pyspark.sql import types as T

    typed = read_csv(spark, str(p), schema=T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())]))
    rows = sorted(typed.collect(), key=lambda r: r["_corrupt_record"] or "")
    corrupt = {r["_corrupt_record"] for r in rows if r["_corrupt_record"] is not None}
    assert corrupt == {"zz,y", "3", "4,w,extra"}
    assert typed.where(F.col("_corrupt_record").isNull()).select("a", "b").collect()[0] == (1, "x")


def test_merging_in_runs_in_any_order_equals_one_run(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    order = ["ingested_at", "record_id"]
    once = latest_versions(trips, "trip_id", order)
    files = [r[0] for r in trips.select("source_file").distinct().collect()]
    half = set(files[: len(files) // 2])
    a = trips.where(F.col("source_file").isin(*half))
    b = trips.where(~F.col("source_file").isin(*half))
    cur = upsert(None, b, "trip_id", order)
    cur = upsert(cur, a, "trip_id", order)
    cur = upsert(cur, a, "trip_id", order)
    assert cur.exceptAll(once).count() == 0 and once.exceptAll(cur).count() == 0
