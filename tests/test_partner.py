"""The partner's CSV files: quoting, odd lines and values that don't fit."""

from __future__ import annotations

import datetime as dt

from spotless.operators.fitted import fit_and_save
from spotless.plans.partner import clean_partner_trips, scan_partner_trips
from spotless.plans.trip_rules import TRIP_KEY, TRIP_RULES

HEADER = "trip_id,rider_id,start_time,end_time,fare,passengers,pickup_date,payment_type,comment"
A, B = "2024-05-01 10:00:00", "2024-05-01 10:20:00"

# Lines made up for the test; some are deliberately corrupt.
FILES = {
    "one.csv": [
        "\ufeff" + HEADER, f'1,7,{A},{B},12.50,2,2024-05-01, Card ,"left ""early"", at gate"', f"2,,{A},,-3,two,05/01/2024,,", "", "   ",
        f"3,8,{A},{B},12,50,2,01-may-2024,cash,", f"3,8,{A},{B}", f"4,x,{A},{B},n/a,1,2024-02-30,cash,ok\r", HEADER,
    ],
    "two.csv": [
        HEADER, f'"5,8,{A},{B},1.0,1,2024-05-01,cash,', f"x6,8,{A},{B},1.0,1,2024-05-01,cash,", f",8,{A},{B},1.0,1,2024-05-01,cash,a",
        f"7,8,yesterday,{B},1.0,1,2024-05-01,cash,", f"8,8,{B},{A},1.0,1,2024-05-01,cash,", f"9,8,{A},{B},950.0,1,01-may-2024,cash,", f"9,8,{A},{B},950.0,1,01-may-2024,cash,",
    ],
}


def _write(folder):
    for name, lines in FILES.items():
        (folder / name).write_bytes("\n".join([*lines, ""]).encode())
    return str(folder)


def test_lines_arrive_typed_or_are_put_aside(spark, tmp_path):
    (tmp_path / "in").mkdir()
    path = _write(tmp_path / "in")
    trips, aside = scan_partner_trips(spark, path)
    assert sorted(r["trip_id"] for r in trips.collect()) == [1, 2, 4, 7, 8, 9, 9]
    assert trips.select("trip_id").count() == 7
    got = sorted((r["file_name"].rsplit("/", 1)[1], r["line"]) for r in aside.collect())
    one, two = FILES["one.csv"], FILES["two.csv"]
    assert got == sorted([("one.csv", one[5]), ("one.csv", one[6]), ("two.csv", two[1]), ("two.csv", two[2]), ("two.csv", two[3])])


def test_saved_trip_rules_clean_them(spark, tmp_path, sf_dir):
    (tmp_path / "in").mkdir()
    fit_and_save(spark.read.parquet(f"{sf_dir}/trips.parquet").limit(0), TRIP_RULES, TRIP_KEY, f"{tmp_path}/rules")
    a, b, day = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1, 10, 20), dt.date(2024, 5, 1)
    nine = (9, 8, a, b, 200.0, 1, day, "cash", None)
    got = clean_partner_trips(spark, _write(tmp_path / "in"), f"{tmp_path}/rules").collect()
    assert sorted(map(tuple, got)) == [
        (1, 7, a, b, 12.5, 2, day, "card", 'left "early", at gate'), (2, None, a, None, 3.0, None, day, None, None),
        (4, None, a, b, 0.0, 1, None, "cash", "ok"), nine, nine,
    ]
