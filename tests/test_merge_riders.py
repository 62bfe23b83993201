"""Names several edits apart, and people merged from their records, against all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from spotless.operators.dedupe import near_duplicates, near_names
from spotless.plans import riders
from tests.test_riders import _components, _norm


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_near_names_equal_all_pairs(spark, most):
    draw = random.Random(most)
    names = {"", "a", "ab", "ba"}
    for _ in range(60):  # names made up for the test: stems with up to four random edits
        name = "".join(draw.choices("abcé", k=draw.randrange(2, 12)))
        for _ in range(5):
            names.add(name)
            at = draw.randrange(len(name) + 1)
            name = name[:at] + draw.choice(["", "a", "é", "bb"]) + name[at + draw.randrange(3) :]
    rows = [(b, n) for b in (1, 2) for n in sorted(names) if b == 1 or len(n) % 2]
    got = near_names(spark.createDataFrame(rows, "block int, name string"), "name", ["block"], most).collect()
    want = {(b, *sorted((m, n)), edits(m, n)) for i, (b, m) in enumerate(rows) for c, n in rows[i + 1 :] if b == c and edits(m, n) <= most}
    assert len(got) == len(want) > 100 and {(r[0], *sorted(r[1:3]), r[3]) for r in got} == want


def test_pairs_with_repeated_names_and_keys(spark):
    rows = [(1, "Ann Lee", 5), (2, "ann  lee", 5), (2, "Anne Leigh", 5), (3, "Ann Lee", 6), (4, "Anne Lee", 5), (1, "Anne Lee", 5), (5, None, 5), (6, "Ann Lee", None)]
    df = spark.createDataFrame(rows, "id int, name string, zone int")
    got = {tuple(r) for r in near_duplicates(df, "id", "name", ["zone"], 3).collect()}
    assert got == {(1, 2, 0), (1, 4, 0), (2, 4, 1)}


def merged(rows, standard):
    """The people of a rider table, by comparing all records."""
    recs = []
    for r, s in zip(rows, standard):
        recs.append({**r.asDict(), **s.asDict(), "name": _norm(r["full_name"]) or None})
    links = set()
    for i, a in enumerate(recs):
        for b in recs[i + 1 :]:
            if a["name"] and b["name"] and a["rider_id"] != b["rider_id"]:
                if (a["birth_date"] and a["birth_date"] == b["birth_date"]) or (a["phone_digits"] and a["phone_digits"] == b["phone_digits"]):
                    if edits(a["name"], b["name"]) <= 3:
                        links.add((a["rider_id"], b["rider_id"]))
    person = _components({r["rider_id"] for r in recs}, links)
    out = {}
    for r in recs:
        out.setdefault(person[r["rider_id"]][0], []).append(r)
    result = []
    for first, own in out.items():
        row = {"rider_id": first, "signup_at": min(r["signup_at"] for r in own), "member_ids": sorted({r["rider_id"] for r in own})}
        for c in riders.MERGED_COLUMNS:
            present = [(r["signup_at"], r["rider_id"], r[c]) for r in own if r[c] is not None]
            row[c] = max(present)[2] if present else None
        result.append(row)
    return sorted(result, key=lambda r: r["rider_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_equal_all_pairs(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/riders.parquet").coalesce(1)
    standard = table.select("rider_id", *[c.alias(n) for n, c in riders.standard_contacts().items()]).collect()
    got = sorted((r.asDict() for r in riders.merge_riders(spark, f"{data_root}/{folder}").collect()), key=lambda r: r["rider_id"])
    assert got == merged(table.collect(), standard)
    assert max(len(r["member_ids"]) for r in got) > 2


def test_people_are_linked_by_date_and_phone_in_turn(spark, tmp_path):
    at = lambda day: dt.datetime(2020, 1, day)
    rows = [
        (3, "Maria Ortega", None, "212 555 0134", "1990-01-02", at(3), "us", "Alta", 1, None, None, None),
        (1, "Maria Ortgea", "A@b.c", None, "01/02/1990", at(1), None, "Bel", None, "student", None, True),
        (2, "Marla Ortega", None, "(212) 555-0134", None, at(3), None, "Cor", None, None, None, False),
        (4, "Maria Ortega", None, None, None, at(9), None, None, None, None, None, None),
        (5, "", None, "212 555 0134", "1990-01-02", at(9), None, None, None, None, None, None),
    ]
    schema = (
        "rider_id bigint, full_name string, email string, phone string, birth_date_raw string, signup_at timestamp_ntz, country_code string, "
        "city string, home_zone_id bigint, account_type string, balance decimal(12,2), marketing_opt_in boolean"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/riders.parquet")
    got = {r["rider_id"]: r for r in riders.merge_riders(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 4, 5} and got[1]["member_ids"] == [1, 2, 3]
    assert tuple(got[1])[1:12] == ("Maria Ortega", "a@b.c", "2125550134", dt.date(1990, 1, 2), at(1), "US", "Alta", 1, "student", None, False)
