"""Parse CSV exports that arrive as one table row per physical line.

Keeping the line table (file, line number, text) lets the parse run as plain
column expressions in parallel over all lines, report each bad line with its
position, and never depend on file splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTE_ORDER_MARK = "\uFEFF"

# One CSV field: a quoted field (commas allowed, "" for a quote) or plain text
# without commas or quotes. Possessive, so that long fields need no backtracking.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Whole-value shapes that typed fields must have before they are cast.
INTEGER = r"^[+-]?\d+$"
DECIMAL_DOT = r"^[+-]?\d+(\.\d+)?$"
TIMESTAMP_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def clean_line(line) -> F.Column:
    """Drop a trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r$", ""), r"^\uFEFF", "")


def split_fields(line: F.Column, names: Sequence[str]) -> F.Column:
    """Parse one line with Spark's CSV parser into a struct of text fields plus the
    raw text in ``_corrupt`` when the field count does not match."""
    schema = ", ".join([f"`{n}` string" for n in names] + ["_corrupt string"])
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "escape": '"'}
    return F.from_csv(line, schema, opts)


def well_formed(line: F.Column, n_fields: int) -> F.Column:
    """True when the line is exactly ``n_fields`` CSV fields with balanced quotes."""
    pattern = "^" + _FIELD + ("," + _FIELD) * (n_fields - 1) + r"\z"
    return line.rlike(pattern)


def parse_lines(
    lines: DataFrame,
    header: Sequence[str],
    checks: dict[str, F.Column],
    casts: dict[str, F.Column],
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> tuple[DataFrame, DataFrame]:
    """Split a line table into typed good rows and quarantined raw lines.

    Blank lines and repeats of the header are skipped. ``checks`` gives, per field,
    a predicate over the text struct ``f`` that must hold; ``casts`` the typed value.
    Returns ``(good, quarantine)``; quarantine keeps file, line number and raw text.
    """
    text = clean_line(F.col(line_col))
    header_text = ",".join(header)
    d = lines.select(F.col(file_col), F.col(line_no_col), F.col(line_col).alias("raw_line"), text.alias("_text"))
    d = d.where((F.trim(F.col("_text")) != "") & (F.col("_text") != header_text))
    d = d.withColumn("f", split_fields(F.col("_text"), header))
    ok = well_formed(F.col("_text"), len(header)) & F.col("f._corrupt").isNull()
    for pred in checks.values():
        ok = ok & F.coalesce(pred, F.lit(False))
    d = d.withColumn("_good", ok)
    good = d.where("_good").select(file_col, line_no_col, *[e.alias(n) for n, e in casts.items()])
    bad = d.where(~F.col("_good")).select(file_col, line_no_col, F.col("raw_line").alias("line"))
    return good, bad


def partner_trip_layout() -> tuple[list[str], dict[str, F.Column], dict[str, F.Column]]:
    """Header, field checks and typed casts of the partner's trip export."""
    header = [
        "trip_id", "rider_id", "start_time", "end_time", "fare",
        "passengers", "pickup_date", "payment_type", "comment",
    ]

    def f(n: str) -> F.Column:
        return F.col(f"f.`{n}`")

    def ts_ok(c: F.Column) -> F.Column:
        return c.rlike(TIMESTAMP_SECONDS) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    checks = {
        "trip_id": f("trip_id").rlike(INTEGER) & (f("trip_id")).try_cast(T.LongType()).isNotNull(),
        "rider_id": f("rider_id").isNull() | (f("rider_id") == "")
        | (f("rider_id").rlike(INTEGER) & (f("rider_id")).try_cast(T.LongType()).isNotNull()),
        "start_time": ts_ok(f("start_time")),
        "end_time": ts_ok(f("end_time")),
        "fare": f("fare").rlike(DECIMAL_DOT),
        "passengers": f("passengers").rlike(INTEGER) & (f("passengers")).try_cast(T.IntegerType()).isNotNull(),
    }
    comment = f("comment")
    casts = {
        "trip_id": (f("trip_id")).try_cast(T.LongType()),
        "rider_id": (F.nullif(f("rider_id"), F.lit(""))).try_cast(T.LongType()),
        "start_time": F.try_to_timestamp(f("start_time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
        "end_time": F.try_to_timestamp(f("end_time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
        "fare": (f("fare")).try_cast(T.DoubleType()),
        "passengers": (f("passengers")).try_cast(T.IntegerType()),
        "pickup_date_raw": f("pickup_date"),
        "payment_type": f("payment_type"),
        "comment": F.when(comment != "", comment),
    }
    return header, checks, casts
