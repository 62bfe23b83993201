"""Parsing of date text written in several formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotless.functions.values import trim_ws

# The three date layouts the cleaning jobs accept, in the order they are tried:
# ISO, US month-first and day-month-abbreviation.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")

# Whole-value guards so that every format demands two-digit day and month and a
# four-digit year (Spark's parser alone would accept 1/5/2024 or 5-Jan-24).
_GUARDS = {
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "MM/dd/yyyy": r"^\d{2}/\d{2}/\d{4}$",
    "dd-MMM-yyyy": r"^\d{2}-[A-Za-z]{3}-\d{4}$",
}

FORMAT_LABELS = {"yyyy-MM-dd": "iso", "MM/dd/yyyy": "us", "dd-MMM-yyyy": "text"}


def parse_as(c: Column, fmt: str) -> Column:
    """Parse trimmed text with one format; NULL when it does not fit or the date is
    impossible (2024-02-30). Month abbreviations match in any case."""
    v = trim_ws(c)
    guard = _GUARDS.get(fmt)
    if fmt == "dd-MMM-yyyy":
        v = F.concat(F.substring(v, 1, 3), F.initcap(F.substring(v, 4, 3)), F.substring(v, 7, 5))
    parsed = F.try_to_date(v, fmt)
    if guard is None:
        return parsed
    return F.when(trim_ws(c).rlike(guard), parsed)


def parse_mixed_date(c: Column, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> Column:
    """The first format that parses wins; no fit (or empty, NULL) gives NULL."""
    return F.coalesce(*[parse_as(c, f) for f in formats])


def date_format_label(c: Column, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> Column:
    """'missing', the label of the first fitting format, or 'unparsed'."""
    v = trim_ws(c)
    out = F.when(c.isNull() | (v == ""), F.lit("missing"))
    for f in formats:
        out = out.when(parse_as(c, f).isNotNull(), F.lit(FORMAT_LABELS.get(f, f)))
    return out.otherwise(F.lit("unparsed"))
