"""Column expressions shared by the operators."""

from spotless.functions.dates import DEFAULT_DATE_FORMATS, parse_mixed_date
from spotless.functions.values import (
    collapse_ws,
    is_float,
    is_integral,
    is_numeric,
    is_temporal,
    missing,
    present,
    shape,
    sql_text,
    trim_ws,
    type_name,
)

__all__ = [
    "DEFAULT_DATE_FORMATS",
    "collapse_ws",
    "is_float",
    "is_integral",
    "is_numeric",
    "is_temporal",
    "missing",
    "parse_mixed_date",
    "present",
    "shape",
    "sql_text",
    "trim_ws",
    "type_name",
]
