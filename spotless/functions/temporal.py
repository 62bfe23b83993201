"""Time values as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_seconds(c: Column, dt: T.DataType) -> Column:
    """Seconds since 1970-01-01 00:00:00 as a double, for timestamps with or
    without time zone and for dates; other values are cast to double."""
    if isinstance(dt, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, c).cast("double") / 1e6
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(c).cast("double") / 1e6
    if isinstance(dt, T.DateType):
        return F.unix_date(c).cast("double") * 86400.0
    return c.cast("double")
