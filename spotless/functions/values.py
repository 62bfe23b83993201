"""Missing values, text rendering and value shapes as Spark column expressions.

Everything here builds JVM-side expressions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder strings that count as missing when a caller asks for them
# (compared after trimming white space, in lower case).
PLACEHOLDERS = ("", "n/a")


def qcol(name: str) -> Column:
    """A column by its exact name, even with dots, spaces or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_string(text: str) -> str:
    """A SQL string literal for ``text`` (quotes and backslashes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType))


def type_name(dt: T.DataType) -> str:
    """Lower-case SQL type name: bigint, int, double, decimal(9,2), timestamp_ntz ..."""
    return dt.simpleString().lower()


# The white space characters stripped from both ends of text: space, tab, line
# feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, newlines)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def collapse_ws(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(trim_ws(c), r"\s+", " ")


def missing(c: Column, dt: T.DataType, placeholders: tuple[str, ...] = ()) -> Column:
    """True where the value is missing: NULL, NaN for floating types and, for strings,
    any of ``placeholders`` after trimming, in any case. Never NULL itself."""
    m = c.isNull()
    if is_float(dt):
        m = m | F.isnan(c)
    if placeholders and isinstance(dt, T.StringType):
        m = m | F.lower(trim_ws(c)).isin(*[p.lower() for p in placeholders])
    return F.coalesce(m, F.lit(True))


def present(c: Column, dt: T.DataType, placeholders: tuple[str, ...] = ()) -> Column:
    return ~missing(c, dt, placeholders)


def normalized(c: Column, dt: T.DataType) -> Column:
    """The value with -0.0 folded into 0.0 and NaN into NULL, so that order and
    equality are those of numbers."""
    if is_float(dt):
        return F.when(F.isnan(c), F.lit(None).cast(dt)).when(c == 0, F.lit(0.0).cast(dt)).otherwise(c)
    return c


def sql_text(c: Column, dt: T.DataType) -> Column:
    """Render a value as plain SQL text.

    Doubles print as their shortest decimal form, integral values with a trailing
    ``.0`` and without exponent below 1e15; -0.0 prints as 0.0. Timestamps print as
    ``yyyy-MM-dd HH:mm:ss[.ffffff]``, decimals with their scale.
    """
    if is_float(dt):
        x = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
        integral = (~F.isnan(x)) & (F.abs(x) < 1e15) & (x == F.floor(x))
        return (
            F.when(x.isNull(), F.lit(None).cast("string"))
            .when(integral, F.concat(x.cast("bigint").cast("string"), F.lit(".0")))
            .otherwise(x.cast("string"))
        )
    return c.cast("string")


def shape(c: Column) -> Column:
    """Reduce text to its shape: ASCII letters become 'A', digits '9', the rest stays."""
    return F.regexp_replace(F.regexp_replace(c, "[A-Za-z]", "A"), "[0-9]", "9")


def same_value(a: Column, b: Column, dt: T.DataType) -> Column:
    """Null-safe equality where NaN equals NaN and -0.0 equals 0.0 (never NULL)."""
    if is_float(dt):
        both_nan = F.coalesce(F.isnan(a) & F.isnan(b), F.lit(False))
        return both_nan | a.eqNullSafe(b)
    return a.eqNullSafe(b)
