"""Follow rules and value ranges file by file, from a state that later calls continue.

The state is a Parquet table with one row for each file and rule or column, which every
call extends by the files that are new since the last. Files are taken in name order, so
a new file must sort after those seen before. What a call adds depends on the new files
and on the last rows of the state; earlier files are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotless.functions.values import present, qcol, sql_string
from spotless.operators.checks import flag
from spotless.operators.rules import Rule
from spotless.session import stored

SUPPORT = "file string, rule string, n_applicable bigint, n_passing bigint, support double, status string"
RANGES = "file string, column_name string, n_present bigint, lo double, hi double, n_outside bigint, sketch binary"
# Items a sketch keeps at most: ranks are then off by about 0.15 % of the values.
SKETCH_ITEMS = 2000


def read_state(df: DataFrame, path: str, schema: str) -> DataFrame:
    """The state so far; empty before the first call."""
    spark = df.sparkSession
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _new_files(df: DataFrame, state: DataFrame, file: str) -> tuple[DataFrame, DataFrame]:
    """The rows of files after the last in the state, and that last file's state."""
    last = state.agg(F.max("file")).first()[0]
    if last is None:
        return df.where(qcol(file).isNotNull()), state
    return df.where(qcol(file) > last), state.where(F.col("file") == last)


def refine_rules(df: DataFrame, state: str, rules: Sequence[Rule], file: str = "source_file", min_support: float = 0.95) -> DataFrame:
    """Add the new files of ``df`` to the rule support at ``state`` and return all of it.

    Counts are those of a file and all before it. A rule is ``retired`` from the first
    file after which fewer than ``min_support`` of its applicable rows pass, for good.
    """
    so_far = read_state(df, state, SUPPORT)
    new, last = _new_files(df, so_far, file)
    for i, rule in enumerate(rules):
        new = flag(new, rule, out=f"_v{i}")
    counts = [c for i in range(len(rules)) for c in (F.count(f"_v{i}").alias(f"a{i}"), F.count_if(~F.col(f"_v{i}")).alias(f"p{i}"))]
    body = ", ".join(f"{sql_string(r.name)}, a{i}, p{i}" for i, r in enumerate(rules))
    found = new.groupBy(qcol(file).alias("file")).agg(*counts).selectExpr("file", f"stack({len(rules)}, {body}) as (rule, a, p)", "false as out")
    carried = last.select("file", "rule", F.col("n_applicable").alias("a"), F.col("n_passing").alias("p"), (F.col("status") == "retired").alias("out"))
    before = Window.partitionBy("rule").orderBy("file")
    total = found.unionByName(carried).withColumns({"n_applicable": F.sum("a").over(before), "n_passing": F.sum("p").over(before)})
    total = total.withColumn("support", F.try_divide(F.col("n_passing").cast("double"), F.col("n_applicable")))
    retired = F.max(F.col("out") | F.coalesce(F.col("support") < min_support, F.lit(False))).over(before)
    total = total.withColumn("status", F.when(retired, "retired").otherwise("active"))
    total.join(last.select("file").distinct(), "file", "left_anti").select("file", "rule", "n_applicable", "n_passing", "support", "status").write.mode("append").parquet(state)
    return read_state(df, state, SUPPORT)


def refine_ranges(df: DataFrame, state: str, columns: Sequence[str], file: str = "source_file", tail: float = 0.01) -> DataFrame:
    """Add the new files of ``df`` to the value ranges at ``state`` and return all of them.

    ``lo`` and ``hi`` cut off the share ``tail`` of a column's present values (neither NULL
    nor NaN), in a file and all before it, at either end. ``n_outside`` counts the values of
    the file itself outside the bounds of the file before, NULL where there were none.
    Values are held in mergeable quantile sketches; the state keeps that of the last file.
    """
    new, last = _new_files(df, read_state(df, state, RANGES), file)
    value = {c: F.when(present(qcol(c), df.schema[c].dataType), qcol(c).cast("double")) for c in columns}
    new = new.select(qcol(file).alias("file"), *[value[c].alias(f"v{i}") for i, c in enumerate(columns)])
    sketches = [s for i in range(len(columns)) for s in (F.count(f"v{i}").alias(f"n{i}"), F.kll_sketch_agg_double(f"v{i}", SKETCH_ITEMS).alias(f"s{i}"))]
    body = ", ".join(f"{sql_string(c)}, n{i}, s{i}" for i, c in enumerate(columns))
    found = new.groupBy("file").agg(*sketches).selectExpr("file", f"stack({len(columns)}, {body}) as (column_name, n, s)")
    found = stored(found.unionByName(last.select("file", "column_name", F.col("n_present").alias("n"), F.col("sketch").alias("s"))), "range_sketches")
    order = Window.partitionBy("column_name").orderBy("file")
    total = found.select("file", "column_name", F.sum("n").over(order).alias("n_present"), F.kll_merge_agg_double("s").over(order).alias("sketch"))
    bound = lambda share: F.when(F.col("n_present") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share)))
    total = total.withColumns({"lo": bound(tail), "hi": bound(1 - tail)})
    # The bounds of the file before, which its own last call may have stored already.
    total = stored(total.withColumns({"below": F.lag("lo").over(order), "above": F.lag("hi").over(order)}), "ranges")
    wide = total.groupBy("file").agg(*[F.first(F.when(F.col("column_name") == c, F.struct("below", "above")), ignorenulls=True).alias(f"b{i}") for i, c in enumerate(columns)])
    outside = lambda i: F.count_if((F.col(f"v{i}") < F.col(f"b{i}.below")) | (F.col(f"v{i}") > F.col(f"b{i}.above"))).alias(f"o{i}")
    counted = new.join(wide, "file").groupBy("file").agg(*[outside(i) for i in range(len(columns))])
    body = ", ".join(f"{sql_string(c)}, o{i}" for i, c in enumerate(columns))
    counted = counted.selectExpr("file", f"stack({len(columns)}, {body}) as (column_name, o)")
    newest = F.col("file") == F.max("file").over(Window.partitionBy("column_name"))
    rows = total.withColumn("sketch", F.when(newest, F.col("sketch"))).join(counted, ["file", "column_name"])
    rows.select("file", "column_name", "n_present", "lo", "hi", F.when(F.col("below").isNotNull(), F.col("o")).alias("n_outside"), "sketch").write.mode("append").parquet(state)
    return read_state(df, state, RANGES)
