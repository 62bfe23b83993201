"""Rule discovery: suggest checks that the data nearly always satisfies.

Each suggester measures support (passing / applicable rows) for many candidate
rules in as few scans as possible and keeps those at or above ``min_support``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.ordering import exact_quantiles, previous_present
from spotless.functions.temporal import epoch_seconds
from spotless.functions.values import is_numeric, is_temporal, present, qcol, shape, sql_text
from spotless.operators.dedupe import nfc
from spotless.operators.profile import _lit, _q, _stack, kinds_alone, value_counts


def suggest_sanity(df: DataFrame, min_support: float = 0.95) -> DataFrame:
    """Not-null for every column and non-negative for numeric columns, where support
    is high enough. column_name, check_name, n_applicable, support."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    rows = []
    for i, f in enumerate(df.schema.fields):
        x = F.col(_q(f.name))
        aggs.append(F.count_if(present(x, f.dataType)).alias(f"p{i}"))
        rows.append([_lit(f.name), "'not_null'", "n_rows", f"p{i}"])
        if is_numeric(f.dataType):
            aggs.append(F.count_if(present(x, f.dataType) & (x >= 0)).alias(f"nn{i}"))
            rows.append([_lit(f.name), "'non_negative'", f"p{i}", f"nn{i}"])
    wide = df.agg(*aggs)
    out = _stack(wide, [], rows, ["column_name", "check_name", "n_applicable", "n_passing"])
    out = out.withColumn("support", F.try_divide(F.col("n_passing").cast("double"), F.col("n_applicable")))
    return out.where((F.col("n_applicable") > 0) & (F.col("support") >= min_support)).select(
        "column_name", "check_name", F.col("n_applicable").cast("bigint"), "support"
    )


def _render(x: Column, dt: T.DataType) -> Column:
    """A double produced from a column of type ``dt`` back as that type's text."""
    if is_temporal(dt):
        ts = F.timestamp_add("MICROSECOND", x.cast("bigint"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        return ts.cast("string")
    return sql_text(x.cast(dt), dt)


def suggest_ranges(df: DataFrame, tail: float = 0.01, min_support: float = 0.95) -> DataFrame:
    """Bounds for numeric and time columns from exact nearest-rank tail quantiles:
    lo is the smallest value with at least ``tail`` of values at or below it, hi the
    smallest with at least 1 - ``tail``. column_name, lo, hi (text), n_applicable,
    support (share of present values within [lo, hi])."""
    cols = [f for f in df.schema.fields if is_numeric(f.dataType) or is_temporal(f.dataType)]

    def num(f):
        x = F.col(_q(f.name))
        v = epoch_seconds(x, f.dataType) * 1e6 if is_temporal(f.dataType) else x.cast("double")
        return F.when(present(x, f.dataType), v)

    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), num(f).alias("x")) for f in cols])).alias("_c")
    ).select("_c.*")
    q = exact_quantiles(cells, "x", [tail, 1 - tail], by=["column_name"], method="nearest", names=["lo", "hi"])
    # One row per candidate column: a size fixed by the table's schema.
    j = cells.where(F.col("x").isNotNull()).join(F.broadcast(q), "column_name")
    sup = j.groupBy("column_name").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.count(F.lit(1)).alias("n_applicable"),
        F.count_if((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))).alias("_in"),
    )
    sup = sup.withColumn("support", F.col("_in") / F.col("n_applicable")).where(F.col("support") >= min_support)
    lo_txt = F.lit(None).cast("string")
    hi_txt = F.lit(None).cast("string")
    for f in cols:
        lo_txt = F.when(F.col("column_name") == f.name, _render(F.col("lo"), f.dataType)).otherwise(lo_txt)
        hi_txt = F.when(F.col("column_name") == f.name, _render(F.col("hi"), f.dataType)).otherwise(hi_txt)
    return sup.select("column_name", lo_txt.alias("lo"), hi_txt.alias("hi"), "n_applicable", "support")


def value_parts(df: DataFrame, c: str) -> list[Column]:
    """Typed parts that identify a value for hashing: a NULL flag and the value with
    NaN, -0.0 and NULL normalized, so equal values (NULL with NULL, NaN with NaN,
    -0.0 with 0.0) and only they give equal parts."""
    dt = df.schema[c].dataType
    x = F.col(_q(c))
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        v = F.when(F.isnan(x), F.lit(float("nan"))).when(x == 0, F.lit(0.0)).otherwise(x).cast("double")
        return [x.isNull(), F.coalesce(v, F.lit(0.0))]
    return [x.isNull(), x]


def _fingerprints(df: DataFrame) -> DataFrame:
    """Two 64-bit hashes of every value, ``a<i>`` and ``b<i>`` for column i. Each value is
    read once, however many column sets it belongs to."""
    parts = [value_parts(df, c) for c in df.columns]
    return df.select(
        *[F.xxhash64(*p).alias(f"a{i}") for i, p in enumerate(parts)],
        *[F.xxhash64(F.lit("spotless"), *p).alias(f"b{i}") for i, p in enumerate(parts)],
    )


#: Tuples of a set that are counted at once, 16 bytes each; and those that show whether
#: all of the set have to be counted.
TUPLES_AT_ONCE, TUPLES_AT_FIRST = 1_000_000, 100_000


def _repeats(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort tuples by their hashes; also, for each but the first, whether it equals the one before."""
    order = np.argsort(a)
    a, b = a[order], b[order]
    return a, b, (a[1:] == a[:-1]) & (b[1:] == b[:-1])


def _packed(batches: Iterator[pa.RecordBatch], sets: Sequence[Sequence[int]], parts: int, used: int) -> Iterator[pa.RecordBatch]:
    """The tuple hashes of each set, one row for each of the first ``used`` of ``parts`` ranges.
    Of a tuple's rows in a batch two are kept, which is enough to tell that it repeats."""
    edges = np.array([part * 2**64 // parts - 2**63 - 1 for part in range(1, used + 1)], np.int64)
    odd = np.int64(0x5851F42D4C957F2D)
    set_id, part = np.repeat(np.arange(len(sets), dtype=np.int32), used), np.tile(np.arange(used, dtype=np.int32), len(sets))
    for batch in batches:
        column = {name: x.to_numpy() for name, x in zip(batch.schema.names, batch.columns)}
        hashes, cuts, n = ([], []), [np.zeros(1, np.int64)], 0
        for s in sets:
            a, b = column[f"a{s[0]}"], column[f"b{s[0]}"]
            for c in s[1:]:
                a, b = a * odd + column[f"a{c}"], b * odd + column[f"b{c}"]
            if used < parts:
                low = a <= edges[-1]
                a, b = a[low], b[low]
            a, b, same = _repeats(a, b)
            kept = np.ones(len(a), bool)
            kept[2:] = ~(same[1:] & same[:-1])
            a, b = a[kept], b[kept]
            cuts.append(n + np.searchsorted(a, edges, "right"))
            n += len(a)
            hashes[0].append(a)
            hashes[1].append(b)
        offsets = pa.array(np.concatenate(cuts), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(h))) for h in hashes]
        yield pa.RecordBatch.from_arrays([pa.array(set_id), pa.array(part), *lists], ["set_id", "part", "a", "b"])


def _counted(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The distinct tuples of one set and range, and those that occur once."""
    a, b = (np.concatenate([x.flatten().to_numpy() for x in table.column(c).chunks]) for c in ("a", "b"))
    same = _repeats(a, b)[2]
    alone = ~(np.append(False, same) | np.append(same, False)) if len(a) else np.zeros(0, bool)
    return pa.table({"set_id": pa.array([key[0].as_py()], pa.int32()), "n_distinct": [len(a) - int(same.sum())], "n_once": [int(alone.sum())]})


def _set_stats(prints: DataFrame, sets: Sequence[Sequence[int]], parts: int, used: int) -> DataFrame:
    """For each set of column numbers: n_distinct tuples and n_once (rows whose tuple occurs
    once), in the first ``used`` of ``parts`` equal ranges of hashes.

    Nearly every row has a tuple of its own, so there is little to combine before the
    shuffle. The tuples' 128-bit hashes are sent packed instead, by set and range, and
    sorted there. Two independent 64-bit hashes make a false merge of two different
    tuples practically impossible (about n^2 / 2^129 for n rows).
    """
    needed = prints.select(*[f"{h}{c}" for c in sorted({c for s in sets for c in s}) for h in "ab"])
    packed = needed.mapInArrow(lambda batches: _packed(batches, sets, parts, used), "set_id int, part int, a array<bigint>, b array<bigint>")
    counts = packed.groupBy("set_id", "part").applyInArrow(_counted, "set_id int, n_distinct bigint, n_once bigint")
    return counts.groupBy("set_id").agg(F.sum("n_distinct").alias("n_distinct"), F.sum("n_once").alias("n_once"))


def _likely(prints: DataFrame, sets: Sequence[Sequence[int]], n_rows: int, need: float) -> list[Sequence[int]]:
    """The sets that may have ``need`` rows with a tuple of their own.

    Of all rows, the tuples in one range of hashes are counted. A set is discarded only if
    they lie over six standard deviations below what it needs.
    """
    parts = -(-n_rows // TUPLES_AT_FIRST)
    if parts == 1 or not sets:
        return list(sets)
    least = need / parts - 6 * (need / parts) ** 0.5
    return [sets[r["set_id"]] for r in _set_stats(prints, sets, parts, 1).where(F.col("n_once") >= least).orderBy("set_id").collect()]


def suggest_unique(df: DataFrame, min_support: float = 0.95, max_width: int = 2) -> DataFrame:
    """Minimal column sets of width one or two whose tuples nearly identify rows.

    support = rows whose tuple occurs once / all rows. The tuples in a small range of
    hashes show which sets can't qualify, so few have all of theirs counted. Pairs are
    tried only when neither column qualifies alone. No candidate is dropped by a cap. Columns:
    rule_columns, n_distinct, support.
    """
    n_rows = df.count()
    need, parts = min_support * n_rows, -(-n_rows // TUPLES_AT_ONCE)
    prints, numbers = _fingerprints(df), range(len(df.columns))
    rows, alone = [], set()
    for width in range(1, max_width + 1) if n_rows else ():
        sets = [list(s) for s in combinations([i for i in numbers if i not in alone], width)]
        likely = _likely(prints, sets, n_rows, need)
        for r in _set_stats(prints, likely, parts, parts).where(F.col("n_once") >= need).collect() if likely else ():
            alone |= set(likely[r["set_id"]]) if width == 1 else set()
            rows.append((sorted(df.columns[i] for i in likely[r["set_id"]]), r["n_distinct"], r["n_once"] / n_rows))
    return df.sparkSession.createDataFrame(rows, "rule_columns array<string>, n_distinct bigint, support double")


def suggest_monotonic(df: DataFrame, order_by: str, by: Sequence[str] = (), min_support: float = 0.95, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns that rise or fall along ``order_by``: each present value against the
    previous present value of the same column. column_name, direction, n_steps,
    support."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if (is_numeric(f.dataType) or is_temporal(f.dataType)) and f.name != order_by]
    vals = {f"c{i}": F.when(present(F.col(_q(c)), df.schema[c].dataType), F.col(_q(c))) for i, c in enumerate(cols)}
    d = df.select(order_by, *by, *[e.alias(n) for n, e in vals.items()])
    d = previous_present(d, order_by, {n: F.col(n) for n in vals}, by=by)
    aggs = []
    for i in range(len(cols)):
        cur, prev = F.col(f"c{i}"), F.col(f"prev_c{i}")
        step = cur.isNotNull() & prev.isNotNull()
        aggs += [F.count_if(step).alias(f"s{i}"), F.count_if(step & (cur >= prev)).alias(f"u{i}"), F.count_if(step & (cur <= prev)).alias(f"d{i}")]
    wide = d.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        rows.append([_lit(c), "'increasing'", f"s{i}", f"u{i}"])
        rows.append([_lit(c), "'decreasing'", f"s{i}", f"d{i}"])
    out = _stack(wide, [], rows, ["column_name", "direction", "n_steps", "n_ok"])
    out = out.withColumn("support", F.try_divide(F.col("n_ok").cast("double"), F.col("n_steps")))
    return out.where((F.col("n_steps") > 0) & (F.col("support") >= min_support)).select("column_name", "direction", "n_steps", "support")


def suggest_order(df: DataFrame, cols: Sequence[str], min_support: float = 0.95) -> DataFrame:
    """Ordered pairs of columns where the left is nearly always before the right.
    left_column, right_column, n_applicable, support. One scan for all pairs."""
    pairs = [(a, b) for a in cols for b in cols if a != b]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = present(F.col(_q(a)), df.schema[a].dataType) & present(F.col(_q(b)), df.schema[b].dataType)
        aggs += [F.count_if(both).alias(f"n{k}"), F.count_if(both & (F.col(_q(a)) < F.col(_q(b)))).alias(f"l{k}")]
    wide = df.agg(*aggs)
    out = _stack(wide, [], [[_lit(a), _lit(b), f"n{k}", f"l{k}"] for k, (a, b) in enumerate(pairs)], ["left_column", "right_column", "n_applicable", "n_ok"])
    out = out.withColumn("support", F.try_divide(F.col("n_ok").cast("double"), F.col("n_applicable")))
    return out.where(F.col("support") >= min_support).select("left_column", "right_column", "n_applicable", "support")


def _shape_regex(s: Column) -> Column:
    """A regular expression matching the values of a shape ('A' letters, '9' digits)."""
    esc = F.regexp_replace(s, r"([\\.^$|?*+()\[\]{}])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(F.regexp_replace(esc, "A", "[A-Za-z]"), "9", "[0-9]"), F.lit("$"))


def suggest_by_kind(df: DataFrame, min_support: float = 0.95) -> DataFrame:
    """Rule families per column kind: range for numerical columns, order for pairs of
    temporal columns, allowed values for categorical ones (every value, if they
    cover enough rows) and a format for textual ones (the commonest shape, if it
    covers enough values). column_name, kind, check_name, rule_columns, params, support."""
    kind_of = {r["column_name"]: r["kind"] for r in kinds_alone(df).collect()}
    parts = []
    numerical = [c for c, k in kind_of.items() if k == "numerical" and is_numeric(df.schema[c].dataType)]
    if numerical:
        r = suggest_ranges(df.select(*[_q(c) for c in numerical]), min_support=min_support)
        parts.append(
            r.select(
                "column_name", F.lit("numerical").alias("kind"), F.lit("range").alias("check_name"),
                F.array("column_name").alias("rule_columns"),
                F.to_json(F.struct(F.col("hi").cast("double").alias("hi"), F.col("lo").cast("double").alias("lo"))).alias("params"),
                "support",
            )
        )
    temporal = [c for c, k in kind_of.items() if k == "temporal"]
    if len(temporal) >= 2:
        o = suggest_order(df, temporal, min_support)
        parts.append(
            o.select(
                F.col("left_column").alias("column_name"), F.lit("temporal").alias("kind"), F.lit("order").alias("check_name"),
                F.array("left_column", "right_column").alias("rule_columns"), F.lit('{"strict":true}').alias("params"), "support",
            )
        )
    cats = [c for c, k in kind_of.items() if k == "categorical"]
    if cats:
        vc = value_counts(df, cats, 2**31 - 1).where(F.col("value_text").isNotNull())
        allowed = vc.groupBy("column_name").agg(
            F.sort_array(F.collect_list("value_text")).alias("vals"), F.sum("share").alias("support")
        ).where(F.col("support") >= min_support)
        parts.append(
            allowed.select(
                "column_name", F.lit("categorical").alias("kind"), F.lit("allowed").alias("check_name"),
                F.array("column_name").alias("rule_columns"), F.to_json(F.struct(F.col("vals").alias("values"))).alias("params"), "support",
            )
        )
    texts = [c for c, k in kind_of.items() if k == "textual" and isinstance(df.schema[c].dataType, T.StringType)]
    if texts:
        cells = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), shape(F.col(_q(c))).alias("s")) for c in texts])).alias("_c")
        ).select("_c.*").where(F.col("s").isNotNull())
        sc = cells.groupBy("column_name", "s").agg(F.count(F.lit(1)).alias("n"))
        best = sc.groupBy("column_name").agg(
            F.min_by("s", F.struct(-F.col("n"), F.col("s"))).alias("s"), F.max("n").alias("n"), F.sum("n").alias("t")
        ).withColumn("support", F.col("n") / F.col("t")).where(F.col("support") >= min_support)
        parts.append(
            best.select(
                "column_name", F.lit("textual").alias("kind"), F.lit("format").alias("check_name"),
                F.array("column_name").alias("rule_columns"), F.to_json(F.struct(_shape_regex(F.col("s")).alias("regex"))).alias("params"),
                "support",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suggest_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values that are spellings of a commoner value of their column, as a mapping.

    Two values belong together if they agree in NFC and lower case once everything but
    letters and digits is gone. Returns ``column_name``, ``observed_value`` with its rows
    ``n``, and ``suggested``, the commonest value of the group (ties: the first by code
    point) with its rows ``n_suggested``. NULL and values without a letter or digit are
    left out. Rows are counted per value before anything else, so only distinct values are
    normalized and compared.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).alias("observed_value")) for c in columns]))
    values = df.select(each.alias("v")).select("v.*").where("observed_value IS NOT NULL").groupBy("column_name", "observed_value").agg(F.count("*").alias("n"))
    plain = F.regexp_replace(F.lower(nfc(F.col("observed_value"))), r"[^\p{L}\p{Nd}]", "")
    values = values.withColumn("plain", plain).where("plain != ''")
    group = Window.partitionBy("column_name", "plain").orderBy(F.desc("n"), "observed_value")
    values = values.withColumns({"suggested": F.first("observed_value").over(group), "n_suggested": F.first("n").over(group)})
    return values.where("observed_value != suggested").drop("plain").select("column_name", "observed_value", "n", "suggested", "n_suggested")
