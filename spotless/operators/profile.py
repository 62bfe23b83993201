"""Column profiling: one scan for many statistics, one row per column out.

Statistics of all columns are built as one wide aggregate (partial aggregation on
every task, one tiny final merge) and then turned into rows with ``stack``. Only
exact distinct counts, value counts and exact quantiles need a shuffle, keyed by
(column, value), which spreads a hot value's partial counts over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotless.functions.dates import DEFAULT_DATE_FORMATS, FORMAT_LABELS, date_format_label, parse_mixed_date
from spotless.functions.ordering import _join_on, exact_quantiles, top_k_per_group
from spotless.functions.temporal import epoch_seconds
from spotless.functions.values import (
    PLACEHOLDERS,
    is_integral,
    is_numeric,
    is_temporal,
    missing,
    normalized,
    present,
    shape,
    sql_text,
    trim_ws,
    type_name,
)

# Text shapes that decide which type a string column would fit.
INTEGER_TEXT = r"^[+-]?\d+$"
DOUBLE_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
DECIMAL_TEXT = r"^[+-]?(\d+\.\d*|\.\d+)$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

INFERABLE_TYPES = ("bigint", "double", "boolean", "date", "timestamp")


def _stack(wide: DataFrame, keep: Sequence[str], rows: Sequence[Sequence[str]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row wide aggregate into one row per column with ``stack``."""
    body = ", ".join(", ".join(r) for r in rows)
    return wide.selectExpr(*keep, f"stack({len(rows)}, {body}) as ({', '.join(names)})")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of every table, repeated rows included: table_name, n_rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_fits(v: Column, t: str) -> Column:
    """Whether trimmed text ``v`` fits the type ``t``."""
    if t == "bigint":
        return v.rlike(INTEGER_TEXT) & (v).try_cast(T.LongType()).isNotNull()
    if t == "double":
        return v.rlike(DOUBLE_TEXT)
    if t == "boolean":
        return F.lower(v).isin("true", "false")
    if t == "date":
        return v.rlike(DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    if t == "timestamp":
        return v.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(F.substring(v, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    raise ValueError(t)


def inferred_type(min_share: float) -> tuple[Column, Column]:
    """The type that a text column's values fit and their share, from the number of its
    non-empty values, ``n``, and of those that fit each type, ``f_<type>``."""
    share = {t: F.try_divide(F.col(f"f_{t}").cast("double"), F.col("n")) for t in INFERABLE_TYPES}
    inferred = F.when(F.col("n") == 0, F.lit("string"))
    fit = F.when(F.col("n") == 0, F.lit(None).cast("double"))
    for t in INFERABLE_TYPES:
        inferred = inferred.when(share[t] >= min_share, F.lit(t))
        fit = fit.when(share[t] >= min_share, share[t])
    return inferred.otherwise("string"), fit.otherwise(F.lit(1.0))


def column_types(df: DataFrame, min_share: float = 0.95) -> DataFrame:
    """Declared type per column and, for text, the first of bigint, double, boolean,
    date, timestamp that at least ``min_share`` of trimmed non-empty values fit.

    column_name, declared_type, inferred_type, fit_share.
    """
    aggs = []
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    for i, c in enumerate(strings):
        v = trim_ws(F.col(c))
        considered = F.col(c).isNotNull() & (v != "")
        aggs.append(F.count_if(considered).alias(f"n{i}"))
        for t in INFERABLE_TYPES:
            aggs.append(F.count_if(considered & text_fits(v, t)).alias(f"{t}{i}"))
    rows = []
    if aggs:
        wide = df.agg(*aggs)
        stacked = _stack(
            wide, [], [[_lit(c), f"n{i}", *[f"{t}{i}" for t in INFERABLE_TYPES]] for i, c in enumerate(strings)],
            ["column_name", "n", *[f"f_{t}" for t in INFERABLE_TYPES]],
        )
        inferred, fit = inferred_type(min_share)
        rows.append(
            stacked.select(
                "column_name", F.lit("string").alias("declared_type"), inferred.alias("inferred_type"), fit.alias("fit_share"),
            )
        )
    spark = df.sparkSession
    others = [(f.name, type_name(f.dataType)) for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    if others:
        rows.append(
            spark.createDataFrame(others, "column_name string, declared_type string").select(
                "column_name", "declared_type", F.col("declared_type").alias("inferred_type"),
                F.lit(None).cast("double").alias("fit_share"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def missing_rates(df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS, table_name: str | None = None) -> DataFrame:
    """Missing values per column: NULL, NaN, and for text the placeholders (empty or
    white space only, 'n/a' in any case). column_name, n_rows, n_missing, pct_missing."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(missing(F.col(_q(f.name)), f.dataType, tuple(placeholders))).alias(f"m{i}"))
    wide = df.agg(*aggs)
    out = _stack(wide, ["n_rows"], [[_lit(c), f"m{i}"] for i, c in enumerate(cols)], ["column_name", "n_missing"])
    out = out.select(
        "column_name", "n_rows", "n_missing",
        F.try_divide(F.lit(100.0) * F.col("n_missing"), F.col("n_rows")).alias("pct_missing"),
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), *out.columns)
    return out


def min_max(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Smallest and largest present value per column, compared in the column's own
    type and rendered as text. column_name, min_value, max_value."""
    cols = list(cols or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        pv = F.when(present(F.col(_q(c)), dt), normalized(F.col(_q(c)), dt))
        aggs += [sql_text(F.min(pv), dt).alias(f"lo{i}"), sql_text(F.max(pv), dt).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    return _stack(wide, [], [[_lit(c), f"lo{i}", f"hi{i}"] for i, c in enumerate(cols)], ["column_name", "min_value", "max_value"])


def _as_number(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    x = F.col(_q(c))
    v = epoch_seconds(x, dt) if is_temporal(dt) else x.cast("double")
    return F.when(present(x, dt), v)


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10, bounds: DataFrame | None = None) -> DataFrame:
    """Equal-width bins over each column's present range, empty bins included.

    Times count as seconds since 1970. Bin b covers [lo + (b-1)w, lo + bw); the
    maximum goes in the last bin; a constant column has all values in bin 1.
    ``bounds`` (column_name, lo, hi as numbers) may come from a stored profile,
    which saves the pass that finds them. column_name, bin, bin_lo, bin_hi, n. The bounds are one tiny aggregate; the
    counts one partially aggregated shuffle of at most columns x bins keys.
    """
    cols = list(cols)
    vals = df.select(*[_as_number(df, c).alias(f"x{i}") for i, c in enumerate(cols)])
    if bounds is None:
        wide = vals.agg(*[F.min(f"x{i}").alias(f"lo{i}") for i in range(len(cols))], *[F.max(f"x{i}").alias(f"hi{i}") for i in range(len(cols))])
        stats = _stack(wide, [], [[_lit(c), f"lo{i}", f"hi{i}"] for i, c in enumerate(cols)], ["column_name", "lo", "hi"])
    else:
        stats = bounds.where(F.col("column_name").isin(*cols)).select("column_name", "lo", "hi")
    stats = stats.where(F.col("lo").isNotNull())
    cells = vals.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"x{i}").alias("x")) for i, c in enumerate(cols)])
        ).alias("_c")
    ).select("_c.*").where(F.col("x").isNotNull())
    # The per-column bounds table has one row per column: a size fixed by the call.
    j = cells.join(F.broadcast(stats), "column_name")
    w = (F.col("hi") - F.col("lo")) / bins
    raw = F.floor((F.col("x") - F.col("lo")) / w).cast("int") + 1
    adj = (
        F.when(F.col("x") < F.col("lo") + (raw - 1) * w, raw - 1)
        .when(F.col("x") >= F.col("lo") + raw * w, raw + 1)
        .otherwise(raw)
    )
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(adj, F.lit(1)), F.lit(bins)))
    counts = j.select("column_name", b.alias("bin")).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )


def _cells(df: DataFrame, cols: Sequence[str], value: callable) -> DataFrame:
    """One row per (column, row) with ``value(column)`` as text: column_name, v."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("v")) for c in cols])).alias("_c")
    ).select("_c.*")


def value_counts(df: DataFrame, cols: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` commonest raw values per column with their share of all rows.

    NULL is a value; ties go to the smaller value, NULL last.
    column_name, value_rank, value_text, n, share.
    """
    cols = list(cols)
    total = df.agg(F.count(F.lit(1)).alias("_spl_total"))
    cells = _cells(df, cols, lambda c: F.col(_q(c)).cast("string"))
    counts = cells.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(
        counts, ["column_name"], [F.col("n").desc(), F.col("v").asc_nulls_last()], k, out="value_rank",
        spread=F.pmod(F.xxhash64("v"), F.lit(64)),
    )
    top = _join_on(top, total, [])
    return top.select(
        "column_name", F.col("value_rank").cast("int"), F.col("v").alias("value_text"), "n",
        (F.col("n") / F.col("_spl_total")).alias("share"),
    )


def value_hash(df: DataFrame, c: str) -> tuple[Column, Column]:
    """A 128-bit fingerprint of the present value (two independent 64-bit hashes of
    the normalized value, -0.0 folded into 0.0); NULLs for missing values. Distinct
    values collide with probability about n^2 / 2^129 for n values."""
    dt = df.schema[c].dataType
    x = F.col(_q(c))
    v = normalized(x, dt)
    ok = present(x, dt)
    return F.when(ok, F.xxhash64(v)), F.when(ok, F.xxhash64(F.lit("spotless"), v))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct present values per column: column_name, n_present, n_distinct,
    ratio. Values travel as 128-bit fingerprints, so a column of long texts shuffles
    16 bytes per value; one shuffle keyed by (column, fingerprint) with map-side
    de-duplication."""
    cols = list(cols or df.columns)
    pres = df.agg(*[F.count_if(present(F.col(_q(c)), df.schema[c].dataType)).alias(f"p{i}") for i, c in enumerate(cols)])
    pres = _stack(pres, [], [[_lit(c), f"p{i}"] for i, c in enumerate(cols)], ["column_name", "n_present"])
    recs = []
    for c in cols:
        h1, h2 = value_hash(df, c)
        recs.append(F.struct(F.lit(c).alias("column_name"), h1.alias("h1"), h2.alias("h2")))
    cells = df.select(F.explode(F.array(*recs)).alias("_c")).select("_c.*").where(F.col("h1").isNotNull())
    nd = cells.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    out = pres.join(nd, "column_name", "left").select(
        "column_name", "n_present", F.coalesce(F.col("n_distinct"), F.lit(0)).alias("n_distinct")
    )
    return out.withColumn("ratio", F.try_divide(F.col("n_distinct").cast("double"), F.col("n_present")))


def sketch_input(df: DataFrame, c: str) -> Column:
    """The value as a long a distinct-count sketch accepts: integers as they are,
    other values as a 64-bit hash of the normalized value (-0.0 as 0.0), which
    avoids building text per value. NULL for missing values."""
    dt = df.schema[c].dataType
    x = F.col(_q(c))
    if is_integral(dt):
        return F.when(present(x, dt), x.cast("bigint"))
    return F.when(present(x, dt), F.xxhash64(normalized(x, dt)))


LG_K = 14  # sketch size 2^14: about 0.8% standard error, exact counting for small sets


def distinct_counts_approx(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Estimated distinct present values per column with a mergeable HLL sketch
    (no shuffle beyond the one-row merge): column_name, n_distinct_est."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, c), LG_K)).alias(f"d{i}") for i, c in enumerate(cols)])
    return _stack(wide, [], [[_lit(c), f"d{i}"] for i, c in enumerate(cols)], ["column_name", "n_distinct_est"]).select(
        "column_name", F.col("n_distinct_est").cast("bigint")
    )


def effective_type() -> Column:
    """A column's declared type, or for text the inferred one."""
    return F.when(F.col("declared_type") == "string", F.col("inferred_type")).otherwise(F.col("declared_type"))


def kind_of(et: Column, n_distinct: Column, max_categories: int = 50) -> Column:
    """The kind of a column from its effective type and exact distinct count."""
    numeric = et.isin("bigint", "int", "smallint", "tinyint", "double", "float") | et.startswith("decimal")
    temporal = et.isin("date", "timestamp", "timestamp_ntz")
    return (
        F.when(numeric, "numerical")
        .when(temporal, "temporal")
        .when(et == "boolean", "categorical")
        .when((et == "string") & (n_distinct <= max_categories), "categorical")
        .otherwise("textual")
    )


def kinds_from(types: DataFrame, n_distinct: DataFrame, max_categories: int = 50) -> DataFrame:
    """Kinds from a ``column_types`` table and exact distinct counts per column
    (column_name, n_distinct): column_name, effective_type, kind, n_distinct."""
    t = types.select("column_name", effective_type().alias("effective_type"))
    j = t.join(n_distinct, "column_name", "left").withColumn("n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint"))
    kind = kind_of(F.col("effective_type"), F.col("n_distinct"), max_categories)
    return j.select("column_name", "effective_type", kind.alias("kind"), "n_distinct")


def column_kinds(df: DataFrame, max_categories: int = 50, min_share: float = 0.95) -> DataFrame:
    """Label each column numerical, categorical, temporal or textual from its
    effective type (declared, or inferred for text) and exact distinct count.

    column_name, effective_type, kind, n_distinct.
    """
    nd = distinct_counts(df).select("column_name", "n_distinct")
    return kinds_from(column_types(df, min_share), nd, max_categories)


def kinds_alone(df: DataFrame, max_categories: int = 50, min_share: float = 0.95) -> DataFrame:
    """The kinds of ``column_kinds`` without the distinct counts: column_name, kind.

    Only text columns need a count, and only if it may be near ``max_categories``. A sketch
    tells which these are; their few values are then counted exactly.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    found = distinct_counts_approx(df, texts).collect() if texts else []
    many = [(r["column_name"], r["n_distinct_est"]) for r in found if r["n_distinct_est"] > 2 * max_categories]
    few = [c for c in texts if c not in dict(many)]
    counts = df.sparkSession.createDataFrame(many, "column_name string, n_distinct bigint")
    if few:
        counts = counts.unionByName(distinct_counts(df, few).select("column_name", "n_distinct"))
    return kinds_from(column_types(df, min_share), counts, max_categories).select("column_name", "kind")


TYPE_CLASSES = ("missing", "empty", "integer", "decimal", "date", "text")


def type_class(c: Column) -> Column:
    """Apparent type of a text value, the first that fits of: missing, empty,
    integer, decimal, date (any accepted layout), text."""
    v = trim_ws(c)
    return (
        F.when(c.isNull(), "missing")
        .when(v == "", "empty")
        .when(v.rlike(INTEGER_TEXT), "integer")
        .when(v.rlike(DECIMAL_TEXT), "decimal")
        .when(parse_mixed_date(c).isNotNull(), "date")
        .otherwise("text")
    )


def _by_table(columns: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for t, c in columns:
        out.setdefault(t, []).append(c)
    return out


def _labelled_cells(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]], label) -> DataFrame:
    """One record per (row, listed column) with ``label(column) -> struct fields``;
    each table is scanned once whatever the number of its columns."""
    parts = []
    for t, cols in _by_table(columns).items():
        d = tables[t]
        recs = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), *label(F.col(_q(c)))) for c in cols]
        parts.append(d.select(F.explode(F.array(*recs)).alias("_c")).select("_c.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_conflicts(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Per text column, values counted by apparent type; classes other than the main
    type (the commonest besides missing and empty) are flagged as conflicts.

    table_name, column_name, apparent_type, n, is_conflict.
    """
    cells = _labelled_cells(tables, columns, lambda x: [type_class(x).alias("apparent_type")])
    counts = cells.groupBy("table_name", "column_name", "apparent_type").agg(F.count(F.lit(1)).alias("n"))
    order = F.array_position(F.array(*[F.lit(t) for t in TYPE_CLASSES]), F.col("apparent_type"))
    real = counts.where(~F.col("apparent_type").isin("missing", "empty"))
    main = real.groupBy("table_name", "column_name").agg(
        F.min_by(F.col("apparent_type"), F.struct(-F.col("n"), order)).alias("main_type")
    )
    j = counts.join(main, ["table_name", "column_name"], "left")
    conflict = ~F.col("apparent_type").isin("missing", "empty") & (F.col("apparent_type") != F.col("main_type"))
    return j.select("table_name", "column_name", "apparent_type", "n", F.coalesce(conflict, F.lit(False)).alias("is_conflict"))


def pattern_anomalies(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]], max_share: float = 0.01) -> DataFrame:
    """Values reduced to shapes (letters 'A', digits '9'); shapes holding under
    ``max_share`` of a column's present values are flagged rare.

    table_name, column_name, shape, n, share, is_rare.
    """
    cells = _labelled_cells(tables, columns, lambda x: [shape(x).alias("shape")]).where(F.col("shape").isNotNull())
    counts = cells.groupBy("table_name", "column_name", "shape").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("table_name", "column_name")
    share = F.col("n") / F.sum("n").over(w)
    return counts.select("table_name", "column_name", "shape", "n", share.alias("share")).withColumn(
        "is_rare", F.col("share") < max_share
    )


def date_formats(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]], formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Date text counted per layout, with unparsed and missing values; month-first
    values whose day is at most 12 and differs from the month count as ambiguous.

    table_name, column_name, format, n, n_ambiguous.
    """

    def label(x: Column) -> list[Column]:
        lab = date_format_label(x, tuple(formats))
        v = trim_ws(x)
        month = F.substring(v, 1, 2).try_cast("int")
        day = F.substring(v, 4, 2).try_cast("int")
        amb = (lab == FORMAT_LABELS["MM/dd/yyyy"]) & (day <= 12) & (day != month)
        return [lab.alias("format"), amb.alias("_amb")]

    cells = _labelled_cells(tables, columns, label)
    return cells.groupBy("table_name", "column_name", "format").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_amb")).alias("n_ambiguous")
    )


def missing_patterns(df: DataFrame, cols: Sequence[str], by: Column | None = None, by_name: str = "group") -> DataFrame:
    """Which columns go missing together: the names of the missing columns joined by
    ',' (empty when none), counted per group. ``by_name``, pattern, n, share."""
    names = [F.when(missing(F.col(_q(c)), df.schema[c].dataType), F.lit(c)) for c in cols]
    pattern = F.concat_ws(",", *names)
    g = by if by is not None else F.lit("all")
    counts = df.select(g.alias(by_name), pattern.alias("pattern")).groupBy(by_name, "pattern").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(by_name)
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of numeric columns over rows where both are
    present; NULL below two pairs or for a constant column. One scan for all pairs.

    col_a, col_b (alphabetical), n_pairs, corr.
    """
    cols = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        xa = F.col(_q(a)).cast("double")
        xb = F.col(_q(b)).cast("double")
        both = present(F.col(_q(a)), df.schema[a].dataType) & present(F.col(_q(b)), df.schema[b].dataType)
        pa, pb = F.when(both, xa), F.when(both, xb)
        aggs += [
            F.count_if(both).alias(f"n{k}"),
            F.covar_pop(pa, pb).alias(f"c{k}"),
            F.stddev_pop(pa).alias(f"sa{k}"),
            F.stddev_pop(pb).alias(f"sb{k}"),
            (F.min(pa) < F.max(pa)).alias(f"va{k}"),
            (F.min(pb) < F.max(pb)).alias(f"vb{k}"),
        ]
    wide = df.agg(*aggs)
    out = _stack(
        wide, [], [[_lit(a), _lit(b), f"n{k}", f"c{k}", f"sa{k}", f"sb{k}", f"va{k}", f"vb{k}"] for k, (a, b) in enumerate(pairs)],
        ["col_a", "col_b", "n_pairs", "cov", "sa", "sb", "va", "vb"],
    )
    # A column constant over the complete pairs has no correlation (its computed
    # deviation may be a rounding residue rather than exactly 0).
    corr = F.when(
        (F.col("n_pairs") >= 2) & F.col("va") & F.col("vb"),
        F.try_divide(F.col("cov"), F.col("sa") * F.col("sb")),
    )
    clamped = F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)))
    return out.select("col_a", "col_b", "n_pairs", clamped.alias("corr"))


def dependency_strength(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """How strongly ``lhs`` determines ``rhs``: the share of rows (both present)
    carrying their lhs group's commonest rhs. One row: n_rows, n_groups, strength."""
    return dependency_strengths(df, [(lhs, rhs)]).select("n_rows", "n_groups", "strength")


def dependency_strengths(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``dependency_strength`` for several (lhs, rhs) pairs of one table in one scan:
    lhs, rhs, n_rows, n_groups, strength. Values are compared through 128-bit
    fingerprints, so wide text values are not shuffled."""
    recs = []
    for i, (l, r) in enumerate(pairs):
        l1, l2 = value_hash(df, l)
        r1, r2 = value_hash(df, r)
        recs.append(
            F.struct(
                F.lit(i).alias("pair"), l1.alias("l1"), l2.alias("l2"), F.when(l1.isNotNull(), r1).alias("r1"),
                F.when(l1.isNotNull(), r2).alias("r2"),
            )
        )
    cells = df.select(F.explode(F.array(*recs)).alias("_c")).select("_c.*").where(F.col("l1").isNotNull() & F.col("r1").isNotNull())
    pair_counts = cells.groupBy("pair", "l1", "l2", "r1", "r2").agg(F.count(F.lit(1)).alias("n"))
    groups = pair_counts.groupBy("pair", "l1", "l2").agg(F.sum("n").alias("gn"), F.max("n").alias("mn"))
    per_pair = groups.groupBy("pair").agg(
        F.sum("gn").alias("n_rows"), F.count(F.lit(1)).alias("n_groups"), F.sum("mn").alias("_mode_rows")
    )
    names = df.sparkSession.createDataFrame([(i, l, r) for i, (l, r) in enumerate(pairs)], "pair int, lhs string, rhs string")
    j = names.join(per_pair, "pair", "left")
    return j.select(
        "lhs", "rhs", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_groups"), F.lit(0)).cast("bigint").alias("n_groups"),
        F.try_divide(F.col("_mode_rows").cast("double"), F.col("n_rows")).alias("strength"),
    )


def outliers(df: DataFrame, key: str, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows whose present value lies beyond ``k`` interquartile ranges from the exact
    quartiles. key, column_name, observed_value, lo, hi."""
    cells = df.select(
        F.col(key),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(present(F.col(_q(c)), df.schema[c].dataType), F.col(_q(c)).cast("double")).alias("x")) for c in cols])
        ).alias("_c"),
    ).select(key, "_c.*")
    q = exact_quantiles(cells, "x", [0.25, 0.75], by=["column_name"], names=["q1", "q3"])
    fences = q.select(
        "column_name",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    # One row per profiled column: a size fixed by the call.
    j = cells.where(F.col("x").isNotNull()).join(F.broadcast(fences), "column_name")
    return j.where((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi"))).select(
        key, "column_name", F.col("x").alias("observed_value"), "lo", "hi"
    )


def _kind_expr(dt: T.DataType, n_distinct: Column, max_categories: int) -> Column:
    if is_numeric(dt):
        return F.lit("numerical")
    if is_temporal(dt):
        return F.lit("temporal")
    if isinstance(dt, T.BooleanType):
        return F.lit("categorical")
    if isinstance(dt, T.StringType):
        return F.when(n_distinct <= max_categories, "categorical").otherwise("textual")
    return F.lit("textual")


def profile(df: DataFrame, max_categories: int = 50, accuracy: int = 10000) -> DataFrame:
    """Profile every column in one scan.

    column_name, dtype, kind, n_rows, n_missing, pct_missing, n_distinct (HLL
    sketch), min_value, max_value (text), and for numerical columns mean, stddev
    (sample) and approximate quartiles q1, median, q3.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        x = F.col(_q(f.name))
        dt = f.dataType
        pv = F.when(present(x, dt), normalized(x, dt))
        aggs += [
            F.count_if(missing(x, dt)).alias(f"m{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, f.name), LG_K)).alias(f"d{i}"),
            sql_text(F.min(pv), dt).alias(f"lo{i}"),
            sql_text(F.max(pv), dt).alias(f"hi{i}"),
        ]
        if is_numeric(dt):
            nv = pv.cast("double")
            aggs += [
                F.avg(nv).alias(f"av{i}"),
                F.stddev_samp(nv).alias(f"sd{i}"),
                F.percentile_approx(nv, [0.25, 0.5, 0.75], accuracy).alias(f"qs{i}"),
            ]
        else:
            aggs += [
                F.lit(None).cast("double").alias(f"av{i}"),
                F.lit(None).cast("double").alias(f"sd{i}"),
                F.lit(None).cast("array<double>").alias(f"qs{i}"),
            ]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        kind = _kind_expr(f.dataType, F.col(f"d{i}"), max_categories)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(type_name(f.dataType)).alias("dtype"),
                kind.alias("kind"),
                F.col(f"m{i}").alias("n_missing"),
                F.col(f"d{i}").cast("bigint").alias("n_distinct"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
                F.col(f"av{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"qs{i}")[0].alias("q1"),
                F.col(f"qs{i}")[1].alias("median"),
                F.col(f"qs{i}")[2].alias("q3"),
            )
        )
    out = wide.select("n_rows", F.inline(F.array(*rows)))
    return out.select(
        "column_name", "dtype", "kind", "n_rows", "n_missing",
        F.try_divide(F.lit(100.0) * F.col("n_missing"), F.col("n_rows")).alias("pct_missing"),
        "n_distinct", "min_value", "max_value", "mean", "stddev", "q1", "median", "q3",
    )


def profile_exact(df: DataFrame) -> DataFrame:
    """Exact profile: n_rows, n_missing (NULL), exact n_distinct, bounds as text, and
    for numeric columns mean, sample stddev and exact quartiles (linear)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        x = F.col(_q(f.name))
        dt = f.dataType
        pv = F.when(x.isNotNull() & present(x, dt), normalized(x, dt))
        aggs += [F.count_if(x.isNull()).alias(f"m{i}"), sql_text(F.min(pv), dt).alias(f"lo{i}"), sql_text(F.max(pv), dt).alias(f"hi{i}")]
        if is_numeric(dt):
            aggs += [F.avg(pv.cast("double")).alias(f"av{i}"), F.stddev_samp(pv.cast("double")).alias(f"sd{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"av{i}"), F.lit(None).cast("double").alias(f"sd{i}")]
    wide = df.agg(*aggs)
    base = _stack(
        wide, ["n_rows"], [[_lit(f.name), f"m{i}", f"lo{i}", f"hi{i}", f"av{i}", f"sd{i}"] for i, f in enumerate(fields)],
        ["column_name", "n_missing", "min_value", "max_value", "mean", "stddev"],
    )
    nd = distinct_counts(df).select("column_name", "n_distinct")
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    out = base.join(nd, "column_name", "left")
    if numeric:
        cells = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("double").alias("x")) for c in numeric])).alias("_c")
        ).select("_c.*")
        q = exact_quantiles(cells, "x", [0.25, 0.5, 0.75], by=["column_name"], names=["q1", "median", "q3"]).drop("n")
        out = out.join(q, "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(n) for n in ("q1", "median", "q3")])
    return out.select(
        "column_name", "n_rows", "n_missing", "n_distinct", "min_value", "max_value", "mean", "stddev", "q1", "median", "q3"
    )
