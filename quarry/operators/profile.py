"""Table profiles: shape, completeness, per-column statistics and frequencies.

Every report is one typed DataFrame.  Aggregations run as Spark partial plus
final aggregates, so each worker reduces its share of rows before anything
is shuffled; only report-sized results (a row per column or per value)
leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quantiles import value_rank_ranges, values_at_ranks

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def check_columns(df: DataFrame, columns: Sequence[str], ignore_unknown: bool = False) -> list[str]:
    """Return the requested columns that exist; raise on unknown ones unless ignored."""
    missing = [c for c in columns if c not in df.columns]
    if missing and not ignore_unknown:
        raise ValueError(f"unknown columns: {missing}")
    return [c for c in columns if c in df.columns]


def row_has_missing(df: DataFrame) -> Column:
    """True when any column is null, or NaN in a floating column."""
    tests = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        tests.append(c.isNull() | F.isnan(c) if isinstance(f.dataType, FLOATING) else c.isNull())
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, rows, columns (top-level, as stored)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def completeness(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, rows, incomplete (any null or NaN), complete."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(row_has_missing(df)).alias("incomplete"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        "incomplete",
        (F.col("rows") - F.col("incomplete")).alias("complete"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column (NaN is a value): column_name, nulls."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])
    return _stack_row(wide, columns, "nulls", "bigint")


def _stack_row(wide: DataFrame, columns: Sequence[str], value_name: str, cast: str) -> DataFrame:
    """Turn a one-row table of per-column values into rows (column_name, value)."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(cast).alias(value_name)) for c in columns]
    return wide.select(F.explode(F.array(*pairs)).alias("_r")).select("_r.*")


def _as_text(f: T.StructField) -> Column:
    """A column's value as exact text for distinct counting (-0.0 folded into 0.0)."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, FLOATING):
        c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
    return c.cast("string")


def long_values(df: DataFrame, fields: Sequence[T.StructField] | None = None) -> DataFrame:
    """Unpivot columns into (column_name, value as text) rows."""
    fields = list(fields or df.schema.fields)
    pairs = [F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def column_inventory(df: DataFrame, name: str) -> DataFrame:
    """Type, rows, nulls and exact distinct non-null values of every column.

    All columns are unpivoted into one (column, value) stream and counted per
    distinct value -- map-side partial aggregation shrinks each column to its
    distinct values before the shuffle -- then reduced to one row per column.
    """
    fields = df.schema.fields
    per_value = long_values(df, fields).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
    )
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in fields], "column_name string, data_type string"
    )
    return per_column.join(F.broadcast(types), "column_name").select(
        F.lit(name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("distinct").cast("bigint").alias("distinct"),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Eleven statistics per numeric column, one typed row per column.

    count, mean, stddev, variance (sample), min, q25, q50, q75 (exact: value
    at 1-based rank max(1, ceil(p*count))), max, distinct, nulls.

    The columns are unpivoted into (column, value) pairs and reduced to
    counts per distinct value first; every statistic is then computed from
    that (much smaller) table.  Moments use two passes over it -- the mean
    first (exact decimal arithmetic for integer columns), then squared
    deviations from that mean -- which avoids the cancellation a one-pass
    variance suffers on large values such as 64-bit ids.
    """
    columns = list(columns or numeric_columns(df))
    types = {f.name: f.dataType for f in df.schema.fields}
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

    def pair(c: str) -> Column:
        col = F.col(f"`{c}`")
        exact = col.cast("decimal(38,0)") if isinstance(types[c], integral) else F.lit(None).cast("decimal(38,0)")
        return F.struct(
            F.lit(c).alias("column_name"), col.cast("double").alias("value"), exact.alias("exact")
        )

    long = df.select(F.explode(F.array(*[pair(c) for c in columns])).alias("_p")).select("_p.*")
    counts = long.groupBy("column_name", "value", "exact").agg(F.count(F.lit(1)).alias("_n"))
    present = F.col("value").isNotNull()
    first = counts.groupBy("column_name").agg(
        F.sum(F.when(present, F.col("_n")).otherwise(0)).alias("count"),
        F.sum(F.when(~present, F.col("_n")).otherwise(0)).alias("nulls"),
        F.count_if(present).alias("distinct"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum(F.col("_n") * F.col("value")).alias("_sum"),
        F.sum(F.col("_n").cast("decimal(20,0)") * F.col("exact")).alias("_exact_sum"),
    )
    mean = F.when(
        F.col("_exact_sum").isNotNull(), (F.col("_exact_sum") / F.col("count")).cast("double")
    ).otherwise(F.col("_sum") / F.col("count"))
    firsts = first.withColumn("mean", F.when(F.col("count") > 0, mean)).withColumn(
        "_exact_mean",
        F.when(F.col("count") > 0, F.col("_exact_sum").cast("decimal(38,6)") / F.col("count").cast("decimal(20,0)")),
    )
    dev = F.when(
        F.col("exact").isNotNull(), (F.col("exact") - F.col("_exact_mean")).cast("double")
    ).otherwise(F.col("value") - F.col("mean"))
    second = (
        counts.where(present)
        .join(F.broadcast(firsts.select("column_name", "mean", "_exact_mean")), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.col("_n") * dev * dev).alias("_m2"))
    )
    moments = firsts.join(second, "column_name", "left").withColumn(
        "variance", F.when(F.col("count") >= 2, F.col("_m2") / (F.col("count") - 1))
    )
    ranges = value_rank_ranges(counts.where(present).select("column_name", "value", "_n"), "value", ["column_name"], buckets, weight="_n")
    quart = (
        values_at_ranks(ranges, "value", [0.25, 0.5, 0.75], ["column_name"])
        .groupBy("column_name")
        .pivot("p", [0.25, 0.5, 0.75])
        .agg(F.first("value"))
        .withColumnsRenamed({"0.25": "q25", "0.5": "q50", "0.75": "q75"})
    )
    return moments.join(quart, "column_name", "left").select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        F.sqrt("variance").alias("stddev"),
        "variance",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
        F.col("distinct").cast("bigint").alias("distinct"),
        F.col("nulls").cast("bigint").alias("nulls"),
    )


def summary_table(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """count, mean, stddev, min, approximate quartiles and max of every column.

    Numeric columns get the numeric statistics; text columns get their count
    and lexicographic min_text/max_text.  One aggregate pass, no shuffle of
    rows: quartiles come from mergeable quantile sketches.
    """
    aggs = []
    rows = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_c{i}"))
        if isinstance(f.dataType, NUMERIC):
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"_m{i}"),
                F.stddev_samp(d).alias(f"_s{i}"),
                F.min(d).alias(f"_lo{i}"),
                F.max(d).alias(f"_hi{i}"),
                F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}"),
            ]
            rows.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"_c{i}").alias("count"),
                    F.col(f"_m{i}").alias("mean"),
                    F.col(f"_s{i}").alias("stddev"),
                    F.col(f"_lo{i}").alias("min"),
                    F.col(f"_q{i}")[0].alias("q25"),
                    F.col(f"_q{i}")[1].alias("q50"),
                    F.col(f"_q{i}")[2].alias("q75"),
                    F.col(f"_hi{i}").alias("max"),
                    F.lit(None).cast("string").alias("min_text"),
                    F.lit(None).cast("string").alias("max_text"),
                )
            )
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
            nul = F.lit(None).cast("double")
            rows.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"_c{i}").alias("count"),
                    nul.alias("mean"),
                    nul.alias("stddev"),
                    nul.alias("min"),
                    nul.alias("q25"),
                    nul.alias("q50"),
                    nul.alias("q75"),
                    nul.alias("max"),
                    F.col(f"_lo{i}").alias("min_text"),
                    F.col(f"_hi{i}").alias("max_text"),
                )
            )
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def value_counts(df: DataFrame, columns: Sequence[str], ignore_unknown: bool = False) -> DataFrame:
    """Rows per (column, value) for each listed column; null is its own value.

    Values are compared as stored text.  The columns are unpivoted into one
    stream and counted together, so there is one shuffle for all of them.
    """
    columns = check_columns(df, columns, ignore_unknown)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
        ).alias("_p")
    ).select("_p.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def pair_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample covariance and Pearson correlation for every ordered pair a < b.

    Each pair uses only rows where both values are present (not null, not
    NaN).  Correlation is null when a deviation is 0 or fewer than 2 pairs.
    Every row is expanded into one (pair, a, b) record per pair and a single
    grouped aggregate computes all pairs -- a small, code-generated
    aggregate instead of hundreds of aggregate columns.
    """
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    records = [
        F.struct(
            F.lit(k).alias("k"),
            F.col(f"`{a}`").cast("double").alias("x"),
            F.col(f"`{b}`").cast("double").alias("y"),
        )
        for k, (a, b) in enumerate(pairs)
    ]
    long = df.select(F.explode(F.array(*records)).alias("_p")).select("_p.*")
    ok = F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    complete = long.where(ok)
    stats = complete.groupBy("k").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("x", "y").alias("covariance"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    names = df.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)], "k int, col_a string, col_b string"
    )
    den = F.col("_sx") * F.col("_sy")
    ratio = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("covariance") / den))
    return names.join(F.broadcast(stats), "k", "left").select(
        "col_a",
        "col_b",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        "covariance",
        F.when((F.col("pairs") >= 2) & (den > 0), ratio).alias("correlation"),
    )


def crosstab(df: DataFrame, row_col: str, col_col: str, col_values: Sequence, prefix: str) -> DataFrame:
    """Contingency counts: one row per distinct ``row_col``, one column per listed value.

    Absent combinations are 0.  The column values are given, so the pivot
    needs no extra pass to discover them.
    """
    names = {v: f"{prefix}{v}" for v in col_values}
    counted = df.groupBy(row_col).pivot(col_col, list(col_values)).agg(F.count(F.lit(1)))
    return counted.select(
        row_col, *[F.coalesce(F.col(str(v)), F.lit(0)).cast("bigint").alias(names[v]) for v in col_values]
    )


def frequent_items(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Exact frequent items: values whose share of all rows is strictly above ``support``.

    Spark's ``freqItems`` sketch may return false positives; here each value
    is counted exactly with one unpivoted aggregate, and only values above
    the support survive.  ``count/rows > support`` is tested in exact integer
    arithmetic as ``count > support * rows``.
    """
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("item")) for c in columns])
        ).alias("_p")
    ).select("_p.*").where(F.col("item").isNotNull())
    counts = long.groupBy("column_name", "item").agg(F.count(F.lit(1)).alias("count"))
    sup = F.lit(repr(float(support))).cast("decimal(20,10)")
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("count").cast("decimal(28,0)") > sup * F.col("_rows").cast("decimal(28,0)"))
        .select("column_name", "item", "count", (F.col("count") / F.col("_rows")).alias("share"))
    )


def approx_distinct(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, in one scan.

    Each column gets one theta sketch of ``2 ** log_entries`` hashes, merged
    across partitions.  It is exact until the sketch is full and off by about
    1% (at the default size) beyond.
    """
    # Sketches skip empty text, so every value gets a leading mark.
    sketches = [
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), _as_text(f)), log_entries)).alias(f.name)
        for f in df.schema.fields
    ]
    return _stack_row(df.agg(*sketches), df.columns, "approx_distinct", "bigint")
