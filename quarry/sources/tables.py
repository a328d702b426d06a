"""Table and file readers.

``read_table`` opens one named Parquet table under a root folder; Catalyst
pushes column selections and filters of later steps into the scan.  The
delimited-text readers cover the other ways raw files arrive: a declared
schema, inferred types, or untyped columns named by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """The Parquet table ``name`` stored under ``root``.

    A declared ``schema`` is enforced instead of trusting the file's own.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    header: bool = False,
    infer: bool = False,
    quote: str | None = None,
    enforce_schema: bool = True,
) -> DataFrame:
    """Delimited text against a declared schema, or with inferred types.

    With a declared schema and a header, ``enforce_schema=False`` makes Spark
    check header names against the schema instead of trusting positions.
    ``quote=''`` turns quoting off, so a leading double quote stays part of
    the value.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    if quote is not None:
        reader = reader.option("quote", quote)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", enforce_schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_untyped(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless delimited text as strings, columns named by position."""
    return spark.read.option("sep", sep).option("header", False).csv(path).toDF(*names)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines, one row per line, in a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def labelled_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split lines at tabs: trimmed first field is ``label``; later fields joined
    by single spaces are ``content``.  Quotes are kept as literal text."""
    parts = F.split(F.col(line), "\t", -1)
    return lines.select(
        F.trim(parts[0]).alias("label"),
        F.array_join(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), " ").alias("content"),
    )


def numeric_vectors(lines: DataFrame, sep: str, first: int | None = None, line: str = "line") -> DataFrame:
    """Parse separated numbers into an ``array<double>`` column ``values``.

    ``first`` keeps only that many leading fields; otherwise all fields but a
    trailing label are kept and the label is returned as ``label`` text.
    """
    parts = F.split(F.col(line), sep, -1)
    nums = F.transform(parts, lambda s: F.trim(s).try_cast("double"))
    if first is not None:
        return lines.select(F.slice(nums, 1, first).alias("values"))
    return lines.select(
        F.slice(nums, 1, F.greatest(F.size(parts) - 1, F.lit(0))).alias("values"),
        F.element_at(parts, -1).alias("label"),
    )


def generated_ids(spark: SparkSession, n: int) -> DataFrame:
    """Ids 0..n-1 generated in parallel (no input table)."""
    return spark.range(n)
