"""Data-quality inventory across all input tables: shapes, completeness and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import profile
from quarry.sources.tables import read_table

INPUT_TABLES = [
    "sms_lines",
    "wine_samples",
    "flowers",
    "pen_digits",
    "house_sales",
    "flights",
    "outlet_sales",
    "tagged_posts",
    "lifespan_lines",
    "churn_accounts",
    "stop_words",
]
MODELLING_TABLES = ["house_sales", "outlet_sales", "flights", "flowers", "tagged_posts"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of every input table."""
    return _union([profile.table_shape(read_table(spark, root, t), t) for t in INPUT_TABLES])


def completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """All rows and rows with any null (or NaN) per modelling table."""
    return _union([profile.completeness(read_table(spark, root, t), t) for t in MODELLING_TABLES])


def profile_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Type, nulls and exact distinct values of every column of every input table."""
    return _union([profile.column_inventory(read_table(spark, root, t), t) for t in INPUT_TABLES])


# Reference SQL (DuckDB dialect): row and column counts of the input tables.
_COLUMN_COUNTS = {
    "sms_lines": 4, "wine_samples": 14, "flowers": 6, "pen_digits": 18, "house_sales": 21, "flights": 29,
    "outlet_sales": 12, "tagged_posts": 3, "lifespan_lines": 2, "churn_accounts": 21, "stop_words": 1,
}
TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, CAST({n} AS INTEGER) AS columns FROM {t}"
    for t, n in _COLUMN_COUNTS.items()
)
