"""Differences between two versions of a table, by whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(before: DataFrame, after: DataFrame, before_name: str, after_name: str) -> DataFrame:
    """Every different row that occurs more often in one table, with its occurrences in each.

    Nulls equal nulls and NaN equals NaN. Both tables are counted in one
    grouping, whose partial counts take in repeated rows before the exchange.
    """
    both = before.select("*", F.lit(1).alias(before_name), F.lit(0).alias(after_name)).unionByName(
        after.select("*", F.lit(0).alias(before_name), F.lit(1).alias(after_name))
    )
    counts = both.groupBy(*before.columns).agg(*[F.sum(name).cast("bigint").alias(name) for name in (before_name, after_name)])
    return counts.filter(F.col(before_name) != F.col(after_name))
