"""Key-based comparisons between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_presence(left: DataFrame, right: DataFrame, column: str, left_name: str, right_name: str) -> DataFrame:
    """Where each distinct value of ``column`` occurs: both sides or one only.

    The distinct values of each side are reduced before the full outer join,
    so the join only sees one row per value per side.
    """
    a = left.select(column).distinct().withColumn("_a", F.lit(True))
    b = right.select(column).distinct().withColumn("_b", F.lit(True))
    both = a.join(b, column, "full_outer")
    in_a = F.coalesce(F.col("_a"), F.lit(False))
    in_b = F.coalesce(F.col("_b"), F.lit(False))
    side = F.when(in_a & in_b, "both").when(in_a, f"{left_name}_only").otherwise(f"{right_name}_only")
    return both.select(column, in_a.alias(f"in_{left_name}"), in_b.alias(f"in_{right_name}"), side.alias("side"))


def one_side_only(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` present in exactly one table, with the side named."""
    a = left.select(column).distinct()
    b = right.select(column).distinct()
    return a.join(b, column, "left_anti").withColumn("side", F.lit("left")).unionByName(
        b.join(a, column, "left_anti").withColumn("side", F.lit("right"))
    )


def align_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pair rows of two tables by a shared key (an inner equi-join).

    Tables derived from one another are better aligned by keeping columns on
    the same row; this joins tables that were produced separately.
    """
    return left.join(right, key, "inner")
