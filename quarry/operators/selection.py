"""Terms whose presence separates two classes beyond chance."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.operators.ordering import number_rows


@F.pandas_udf(DoubleType())
def chi_square_p_value(statistic: pd.Series) -> pd.Series:
    """Chance of a greater chi-square with one degree of freedom."""
    return statistic.map(lambda value: math.erfc(math.sqrt(value / 2)))


def marker_terms(docs: DataFrame, terms: str, positive: Column, min_docs: int = 5, false_discovery_rate: float = 0.05) -> DataFrame:
    """Pearson's chi-square of each term's presence against the class, and which terms pass Benjamini-Hochberg.

    ``terms`` is an array column; a term counts once for each row. Returns
    ``term``, ``positives`` and ``negatives`` (rows that hold it),
    ``chi_square`` and ``selected``. Terms are ranked over partitions, so the
    vocabulary may be of any size.
    """
    labelled = docs.select(positive.alias("positive"), F.array_distinct(terms).alias("terms"))
    totals = labelled.agg(F.count_if("positive").alias("all_positives"), F.count_if(~F.col("positive")).alias("all_negatives"))
    counted = labelled.select("positive", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if("positive").alias("positives"), F.count_if(~F.col("positive")).alias("negatives")
    )
    a, b = F.col("positives").cast("double"), F.col("negatives").cast("double")
    c, d = F.col("all_positives") - a, F.col("all_negatives") - b
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    statistic = F.when(margins > 0, (a + b + c + d) * (a * d - b * c) ** 2 / margins).otherwise(0.0)
    tested = (
        counted.where(F.col("positives") + F.col("negatives") >= min_docs)
        .crossJoin(F.broadcast(totals))
        .select("term", "positives", "negatives", statistic.alias("chi_square"))
    )
    ranked = number_rows(tested, F.desc("chi_square"), F.asc("term"))
    size = ranked.agg(F.count(F.lit(1)).alias("size"))
    passing = ranked.crossJoin(F.broadcast(size)).where(
        chi_square_p_value("chi_square") <= false_discovery_rate * F.col("position") / F.col("size")
    )
    least = passing.agg(F.min("chi_square").alias("least"))
    return ranked.crossJoin(F.broadcast(least)).select(
        "term", "positives", "negatives", "chi_square", F.coalesce(F.col("chi_square") >= F.col("least"), F.lit(False)).alias("selected")
    )
