"""Feature encoders fitted as one-row statistics tables and applied by a broadcast join.

Fitting reduces the training rows to a single row (means, deviations,
category codes), which is cheap to broadcast to every task; applying is a
projection, so scoring never shuffles the rows being scored.  Category
codes and one-hot vectors reuse ``pyspark.ml`` so fitted models can be
saved and reloaded with a pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_standardizer(df: DataFrame, columns: Sequence[str], with_std: bool = True) -> DataFrame:
    """One row holding the mean (and sample standard deviation) of each column."""
    aggs = [F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in columns]
    if with_std:
        aggs += [F.stddev_samp(F.col(c).cast("double")).alias(f"_std_{c}") for c in columns]
    return df.agg(*aggs)


def apply_standardizer(df: DataFrame, stats: DataFrame, columns: Sequence[str], with_std: bool = True) -> DataFrame:
    """(x - mean) / s for each column, in place; s = 0 (or undefined) gives 0.0."""
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in df.columns:
        if c in columns:
            centred = F.col(c).cast("double") - F.col(f"_mean_{c}")
            if with_std:
                s = F.col(f"_std_{c}")
                centred = F.when(s.isNotNull() & (s > 0), centred / s).otherwise(F.lit(0.0))
            out.append(centred.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def unit_length(values: Sequence[Column]) -> Column:
    """The vector divided by its Euclidean length; an all-zero vector stays zero."""
    arr = F.array(*[v.cast("double") for v in values])
    norm = F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(arr, lambda x: x / norm)).otherwise(arr)


def as_vector(values: Sequence[str] | Column) -> Column:
    """An ML vector column from numeric columns (or an array column)."""
    if isinstance(values, Column):
        return array_to_vector(values)
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in values]))


def as_array(vector: str) -> Column:
    return vector_to_array(F.col(vector))


def category_indexer(columns: Sequence[str], handle_invalid: str = "skip", suffix: str = "Indexed") -> StringIndexer:
    """Codes from 0 by falling frequency, ties alphabetical, for several columns in one pass."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}{suffix}" for c in columns],
        handleInvalid=handle_invalid,
        stringOrderType="frequencyDesc",
    )


def one_hot_encoder(columns: Sequence[str], suffix: str = "Vector") -> OneHotEncoder:
    """One-hot vectors of category codes with the last category dropped."""
    return OneHotEncoder(
        inputCols=[f"{c}Indexed" for c in columns],
        outputCols=[f"{c}{suffix}" for c in columns],
        dropLast=True,
    )


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and distinct non-null value: frequency and index (0 = most frequent,
    ties by value ascending).  Ranking runs on the table of distinct values."""
    from pyspark.sql import Window

    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_p")
    ).select("_p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value"))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def slice_features(df: DataFrame, vector: str, indices: Sequence[int], output: str) -> DataFrame:
    """Keep chosen slots of a vector column (in the given order) as a new vector."""
    from pyspark.ml.feature import VectorSlicer

    return VectorSlicer(inputCol=vector, outputCol=output, indices=list(indices)).transform(df)


def scaled_category_codes(columns: Sequence[str], output: str = "features"):
    """A pipeline: category codes (frequency order) assembled into one vector and
    standardised with mean and sample deviation -- fitted on training rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(
        stages=[
            category_indexer(columns, "skip"),
            VectorAssembler(inputCols=[f"{c}Indexed" for c in columns], outputCol="_codes"),
            StandardScaler(inputCol="_codes", outputCol=output, withMean=True, withStd=True),
        ]
    )


def angle_columns(df: DataFrame, column: str) -> DataFrame:
    """Degrees, sine, cosine and the identity sin^2 + cos^2 of a radian column."""
    c = F.col(column)
    return df.select(
        "*",
        F.degrees(c).alias(f"{column}_degrees"),
        F.sin(c).alias(f"{column}_sin"),
        F.cos(c).alias(f"{column}_cos"),
        (F.pow(F.sin(c), 2) + F.pow(F.cos(c), 2)).alias(f"{column}_unit"),
    )
