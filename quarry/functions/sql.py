"""Functions callable from Spark SQL text.

Most rules of this package are column expressions and need no registration.
For analysts who work in SQL, ``register_sql_functions`` exposes the
positive-class label rule as a vectorised (Arrow-batched) function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf


@pandas_udf("double")
def binary_label(value: pd.Series, positive: pd.Series) -> pd.Series:
    """1.0 where the value equals the named positive class, else 0.0."""
    return (value == positive).astype("float64")


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``binary_label(value, positive)`` for use in SQL."""
    spark.udf.register("binary_label", binary_label)
