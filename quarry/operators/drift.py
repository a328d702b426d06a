"""How far the distribution of columns moves from one period to later ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distribution_shift(df: DataFrame, period: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Distance of each column's distribution in each later period from that in the earliest one, from 0 to 1.

    For numeric columns it is the largest difference between the shares of
    values up to any point, for categorical ones half the sum of the differences
    in share. Nulls are left out; the distance is null where a side has no
    values. Rows are counted by value before anything is compared, and the table
    is read once for all columns.
    """
    values = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).cast("string").alias("text")) for c in categorical]
    values += [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in numeric]
    counted = (
        df.where(F.col(period).isNotNull())
        .select(F.col(period).alias("period"), F.inline(F.array(*values)))
        .groupBy("feature", "number", "text", "period")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    first = counted.agg(F.min("period").alias("first"))
    later = counted.select("period").distinct().crossJoin(F.broadcast(first)).where("period > first").select(F.col("period").alias("later"))
    # Each later period is set side by side with the counts of the first one.
    sides = counted.crossJoin(F.broadcast(first)).withColumn("is_first", F.expr("period = first"))
    compared = sides.where("NOT is_first").withColumn("later", F.col("period")).unionByName(
        sides.where("is_first").crossJoin(F.broadcast(later))
    )
    known = F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    by_value = compared.groupBy("feature", "later", "number", "text").agg(
        F.sum(F.when(F.col("is_first") & known, F.col("rows")).otherwise(0)).alias("before"),
        F.sum(F.when(~F.col("is_first") & known, F.col("rows")).otherwise(0)).alias("after"),
    )
    whole = Window.partitionBy("feature", "later")
    up_to = whole.orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda side, window: F.try_divide(F.sum(side).over(window), F.sum(side).over(whole))
    alone = lambda side: F.try_divide(F.col(side), F.sum(side).over(whole))
    return (
        by_value.withColumn("apart", F.abs(alone("after") - alone("before")))
        .withColumn("apart_up_to", F.abs(share("after", up_to) - share("before", up_to)))
        .groupBy("feature", F.col("later").alias(period))
        .agg(
            F.sum("before").alias("base_records"),
            F.sum("after").alias("year_records"),
            F.when(F.col("feature").isin(*numeric), F.max("apart_up_to")).otherwise(F.sum("apart") / 2).alias("shift"),
        )
    )
