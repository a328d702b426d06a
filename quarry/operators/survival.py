"""How long things last when some of them have not ended yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(df: DataFrame, group: str, duration: str, ended: Column) -> DataFrame:
    """Kaplan-Meier estimate for each group, at every duration at which something ended.

    Rows that have not ended count as at risk up to their duration. Returns the
    group, the duration, ``at_risk``, ``ended`` and ``survival``. Rows are first
    counted by duration, so running totals pass over distinct durations only.
    Rows without a duration are left out.
    """
    counted = df.where(F.col(duration).isNotNull()).groupBy(group, duration).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(ended).alias("ended")
    )
    rising = Window.partitionBy(group).orderBy(duration)
    at_risk = F.sum("rows").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    remaining = 1 - F.col("ended") / F.col("at_risk")
    return (
        counted.withColumn("at_risk", at_risk)
        .where("ended > 0")
        .select(group, duration, "at_risk", "ended", F.product(remaining).over(rising.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))
    )
