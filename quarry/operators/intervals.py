"""Overlapping intervals, counted by a sweep over their ends instead of comparing pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busiest_per_period(intervals: DataFrame, by: str, start: str, end: str, period: int) -> DataFrame:
    """The most intervals open at once per group and period: ``by, period, most, first_at``.

    ``start`` and ``end`` are whole numbers (an interval is open from its start up
    to but not including its end), and a period is ``period`` units long.
    ``first_at`` is the first unit with that number. Ends are first added up per
    unit, so a group has at most ``period`` rows a period however many intervals
    it has. Periods are swept side by side, each from the number that earlier
    ones left open. Periods in which nothing is open have no row.
    """
    usable = intervals.filter(F.col(end) > F.col(start)).select(
        F.col(by).alias("by"), F.col(start).cast("bigint").alias("start"), F.col(end).cast("bigint").alias("end")
    )
    number = lambda unit: F.floor(unit / period)
    # An interval that is open at the turn of a period leaves a mark there, so that the period has a row for it.
    turns = F.when(
        number(F.col("end") - 1) > number(F.col("start")),
        F.transform(
            F.sequence(number(F.col("start")) + 1, number(F.col("end") - 1)), lambda p: F.struct((p * period).alias("unit"), F.lit(0).alias("step"))
        ),
    ).otherwise(F.array())
    ends = F.array(F.struct(F.col("start").alias("unit"), F.lit(1).alias("step")), F.struct(F.col("end").alias("unit"), F.lit(-1).alias("step")))
    steps = usable.select("by", F.inline(F.concat(ends, turns))).groupBy("by", "unit").agg(F.sum("step").alias("step"))
    steps = steps.withColumn("period", number(F.col("unit")))
    earlier = Window.partitionBy("by").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    left_open = steps.groupBy("by", "period").agg(F.sum("step").alias("change")).select(
        "by", "period", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("open")
    )
    sweep = Window.partitionBy("by", "period").orderBy("unit").rowsBetween(Window.unboundedPreceding, 0)
    counts = steps.withColumn("opened", F.sum("step").over(sweep)).groupBy("by", "period").agg(
        F.max(F.struct("opened", -F.col("unit"))).alias("top")
    )
    return counts.join(left_open.withColumnRenamed("by", "by_"), F.expr("by <=> by_") & (counts["period"] == left_open["period"])).select(
        F.col("by").alias(by), counts["period"], (F.col("top.opened") + F.col("open")).alias("most"), (-F.col("top.col2")).alias("first_at")
    ).filter("most > 0")
