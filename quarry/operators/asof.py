"""As-of join: for each row the last earlier row of another table with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(
    left: DataFrame, right: DataFrame, by: str, time: str, tie: str, within_hours: int, slice_hours: int = 6
) -> DataFrame:
    """Every left row, with ``match`` = (``time``, ``tie``) of the last right row of its key, or null.

    That row's ``time`` is at or before the left row's and no more than
    ``within_hours`` before it; the greatest ``tie`` wins among equal times. Both
    tables are laid side by side in order of time and the last right row is
    carried forward. A key's rows are cut into slices of ``slice_hours``, each
    ordered in a task of its own, and what a slice ends with is handed on as one
    row, so a busy key doesn't burden one task. Left rows without key or time
    have no match; repeated rows each keep their own.
    """
    second = lambda column: F.unix_micros(F.col(column).cast("timestamp"))
    part = F.floor(second(time) / (slice_hours * 3_600_000_000)).alias("part")
    usable = F.col(by).isNotNull() & F.col(time).isNotNull()
    row = F.struct(*left.columns)
    found = F.struct(F.col(time).alias("time"), F.col(tie).alias("tie"))
    kind = right.filter(usable).select(F.col(by).alias("by"), F.col(time).alias("time"), part, found.alias("found"))
    sides = kind.unionByName(
        left.filter(usable).select(F.col(by).alias("by"), F.col(time).alias("time"), part, row.alias("row")), allowMissingColumns=True
    )
    earlier = Window.partitionBy("by").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = sides.groupBy("by", "part").agg(F.max("found").alias("last")).select(
        "by", "part", F.max("last").over(earlier).alias("carried")
    )
    # At equal times, right rows come first and therefore count.
    in_part = Window.partitionBy("by", "part").orderBy("time", F.col("row").isNotNull())
    running = F.max("found").over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    matched = sides.withColumn("running", running).filter("row IS NOT NULL").join(handed_on, ["by", "part"])
    last = F.coalesce("running", "carried")
    near = second("time") - F.unix_micros(last["time"].cast("timestamp")) <= within_hours * 3_600_000_000
    found_type = kind.schema["found"].dataType
    return matched.select("row.*", F.when(near, last).alias("match")).unionAll(
        left.filter(~usable).select(*left.columns, F.lit(None).cast(found_type).alias("match"))
    )
