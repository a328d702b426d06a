"""A profile of arrival delays that grows month by month without reading earlier months again."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.flights import flights, typed_flights
from quarry.session import job_folder

#: Size of the quantile sketches; ranks are off by about 0.2 percent at most, also after many merges.
SKETCH_SIZE = 2048
SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def month_totals(typed: DataFrame) -> DataFrame:
    """Mergeable figures of each month's records: counts, sum, extremes and a quantile sketch of the delays."""
    return typed.where("flight_date IS NOT NULL").groupBy(F.trunc("flight_date", "month").alias("month")).agg(
        F.count("*").alias("records"), F.count("ArrDelay").alias("known"), F.sum("ArrDelay").alias("total"),
        F.min("ArrDelay").alias("lowest"), F.max("ArrDelay").alias("highest"),
        F.kll_sketch_agg_bigint(F.col("ArrDelay").cast("bigint"), F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def add_months(typed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Running figures for the months in ``typed``, carried on from the last row of ``stored``.

    Months arrive whole and in order. Only one row a month is put in order, and
    of earlier months only the last row is used, so stored rows never change.
    """
    months = month_totals(typed)
    if stored is not None:
        months = months.unionByName(stored.orderBy(F.desc("month")).limit(1))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = months.select(
        "month", *[F.sum(name).over(so_far).alias(name) for name in ("records", "known", "total")],
        F.min("lowest").over(so_far).alias("lowest"), F.max("highest").over(so_far).alias("highest"),
        F.kll_merge_agg_bigint("sketch").over(so_far).alias("sketch"),
    )
    return running if stored is None else running.join(stored.select("month"), "month", "left_anti")


def delay_profile(running: DataFrame) -> DataFrame:
    """The readable profile; delays are null as long as none is known."""
    quantile = lambda share: F.when(F.col("known") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(share))).cast("double")
    return running.select(
        "month", "records", "known", F.try_divide("total", "known").cast("double").alias("mean"), "lowest", "highest",
        *[quantile(share).alias(name) for name, share in SHARES.items()],
    )


def flight_delay_running_profile(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Add the months after the last one in ``folder`` to the profile kept there; without a folder, start anew."""
    folder = folder or job_folder(spark, "delay-profile")
    records = flights(spark, root)
    try:
        stored = spark.read.parquet(folder)
        last = stored.agg(F.max("month")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = last = None
    if last:
        records = records.where((F.col("Year") > last.year) | ((F.col("Year") == last.year) & (F.col("Month") > last.month)))
    add_months(typed_flights(records), stored).write.mode("append").parquet(folder)
    return delay_profile(spark.read.parquet(folder))
