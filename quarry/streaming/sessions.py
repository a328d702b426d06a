"""User sessions kept up to date while events arrive in any order.

Events within four hours of each other always share a session, so every batch
stores one summary for each user and four-hour slice it touches. Summaries of all
batches are joined into sessions when they are read: a late event can extend a
session or join two, no batch rewrites what earlier ones stored, and a replayed
batch replaces its own summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import job_folder
from quarry.streaming.common import batch_writer, file_stream, read_batches, run_available, table_glob

GAP_HOURS = 8
HOUR = 3_600_000_000


def slice_summaries(events: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Events, purchases and their value per user and slice of half a gap; rows without user or time are left out."""
    part = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / (gap_hours * HOUR / 2))
    bought = F.col("event_type") == "purchase"
    return events.filter("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", part.alias("part")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"),
        F.count_if(bought).alias("purchases"), F.coalesce(F.sum(F.when(bought, F.col("value"))), F.lit(0.0)).alias("purchase_value"),
    )


def join_sessions(summaries: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Sessions from summaries of any batches: a new one starts ``gap_hours`` or more after all that came before."""

    def total(groups) -> DataFrame:
        return groups.agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in ("events", "purchases", "purchase_value")],
        )

    order = Window.partitionBy("user_id").orderBy("part")
    micros = lambda column: F.unix_micros(F.col(column).cast("timestamp"))
    slices = total(summaries.groupBy("user_id", "part")).withColumn("before", F.lag("session_end").over(order))
    starts = F.coalesce((micros("session_start") - micros("before") >= gap_hours * HOUR).cast("int"), F.lit(0))
    numbered = slices.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order))
    return total(numbered.groupBy("user_id", "session")).drop("session")


def run_sessions(spark: SparkSession, source: str, schema, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in all events that are new under ``source``; return the sessions of everything seen in ``folder``."""
    stream = file_stream(spark, source, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(batch_writer({"slices": slice_summaries}, {"slices": f"{folder}/slices"}))
    run_available(writer, f"{folder}/checkpoint")
    stored = slice_summaries(spark.createDataFrame([], schema)).schema
    return join_sessions(read_batches(spark, f"{folder}/slices", stored))


def user_sessions_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring the sessions in ``folder`` up to date with the events table; without one, start anew."""
    source = table_glob(root, "events")
    return run_sessions(spark, source, spark.read.parquet(source).schema, folder or job_folder(spark, "user_sessions"))


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 8 HOUR THEN 0 ELSE 1 END AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
  count(*) FILTER (event_type = 'purchase') AS purchases, coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS purchase_value
FROM s GROUP BY user_id, session
"""
