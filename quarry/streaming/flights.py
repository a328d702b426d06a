"""Per-carrier flight figures kept current while flight records stream in.

Re-sent records (identical in every column) are dropped with streaming
deduplication, whose state lives in the checkpoint; the per-carrier
aggregate is a small complete-mode result (one row per carrier) written as
a snapshot per micro-batch.  For very large streams configure a RocksDB
state store so deduplication state spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.flights import DELAY_THRESHOLD, typed_flights
from quarry.session import job_folder
from quarry.streaming.common import table_glob, batch_writer, file_stream, latest_snapshot, run_available

RESULT_SCHEMA = "UniqueCarrier string, flights bigint, cancelled bigint, delayed bigint, mean_arr_delay double"


def carrier_figures(records: DataFrame) -> DataFrame:
    """Distinct records per carrier, cancellations, delays above 15 minutes and mean delay."""
    # The state keeps a fingerprint of each record instead of all its columns.
    fingerprint = F.sha2(F.to_json(F.struct(*records.columns)), 256)
    deduped = records.withColumn("fingerprint", fingerprint).dropDuplicates(["fingerprint"])
    typed = typed_flights(deduped.drop("fingerprint"))
    return typed.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("ArrDelay") > DELAY_THRESHOLD).alias("delayed"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
    )


def run_carrier_stream(spark: SparkSession, source: str, schema, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything available under ``source``; return the latest figures.

    ``folder`` holds the checkpoint and the snapshots; running again with the
    same folder resumes after the last committed batch.
    """
    stream = file_stream(spark, source, schema, files_per_batch)
    writer = carrier_figures(stream).writeStream.outputMode("complete").foreachBatch(
        batch_writer({"figures": lambda b: b}, {"figures": f"{folder}/figures"})
    )
    run_available(writer, f"{folder}/checkpoint")
    return latest_snapshot(spark, f"{folder}/figures", spark.createDataFrame([], RESULT_SCHEMA).schema)


def flight_stream_carrier_delays(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring the carrier figures in ``folder`` up to date; without one, start anew."""
    source = table_glob(root, "flights")
    schema = spark.read.parquet(source).schema
    return run_carrier_stream(spark, source, schema, folder or job_folder(spark, "flight_stream_carrier_delays"))
