"""Shared streaming plumbing: sources, idempotent per-batch sinks and snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_DIR = "batch={:012d}"


def table_glob(root: str, name: str) -> str:
    """A glob matching the table ``name`` under ``root``, whether it is one
    Parquet file or a folder of files (a stream source needs a pattern or a folder)."""
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def batch_writer(targets: dict[str, Callable[[DataFrame], DataFrame]], roots: dict[str, str]):
    """A ``foreachBatch`` function writing each derived table to ``<root>/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch (after a
    failure before the checkpoint commit) replace, not duplicate, its rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, derive in targets.items():
            derive(batch).write.mode("overwrite").parquet(f"{roots[name]}/{BATCH_DIR.format(batch_id)}")
        batch.unpersist()

    return write


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by per-batch sinks under ``root`` (empty if none yet)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch=*")


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest complete snapshot written by a complete-mode per-batch sink."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    done = [
        s.getPath().getName()
        for s in fs.listStatus(path)
        if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{max(done)}")
