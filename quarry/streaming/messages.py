"""Message lines as a stream: incremental load, hourly label counts and live scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.metrics import positive_score
from quarry.plans import messages as msg
from quarry.session import job_folder
from quarry.streaming.common import table_glob, batch_writer, file_stream, latest_snapshot, read_batches, run_available

MESSAGE_SCHEMA = (
    "line_id bigint, label string, label_value double, message string, sent_at timestamp, logged_at timestamp"
)
QUARANTINE_SCHEMA = "line_id bigint, line string, reason string"
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, label string, messages bigint"
SCORE_SCHEMA = "line_id bigint, label_value double, probability double, prediction double"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _source(spark: SparkSession, root: str) -> tuple[str, object]:
    path = table_glob(root, "sms_lines")
    return path, spark.read.parquet(path).schema


def incremental_load(spark: SparkSession, source: str, schema, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Append parsed lines to ``<folder>/messages`` and bad lines to ``<folder>/quarantine``.

    Progress is the checkpoint under ``folder``; each batch writes its own
    folder in both tables, so a replayed batch cannot duplicate lines.
    """
    stream = file_stream(spark, source, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        batch_writer(
            {"messages": lambda b: msg.parse_lines(b)[0], "quarantine": lambda b: msg.parse_lines(b)[1]},
            {"messages": f"{folder}/messages", "quarantine": f"{folder}/quarantine"},
        )
    )
    run_available(writer, f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/messages", _schema(spark, MESSAGE_SCHEMA))


def sms_incremental_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load lines that arrived since the last run in ``folder``; without one, start anew."""
    source, schema = _source(spark, root)
    return incremental_load(spark, source, schema, folder or job_folder(spark, "sms_incremental_load"))


def hourly_label_counts(lines: DataFrame) -> DataFrame:
    """Valid messages per tumbling UTC hour of sending time and label.

    No watermark: a line logged days after it was sent still updates its
    hour; the state is one counter per (hour, label).
    """
    valid = msg.parse_lines(lines)[0].where(F.col("sent_at").isNotNull())
    counted = valid.groupBy(F.window("sent_at", "1 hour"), "label").agg(F.count(F.lit(1)).alias("messages"))
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "label", "messages"
    )


def run_label_counts(spark: SparkSession, source: str, schema, folder: str, files_per_batch: int | None = None) -> DataFrame:
    stream = file_stream(spark, source, schema, files_per_batch)
    writer = hourly_label_counts(stream).writeStream.outputMode("complete").foreachBatch(
        batch_writer({"counts": lambda b: b}, {"counts": f"{folder}/counts"})
    )
    run_available(writer, f"{folder}/checkpoint")
    return latest_snapshot(spark, f"{folder}/counts", _schema(spark, COUNT_SCHEMA))


def sms_stream_label_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring the hourly counts in ``folder`` up to date; without one, start anew."""
    source, schema = _source(spark, root)
    return run_label_counts(spark, source, schema, folder or job_folder(spark, "sms_stream_label_counts"))


def score_lines(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Spam probability and prediction of each valid line with a fitted pipeline."""
    valid = msg.parse_lines(lines)[0].select("line_id", "message", F.col("label_value"))
    scored = model.transform(valid)
    return scored.select(
        "line_id", "label_value", positive_score("probability").alias("probability"), F.col("prediction").cast("double")
    )


def run_scoring(spark: SparkSession, source: str, schema, model_path: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Score arriving lines with the saved model; scores are appended exactly once."""
    model = PipelineModel.load(model_path)
    stream = file_stream(spark, source, schema, files_per_batch)
    writer = score_lines(stream, model).writeStream.format("parquet").option("path", f"{folder}/scores").outputMode("append")
    run_available(writer, f"{folder}/checkpoint")
    return spark.read.schema(_schema(spark, SCORE_SCHEMA)).parquet(f"{folder}/scores")


def sms_stream_scoring(spark: SparkSession, root: str, folder: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score lines that arrived since the last run in ``folder`` with the model saved at ``model_path``.

    Without a folder the run starts anew; without a model the untuned spam
    model is fitted and saved first.
    """
    folder = folder or job_folder(spark, "sms_stream_scoring")
    if model_path is None:
        model_path = f"{job_folder(spark, 'spam_model')}/model"
        msg.fit_plain_model(spark, root).write().save(model_path)
    source, schema = _source(spark, root)
    return run_scoring(spark, source, schema, model_path, folder)
