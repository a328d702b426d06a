"""From raw documents to a training mix: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.mixing import mix_documents, repeat_by_copies
from quarry.llm.near_copies import keep_one_of_each
from quarry.llm.personal_data import mask_personal_data
from quarry.llm.quality_rules import fit_rules, keep_good_documents
from quarry.session import job_folder
from quarry.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the base rules or the rules learned from labels reject."""
    return keep_good_documents(docs, fit_rules(docs, read_table(spark, root, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of personal data in its place; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop or repeat documents so that the domains have the wanted shares of the training mix."""
    return repeat_by_copies(mix_documents(docs, read_table(spark, root, "labels")))


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("domain mixture", mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; every stage works on what the one before kept."""
    folder = job_folder(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
