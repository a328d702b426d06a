"""Writing job outputs to the shared folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import job_folder


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path``; the write is one atomic job commit."""
    df.write.mode(mode).parquet(path)
    return path


def persist_output(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` into a fresh folder for ``job`` and return the written table.

    Reading the written table back cuts the lineage: later steps and the
    caller start from durable files, not from a recomputation.
    """
    path = f"{job_folder(spark, job)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def persist_outputs(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables of one job run side by side and read them back."""
    root = job_folder(spark, job)
    out = {}
    for name, df in tables.items():
        write_table(df, f"{root}/{name}")
        out[name] = spark.read.parquet(f"{root}/{name}")
    return out


def publish(spark: SparkSession, job: str, report: dict, main: str) -> DataFrame:
    """Write every table of a job's report side by side; return the ``main`` one.

    Profiles, confusion cells, coefficients and search results are written
    next to the job's result in one run folder, so the whole report is
    computed once and kept; non-table entries (fitted models) are skipped.
    Frames the report persisted for its fits (listed under ``cached``) are
    released once everything is written.
    """
    tables = {name: df for name, df in report.items() if isinstance(df, DataFrame)}
    written = persist_outputs(spark, job, tables)[main]
    for cached in report.get("cached", []):
        cached.unpersist()
    return written
