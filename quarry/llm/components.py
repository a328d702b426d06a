"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import job_folder


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """From links (``a``, ``b``) to (``node``, ``component``), the smallest node each can reach.

    Every round ties each node's neighbours to the smallest of them, first
    among larger and then among smaller neighbours, which turns any component
    into a star in a few rounds. Each round is written to the shared folder, so
    lost executors cost one round at most. Nodes without links are not listed.
    """
    spark = links.sparkSession
    folder = job_folder(spark, "components")
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().write.parquet(
        f"{folder}/links"
    )
    edges = spark.read.parquet(f"{folder}/links")
    before = None
    for turn in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        tied.filter("a <> b").distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
    raise RuntimeError(f"links did not settle in {max_rounds} rounds")
