"""Reproducible splits and samples.

Splits are decided by ``unit_hash(seed, key)`` so membership depends only on
the seed and the row key: it is the same on one partition or a thousand, on
a retry after a lost executor, and in SQL.  Exact per-class shares need
ranks within each class; they are computed over hash buckets so that a
class holding most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import unit_hash


def hash_split(
    df: DataFrame,
    key: str,
    seed: str,
    weights: Sequence[float] = (0.7, 0.3),
    names: Sequence[str] = ("train", "test"),
    u_col: str | None = None,
) -> DataFrame:
    """Label each row with a split name by its hash against cumulative weights."""
    total = float(sum(weights))
    u = unit_hash(seed, key)
    out = df.withColumn("_u", u)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(F.col("_u") < F.lit(bound), F.lit(name)).otherwise(expr)
    out = out.withColumn("split", expr)
    return out.withColumnRenamed("_u", u_col) if u_col else out.drop("_u")


def split_parts(df: DataFrame, key: str, seed: str, train_share: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """(train, test) DataFrames of a two-way hash split."""
    u = unit_hash(seed, key)
    return df.where(u < F.lit(train_share)), df.where(u >= F.lit(train_share))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    seed: str,
    train_share: float = 0.8,
    buckets: int | None = None,
) -> DataFrame:
    """Exact per-label shares: within each label, rows ordered by (u(seed, key), key);
    the first floor(share * n + 0.5) are 'train', the rest 'test'.

    The hash is uniform, so ``floor(u * buckets)`` cuts every label into
    buckets of similar size (by default four per shuffle partition, so the
    bucket size follows the cluster's sizing).  Ranks are a running count inside a bucket plus
    the bucket's offset (from a table of labels x buckets rows), so no task
    ever holds a whole label.
    """
    if not buckets:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
        buckets = max(64, 4 * partitions)
    u = unit_hash(seed, key)
    keyed = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        label,
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(label)).alias("_n"),
    )
    inner = Window.partitionBy(label, "_b").orderBy("_u", key)
    ranked = keyed.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(inner)
    )
    cut = F.floor(F.col("_n") * F.lit(train_share) + F.lit(0.5))
    return ranked.withColumn("split", F.when(F.col("_rank") <= cut, "train").otherwise("test")).drop(
        "_u", "_b", "_off", "_n", "_rank"
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement).

    ``df`` must be read straight from Parquet files: a row is drawn by a hash
    of the seed, its file's name and its place in that file, so the sample is
    the same however the scan is split.  Exact repeats are separate records
    and are decided independently.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return df.where(F.shiftrightunsigned(place, 11) / float(1 << 53) < fraction)
