"""Principal components of wide, sparse feature vectors without a dense covariance.

Spark's ``PCA`` forms the full covariance matrix (features x features) and
decomposes it on the driver, which is memory- and time-bound for thousands
of hashed text features.  Here the rows are read once, for the sums of
products of the features that occur together; that table stays distributed
and stops growing once all pairs have been seen.  The top ``k`` components
come from a block Krylov method: every step multiplies the centred covariance
by a (features x (k + oversample)) block in one pass over the table, and only
such blocks (a few MB each) are orthonormalised on the driver.  Rows stay
sparse throughout and are centred implicitly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.models import keep_for_fits


@dataclass
class Components:
    """Fitted principal components (columns of ``loadings``) and their variances."""

    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> float:
        return float(self.variances.sum() / self.total_variance) if self.total_variance > 0 else 0.0


def _row_vectors(values) -> tuple[np.ndarray, np.ndarray] | None:
    """(indices, values) of an ML vector as delivered to pandas."""
    if values is None:
        return None
    if values["type"] == 0:
        return np.asarray(values["indices"], dtype=np.int64), np.asarray(values["values"], dtype=float)
    v = np.asarray(values["values"], dtype=float)
    idx = np.nonzero(v)[0]
    return idx, v[idx]


def _pair_sums(rows: list[tuple[np.ndarray, np.ndarray]], n: int, most: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """Sums of x_i x_j over some non-empty sparse rows, each pair of slots once a row; at most about ``most`` pairs at a time."""
    at = np.concatenate([indices for indices, _ in rows])
    values = np.concatenate([values for _, values in rows])
    lengths = np.array([len(indices) for indices, _ in rows])
    partners = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(at))  # a slot pairs with itself and the later ones of its row
    upto = np.cumsum(partners)
    first = 0
    while first < len(at):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + most)))
        count = partners[first:last]
        left = np.repeat(np.arange(first, last), count)
        right = left + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        pairs, place = np.unique(at[left] * n + at[right], return_inverse=True)
        sums = np.bincount(place, values[left] * values[right])
        yield pd.DataFrame({"i": (pairs // n).astype("int32"), "j": (pairs % n).astype("int32"), "total": sums})
        first = last


def _gram_rows(df: DataFrame, column: str, n: int) -> DataFrame:
    """X^T X as one row per slot ``i`` with its non-zero entries; its size depends on the slots, not on the rows of ``df``."""

    def partial(batches):
        for pdf in batches:
            rows = [row for row in map(_row_vectors, pdf[column]) if row is not None and len(row[0])]
            if rows:
                yield from _pair_sums(rows, n)

    parts = df.select(column).mapInPandas(partial, "i int, j int, total double")
    sums = parts.groupBy("i", "j").agg(F.sum("total").alias("total"))
    mirrored = sums.where("i <> j").select(F.col("j").alias("i"), F.col("i").alias("j"), "total")
    entries = sums.unionByName(mirrored).groupBy("i").agg(F.collect_list(F.struct("j", "total")).alias("entries"))
    return entries.select("i", F.col("entries.j").alias("at"), F.col("entries.total").alias("totals"))


def _gram_block(gram: DataFrame, block: np.ndarray, piece: int = 256) -> np.ndarray:
    """X^T X B as (features x block width), from the rows of X^T X."""
    shared = gram.sparkSession.sparkContext.broadcast(block)

    def product(batches):
        for pdf in batches:
            for first in range(0, len(pdf), piece):
                some = pdf.iloc[first : first + piece]
                dense = np.zeros((len(some), len(shared.value)))
                for row, at, totals in zip(dense, some["at"], some["totals"]):
                    row[at] = totals
                yield pd.DataFrame({"i": some["i"], "part": list(dense @ shared.value)})

    out = np.zeros_like(block)
    for r in gram.mapInPandas(product, "i int, part array<double>").collect():
        out[r.i] = r.part
    shared.unpersist()
    return out


def fit_components(
    df: DataFrame, column: str, k: int, oversample: int = 10, tolerance: float = 1e-6, seed: int = 7
) -> Components:
    """Top ``k`` principal components of the (implicitly centred) vectors in ``column``.

    Passes go on until every component is an eigenvector of the covariance up
    to a remainder of ``tolerance`` times the largest variance.  Each pass adds
    a block of directions, so they end at the latest when all are covered.
    """
    stats = df.select(
        Summarizer.metrics("mean", "variance", "count").summary(F.col(column)).alias("s")
    ).first()["s"]
    mean = stats["mean"].toArray()
    total = float(stats["variance"].toArray().sum())
    m = int(stats["count"])
    n = mean.shape[0]
    gram = keep_for_fits(_gram_rows(df, column, n))

    def cov_times(block: np.ndarray) -> np.ndarray:
        g = _gram_block(gram, block)
        return (g - m * np.outer(mean, mean @ block)) / max(m - 1, 1)

    block, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((n, min(n, k + oversample))))
    basis, images = np.empty((n, 0)), np.empty((n, 0))
    while True:
        image = cov_times(block)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        projected = basis.T @ images
        vals, vecs = np.linalg.eigh((projected + projected.T) / 2)
        order = np.argsort(vals)[::-1][:k]
        vals, vecs = vals[order], vecs[:, order]
        loadings = basis @ vecs
        remainder = np.linalg.norm(images @ vecs - loadings * vals, axis=0).max()
        if remainder <= tolerance * vals[0] or basis.shape[1] == n:
            break
        image = image - basis @ (basis.T @ image)
        directions, sizes, _ = np.linalg.svd(image - basis @ (basis.T @ image), full_matrices=False)
        block = directions[:, sizes > 1e-10 * vals[0]][:, : n - basis.shape[1]]
        if not block.shape[1]:
            break
        block, _ = np.linalg.qr(block - basis @ (basis.T @ block))
    gram.unpersist()
    signs = np.sign(loadings[np.argmax(np.abs(loadings), axis=0), np.arange(loadings.shape[1])])
    loadings = loadings * np.where(signs == 0, 1.0, signs)
    return Components(mean, loadings, np.maximum(vals, 0.0), total)


def project(df: DataFrame, column: str, comps: Components, output: str = "features") -> DataFrame:
    """Centred projection (x - mean) . loadings of each row, as an ML vector column.

    All other columns are kept.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((comps.loadings, comps.mean @ comps.loadings))
    keep = [c for c in df.columns if c != column]
    schema = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != column
    )
    schema = (schema + ", " if schema else "") + "_proj array<double>"

    def apply(batches):
        loadings, offset = shared.value
        for pdf in batches:
            out = []
            for v in pdf[column]:
                rv = _row_vectors(v)
                if rv is None:
                    out.append(None)
                    continue
                idx, val = rv
                out.append((val @ loadings[idx]) - offset)
            res = pdf[keep].copy()
            res["_proj"] = out
            yield res

    projected = df.mapInPandas(apply, schema)
    return projected.withColumn(output, array_to_vector("_proj")).drop("_proj")
