"""Hard negatives: for each anchor vector and its nearest vectors of the same label, the nearest of other labels.

Every vector is rounded to integers and stored with its length and its angles
to a few reference directions. Two vectors that lie at angles s and t to one
direction lie at an angle between ``|s - t|`` and ``s + t`` to each other (the
triangle inequality on the sphere), which bounds their inner product from both
sides. Vectors near the same reference are stored side by side in windows, so
the bounds hold for a window at once, and only windows that can hold a score
which matters are multiplied out. Scores are exact integers, so ties are real.

Anchors meet all vectors in blocks: a group holds one block of anchors and one
slice of windows, however many vectors share a label or a place. The work is
anchors times vectors at worst, as vectors without any structure allow no bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import job_folder

REFERENCES = 16
WINDOW_ROWS = 256
SLICE_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 15
CHUNK_ANCHORS = 256
#: Widens angles (radians) and, as a share of both lengths, scores beyond any rounding of doubles.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9

ROW_TYPE = "id bigint, label bigint, anchor boolean, near int, angle double, vector binary"
WINDOW_TYPE = (
    "slice bigint, ids binary, labels binary, vectors binary, low binary, high binary, shortest double, longest double"
)
PAIR_TYPE = "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint"
NO_SCORE = np.iinfo(np.int64).min


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in columns.split(", "))])


@dataclass
class Vectors:
    """Integer vectors with their lengths and angles to the reference directions."""

    rows: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray


def measure(rows: np.ndarray, references: np.ndarray) -> Vectors:
    """Lengths and angles; a zero vector counts as lying at a right angle to everything."""
    size = min(rows.shape[1], references.shape[1])
    values = rows.astype(np.float64)
    lengths = np.linalg.norm(values, axis=1)
    cosines = values[:, :size] @ references[:, :size].T / np.maximum(lengths, 1e-300)[:, None]
    return Vectors(rows, lengths, np.arccos(np.clip(cosines, -1, 1)))


def score_bounds(anchors: Vectors, window: dict) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each anchor with any vector of a window.

    ``low`` and ``high`` are the window's extreme angles to each reference,
    ``shortest`` and ``longest`` its extreme lengths.
    """
    low, high = np.frombuffer(window["low"]), np.frombuffer(window["high"])
    apart = np.maximum(low - anchors.angles, anchors.angles - high).max(axis=1) - ANGLE_SLACK
    around = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1) + ANGLE_SLACK
    most, least = np.cos(np.maximum(apart, 0)), np.cos(np.minimum(around, np.pi))
    slack = SCORE_SLACK * anchors.lengths * window["longest"] + 1
    least = least * np.where(least < 0, window["longest"], window["shortest"]) * anchors.lengths
    most = most * np.where(most > 0, window["longest"], window["shortest"]) * anchors.lengths
    return least - slack, most + slack


def integer_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is used where every partial sum is a whole number it can hold."""
    size = min(left.shape[1], right.shape[1])
    left, right = left[:, :size], right[:, :size]
    top = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * max(size, 1)
    if top < 1 << 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _pack(rows: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, which the first byte tells."""
    top = int(np.abs(rows).max(initial=0))
    width = 2 if top < 1 << 15 else 4 if top < 1 << 31 else 8
    return bytes([width]) + rows.astype(f"<i{width}").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).astype(np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """List rows as a matrix; shorter lists are filled with zeros, and nulls become NaN."""
    sizes = np.array([len(row) if row.is_valid else 0 for row in vectors], np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out[sizes == 0] = np.nan
    return out


def _round_rows(scale: float, references: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(3))
            if not values.size:
                continue
            good = np.flatnonzero(np.isfinite(values).all(axis=1))
            rows = np.floor(values[good] * scale).astype(np.int64)
            found = measure(rows, references)
            near = found.angles.argmin(axis=1).astype(np.int32)
            kept = batch.take(pa.array(good))
            columns = [*kept.columns[:3], pa.array(near), pa.array(found.angles.min(axis=1))]
            packed = pa.array([_pack(row) for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, packed], _arrow_schema(ROW_TYPE).names)

    return run


def _rows(column: pa.Array) -> np.ndarray:
    """Packed vectors as one matrix."""
    parts = [_unpack(value.as_py()) for value in column]
    out = np.zeros((len(parts), max(map(len, parts), default=0)), np.int64)
    for at, part in enumerate(parts):
        out[at, : len(part)] = part
    return out


def _make_windows(slices: int, references: np.ndarray):
    """Windows of neighbouring rows, dealt over the slices in turn; a row that repeats the one before is left out."""
    schema = _arrow_schema(WINDOW_TYPE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, before = TaskContext.get().partitionId(), None
        for batch in batches:
            ids = batch.column(0).to_numpy()
            new = np.append(ids[:1] != before, ids[1:] != ids[:-1])
            before = ids[-1] if len(ids) else before
            batch, made = batch.take(pa.array(np.flatnonzero(new))), []
            for first in range(0, batch.num_rows, WINDOW_ROWS):
                part = batch.slice(first, WINDOW_ROWS)
                found = measure(_rows(part.column(5)), references)
                made.append(
                    {
                        "slice": number % slices,
                        "ids": part.column(0).to_numpy().tobytes(),
                        "labels": part.column(1).to_numpy().tobytes(),
                        "vectors": _pack(found.rows),
                        "low": found.angles.min(axis=0).tobytes(),
                        "high": found.angles.max(axis=0).tobytes(),
                        "shortest": float(found.lengths.min()),
                        "longest": float(found.lengths.max()),
                    }
                )
                number += 1
            yield pa.RecordBatch.from_pylist(made, schema)

    return run


class NearestSame:
    """The best rows of the anchor's own label. What has been found so far tells which windows can add to it."""

    def __init__(self, chunk: pa.Table, count: int):
        self.ids, self.labels = (chunk[name].to_numpy() for name in ("id", "label"))
        self.count = count
        self.found = np.full((len(self.ids), count), NO_SCORE)

    def needed(self) -> tuple[np.ndarray, np.ndarray]:
        return self.found.min(axis=1), np.full(len(self.ids), np.inf)

    def see(self, meets: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        same = (labels == self.labels[meets, None]) & (ids != self.ids[meets, None])
        both = np.concatenate([self.found[meets], np.where(same, scores, NO_SCORE)], axis=1)
        self.found[meets] = np.partition(both, -self.count, axis=1)[:, -self.count :]

    def pick(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        for anchor, label, row, least in zip(self.ids, self.labels, scores, self.found.min(axis=1), strict=True):
            fit = np.flatnonzero((row >= least) & (row > NO_SCORE) & (labels == label) & (ids != anchor))
            for at in fit[np.lexsort((ids[fit], -row[fit]))[: self.count]]:
                yield anchor, None, None, ids[at], row[at]


class NearestOther:
    """The best rows of other labels that score as high as a positive at most, and at least a share of it."""

    def __init__(self, chunk: pa.Table, count: int, share: int):
        self.ids, self.labels = (chunk[name].to_numpy() for name in ("id", "label"))
        self.positives = chunk["positives"].to_pylist()
        self.count, self.share = count, share
        tops = [[one["score"] for one in found] for found in self.positives]
        self.least = np.array([-(-share * min(top) // 100) for top in tops])
        self.most = np.array([max(top) for top in tops])

    def needed(self) -> tuple[np.ndarray, np.ndarray]:
        return self.least, self.most

    def see(self, meets: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Earlier windows don't change what is needed."""

    def pick(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        for at, row in enumerate(scores):
            fit = np.flatnonzero((row >= self.least[at]) & (row <= self.most[at]) & (labels != self.labels[at]))
            fit = fit[np.lexsort((ids[fit], -row[fit]))]
            for one in self.positives[at]:
                below = np.searchsorted(-row[fit], -one["score"])
                for other in fit[below : below + self.count]:
                    if 100 * int(row[other]) >= self.share * one["score"]:
                        yield self.ids[at], one["id"], one["score"], ids[other], row[other]


def _compare(references: np.ndarray, search):
    """Score a block of anchors against a slice of windows, leaving out windows whose bounds miss what is needed."""
    schema = _arrow_schema(PAIR_TYPE)

    def run(windows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        parts = windows.to_pylist() if anchors.num_rows else []
        for first in range(0, anchors.num_rows if parts else 0, CHUNK_ANCHORS):
            chunk = anchors.slice(first, CHUNK_ANCHORS)
            found, wanted = measure(_rows(chunk["vector"].combine_chunks()), references), search(chunk)
            bounds = [score_bounds(found, part) for part in parts]
            seen = []
            for at in sorted(range(len(parts)), key=lambda at: -bounds[at][1].sum()):
                low, high = wanted.needed()
                meets = np.flatnonzero((bounds[at][1] >= low) & (bounds[at][0] <= high))
                if len(meets):
                    ids, labels = (np.frombuffer(parts[at][name], np.int64) for name in ("ids", "labels"))
                    scores = np.full((chunk.num_rows, len(ids)), NO_SCORE)
                    scores[meets] = integer_scores(found.rows[meets], _unpack(parts[at]["vectors"]).reshape(len(ids), -1))
                    wanted.see(meets, scores[meets], ids, labels)
                    seen.append((scores, ids, labels))
            if seen:
                scores, ids, labels = (np.concatenate(parts_, axis=-1) for parts_ in zip(*seen, strict=True))
                rows += wanted.pick(scores, ids, labels)
        columns = zip(*rows, strict=True) if rows else [()] * len(schema)
        return pa.Table.from_arrays([pa.array(column, pa.int64()) for column in columns], schema=schema)

    return run


def reference_directions(vectors: DataFrame, scale: float, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors to measure angles from: ``count`` rows in the order of a hash. They affect speed, never results."""
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(count).select("id", "label", "anchor", "vector").toArrow()
    rows = _matrix(chosen["vector"].combine_chunks()) if chosen.num_rows else np.zeros((0, 0))
    rows = np.floor(rows[np.isfinite(rows).all(axis=1)] * scale)
    rows = rows[np.abs(rows).sum(axis=1) > 0] if rows.size else np.ones((1, 1))
    rows = rows if len(rows) else np.ones((1, 1))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 5, share: int = 80, scale: float = 256.0,
) -> DataFrame:
    """Rows ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` tells which rows are anchors. Components are multiplied by
    ``scale`` and rounded down; a score is the inner product of two such
    vectors, and among equal scores the smaller id comes first. An anchor's
    positives are its ``positives`` best rows of the same label; a positive's
    negatives are the best rows of other labels that score at most as high and
    at least ``share`` percent of it. Rows with a null label or vector, or with a
    null or non-finite component, take no part. Ids are 64-bit numbers; exact
    repeats of a row count once. A shorter vector is filled with zeros. Scores must
    fit 64 bits.
    Anchors without positives, and positives without negatives, have no row.
    """
    spark = vectors.sparkSession
    folder = job_folder(spark, "hard-negatives")
    plain = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0)).select(
        F.col(key).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector).alias("vector")
    )
    references = reference_directions(plain, scale)
    plain.mapInArrow(_round_rows(scale, references), ROW_TYPE).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    total, queries = rows.agg(F.count("*"), F.count_if("anchor")).first()
    slices, blocks = -(-total // SLICE_ROWS) or 1, -(-queries // BLOCK_ANCHORS) or 1

    near = rows.repartitionByRange("near", "angle", "id").sortWithinPartitions("near", "angle", "id")
    near.mapInArrow(_make_windows(slices, references), WINDOW_TYPE).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = rows.filter("anchor").select("id", "label", "vector").dropDuplicates(["id"])

    def meet(queries: DataFrame, search) -> DataFrame:
        dealt = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            "slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint")))
        )
        both = windows.groupBy("slice", "block").cogroup(dealt.groupBy("slice", "block"))
        return both.applyInArrow(_compare(references, search), PAIR_TYPE)

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    same = meet(asked, lambda chunk: NearestSame(chunk, positives)).withColumn("rank", F.row_number().over(order))
    best = same.filter(F.col("rank") <= positives).groupBy(F.col("anchor").alias("id"))
    asked.join(best.agg(F.collect_list(F.struct("id", "score")).alias("positives")), "id").write.parquet(f"{folder}/positives")

    other = meet(spark.read.parquet(f"{folder}/positives"), lambda chunk: NearestOther(chunk, negatives, share))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return (
        other.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= negatives)
        .select(
            F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
            F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        )
    )
