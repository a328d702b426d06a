"""Removal of long byte strings that occur more than once in a corpus.

A distributed merge sort over suffixes finds where texts may repeat. To keep it
small, only the suffixes at anchors are sorted: in every 400-byte string the
position with the smallest hash of the bytes that follow. Equal strings have
their anchor in the same place, so no repeat is missed. Tasks sort their
suffixes into runs and exchange them front-coded, that is without the prefix
each shares with the one before. Loser trees merge the runs, using those known
common prefixes so that no byte of them is compared again.

Anchors with a repeated suffix are then checked exactly: all 400-byte strings
around them are counted by their hashes, so a passage may be in any number of
texts without one task having to hold them all.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from quarry.llm.texts import mix, span_hashes
from quarry.session import job_folder
from quarry.sources.tables import read_table

#: Bytes hashed to choose an anchor, and bytes of each suffix that are sorted.
CORE, SUFFIX = 160, 64
#: Contexts whose strings are hashed at a time.
PIECE = 5_000
#: Bytes of contexts for each group of hashes that are compared together.
GROUP_BYTES = 8 << 20

RUN_SCHEMA = "bucket int, shared binary, rests binary, times binary, rows binary, places binary"


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, and the first and end start of the strings that each anchors."""
    strings = len(data) - length + 1
    if strings <= 0:
        return (np.empty(0, np.int64),) * 3
    core = min(CORE, length)
    starts = np.arange(len(data) - core + 1)
    order = span_hashes(data, starts, starts + core) >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
    width = length - core + 1
    padded = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(order)] = order
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(back[:strings], ahead[width - 1 : width - 1 + strings]) & np.uint64((1 << 32) - 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first].astype(np.int64), first, np.append(first[1:], strings)


def encode_run(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Front-code sorted distinct suffixes: length shared with the one before, and the remaining bytes."""
    table = suffixes.view(np.uint8).reshape(len(suffixes), -1)
    shared = np.zeros(len(table), np.uint8)
    shared[1:] = np.argmax(table[1:] != table[:-1], axis=1)
    return shared, table[np.arange(table.shape[1]) >= shared[:, None]]


def decode_run(shared: bytes, rests: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """(length shared with the suffix before, suffix)."""
    suffix, at = b"", 0
    for common in shared:
        suffix = suffix[:common] + rests[at : at + size - common]
        at += size - common
        yield common, suffix


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bool]]:
    """(run, whether its next suffix equals the one merged before) in sorted order.

    Each run's head carries the length it shares with the last suffix merged.
    Of two heads the one that shares more comes first; only if they share the
    same length are bytes compared, and only those after it.
    """
    count = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * count
    common = [0] * count
    for run, entries in enumerate(runs):
        common[run], heads[run] = next(entries, (0, None))

    def beats(one: int, other: int) -> bool:
        """Whether ``one`` comes first; the later one learns what it shares with the earlier."""
        left, right = heads[one], heads[other]
        if left is None or right is None:
            return right is None
        if common[one] != common[other]:
            return common[one] > common[other]
        at, end = common[one], len(left)
        if left == right:
            common[other] = end
            return True
        while left[at] == right[at]:
            at += 1
        first = left[at] < right[at]
        common[other if first else one] = at
        return first

    losers = [0] * count

    def play(node: int) -> int:
        if node >= count:
            return node - count
        one, other = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (one, other) if beats(one, other) else (other, one)
        return winner

    winner, size = play(1), 0
    while heads[winner] is not None:
        size = len(heads[winner])
        yield winner, common[winner] == size
        common[winner], heads[winner] = next(runs[winner], (0, None))
        node = (winner + count) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def _sorted_runs(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes, rows, places = [], [], []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)
                anchors, _, _ = find_anchors(data, length)
                if len(anchors):
                    size = min(SUFFIX, length)
                    suffixes.append(data[anchors[:, None] + np.arange(size)])
                    rows.append(np.full(len(anchors), row))
                    places.append(anchors)
            if not suffixes:
                continue
            table, row, place = np.concatenate(suffixes), np.concatenate(rows), np.concatenate(places)
            heads = np.ascontiguousarray(table[:, :8]).view(np.uint64).reshape(-1)
            bucket = (mix(heads) % np.uint64(buckets)).astype(np.int64)
            whole = np.ascontiguousarray(table).view(f"S{table.shape[1]}").reshape(-1)
            order = np.lexsort((whole, bucket))
            whole, bucket, row, place = whole[order], bucket[order], row[order], place[order]
            new = np.flatnonzero(np.concatenate([[True], (whole[1:] != whole[:-1]) | (bucket[1:] != bucket[:-1])]))
            times = np.diff(np.append(new, len(whole)))
            cuts = np.flatnonzero(np.concatenate([[True], np.diff(bucket[new]) != 0, [True]]))
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                shared, rests = encode_run(whole[new[first:last]])
                span = slice(new[first], new[last] if last < len(new) else len(whole))
                made = [shared, rests, times[first:last].astype(np.int32), row[span], place[span].astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(bucket[new[first]])], pa.int32()), *(pa.array([part.tobytes()], pa.binary()) for part in made)],
                    ["bucket", "shared", "rests", "times", "rows", "places"],
                )

    return run


def _repeated_anchors(size: int):
    def merge(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(part.as_py(), kind) for part in table[name]]
        times, rows, places = read("times", np.int32), read("rows", np.int64), read("places", np.int64)
        ends = [np.cumsum(part) for part in times]
        runs = [decode_run(a.as_py(), b.as_py(), size) for a, b in zip(table["shared"], table["rests"], strict=True)]
        at = [0] * len(runs)
        repeated = [part > 1 for part in times]
        before = (0, 0)
        for run, same in merge_runs(runs):
            if same:
                repeated[run][at[run]] = repeated[before[0]][before[1]] = True
            before = (run, at[run])
            at[run] += 1
        found = [np.repeat(part, count) for part, count in zip(repeated, times, strict=True)]
        assert all(len(part) == end[-1] for part, end in zip(found, ends, strict=True))
        return pa.table({
            "row": np.concatenate([part[keep] for part, keep in zip(rows, found, strict=True)]),
            "place": np.concatenate([part[keep] for part, keep in zip(places, found, strict=True)]),
        })

    return merge


def _contexts(length: int):
    """Around each repeated anchor, the bytes of all strings it anchors; each distinct one once per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent: set[int] = set()
            for row, text, places in zip(batch.column("row"), batch.column("text"), batch.column("places"), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                anchors, first, end = find_anchors(data, length)
                kept = np.isin(anchors, places.values.to_numpy())
                anchors, first, end = anchors[kept], first[kept], end[kept]
                context = span_hashes(data, first, end + length - 1) ^ (anchors - first).astype(np.uint64)
                core = span_hashes(data, anchors, anchors + min(CORE, length))
                raw, texts = data.tobytes(), []
                for value, start, stop in zip(context.tolist(), first.tolist(), end.tolist(), strict=True):
                    texts.append(None if value in sent else raw[start : stop + length - 1])
                    sent.add(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()] * len(first), pa.int64()), pa.array(first), pa.array(context.view(np.int64)), pa.array(core.view(np.int64)), pa.array(texts, pa.binary())],
                    ["row", "first", "context", "core", "bytes"],
                )

    return run


def _join_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of up to ``PIECE`` contexts in one row."""
    for whole in batches:
        for first in range(0, whole.num_rows, PIECE):
            part = whole.slice(first, PIECE)
            one = lambda values: pa.array([values], pa.list_(pa.int64()))
            texts = part.column("bytes").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), one(part.column("context")), one(part.column("copies")), one([len(text) for text in texts]), pa.array([b"".join(texts)], pa.binary())],
                ["piece", "contexts", "copies", "sizes", "bytes"],
            )


def _piece_strings(sizes: pa.Scalar, data: pa.Scalar, length: int) -> tuple[np.ndarray, ...]:
    """Context number and start of each string of a piece, the sorted distinct hashes, and which one each string has."""
    sizes = sizes.values.to_numpy()
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(sizes) - sizes, counts) + start
    return owner, start, *np.unique(span_hashes(np.frombuffer(data.as_buffer(), np.uint8), at, at + length), return_inverse=True)


def _deal_hashes(length: int, groups: int):
    """Each distinct hash of a piece once, in groups by range, and whether the piece itself repeats it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, copies, sizes, data in zip(*(batch.column(name) for name in ("piece", "copies", "sizes", "bytes")), strict=True):
                owner, _, hashes, index = _piece_strings(sizes, data, length)
                many = np.bincount(index, copies.values.to_numpy()[owner]) > 1
                group = ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
                cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
                spans = [slice(*ends) for ends in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([piece.as_py()] * len(spans), pa.int64()), pa.array(group[cuts[:-1]]), *(pa.array([values[span].tobytes() for span in spans], pa.binary()) for values in (hashes, many))],
                    ["piece", "group", "hashes", "many"],
                )

    return run


def _find_repeats(table: pa.Table) -> pa.Table:
    """For the hashes that each piece has in a group: whether the corpus repeats them, in the same order."""
    parts = [np.frombuffer(part.as_buffer(), np.uint64) for part in table["hashes"]]
    many = np.concatenate([np.frombuffer(part.as_buffer(), bool) for part in table["many"]])
    _, index, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    repeated = (times > 1) | (np.bincount(index, many) > 0)
    flags = np.split(repeated[index], np.cumsum([len(part) for part in parts])[:-1])
    return pa.table({"piece": table["piece"], "group": table["group"], "many": pa.array([part.tobytes() for part in flags], pa.binary())})


def _repeated_ranges(length: int):
    """Ranges of starts in each context whose strings the corpus repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contexts, sizes, data, found in zip(*(batch.column(name) for name in ("contexts", "sizes", "bytes", "found")), strict=True):
                owner, start, _, index = _piece_strings(sizes, data, length)
                parts = sorted((part["group"], part["many"]) for part in found.as_py())
                repeated = np.frombuffer(b"".join(part for _, part in parts), bool)[index]
                owner, start = owner[repeated], start[repeated]
                runs = np.flatnonzero(np.concatenate([[len(owner) > 0], (np.diff(start) != 1) | (np.diff(owner) != 0)]))
                ends = start[runs] + np.diff(np.append(runs, len(owner)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(contexts.values.to_numpy()[owner[runs]]), pa.array(start[runs]), pa.array(ends)], ["context", "begin", "end"]
                )

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, copies, found in zip(batch.column("text"), batch.column("copies"), batch.column("found"), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                if len(data) >= length and copies.as_py() > 1:
                    edges[0], edges[-1] = 1, -1
                elif found.is_valid:
                    np.add.at(edges, found.values.field("begin").to_numpy(), 1)
                    np.add.at(edges, found.values.field("end").to_numpy() + length - 1, -1)
                cut = np.cumsum(edges[:-1]) > 0
                spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
                made.append((len(data), int(cut.sum()), spans, data[~cut].tobytes()))
            size, removed, spans, kept = zip(*made, strict=True) if made else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(part, pa.int64()) for part in (size, removed, spans)), pa.array(kept, pa.binary()), pa.array([hashlib.sha256(part).hexdigest() for part in kept], pa.string())],
                ["key", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    Returns for each row its key, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept`` (the remaining bytes) and their SHA-256.
    Strings are judged on the input, so all their occurrences go. Null texts
    are empty; shorter texts stay whole. Repeated rows count as copies.
    ``length`` must be at least 8.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "repeated-passages")
    source = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    same = [F.xxhash64("text").alias("print"), F.crc32(F.col("text").cast("binary")).alias("check"), F.octet_length("text").alias("size")]
    source.filter(F.octet_length("text") >= length).select("row", *same).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    classes = prints.groupBy("print", "check", "size").agg(F.count("*").alias("copies"), F.min("row").alias("chosen"))
    prints.join(classes, ["print", "check", "size"]).groupBy("row").agg(
        F.max("copies").alias("copies"), F.max((F.col("row") == F.col("chosen")).cast("int")).alias("chosen")
    ).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")

    anchors = (
        source.select("row", "text").mapInArrow(_sorted_runs(length, buckets), RUN_SCHEMA)
        .groupBy("bucket").applyInArrow(_repeated_anchors(min(SUFFIX, length)), "row bigint, place bigint")
        .join(copies.filter("chosen = 1").select("row"), "row", "left_semi")
        .groupBy("row").agg(F.collect_set("place").alias("places"))
    )
    source.select("row", "text").dropDuplicates(["row"]).join(anchors, "row").mapInArrow(
        _contexts(length), "row bigint, first bigint, context bigint, core bigint, bytes binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")

    distinct = contexts.groupBy("context", "core").agg(F.count("*").alias("copies"), F.max("bytes").alias("bytes"))
    distinct.mapInArrow(
        _join_contexts, "piece bigint, contexts array<bigint>, copies array<bigint>, sizes array<bigint>, bytes binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    size = pieces.agg(F.coalesce(F.sum(F.octet_length("bytes")), F.lit(0))).first()[0]
    repeats = (
        pieces.mapInArrow(_deal_hashes(length, max(buckets, size // GROUP_BYTES)), "piece bigint, group int, hashes binary, many binary")
        .groupBy("group").applyInArrow(_find_repeats, "piece bigint, group int, many binary")
        .groupBy("piece").agg(F.collect_list(F.struct("group", "many")).alias("found"))
    )
    found = pieces.join(repeats, "piece").select("contexts", "sizes", "bytes", "found").mapInArrow(
        _repeated_ranges(length), "context bigint, begin bigint, end bigint"
    )
    place = lambda name: (F.col("first") + F.col(name)).alias(name)
    cuts = contexts.select("row", "first", "context").join(found, "context").groupBy("row").agg(
        F.collect_list(F.struct(place("begin"), place("end"))).alias("found")
    )
    made = docs.select(F.col(key).alias("key")).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        made = made.add(name, LongType())
    made = made.add("kept", BinaryType()).add("kept_sha256", StringType())
    return (
        source.join(copies.select("row", "copies").join(cuts, "row", "left"), "row", "left")
        .select("key", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "found")
        .mapInArrow(_cut(length), made)
        .withColumnRenamed("key", key)
    )


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of passages that the corpus holds more than once."""
    return remove_repeated_passages(read_table(spark, root, "documents")).drop("kept")
