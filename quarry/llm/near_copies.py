"""Near copies: a join on the Jaccard similarity of word shingles by signature trees.

Texts with the same shingles form a class and are compared once. Classes meet
in buckets of a locality-sensitive hash, chosen for the threshold: two classes
just similar enough share none of their 20 buckets with a probability below one
in a million, more similar ones still less. In each bucket a signature tree finds the links: its nodes hold the
OR of their members' token bitmaps and the range of their sizes, and walking
the tree against itself leaves out every pair of nodes whose members cannot
overlap enough. What remains is compared exactly.

A bucket reports only links that join what was apart, never all pairs. A large
bucket is split into parts, and each two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.texts import NOT_SPACE, blocks, find_words, mix, unused_name, word_windows
from quarry.session import job_folder
from quarry.sources.tables import read_table

BANDS, MAX_BAND_SIZE, MAX_MISSED = 20, 8, 1e-6
LEAF, FANOUT = 32, 4
PART_SHINGLES = 500_000
_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, BANDS * MAX_BAND_SIZE, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a text of fewer words is one shingle, an empty one has none."""
    for block in blocks(texts):
        words = find_words(block, NOT_SPACE, lower=True)
        at, hashes = word_windows(words, size)
        bounds = np.searchsorted(at, words.bounds)
        for text in range(len(block.bounds) - 1):
            first, last = words.bounds[text], words.bounds[text + 1]
            if last - first >= size:
                yield np.unique(hashes[bounds[text] : bounds[text + 1]])
            elif last > first:
                whole = np.uint64(last - first)
                for word in words.hashes[first:last]:
                    whole = mix(np.array([whole]))[0] ^ word
                yield np.array([whole], np.uint64)
            else:
                yield np.empty(0, np.uint64)


def band_size(percent: int) -> int:
    """Hashes per band: the most with which similar pairs still meet almost surely."""
    missed = lambda size: (1 - (percent / 100) ** size) ** BANDS
    return max((size for size in range(1, MAX_BAND_SIZE + 1) if missed(size) <= MAX_MISSED), default=1)


def _sketches(size: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = list(shingle_sets(part.column("text"), size))
                counts = np.array([len(found) for found in sets], np.int64)
                every = np.concatenate(sets)
                filled = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[filled]
                prints = np.zeros((2, len(sets)), np.uint64)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                if len(filled):
                    prints[0, filled] = np.add.reduceat(mix(every), starts)
                    prints[1, filled] = np.bitwise_xor.reduceat(mix(every + np.uint64(1)), starts)
                    short = (every >> np.uint64(32)).astype(np.uint32)
                    for band in range(BANDS):
                        key = np.full(len(filled), band, np.uint64)
                        for factor in _FACTORS[band * hashes : (band + 1) * hashes]:
                            key = mix(key) + np.minimum.reduceat(short * factor, starts)
                        bands[filled, band] = mix(key)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"), pa.array(counts), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).reshape(-1)), BANDS).cast(pa.list_(pa.int64())),
                    ],
                    ["key", "n_shingles", "print", "other_print", "bands"],
                )

    return run


@dataclass
class Node:
    """Members of a signature tree's node: OR of their bitmaps, their sizes, and how many tokens share a bit."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    doubled: int
    children: list[Node]


def build_tree(sets: list[np.ndarray]) -> Node:
    """Sets of similar size and content side by side in leaves, joined upwards."""
    sizes = np.array([len(found) for found in sets])
    bits = max(64, 1 << int(4 * sizes.max()).bit_length())
    order = sorted(range(len(sets)), key=lambda member: (len(sets[member]), int(sets[member][0])))
    level = []
    for start in range(0, len(order), LEAF):
        members = np.array(order[start : start + LEAF])
        bitmap, doubled = np.zeros(bits, bool), 0
        for member in members:
            places = np.unique(sets[member] & np.uint64(bits - 1))
            doubled = max(doubled, len(sets[member]) - len(places))
            bitmap[places] = True
        level.append(Node(members, np.packbits(bitmap), int(sizes[members].min()), int(sizes[members].max()), doubled, []))
    while len(level) > 1:
        level = [
            Node(
                np.concatenate([child.members for child in group]), np.bitwise_or.reduce([child.bitmap for child in group]),
                min(child.smallest for child in group), max(child.largest for child in group),
                max(child.doubled for child in group), group,
            )
            for group in (level[start : start + FANOUT] for start in range(0, len(level), FANOUT))
        ]
    return level[0]


def may_link(left: Node, right: Node, percent: int) -> bool:
    """Whether any member of one node could overlap enough with one of the other."""
    if 100 * left.largest < percent * right.smallest or 100 * right.largest < percent * left.smallest:
        return False
    shared = int(np.bitwise_count(left.bitmap & right.bitmap).sum()) + min(left.doubled, right.doubled)
    return (100 + percent) * shared >= percent * (left.smallest + right.smallest)


def tree_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets, as few as are needed to tell which hang together."""
    parent = list(range(len(sets)))

    def root(member: int) -> int:
        while parent[member] != member:
            parent[member] = parent[parent[member]]
            member = parent[member]
        return member

    tokens, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(counts > 1) - 1
    width = int((counts > 1).sum())
    bounds = np.cumsum([0, *map(len, sets)])
    numbers = [common[part[counts[part] > 1]] for part in (index[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))]
    sizes = np.diff(bounds)
    links = []

    def rows(node: Node) -> np.ndarray:
        out = np.zeros((len(node.members), width), np.float32)
        for row, member in enumerate(node.members):
            out[row, numbers[member]] = 1
        return out

    tree = build_tree(sets)
    pairs = [(tree, tree)]
    while pairs:
        left, right = pairs.pop()
        if not may_link(left, right, percent):
            continue
        if left.children or right.children:
            lefts, rights = left.children or [left], right.children or [right]
            pairs += [(a, b) for at, a in enumerate(lefts) for b in (rights[at:] if left is right else rights)]
            continue
        shared = rows(left) @ rows(right).T
        near = (100 + percent) * shared >= percent * (sizes[left.members][:, None] + sizes[right.members])
        for a, b in np.argwhere(near):
            one, other = int(left.members[a]), int(right.members[b])
            if root(one) != root(other):
                parent[root(one)] = root(other)
                links.append((one, other))
    return links


def near_copy_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, percent: int = 90
) -> DataFrame:
    """For each row its key, ``n_shingles`` and ``component_id``.

    Two texts are linked if their distinct shingles overlap by at least
    ``percent`` percent of their union; ``component_id`` is the smallest key
    that can be reached over links. Null and empty texts have no shingles and
    are linked with nothing. Rows that share a key are returned each.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "near-copies")
    source = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    source.mapInArrow(
        _sketches(shingle, band_size(percent)), "key bigint, n_shingles bigint, print bigint, other_print bigint, bands array<bigint>"
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    same = ["n_shingles", "print", "other_print"]

    sketches.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("key").alias("first"), F.first("bands").alias("bands")
    ).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    banded = classes.select("first", "n_shingles", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")).filter("members > 1")
    parts = F.least(F.ceil(F.col("shingles") / PART_SHINGLES), F.col("members")).cast("int")
    own = F.pmod(F.xxhash64("first"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    banded.join(buckets, "band").select("first", "band", own.alias("own"), other.alias("other")).select(
        "first", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")
    ).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.tobytes() for found in shingle_sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sets, pa.binary())], ["first", "shingles"])

    wanted = members.select("first").distinct()
    source.join(wanted, F.col("key") == F.col("first"), "left_semi").dropDuplicates(["key"]).mapInArrow(
        read_sets, "first bigint, shingles binary"
    ).write.parquet(f"{folder}/sets")

    def link(table: pa.Table) -> pa.Table:
        keys = table["first"].to_numpy()
        sets = [np.frombuffer(found.as_py(), np.uint64) for found in table["shingles"]]
        links = np.array(tree_links(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})

    links = members.join(spark.read.parquet(f"{folder}/sets"), "first").groupBy("bucket").applyInArrow(link, "a bigint, b bigint")
    components = connected_components(links)

    joined = classes.drop("bands").join(components, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    return sketches.drop("bands").join(joined, same, "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component of near copies; columns stay as they were.

    A row is told from others by a hash of its key and text, so different texts
    survive when their key is null or repeated; of rows that agree in both, one
    stays. Texts without words are copies of nothing.
    """
    spark = docs.sparkSession
    row = unused_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64(key, text))
    found = near_copy_components(rows, row, text, shingle, percent)
    found.filter(F.col(row) == F.col("component_id")).select(row).distinct().write.parquet(
        path := f"{job_folder(spark, 'kept-documents')}/rows"
    )
    return rows.join(spark.read.parquet(path), row, "left_semi").dropDuplicates([row]).drop(row)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are nearly the same, to keep one of each."""
    return near_copy_components(read_table(spark, root, "documents"))
