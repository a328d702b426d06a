"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Patterns are the runs of ten words of the benchmark items (a shorter item is
one pattern). A table tells for each pair of neighbouring words how far the
search may jump: past a pair that no pattern holds it skips almost a whole
pattern. Where the jump is zero, the pair's bucket names the patterns that end
in it, and comparing their words with the text confirms an occurrence.

Patterns are searched for in groups of bounded size, so the tables that are
sent to the executors stay small for any number of items; each group is one
more pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import LETTERS_DIGITS, LOWER, Block, Words, blocks, find_words, mix, unused_name
from quarry.sources.tables import read_table

WINDOW = 10
TABLE_BITS = 16


@dataclass
class Search:
    """Wu-Manber tables for patterns of one length."""

    length: int
    shifts: np.ndarray
    buckets: dict[int, list[int]]
    patterns: list[tuple[bytes, ...]]
    items: list[list[str]]


@dataclass
class PatternGroup:
    """Words to items, for each pattern length, until :meth:`searches` builds the tables."""

    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = field(default_factory=lambda: defaultdict(lambda: defaultdict(set)))
    n_patterns: int = 0

    def add(self, item: str, words: list[bytes], window: int) -> None:
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            self.by_length[size][tuple(words[start : start + size])].add(item)
            self.n_patterns += 1

    def searches(self) -> list[Search]:
        return [_build(length, found) for length, found in sorted(self.by_length.items())]


def _pair_slots(hashes: np.ndarray, length: int) -> np.ndarray:
    """Table slot of the pair of words that ends at each word (of the word alone for patterns of one word)."""
    pairs = hashes.copy()
    if length > 1:
        pairs[1:] = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    return (pairs >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _words_of(texts: list[str]) -> Iterator[tuple[Block, Words]]:
    for block in blocks(pa.array(texts, pa.string())):
        yield block, find_words(block, LETTERS_DIGITS, lower=True)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, ASCII letters and non-ASCII characters, as UTF-8."""
    found = []
    for block, words in _words_of([text or ""]):
        data = LOWER[block.data].tobytes()
        found += [data[start:end] for start, end in zip(words.starts, words.ends, strict=True)]
    return found


def _build(length: int, found: dict[tuple[bytes, ...], set[str]]) -> Search:
    patterns = sorted(found)
    block_words = min(2, length)
    furthest = length - block_words + 1
    shifts = np.full(1 << TABLE_BITS, furthest, np.uint8)
    buckets: dict[int, list[int]] = defaultdict(list)
    for number, pattern in enumerate(patterns):
        (_, words), = _words_of([" ".join(word.decode() for word in pattern)])
        slots = _pair_slots(words.hashes, length)
        for end in range(block_words - 1, length):
            shifts[slots[end]] = min(shifts[slots[end]], length - 1 - end)
        buckets[int(slots[-1])].append(number)
    return Search(length, shifts, dict(buckets), patterns, [sorted(found[pattern]) for pattern in patterns])


def _occurrences(search: Search, block: Block, words: Words) -> Iterator[tuple[int, int]]:
    """(first word, pattern) of every occurrence in the texts of a block."""
    length = search.length
    slots = _pair_slots(words.hashes, length)
    jumps = search.shifts[slots].tobytes()
    data = None
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        at = first + length - 1
        while at < last:
            jump = jumps[at]
            if jump:
                at += jump
                continue
            candidates = search.buckets.get(int(slots[at]))
            if candidates:
                data = LOWER[block.data].tobytes() if data is None else data
                start = at - length + 1
                here = tuple(data[words.starts[k] : words.ends[k]] for k in range(start, at + 1))
                for number in candidates:
                    if search.patterns[number] == here:
                        yield start, number
            at += 1


def _search_texts(texts: pa.Array, searches: list[Search], window: int) -> Iterator[dict]:
    """For each text: its number of words, positions of the words that are hit, the items found, and whether any is a passage."""
    for block in blocks(texts):
        words = find_words(block, LETTERS_DIGITS, lower=True)
        hit: dict[int, set[int]] = defaultdict(set)
        found: dict[int, set[str]] = defaultdict(set)
        counts, passages = np.diff(words.bounds).tolist(), set()
        for search in searches:
            for start, number in _occurrences(search, block, words):
                text = int(np.searchsorted(words.bounds, start, "right")) - 1
                offset = start - int(words.bounds[text])
                hit[text].update(range(offset, offset + search.length))
                found[text].update(search.items[number])
                if search.length in (window, counts[text]):
                    passages.add(text)
        for text, count in enumerate(counts):
            yield {"n_words": count, "hits": sorted(hit.get(text, ())), "items": sorted(found.get(text, ())), "passage": text in passages}


def pattern_groups(
    benchmark: DataFrame, item: str, text: str, window: int, max_patterns: int
) -> Iterator[list[Search]]:
    """Search tables for all items, at most about ``max_patterns`` patterns at a time."""
    group = PatternGroup()
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        group.add(row[0] or "", split_words(row[1]), window)
        if group.n_patterns >= max_patterns:
            yield group.searches()
            group = PatternGroup()
    if group.n_patterns:
        yield group.searches()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW, max_patterns: int = 200_000, name: str = "contamination",
) -> DataFrame:
    """Add a struct with ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted ids found) and ``passage``.

    ``passage`` says that a whole window occurs, or that a shorter item is the whole text.
    Words are compared lower-cased and without punctuation. Null or empty
    texts have no words and are clean; so is everything if the benchmark has
    no words. Repeated items and repeated documents are each reported.
    """
    docs = docs.drop(name)
    part, kept = unused_name(docs, "found"), docs.columns
    out = docs.withColumn(part, F.lit(None).cast("struct<n_words: bigint, hits: array<int>, items: array<string>, passage: boolean>"))
    first = True
    for searches in pattern_groups(benchmark, item, item_text, window, max_patterns):
        out, first = _search(out, text, part, searches, window), False
    if first:
        out = _search(out, text, part, [], window)
    made = F.struct(
        F.col(f"{part}.n_words").alias("n_words"),
        F.size(f"{part}.hits").cast("bigint").alias("n_hit"),
        F.col(f"{part}.items").alias("items"),
        F.col(f"{part}.passage").alias("passage"),
    )
    return out.select(*(F.col(f"`{column}`") for column in kept), made.alias(name))


def _search(docs: DataFrame, text: str, part: str, searches: list[Search], window: int) -> DataFrame:
    """Search for one more group of patterns and merge what it finds into column ``part``."""
    shared = docs.sparkSession.sparkContext.broadcast(searches)
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("passage", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place = batch.schema.names.index(part)
                made = list(_search_texts(batch.column(text), shared.value, window))
                for row, earlier in enumerate(batch.column(place).to_pylist()):
                    if earlier:
                        for key in ("hits", "items"):
                            made[row][key] = sorted({*earlier[key], *made[row][key]})
                        made[row]["passage"] |= earlier["passage"]
                columns = list(batch.columns)
                columns[place] = pa.array(made, kind)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with their columns as they were.

    An item shorter than a window, such as a single word, occurs in many clean
    texts; it counts only where it is the whole text.
    """
    name = unused_name(docs, "contamination")
    return find_contamination(docs, benchmark, text, name=name).filter(~F.col(f"{name}.passage")).drop(name)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words those cover."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )
