"""Periodic runs: stretches of words that repeat with a fixed period, such as a generator stuck in a loop.

Every text is cut into overlapping tiles for each octave of periods (1, 2-3,
4-7, ...): long periods need wide tiles, short ones share tiles of a fixed size,
so even one huge text is spread over many tasks. A tile is solved alone. Within
an octave of periods from S to 2S-1, each S-th word is a boundary, and a run of
four periods holds several boundaries at which the text agrees for S words with
itself one period later: the value of the boundary's Z-function is S or more.
Agreeing boundaries are chained and followed to both ends. What a tile's edge
cuts off is put together afterwards, by text and period.

A text that fits one tile is solved where it is read, so only long texts and the
fragments of their runs are exchanged. Long texts are told apart by two 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.texts import mix, unused_name
from quarry.sources.writer import persist_output

#: A run repeats its period this often at least, and has this many words.
MIN_REPEATS = 4
MIN_WORDS = 6
TILE_WORDS = 1 << 13
BLOCK_WORDS = 1 << 18

TILE_TYPE = "a bigint, b bigint, first bigint, low int, high int, total bigint, words binary"
PIECE_TYPE = "a bigint, b bigint, period bigint, first bigint, last bigint"
RUNS_TYPE = "array<struct<start: bigint, period: bigint, length: bigint>>"


def tile_bounds(total: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles ``(low, high, first, end)`` of a text: octaves of periods and the range of words.

    Neighbours overlap by eight times the octave's shortest period, more than
    a tile needs to see a boundary of every run on either side of its edge.
    """
    if total < MIN_WORDS:
        return
    top = max(total // MIN_REPEATS, 1).bit_length() - 1
    shared = min(top, size.bit_length() - 5)
    for low, high in [(0, shared), *((octave, octave) for octave in range(shared + 1, top + 1))]:
        width, first = max(size, 16 << high), 0
        while True:
            yield low, high, first, min(first + width, total)
            if first + width >= total:
                break
            first += width - (8 << high)


def equal_stretches(words: np.ndarray, low: int, high: int, cut: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches ``[first, last)`` of positions whose word comes again ``period`` words later.

    Covers periods from ``2**low`` to ``2**(high + 1) - 1`` and every stretch of
    three periods, the repeats of a run. With ``cut``, shorter ones that reach an
    edge are returned too, if they hold a boundary. Periods that only repeat a
    shorter one are left out.
    """
    size = len(words)
    window = mix(words.astype(np.uint64) + np.uint64(1))
    reach = np.zeros(size + 1, np.int64)
    found = []
    for octave in range(high + 1):
        step = 1 << octave
        if octave:
            half = step >> 1
            window = mix(window[:-half] * np.uint64(0x9E3779B97F4A7C15) + window[half:])
        if len(window) <= step:
            break
        heads, ahead = window[::step], window[step:]
        whole = len(ahead) // step
        row, column = np.nonzero(ahead[: whole * step].reshape(whole, step) == heads[:whole, None])
        rest = np.flatnonzero(ahead[whole * step :] == heads[whole])
        at = np.concatenate([row, np.full(len(rest), whole)]) * step
        period = np.concatenate([column, rest]) + step
        # A run of a shorter period that covers these words makes this period a multiple of it.
        new = np.maximum.accumulate(reach)[at] < at + step + period
        at, period = at[new], period[new]
        if not len(at):
            continue
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(period) != 0) | (np.diff(at) != step)]))
        ends = np.append(starts[1:], len(at)) - 1
        first, last, period = at[starts], at[ends] + step, period[starts]
        near = cut & ((first < step) | (last + period + step > size))
        likely = near | (last - first + 2 * step > (MIN_REPEATS - 1) * period)
        for a, b, p in zip(first[likely].tolist(), last[likely].tolist(), period[likely].tolist(), strict=True):
            before, after = max(a - step, 0), min(b + step, size - p)
            differ = np.flatnonzero(words[before:a] != words[before + p : a + p])
            a = before + int(differ[-1]) + 1 if len(differ) else before
            differ = np.flatnonzero(words[b:after] != words[b + p : after + p])
            b = b + int(differ[0]) if len(differ) else after
            if b - a >= (MIN_REPEATS - 1) * p or cut and (a == 0 or b + p == size):
                reach[a] = max(reach[a], b + p)
                if octave >= low:
                    found.append((p, a, b))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _make_tiles(tile_words: int):
    return lambda batches: _tiles(batches, tile_words)


def _tiles(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """Tiles of texts that this task has not met before."""
    names = [part.split()[0] for part in TILE_TYPE.split(", ")]
    seen = set()
    for batch in batches:
        rows, size = [], 0
        for a, b, text in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2), strict=True):
            if (a, b) in seen:
                continue
            seen.add((a, b))
            numbers: dict[bytes, int] = {}
            words = (text.as_py() or "").encode().split()
            coded = np.array([numbers.setdefault(word, len(numbers)) for word in words], "<i4")
            for low, high, first, end in tile_bounds(len(words), tile_words):
                rows.append((a, b, first, low, high, len(words), coded[first:end].tobytes()))
                size += end - first
                if size > BLOCK_WORDS:
                    yield _batch(rows, names)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"low": pa.int32(), "high": pa.int32(), "words": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds.get(name, pa.int64())) for name, column in zip(names, columns, strict=True)], names
    )


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal stretches of every tile, counted from the start of the text."""
    names = [part.split()[0] for part in PIECE_TYPE.split(", ")]
    for batch in batches:
        rows = []
        for *tile, words in zip(*(column.to_pylist() for column in batch.columns[:6]), batch.column(6), strict=True):
            a, b, first, low, high, total = tile
            coded = np.frombuffer(words.as_buffer(), "<i4").astype(np.int64)
            for period, start, end in zip(*equal_stretches(coded, low, high, cut=len(coded) < total), strict=True):
                rows.append((a, b, period, first + start, first + end))
        yield _batch(rows, names)


def whole_text_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Runs ``(start, period, length)`` of each text, solved side by side and kept apart by unique numbers."""
    found: list[dict] = [{} for _ in texts]
    bounds = np.cumsum([0, *(len(words) + 1 for words in texts)])
    joined = np.concatenate([np.append(words, -1 - number) for number, words in enumerate(texts)])
    longest = max(len(words) for words in texts)
    top = max(longest // MIN_REPEATS, 1).bit_length() - 1
    for period, first, last in zip(*(part.tolist() for part in equal_stretches(joined, 0, top, cut=False)), strict=True):
        text = int(np.searchsorted(bounds, first, "right")) - 1
        length = last - first + period
        if length >= max(MIN_WORDS, MIN_REPEATS * period):
            place = (first - int(bounds[text]), length)
            found[text][place] = min(period, found[text].get(place, period))
    return [sorted((start, period, length) for (start, length), period in runs.items()) for runs in found]


def _solve_short(text_at: int, schema: StructType):
    """Add the runs of texts of one tile."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, block, size = [], [], 0
            for text in batch.column(text_at):
                numbers: dict[bytes, int] = {}
                words = (text.as_py() or "").encode().split()
                block.append(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
                size += len(words)
                if size > BLOCK_WORDS:
                    runs += whole_text_runs(block)
                    block, size = [], 0
            runs += whole_text_runs(block) if block else []
            made = [[{"start": s, "period": p, "length": n} for s, p, n in found] for found in runs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, kind)], schema.names)

    return run


def text_runs(texts: DataFrame) -> DataFrame:
    """Runs of texts given as ``a``, ``b`` (two hashes) and ``text``: one row ``a, b, runs`` a text that has any."""
    tiles = texts.select("a", "b", "text").mapInArrow(_make_tiles(TILE_WORDS), TILE_TYPE)
    pieces = tiles.repartition("a", "b", "first", "low").mapInArrow(_solve_tiles, PIECE_TYPE).distinct()
    ordered = Window.partitionBy("a", "b", "period").orderBy("first", "last")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("first") > before).cast("int"), F.lit(0))
    stitched = (
        pieces.withColumn("starts", starts)
        .withColumn("stretch", F.sum("starts").over(ordered))
        .groupBy("a", "b", "period", "stretch")
        .agg(F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length"))
        .filter(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period")))
    )
    smallest = stitched.groupBy("a", "b", "start", "length").agg(F.min("period").alias("period"))
    runs = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return smallest.groupBy("a", "b").agg(runs.alias("runs"))


def find_runs(docs: DataFrame, text: str = "text", name: str = "runs") -> DataFrame:
    """All columns of ``docs`` plus every periodic run of its text's words, by start and period.

    Words are separated by ASCII white space and compared exactly. A run is a
    stretch with a smallest period that it repeats four times at least, has six
    words or more, and can't be extended. Null, empty and short texts have an
    empty list; repeated rows each keep their own. The new column gets an
    underscore if ``docs`` has one of its name.
    """
    name, a, b = (unused_name(docs, column) for column in (name, "text_hash_a", "text_hash_b"))
    # A word and the gap after it take two characters at least.
    long = F.coalesce(F.length(text) >= 2 * TILE_WORDS, F.lit(False))
    schema = docs.withColumn(name, F.array().cast(RUNS_TYPE)).schema
    short = docs.filter(~long).mapInArrow(_solve_short(docs.columns.index(text), schema), schema)

    hashed = docs.filter(long).withColumns({a: F.xxhash64(text), b: F.xxhash64(F.lit(1), text)})
    found = text_runs(hashed.select(F.col(a).alias("a"), F.col(b).alias("b"), F.col(text).alias("text")))
    found = persist_output(docs.sparkSession, found, "word-runs", "runs")
    found = found.select(F.col("a").alias(a), F.col("b").alias(b), F.col("runs").alias(name))
    tiled = hashed.join(found, [a, b], "left").select(*docs.columns, F.coalesce(name, F.array().cast(RUNS_TYPE)).alias(name))
    return short.unionAll(tiled)


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", name: str = "collapsed") -> DataFrame:
    """Add ``n_words`` and ``text`` as struct ``name``: the words joined by spaces, each run cut to its first period."""
    name = unused_name(docs, name)
    schema = docs.withColumn(name, F.struct(F.lit(0).cast("bigint").alias("n_words"), F.lit("").alias("text"))).schema
    text_at, runs_at = docs.columns.index(text), docs.columns.index(runs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for value, found in zip(batch.column(text_at), batch.column(runs_at), strict=True):
                words = (value.as_py() or "").encode().split()
                counts.append(len(words))
                if found := found.as_py():
                    depth = np.zeros(len(words) + 1, np.int64)
                    for one in found:
                        depth[one["start"] + one["period"]] += 1
                        depth[one["start"] + one["length"]] -= 1
                    words = [words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                kept.append(b" ".join(words).decode())
            made = pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(kept, pa.string())], ["n_words", "text"])
            yield pa.RecordBatch.from_arrays([*batch.columns, made], schema.names)

    return docs.mapInArrow(run, schema)


def run_summary(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of runs, the one repeated most often, and checksums of runs and collapsed text.

    The run with the greatest length for its period comes first, then the
    earliest, then the shortest period; documents without runs have nulls.
    """
    collapsed = collapse_runs(find_runs(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))))
    rank = F.transform(
        "runs", lambda r: F.struct((r.length / r.period).alias("times"), -r.start, -r.period, r.length.alias("length"), r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return collapsed.withColumn("top", F.array_max(rank).run).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed.text", 256).alias("collapsed_sha256"),
    )
