"""Words of many texts at once: numpy over the UTF-8 bytes of Arrow batches.

A batch is walked in blocks of whole texts of about a megabyte, so memory does
not depend on the batch or on how long most texts are; a longer text forms a
block of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Digits, ASCII letters and every byte of a non-ASCII character.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Block:
    """Whole texts side by side: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


@dataclass
class Words:
    """Words of a block; text i has the words ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string array into blocks of whole texts of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte string ``data[start:end]``, equal in every process."""
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts]
    return mix(spans + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def find_words(block: Block, member: np.ndarray, lower: bool) -> Words:
    """Maximal runs of ``member`` bytes inside each text, hashed after optional ASCII lower-casing."""
    data, bounds = block.data, block.bounds
    inside = member[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = bounds[1:] > bounds[:-1]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(LOWER[data] if lower else data, starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of ``size`` words that lie in one text."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = words.hashes[:count].copy()
    for step in range(1, size):
        hashes = hashes * np.uint64(_BASE) + words.hashes[step : step + count]
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count]
    whole = np.flatnonzero(np.arange(count) + size <= ends)
    return whole, mix(hashes[whole])


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column is called so (ignoring case)."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def append_results(
    docs: DataFrame, text: str, name: str, fields: StructType, compute: Callable[[pa.Array], pa.StructArray]
) -> DataFrame:
    """Add one struct column that ``compute`` makes from a batch of texts; all other columns stay."""
    schema = StructType([*docs.schema.fields]).add(name, fields)
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = compute(batch.column(position))
                yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, name])

    return docs.mapInArrow(run, schema)
