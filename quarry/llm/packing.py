"""Training sequences without padding: every document is cut into pieces whose lengths are powers of two.

A document of 5,000 tokens becomes pieces of 2048, 2048, 512, 256, 128 and 8
tokens, the binary digits of its length. Each piece is a sequence of its own,
so no sequence mixes documents and none needs padding. Pieces of equal length
are stored together, one folder a length, so that a trainer fills its batches
from one bucket at a time.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType
from tokenizers import Tokenizer

from quarry.session import job_folder
from quarry.sources.tables import read_table

#: A space between two visible characters, where byte-level pre-tokenizers always start a new word.
_CUT = re.compile(r" (?<=\S )(?=\S)")
BLOCK_CHARS = 1 << 22
KNOWN_WORDS = 1 << 19
#: Longer words, such as whole texts in scripts without spaces, are not remembered.
LONGEST_KNOWN = 64
OUTPUT_PIECES = 1024

#: How byte-level tokenizers write bytes as characters: visible ones as themselves, the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {byte: 256 + at for at, byte in enumerate(byte for byte in range(256) if byte not in _VISIBLE)}
_SPACE = chr(_BYTE_CHARACTERS[32])

#: White space of one byte, bytes that may end a visible character, and white space of two and of three bytes.
_BLANK = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
_INK = (np.arange(256) > 32) & (np.arange(256) != 127)
_WIDE_BLANKS = [[int.from_bytes(chr(at).encode()) for at in span if chr(at).isspace()] for span in (range(128, 2048), range(2048, 55296))]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text where white space follows a visible character, and a new word always starts."""
    starts = np.flatnonzero(_BLANK[data[1:]] & _INK[data[:-1]]) + 1
    wide = np.flatnonzero(data[starts - 1] > 127)
    last, before, first = (data[starts[wide] - back].astype(np.int32) for back in (1, 2, 3))
    two, three = _WIDE_BLANKS
    blank = np.isin(before << 8 | last, two) | np.isin(first << 16 | before << 8 | last, three)
    return np.delete(starts, wide[blank])


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Each distinct word of a block of texts is looked up once, and one met before isn't encoded again.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        #: Ids of words with the white space before them.
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each whole text, in order. Texts are read in blocks of about four million characters."""
        block, chars = [], 0
        for text in texts:
            if chars + len(text) > BLOCK_CHARS:
                yield from self._block(block)
                block, chars = [], 0
            if len(text) > BLOCK_CHARS:
                yield b"".join([ids for part in self._parts(text) for ids in self._block([part])])
            else:
                block.append(text)
                chars += len(text)
        yield from self._block(block)

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while cut := _CUT.search(text, start + BLOCK_CHARS):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        column = pa.array(texts, pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[: len(texts) + 1] if texts else np.zeros(1, np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[: ends[-1]]
        if not len(data):
            yield from [b""] * len(texts)
            return
        cuts = np.zeros(len(data) + 1, bool)
        cuts[word_starts(data)] = cuts[ends] = True
        starts = np.flatnonzero(cuts)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), column.buffers()[2]).dictionary_encode()
        known, distinct = self.known, words.dictionary.to_numpy(zero_copy_only=False)
        ids = [known.get(word) or self._learn(word) for word in distinct]
        if len(known) > KNOWN_WORDS:
            self.known = {word: found for word, found in zip(distinct, ids, strict=True) if len(word) <= LONGEST_KNOWN}
        found = pa.array(ids, pa.large_binary()).take(words.indices)
        places = np.frombuffer(found.buffers()[1], np.int64)[np.searchsorted(starts, ends)].tolist()
        tokens = found.buffers()[2].to_pybytes()
        for first, last in zip(places[:-1], places[1:], strict=True):
            yield tokens[first:last]

    def _learn(self, word: str) -> bytes:
        """Ids of a new word. A line break before it and stops after it are tokens of their own."""
        known = self.known
        letters = word[1:] if word[0] == " " else word
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):
            # Latin letters need no further splitting.
            spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            tokens = self.model.tokenize(spelled if letters is word else _SPACE + spelled)
            ids = array("I", [token.id for token in tokens]).tobytes()
        elif word[0] == "\n" and len(word) > 1 and not word[1].isspace():
            ids = (known.get("\n") or self._learn("\n")) + (known.get(word[1:]) or self._learn(word[1:]))
        elif (stem := letters.rstrip(".,;:!?")) != letters and stem.isalpha():
            at = len(stem) - len(letters)
            ids = (known.get(word[:at]) or self._learn(word[:at])) + (known.get(word[at:]) or self._learn(word[at:]))
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_KNOWN:
            known[word] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def binary_lengths(total: int, longest: int) -> Iterator[int]:
    """As many pieces of ``longest`` as fit, then the binary digits of the rest, largest first."""
    for _ in range(total // longest):
        yield longest
    for digit in reversed(range(longest.bit_length() - 1)):
        if total >> digit & 1:
            yield 1 << digit


def split_documents(
    docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", longest: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row a piece: ``document`` (its key), ``start``, ``length``, ``document_tokens`` and ``tokens``.

    ``definition`` is the text of a tokenizer file with a byte-level
    pre-tokenizer, ``longest`` a power of two. Every document ends with
    ``end_id``; a null or empty text consists of that token alone. Keys may be
    null or repeat; other columns are left out, whatever their names. ``tokens``
    holds little-endian unsigned 32-bit ids.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    document = docs.schema[key]
    schema = StructType().add("document", document.dataType)
    for name in ("start", "length", "document_tokens"):
        schema.add(name, LongType())
    schema.add("tokens", BinaryType())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)

        def pack(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
            source, start, length, total, tokens = zip(*rows, strict=True)
            columns = [pa.array(part, pa.int64()) for part in (start, length, total)]
            keys = batch.column(0).take(pa.array(source, pa.int64()))
            return pa.RecordBatch.from_arrays([keys, *columns, pa.array(tokens, pa.binary())], schema.names)

        for batch in batches:
            rows = []
            texts = (value.as_py() or "" for value in batch.column(1))
            for source, found in enumerate(encoder.encode(texts)):
                ids = found + end
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, longest):
                    rows.append((source, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                    if len(rows) == OUTPUT_PIECES:
                        yield pack(batch, rows)
                        rows = []
            if rows:
                yield pack(batch, rows)

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)


def write_length_buckets(pieces: DataFrame, folder: str, longest: int = 2048) -> DataFrame:
    """Store pieces by length and number them; returns the stored table with ``sequence_id``.

    A bucket is spread over as many tasks as its pieces are long, so the tokens
    are dealt evenly and short pieces don't end up in many small files. The
    numbers are stored with the pieces and never change afterwards.
    """
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.greatest(F.ceil(F.col("length") * tasks / longest), F.lit(1))
    dealt = pieces.repartition("length", F.pmod(F.xxhash64("document", "start"), shares))
    numbered = dealt.withColumn("sequence_id", F.monotonically_increasing_id())
    # Ids leave half of their bytes empty, which only a compression by frequency makes use of.
    numbered.write.partitionBy("length").option("compression", "zstd").parquet(folder)
    schema = StructType([field for field in pieces.schema if field.name != "length"])
    schema.add("sequence_id", LongType()).add("length", LongType())
    return pieces.sparkSession.read.schema(schema).parquet(folder)


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens; one row a piece, with a checksum of its ids."""
    pieces = split_documents(read_table(spark, root, "documents"), read_definition())
    stored = write_length_buckets(pieces, job_folder(spark, "sequences"))
    return stored.select(
        F.col("document").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"),
        F.col("document_tokens").alias("doc_tokens"), "sequence_id", F.lit(0).cast("bigint").alias("offset"),
    )
