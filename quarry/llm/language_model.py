"""Language-model scores from a weighted backoff automaton.

Texts are read as symbols: lower-cased words, one space between them, one end
mark. N-grams of up to six symbols, counted over all training texts and
smoothed by interpolation with the shorter context, become the states of an
automaton: a state knows the symbols that have followed it and passes every
other symbol on along its failure arc, weighted so that probabilities add up
to one. Every n-gram of the training texts counts, however rare.

Only states of up to two symbols, of which there are no more than the alphabet
allows, are gathered and sent to every task. All longer states stay in a
distributed table. Texts are put into chunks; each chunk gets the states and
arcs that its own texts need. An arc that no training text holds is replaced by
its way over the failure arcs. Then every text is walked once from left to
right, from state to state, adding up the costs of the arcs taken.

Next to it stands a plain word-frequency score. Its vocabulary is treated
alike: each chunk gets back only the counts of its own words.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import LOWER, NOT_SPACE, mix, span_hashes
from quarry.session import job_folder
from quarry.sources.tables import read_table

#: Symbols of the longest n-grams, and of those whose states every task holds.
ORDER, SHORT = 6, 3
END, SPACE = 10, 32
CHUNK_BYTES = 24 << 20
#: N-grams (or words) of all chunks that are weighted together, on average.
GROUP = 1_000_000
#: Symbols that one lane of a walk reads.
LANE = 256
ALPHA = 0.1

_SYMBOLS = LOWER.copy()
_SYMBOLS[~NOT_SPACE] = SPACE
_SYMBOLS[255] = END

CHUNK_SCHEMA = """chunk bigint, blocks array<struct<size: int, data: binary, keys: array<bigint>, held: array<boolean>>>,
    n_trained bigint, n_words int, words binary, word_counts binary, n_grams int, grams binary, gram_counts binary,
    short_grams array<bigint>, short_counts array<bigint>"""
_LISTS = {"keys": "array<bigint>", "held": "array<boolean>"}
#: The context before a text: end marks only.
_START = np.uint64(sum(END << (8 * place) for place in range(ORDER - 1)))


def symbols(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, the symbols of all its texts, and where each text starts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    marked = pc.binary_join_element_wise(texts, pa.scalar(b"\xff", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    for first, data in _binary_blocks(marked):
        read = _SYMBOLS[data]
        follows_word = np.zeros(len(read), bool)
        follows_word[1:] = (read[:-1] != SPACE) & (read[:-1] != END)
        read = read[(read != SPACE) | follows_word]
        last = np.zeros(len(read), bool)
        last[:-1] = (read[:-1] == SPACE) & (read[1:] == END)
        read = read[~last]
        ends = np.flatnonzero(read == END)
        yield first, read, np.concatenate([[0], ends[:-1] + 1])


def _binary_blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray]]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]]
        first = last


def symbol_ngrams(read: np.ndarray) -> np.ndarray:
    """For each symbol, the last six symbols up to it as one number; before a text stand end marks."""
    padded = np.concatenate([np.full(ORDER - 1, END, np.uint8), read, np.zeros(8 - ORDER, np.uint8)])
    grams = np.ndarray((len(read),), ">u8", padded, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (8 - ORDER))
    ends = np.flatnonzero(read[:-1] == END)
    marks = sum(END << (8 * place) for place in range(ORDER))
    for after in range(1, ORDER):
        at = ends + after
        at = at[at < len(read)]
        own = (1 << (8 * after)) - 1
        fresh = grams[at] & np.uint64(own) | np.uint64(marks & ~own)
        grams[at] = np.where(_text_number(ends, at) == _text_number(ends, at - after + 1), fresh, grams[at])
    return grams


def _text_number(ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(ends, at)


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _suffixes(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` symbols of each n-gram."""
    return grams & np.uint64((1 << (8 * size)) - 1)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return _add_up(*map(np.concatenate, zip(*parts, strict=True)))


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpack(packed: pa.Scalar, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), size * np.dtype(kind).itemsize, "zstd"), kind)


def _pack_sorted(values: np.ndarray) -> bytes:
    """Sorted n-grams or word hashes as the differences between them."""
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(packed: pa.Scalar, size: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, size, np.uint64), dtype=np.uint64)


def _count(values: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, and how often each occurs where ``counted``."""
    coded = pa.array(values).dictionary_encode()
    index = coded.indices.to_numpy()
    return coded.dictionary.to_numpy(), np.bincount(index[counted], minlength=len(coded.dictionary))


def _find_tokens(read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word."""
    inside = np.concatenate([[False], (read != SPACE) & (read != END), [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    return starts, span_hashes(read, starts, ends)


_CHUNK_TYPE = pa.schema([
    ("chunk", pa.int64()),
    ("blocks", pa.list_(pa.struct([
        ("size", pa.int32()), ("data", pa.binary()), ("keys", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
    ]))),
    ("n_trained", pa.int64()), ("n_words", pa.int32()), ("words", pa.binary()), ("word_counts", pa.binary()),
    ("n_grams", pa.int32()), ("grams", pa.binary()), ("gram_counts", pa.binary()),
    ("short_grams", pa.list_(pa.int64())), ("short_counts", pa.list_(pa.int64())),
])


def _make_chunk(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(rows).combine_chunks()
    texts, held, keys = table["text"].combine_chunks(), table["held"].to_numpy(), table["key"].to_pylist()
    parts, words, grams = [], [], []
    for first, read, starts in symbols(texts):
        lengths = np.diff(np.append(starts, len(read)))
        own = slice(first, first + len(starts))
        trained = np.repeat(~held[own], lengths)
        at, hashes = _find_tokens(read)
        words.append(_count(hashes, trained[at]))
        grams.append(_count(symbol_ngrams(read), trained))
        parts.append({"size": len(read), "data": _pack(read), "keys": keys[own], "held": held[own].tolist()})
        if len(grams) == 8:
            words, grams = [_merge(words)], [_merge(grams)]
    (words, counts), (grams, gram_counts) = _merge(words), _merge(grams)
    short_grams, short_counts = _add_up(_suffixes(grams, SHORT), gram_counts)
    row = {
        "chunk": uuid.uuid4().int >> 65,
        "blocks": parts,
        "n_trained": int(counts.sum()),
        "n_words": len(words),
        "words": _pack_sorted(words),
        "word_counts": _pack(counts.astype(np.int32)),
        "n_grams": len(grams),
        "grams": _pack_sorted(grams),
        "gram_counts": _pack(gram_counts.astype(np.int32)),
        "short_grams": short_grams.view(np.int64),
        "short_counts": short_counts,
    }
    return pa.RecordBatch.from_pylist([row], _CHUNK_TYPE)


def _make_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        start = 0
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).cumsum()
        while start < batch.num_rows:
            before = lengths[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(lengths, before + CHUNK_BYTES - size, "right")))
            rows.append(batch.slice(start, stop - start))
            size += int(lengths[stop - 1] - before)
            start = stop
            if size >= CHUNK_BYTES or start < batch.num_rows:
                yield _make_chunk(rows)
                rows, size = [], 0
    if rows:
        yield _make_chunk(rows)


@dataclass
class BackoffAutomaton:
    """``moves[state, symbol]`` is the next state, ``costs[state, symbol]`` the symbol's log10 probability."""

    symbol_class: np.ndarray
    moves: np.ndarray
    costs: np.ndarray

    def last_costs(self, grams: np.ndarray, size: int) -> np.ndarray:
        """Log10 probability of the last symbol of each n-gram, after reading the ``size - 1`` before it."""
        state = np.zeros(len(grams), np.int32)
        for place in range(size - 1, -1, -1):
            symbol = self.symbol_class[(grams >> np.uint64(8 * place) & np.uint64(255)).astype(np.int64)]
            if place:
                state = self.moves[state, symbol]
        return self.costs[state, symbol]


def build_automaton(contexts: list[tuple[int, int, int, int, list[tuple[int, int]]]]) -> BackoffAutomaton:
    """From rows (context length, context, followers seen, distinct followers, [(symbol, count)])."""
    contexts = sorted(contexts, key=lambda row: row[:2])
    seen = sorted({symbol for *_, arcs in contexts for symbol, _ in arcs} | {END})
    symbol_class = np.full(256, len(seen), np.int32)
    symbol_class[seen] = np.arange(len(seen))
    rare = max(1, 256 - len(seen))
    width = len(seen) + 1
    weight = np.ones(width)
    weight[-1] = rare
    number = {(0, 0): 0} | {row[:2]: place + 1 for place, row in enumerate(contexts) if row[0]}
    states = len(contexts) + 1
    chances, moves = np.full((states, width), 1 / 256), np.zeros((states, width), np.int32)
    for length, context, total, kinds, arcs in contexts:
        state = number[length, context]
        lower = chances[0] if not length else None
        if length:
            shorter = number.get((length - 1, context & ((1 << (8 * (length - 1))) - 1)), 0)
            lower, moves[state] = chances[shorter], moves[shorter]
        at = symbol_class[[symbol for symbol, _ in arcs]]
        own = (np.array([count for _, count in arcs]) + kinds * lower[at]) / (total + kinds)
        rest, lower_rest = 1 - own.sum(), (lower * weight).sum() - lower[at].sum()
        row = lower * (max(rest, 0.0) / lower_rest if lower_rest > 1e-12 else 0.0)
        row[at] = own
        chances[state] = np.maximum(row, 1e-12)
        for length_after in ([length + 1] if length < ORDER - 1 else []):
            for symbol, _ in arcs:
                longer = number.get((length_after, context << 8 | symbol))
                if longer is not None:
                    moves[state, symbol_class[symbol]] = longer
    marks = [number.get((length, sum(END << (8 * place) for place in range(length)))) for length in range(ORDER)]
    start = next(state for state in reversed(marks) if state is not None)
    moves[:, symbol_class[END]] = start
    return BackoffAutomaton(symbol_class, moves, np.log10(chances).astype(np.float32))


def fit_automaton(grams: DataFrame) -> BackoffAutomaton:
    """Build the automaton of short states from counts of three-symbol grams (columns ``gram``, ``count``)."""
    rows = []
    for order in range(1, SHORT + 1):
        shorter = grams.groupBy((F.col("gram").bitwiseAND(F.lit((1 << (8 * order)) - 1))).alias("gram")).agg(
            F.sum("count").alias("count")
        )
        found = shorter.groupBy(F.shiftright("gram", 8).alias("context")).agg(
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.collect_list(F.struct(F.col("gram").bitwiseAND(F.lit(255)), "count")).alias("arcs"),
        )
        rows += [(order - 1, row.context, row.total, row.kinds, [tuple(arc) for arc in row.arcs]) for row in found.collect()]
    return build_automaton(rows)


def arc_chances(grams: np.ndarray, counts: np.ndarray, automaton: BackoffAutomaton) -> np.ndarray:
    """Probability of the last symbol of each six-symbol gram, given those before it.

    ``grams`` are sorted and distinct, and include all that share their third to
    fifth symbol with one of them. A count of 0 stands for a gram to be scored
    that no training text holds.
    """
    levels = [(grams, counts)]
    for order in range(ORDER - 1, SHORT, -1):
        levels.append(_add_up(_suffixes(levels[-1][0], order), levels[-1][1]))
    shorter, chances = None, None
    for order, (found, times) in zip(range(SHORT + 1, ORDER + 1), reversed(levels), strict=True):
        if shorter is None:
            lower = 10.0 ** automaton.last_costs(found, SHORT)
        else:
            lower = chances[np.searchsorted(shorter, _suffixes(found, order - 1))]
        context = found >> np.uint64(8)
        new = np.concatenate([[True], context[1:] != context[:-1]])
        starts, state = np.flatnonzero(new), np.cumsum(new) - 1
        total, kinds = np.add.reduceat(times, starts)[state], np.add.reduceat((times > 0).astype(np.int64), starts)[state]
        shorter, chances = found, np.where(total > 0, (times + kinds * lower) / np.maximum(total + kinds, 1), lower)
    return chances


def _groups_of(grams: np.ndarray, groups: int) -> np.ndarray:
    """Group of each n-gram, by its third to fifth symbol, which all its longer contexts share."""
    return (mix(_suffixes(grams >> np.uint64(8), SHORT)) % np.uint64(groups)).astype(np.int64)


def _word_groups(words: np.ndarray, groups: int) -> np.ndarray:
    """Group of each word, by the range its hash lies in; sorted words stay in order."""
    return ((words >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _deal(groups: int, group_of: Callable[[np.ndarray, int], np.ndarray]):
    """Cut what each chunk counted (chunk, size, sorted values, counts) into one piece for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, size, values, counts in zip(*batch.columns, strict=True):
                values, counts = _unpack_sorted(values, size.as_py()), _unpack(counts, size.as_py(), np.int32)
                group = group_of(values, groups)
                order = np.argsort(group, kind="stable")
                values, counts, group = values[order], counts[order], group[order]
                starts = np.flatnonzero(np.diff(group, prepend=-1))
                spans = [slice(*ends) for ends in zip(starts, [*starts[1:], len(group)], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([chunk.as_py()] * len(spans), pa.int64()),
                        pa.array(group[starts].astype(np.int32)),
                        pa.array([span.stop - span.start for span in spans], pa.int32()),
                        pa.array([_pack_sorted(values[span]) for span in spans], pa.binary()),
                        pa.array([_pack(counts[span]) for span in spans], pa.binary()),
                    ],
                    ["chunk", "part", "size", "values", "counts"],
                )

    return run


def _read_group(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """What each chunk holds of a group; all its distinct values, and how often training texts hold them."""
    sizes = table["size"].to_pylist()
    values = [_unpack_sorted(part, size) for part, size in zip(table["values"], sizes, strict=True)]
    counts = np.concatenate([_unpack(part, size, np.int32) for part, size in zip(table["counts"], sizes, strict=True)])
    return values, *_add_up(np.concatenate(values), counts.astype(np.int64))


def _answer(table: pa.Table, answers: list[np.ndarray], kinds: int) -> pa.Table:
    return pa.table({
        "chunk": table["chunk"],
        "part": table["part"],
        "size": table["size"],
        "data": pa.array(map(_pack, answers), pa.binary()),
        "kinds": pa.array([kinds] + [0] * (len(answers) - 1), pa.int64()),
    })


def _arc_costs(shared):
    """For the n-grams that each chunk has in a group: the log10 probabilities, in the same order."""

    def weigh(table: pa.Table) -> pa.Table:
        grams, found, times = _read_group(table)
        costs = np.log10(arc_chances(found, times, shared.value)).astype(np.float32)
        return _answer(table, [costs[np.searchsorted(found, part)] for part in grams], int((times > 0).sum()))

    return weigh


def _total_counts(table: pa.Table) -> pa.Table:
    """For the words that each chunk has in a group: their counts in all training texts, in the same order."""
    words, found, times = _read_group(table)
    return _answer(table, [times[np.searchsorted(found, part)] for part in words], int((times > 0).sum()))


class ChunkAutomaton:
    """The states and arcs that the texts of one chunk need.

    A state is a context of five symbols; its arcs lie side by side. Which
    symbols have an arc is kept as bits, so the arc of a symbol is found by
    counting the bits before it.
    """

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        contexts = grams >> np.uint64(8)
        new = np.diff(contexts, prepend=~np.uint64(0)) != 0
        self.contexts, state = contexts[new], np.cumsum(new) - 1
        self.costs = costs
        after = np.where(grams & np.uint64(255) == END, _START, _suffixes(grams, ORDER - 1))
        self.next_state = self.find(after)
        symbol = grams & np.uint64(255)
        slot = state * 4 + (symbol >> np.uint64(6)).astype(np.int64)
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        self.bits, self.first = np.zeros(4 * len(self.contexts), np.uint64), np.zeros(4 * len(self.contexts), np.int32)
        self.bits[slot[starts]] = np.bitwise_or.reduceat(np.uint64(1) << (symbol & np.uint64(63)), starts)
        self.first[slot[starts]] = starts

    def find(self, contexts: np.ndarray) -> np.ndarray:
        """Number of the state of each context."""
        return np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1).astype(np.int32)

    def walk(self, read: np.ndarray) -> np.ndarray:
        """Cost of each symbol of texts that lie side by side, read from left to right.

        An end mark leads back to the start state. Lanes of equal length are
        walked together: five symbols lead to the same state from anywhere, so
        those before a lane tell where it begins.
        """
        lanes = -(-len(read) // LANE)
        padded = np.full(5 + lanes * LANE, END, np.uint8)
        padded[5 : 5 + len(read)] = read
        context = np.full(lanes, _START)
        for back in range(5):
            symbol = padded[back : back + lanes * LANE : LANE].astype(np.uint64)
            context = np.where(symbol == END, _START, _suffixes(context << np.uint64(8) | symbol, ORDER - 1))
        state = self.find(context)
        steps = np.ascontiguousarray(padded[5:].reshape(lanes, LANE).T)
        quarter, before = steps >> 6, (np.uint64(1) << (np.arange(64, dtype=np.uint64))) - np.uint64(1)
        out = np.empty((LANE, lanes), np.float32)
        for step in range(LANE):
            slot = state.astype(np.int64) * 4 + quarter[step]
            arc = self.first[slot] + np.bitwise_count(self.bits[slot] & before[steps[step] & 63])
            out[step], state = self.costs[arc], self.next_state[arc]
        return out.T.reshape(-1)[: len(read)]


def _score_chunks(total: int, kinds: int, texts: int, groups: int):
    floor = total + ALPHA * (kinds + 1)
    end = np.log10((texts + ALPHA) / floor)

    def score(table: pa.Table) -> pa.Table:
        pieces = defaultdict(list)
        for row, kind in enumerate(table["kind"].to_pylist()):
            pieces[kind].append((table["part"][row].as_py(), table["size"][row].as_py(), row))
        of = lambda kind, read: [read(table["data"][row], size) for _, size, row in sorted(pieces[kind])]
        (grams,), (words,) = of("grams", _unpack_sorted), of("words", _unpack_sorted)
        costs = np.empty(len(grams), np.float32)
        costs[np.argsort(_groups_of(grams, groups), kind="stable")] = np.concatenate(
            of("costs", lambda data, size: _unpack(data, size, np.float32))
        )
        counts = np.concatenate([np.empty(0, np.int64), *of("counts", lambda data, size: _unpack(data, size, np.int64))])
        logs = np.log10((counts + ALPHA) / floor)
        automaton, scored = ChunkAutomaton(grams, costs), []
        for _, size, row in pieces["texts"]:
            read = _unpack(table["data"][row], size, np.uint8)
            ends = np.flatnonzero(read == END)
            at, hashes = _find_tokens(read)
            place, bounds = np.searchsorted(words, hashes), np.searchsorted(at, ends)
            by_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds], prepend=0)
            scored.append(pa.table({
                "key": table["keys"][row].values,
                "held_out": table["held"][row].values,
                "n_tokens": np.diff(bounds, prepend=0) + 1,
                "n_known": by_text(counts[place] > 0).astype(np.int64) + (texts > 0),
                "base_score": by_text(logs[place]) + end,
                "score": np.add.reduceat(automaton.walk(read), np.append(0, ends[:-1] + 1), dtype=np.float64),
            }))
        return pa.concat_tables(scored)

    return score


def language_model_scores(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text, learning from nine tenths of them.

    Texts whose key's CRC-32 is divisible by 10 are held out of training. For
    each row: ``held_out``; ``n_tokens``, words plus one end mark; ``n_known``,
    tokens seen in training; ``train_tokens``; ``base_score``, the smoothed
    word-frequency log10 probability; and ``score``, that of the automaton.
    Null texts count as empty; a null key is never held out; repeated rows are
    all counted and all scored. Keys are whole numbers. Other columns are not
    returned.
    """
    spark = docs.sparkSession
    held = F.coalesce(F.crc32(F.col(key).cast("string")) % 10 == 0, F.lit(False))
    folder = job_folder(spark, "language-model")
    docs.select(F.col(key).cast("bigint").alias("key"), held.alias("held"), F.col(text).alias("text")).mapInArrow(
        _make_chunks, CHUNK_SCHEMA
    ).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")

    chunks.select(F.inline(F.arrays_zip("short_grams", "short_counts")).alias("gram", "count")).filter("count > 0").groupBy(
        "gram"
    ).agg(F.sum("count").alias("count")).write.parquet(f"{folder}/short-grams")
    automaton = spark.sparkContext.broadcast(fit_automaton(spark.read.parquet(f"{folder}/short-grams")))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    in_training = F.aggregate("blocks", F.lit(0), lambda sum, block: sum + F.size(F.filter(block["held"], lambda held: ~held)))
    texts, trained, words, grams = chunks.agg(total(in_training), total("n_trained"), total("n_words"), total("n_grams")).first()
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), grams // GROUP)
    word_groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), words // GROUP)
    dealt = "chunk bigint, part int, size int, values binary, counts binary"
    answered = "chunk bigint, part int, size int, data binary, kinds bigint"
    costs = (
        chunks.select("chunk", "n_grams", "grams", "gram_counts")
        .mapInArrow(_deal(groups, _groups_of), dealt)
        .groupBy("part")
        .applyInArrow(_arc_costs(automaton), answered)
    )
    chunks.select("chunk", "n_words", "words", "word_counts").mapInArrow(_deal(word_groups, _word_groups), dealt).groupBy(
        "part"
    ).applyInArrow(_total_counts, answered).write.option("compression", "none").parquet(f"{folder}/word-counts")
    counts = spark.read.parquet(f"{folder}/word-counts")
    kinds = counts.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]

    def pieces(kind: str, rows: DataFrame, size: str = "size", data: str = "data", part: str = "part") -> DataFrame:
        found = {"chunk": F.col("chunk"), "kind": F.lit(kind), "part": F.expr(part), "size": F.col(size), "data": F.col(data)}
        lists = {name: F.col(name) if name in rows.columns else F.lit(None).cast(of) for name, of in _LISTS.items()}
        return rows.select(*(column.alias(name) for name, column in (found | lists).items()))

    every = (
        pieces("texts", chunks.select("chunk", F.inline("blocks")), part="0")
        .unionByName(pieces("grams", chunks.select("chunk", "n_grams", "grams"), "n_grams", "grams", "0"))
        .unionByName(pieces("words", chunks.select("chunk", "n_words", "words"), "n_words", "words", "0"))
        .unionByName(pieces("costs", costs))
        .unionByName(pieces("counts", counts))
    )
    return (
        every.groupBy("chunk")
        .applyInArrow(
            _score_chunks(trained + texts, kinds + (texts > 0), texts, groups),
            "key bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double",
        )
        .select(
            F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(trained + texts).cast("bigint").alias("train_tokens"),
            "base_score", "score",
        )
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model of the corpus, to rank or filter by fluency."""
    return language_model_scores(read_table(spark, root, "documents"))
