"""Learned quality rules: an ordered list of readable threshold conjunctions.

Text statistics are computed for every document. Sequential covering then
learns, from labelled documents, conjunctions such as
``symbols_per_word > 0.8 AND mean_word_length > 6`` that single out bad text:
each rule is grown on two thirds of the labelled rows, cut back on the rest,
and kept only if it is precise there. The list becomes one Spark conditional
expression, so judging a corpus is a plain column computation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quarry.llm.texts import (
    LETTERS_DIGITS, NOT_SPACE, append_results, blocks, find_words, mix, span_hashes, unused_name, word_windows,
)
from quarry.sources.tables import read_table

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks",
)
STATISTICS_TYPE = StructType()
for _name in STATISTICS:
    STATISTICS_TYPE.add(_name, LongType())

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
DIGITS = np.isin(np.arange(256), np.arange(48, 58))
MARKS = ~LETTERS_DIGITS & NOT_SPACE
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(keys, again) if len(again) else np.zeros(len(keys), bool)


def _statistics(texts: pa.Array) -> pa.StructArray:
    parts = []
    for block in blocks(texts):
        data, bounds = block.data, block.bounds
        words = find_words(block, NOT_SPACE, lower=False)
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])[bounds])

        at, hashes = word_windows(words, REPEAT_WINDOW)
        text_of_word = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
        twice = at[_repeated(hashes ^ mix(text_of_word[at].astype(np.uint64) + np.uint64(1)))]
        covered = np.zeros(len(words.starts), bool)
        for step in range(REPEAT_WINDOW):
            covered[twice + step] = True

        breaks = np.flatnonzero(data == 10)
        filled = bounds[:-1][bounds[1:] > bounds[:-1]]
        starts = np.union1d(filled, breaks + 1)
        starts = starts[starts < len(data)]
        text_of_line = np.searchsorted(bounds, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), bounds[text_of_line + 1])
        ends = np.where((ends > starts) & (data[np.maximum(ends, 1) - 1] == 10), ends - 1, ends)
        worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends, text_of_line = starts[worded], ends[worded], text_of_line[worded]
        keys = span_hashes(data, starts, ends) ^ mix(text_of_line.astype(np.uint64) + np.uint64(1))
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        size = len(bounds) - 1

        parts.append(np.stack([
            np.diff(words.bounds),
            count(NOT_SPACE[data] & ((data & 0xC0) != 0x80)),
            count(SYMBOLS[data]),
            np.bincount(text_of_line[~first], minlength=size),
            np.bincount(text_of_word[covered], minlength=size),
            np.bincount(text_of_line, minlength=size),
            count(UPPER[data]),
            count(DIGITS[data]),
            count(MARKS[data]),
        ]))
    table = np.concatenate(parts, axis=1).astype(np.int64)
    return pa.StructArray.from_arrays([pa.array(row) for row in table], names=list(STATISTICS))


def text_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add a struct of counts over the whole text to every row.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` counts words inside five-word windows that the text
    holds twice or more. Null and empty texts count 0 everywhere.
    """
    return append_results(docs, text, name, STATISTICS_TYPE, _statistics)


def features(statistics: str) -> dict[str, Column]:
    """Length-independent measures that rules test, from the counts in struct column ``statistics``."""
    of = lambda name: F.col(f"`{statistics}`.{name}").cast("double")
    words, chars = F.greatest(of("n_words"), F.lit(1.0)), F.greatest(of("word_chars"), F.lit(1.0))
    return {
        "n_words": of("n_words"),
        "mean_word_length": of("word_chars") / words,
        "symbols_per_word": of("n_symbols") / words,
        "repeated_line_share": of("n_dup_lines") / F.greatest(of("n_lines"), F.lit(1.0)),
        "repeated_word_share": of("n_repeat_words") / words,
        "words_per_line": of("n_words") / F.greatest(of("n_lines"), F.lit(1.0)),
        "upper_share": of("n_upper") / chars,
        "digit_share": of("n_digits") / chars,
        "mark_share": of("n_marks") / chars,
    }


def _matches(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(rows.values())))
    out = np.ones(size, bool)
    for part in rule:
        out &= (rows[part.feature] > part.threshold) == part.above
    return out


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are left."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and inside.any() and not bad[inside].all():
        share = bad[inside].mean()
        best_gain, best = 0.0, None
        for feature, values in rows.items():
            order = np.argsort(values[inside], kind="stable")
            ordered, hits = values[inside][order], np.cumsum(bad[inside][order])
            cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
            below, bad_below = cuts + 1.0, hits[cuts]
            for above, count, found in (
                (False, below, bad_below), (True, len(ordered) - below, hits[-1] - bad_below),
            ):
                if len(cuts):
                    gain = np.where(found > 0, found * (np.log2(np.maximum(found, 1) / count) - np.log2(share)), 0.0)
                    at = int(np.argmax(gain))
                    if gain[at] > best_gain + 1e-9:
                        middle = (ordered[cuts[at]] + ordered[cuts[at] + 1]) / 2
                        best_gain, best = float(gain[at]), Condition(feature, above, float(middle))
        if best is None:
            break
        rule.append(best)
        inside &= _matches((best,), rows)
    return tuple(rule)


def learn_decision_list(
    rows: dict[str, np.ndarray], bad: np.ndarray, seed: int = 7, max_rules: int = 12, max_conditions: int = 4,
    min_precision: float = 0.95, min_covered: int = 5,
) -> list[Rule]:
    """Ordered conjunctions that pick out ``bad`` rows.

    ``min_precision`` is what a rule must reach both on the rows it was grown
    on and on those held back; a rule that covers fewer than ``min_covered``
    rows is dropped. Without bad rows the list is empty.
    """
    held = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left, rules = np.ones(len(bad), bool), []
    take = lambda flags: {name: values[flags] for name, values in rows.items()}
    while len(rules) < max_rules and bad[left & ~held].any():
        rule = _grow(take(left & ~held), bad[left & ~held], max_conditions)
        if not rule:
            break
        check, check_bad = take(left & held), bad[left & held]

        def worth(part: Rule) -> float:
            inside = _matches(part, check)
            good = int((inside & ~check_bad).sum())
            return (int(inside.sum()) - 2 * good) / max(1, int(inside.sum()))

        rule = max((rule[:size] for size in range(len(rule), 0, -1)), key=worth)
        covered = _matches(rule, rows) & left
        precise = all(
            not (covered & part).any() or bad[covered & part].mean() >= min_precision for part in (held, ~held)
        )
        if covered.sum() < min_covered or not precise:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality",
    max_labelled: int = 20_000,
) -> list[Rule]:
    """Learn a decision list from documents labelled 1 (good) or 0 (bad).

    At most ``max_labelled`` labels, chosen by a hash of the key, are used;
    they alone are broadcast and only their statistics reach the driver.
    Null labels and labels without a document are ignored.
    """
    chosen = (
        labels.filter(F.col(quality).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key")).agg(F.min(quality).alias("good"))
        .orderBy(F.xxhash64("key"), "key").limit(max_labelled)
    )
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    measured = text_statistics(labelled.select("good", "text"))
    table = measured.select("good", *(column.alias(name) for name, column in features("statistics").items()))
    found = table.orderBy(*table.columns).toPandas()
    if found.empty:
        return []
    rows = {name: found[name].to_numpy(float) for name in found.columns if name != "good"}
    return learn_decision_list(rows, found["good"].to_numpy() == 0)


def rejecting_rule(rules: list[Rule], statistics: str) -> Column:
    """The first rule that a row meets, as text; null if it meets none."""
    measures = features(statistics)
    out = None
    for rule in rules:
        met = F.lit(True)
        for part in rule:
            value = measures[part.feature]
            met = met & (value > part.threshold if part.above else value <= part.threshold)
        text = F.lit(" AND ".join(map(str, rule)))
        out = F.when(met, text) if out is None else out.when(met, text)
    return F.lit(None).cast("string") if out is None else out


def fails_base_rules(statistics: str) -> Column:
    """Too few words, or more than a fifth of them in repeated five-word windows."""
    words, repeated = F.col(f"`{statistics}`.n_words"), F.col(f"`{statistics}`.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def keep_good_documents(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """The rows that pass the base rules and meet no learned rule, with their columns as they were."""
    name = unused_name(docs, "statistics")
    judged = text_statistics(docs, text, name)
    return judged.filter(~fails_base_rules(name) & rejecting_rule(rules, name).isNull()).drop(name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document: its text statistics, whether it fails the base rules, and whether to keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = fit_rules(docs, read_table(spark, root, "labels"))
    judged = text_statistics(docs).select("doc_id", "statistics")
    return judged.select(
        "doc_id",
        *(F.col(f"statistics.{name}").alias(name) for name in STATISTICS[:5]),
        fails_base_rules("statistics").alias("base_failed"),
        (~fails_base_rules("statistics") & rejecting_rule(rules, "statistics").isNull()).alias("kept"),
        rejecting_rule(rules, "statistics").alias("rejected_by"),
    )
