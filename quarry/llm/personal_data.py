"""Personal data and secrets: fixed patterns plus a semi-Markov conditional random field.

The patterns find well-formed mail addresses, IP addresses, card and phone
numbers. The random field scores whole candidate spans, up to a few words
long, by their shape, digits, checksum and leading word; dynamic programming
over all ways to cut a passage into spans then chooses boundaries and kinds
together. It adds what the patterns miss, such as keys, passwords and numbers
in other notations. It is trained on generated example lines.

A passage is examined only around characters that every entity has (a digit,
``@``, ``=`` or a long run of capitals). Elsewhere no span can score as an
entity, so nothing is lost.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from quarry.llm.texts import append_results, unused_name
from quarry.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id", "secret")
LABELS = ("none", *KINDS)
#: Longest entities that are looked for; a single word may be longer.
MAX_SPAN_WORDS, MAX_SPAN_CHARS = 5, 1000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
EVIDENCE = re.compile(r"[0-9@=]+|[A-Z]{16,}")
WORD = re.compile(r"\S+")
EDGES = "\"'.,;:!?()[]{}<>|"

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    single, doubled = digits[::-2], digits[-2::-2]
    return sum(n * single.count(str(n)) + (2 * n - 9 * (n > 4)) * doubled.count(str(n)) for n in range(1, 10)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed mail and IP addresses, card and phone numbers, ordered by kind and position."""
    spans = [("email", *span) for span in _emails(text)]
    if DIGIT.search(text):
        for match in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                spans.append(("ip", *match.span()))
        for match in CARD.finditer(text):
            if match.end() - match.start() >= 16 and 16 <= len(digits := _only_digits(match[0])) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
        for match in PHONE.finditer(text) if "+" in text else ():
            if 8 <= len(_only_digits(match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def span_features(text: str) -> list[str]:
    """What the model sees of a candidate span."""
    digits = _only_digits(text)
    classes = re.sub(r"[0-9]", "0", re.sub(r"[^\W\d_]", "a", text))
    shape = re.sub(r"(.)\1+", r"\1", classes)
    word = re.match(r"\W*([^\W\d_]*)", text)[1].lower()
    tail = re.split(r"[=:\"'\s]", text.rstrip(EDGES))[-1]
    return [
        "any",
        f"shape {shape}" if len(shape) <= 16 else "long shape",
        f"digits {len(digits) if len(digits) < 4 else 4 + int(2 * math.log2(len(digits) / 4))}",
        f"length {int(2 * math.log2(len(text)))}",
        f"words {text.count(' ') + 1}",
        f"checksum {len(digits) >= 12 and passes_luhn(digits)}",
        f"marks {''.join(sorted(set(re.findall(r'[@=+:./()-]', text))))}",
        f"dots {min(text.count('.'), 4)}",
        f"changes {min(len(re.findall(r'[0-9][^\W0-9_]|[^\W0-9_][0-9]', tail)), 3)} {len(tail) >= 12}",
        f"word {word}" if len(word) >= 3 and word in LEADING_WORDS or word.startswith("akia") else "other word",
        f"letters {bool(word)} {bool(digits)}",
    ]


LEADING_WORDS = frozenset({"password", "passwd", "pwd", "token", "secret", "api", "apikey", "key", "iban", "ssn"})


def _example(rng: random.Random) -> list[tuple[str, str]]:
    """A made-up line as (span, label) pairs; all names, numbers and keys are random."""
    pick = lambda alphabet, size: "".join(rng.choice(alphabet) for _ in range(size))
    letters, digits, hexes = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"
    number = lambda size: rng.choice(digits[1:]) + pick(digits, size - 1)
    word = lambda: pick(letters, rng.randint(2, 10))

    def card() -> str:
        body = number(15)
        full = next(body + last for last in digits if passes_luhn(body + last))
        mark = rng.choice(["", " ", "-"])
        return mark.join(full[place : place + 4] for place in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"+{number(2)} {a} {b} {c}", f"{a}-{b}-{c}", f"+1-{a}-{b}-{c}"])

    entities = {
        "email": lambda: f"{word()}{rng.choice(['', '.', '_'])}{rng.choice([word(), number(2)])}@{word()}.{rng.choice(['com', 'org', 'example.net'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": phone,
        "id": lambda: rng.choice([f"{number(3)}-{number(2)}-{number(4)}", f"{pick(letters, 2).upper()}{number(20)}"]),
        "secret": lambda: rng.choice([
            "AKIA" + pick(letters.upper() + digits, 16),
            f"{rng.choice(['password', 'passwd', 'pwd', 'secret'])}={pick(hexes, rng.randint(10, 24))}",
            f'{rng.choice(["token", "api_key", "secret"])} = "{pick(hexes, rng.choice([32, 40]))}"',
        ]),
    }
    plain = [
        word, word, lambda: word().capitalize() + ".", lambda: str(rng.randint(1950, 2030)), lambda: str(rng.randint(0, 99)),
        lambda: f"{rng.randint(0, 9)}.{rng.randint(0, 9)}{rng.choice(['', '.', ','])}", lambda: f"{number(2)}:{number(2)}",
        lambda: f"20{number(2)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"{number(2)},{number(3)}",
        lambda: f"{rng.choice(['$', '€'])}{number(3)}.{number(2)}", lambda: word().upper(), lambda: f"{word()}{number(1)}",
        lambda: f"{word()}=", lambda: f"{word()}={rng.randint(0, 99)}", lambda: "=", lambda: f"@{word()}", lambda: number(rng.randint(3, 7)),
        lambda: word().upper() + word().upper() + word().upper(), lambda: f"{number(1)}.{number(1)}.{number(2)}", lambda: f"{number(3)}%",
    ]
    line: list[tuple[str, str]] = []
    for _ in range(rng.randint(1, 3)):
        line += [(rng.choice(plain)(), "none") for _ in range(rng.randint(1, 3))]
        if rng.random() < 0.7:
            kind = rng.choice(list(entities))
            line.append((entities[kind]() + rng.choice(["", "", ".", ","]), kind))
    return [*line, (word(), "none")]


@dataclass
class SpanModel:
    """Weights of each feature for each label."""

    weights: dict[str, np.ndarray]

    def scores(self, text: str) -> np.ndarray:
        """Score of a span under every label."""
        found = [self.weights[name] for name in span_features(text) if name in self.weights]
        return np.sum(found, axis=0) if found else np.zeros(len(LABELS))

    def candidates(self, text: str, words: list[tuple[int, int]]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(first word, end, scores) of every span of up to five words; only single words may be no entity."""
        for end in range(1, len(words) + 1):
            for start in range(max(0, end - MAX_SPAN_WORDS), end):
                if end - start > 1 and words[end - 1][1] - words[start][0] > MAX_SPAN_CHARS:
                    continue
                span = text[words[start][0] : words[end - 1][1]]
                if end - start == 1 or EVIDENCE.search(span) and "\n" not in span:
                    scores = self.scores(span)
                    if end - start > 1:
                        scores[0] = -np.inf
                    elif not EVIDENCE.search(span):
                        scores[1:] = -np.inf
                    yield start, end, scores

    def best_spans(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best way to cut the words into spans, as (first word, end, label) of its entities."""
        best = [0.0] + [-math.inf] * len(words)
        back: list[tuple[int, int]] = [(0, 0)] * (len(words) + 1)
        for start, end, scores in self.candidates(text, words):
            label = int(np.argmax(scores))
            if best[start] + scores[label] > best[end]:
                best[end], back[end] = best[start] + float(scores[label]), (start, label)
        out, end = [], len(words)
        while end:
            start, label = back[end]
            if label:
                out.append((start, end, label))
            end = start
        return out[::-1]


@lru_cache(maxsize=1)
def train_span_model(lines: int = 500, rounds: int = 4, seed: int = 5, rate: float = 0.3) -> SpanModel:
    """Maximise the likelihood of generated lines, cut and labelled as they were made."""
    rng = random.Random(seed)
    model = SpanModel(defaultdict(lambda: np.zeros(len(LABELS))))
    examples = [_example(rng) for _ in range(lines)]
    for turn in range(rounds):
        for line in examples:
            text = " ".join(span for span, _ in line)
            words = [match.span() for match in WORD.finditer(text)]
            options = list(model.candidates(text, words))
            forward, backward = np.full(len(words) + 1, -np.inf), np.full(len(words) + 1, -np.inf)
            forward[0] = backward[-1] = 0.0
            for start, end, scores in options:
                forward[end] = np.logaddexp(forward[end], forward[start] + np.logaddexp.reduce(scores))
            for start, end, scores in sorted(options, key=lambda option: -option[0]):
                backward[start] = np.logaddexp(backward[start], backward[end] + np.logaddexp.reduce(scores))
            truth, place = {}, 0
            for span, label in line:
                size = len(span.split())
                truth[place, place + size] = LABELS.index(label)
                place += size
            for start, end, scores in options:
                step = -np.exp(np.minimum(0, forward[start] + scores + backward[end] - forward[-1]))
                if (start, end) in truth:
                    step[truth[start, end]] += 1
                if np.abs(step).max() > 1e-3:
                    for name in span_features(text[words[start][0] : words[end - 1][1]]):
                        model.weights[name] = model.weights[name] + rate / (1 + turn) * step
    return SpanModel(dict(model.weights))


def _passages(text: str, context: int = 3) -> Iterator[list[tuple[int, int]]]:
    """Runs of words around evidence of an entity."""
    words: list[tuple[int, int]] = []
    for match in EVIDENCE.finditer(text):
        if words and match.start() < words[-1][1]:
            continue
        start = match.start()
        while start and not text[start - 1].isspace():
            start -= 1
        end = WORD.match(text, start).end()
        before = []
        left = start
        while len(before) < context and left > (words[-1][1] if words else 0):
            right = left
            while right and text[right - 1].isspace():
                right -= 1
            left = right
            while left and not text[left - 1].isspace():
                left -= 1
            if left < right and (not words or left >= words[-1][1]):
                before.append((left, right))
            else:
                break
        if words and len(before) == context:
            yield words
            words = []
        words += [*before[::-1], (start, end)]
    if words:
        yield words


def personal_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans; both ordered by kind, then position."""
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    added = []
    for words in _passages(text):
        for first, last, label in model.best_spans(text, words):
            start, end = words[first][0], words[last - 1][1]
            start += len(text[start:end]) - len(text[start:end].lstrip(EDGES.replace("(", "")))
            end -= len(text[start:end]) - len(text[start:end].rstrip(EDGES))
            if start < end and not any(start < other_end and other < end for other, other_end in taken):
                added.append((KINDS[label - 1], start, end))
    order = lambda span: (KINDS.index(span[0]), span[1])
    return sorted(base, key=order), sorted(base + added, key=order)


SPAN_TYPE = StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
SPANS_TYPE = StructType().add("base", ArrayType(SPAN_TYPE)).add("all", ArrayType(SPAN_TYPE))


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """Add a struct of two span lists: ``base`` (fixed patterns) and ``all`` (with those of the model).

    Spans are kind, start and exclusive end in characters. Null and empty
    texts have none; an existing column called ``name`` is replaced.
    """
    model = train_span_model()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(texts: pa.Array) -> pa.StructArray:
        base, every = [], []
        for text in texts:
            found = personal_spans(text.as_py() or "", model)
            for column, spans in zip((base, every), found, strict=True):
                column.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
        return pa.StructArray.from_arrays([pa.array(base, span), pa.array(every, span)], names=["base", "all"])

    return append_results(docs.drop(name), text, name, SPANS_TYPE, compute)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put ``[kind]`` in place of every span found; rows and other columns stay as they are."""
    name = unused_name(docs, "personal_data")
    found = find_personal_data(docs, text, name)
    spans = F.array_sort(F.transform(F.col(f"{name}.all"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def replace(done, span):
        gap = F.substring(F.col(text), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(done["text"], gap, mark).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, rest)).otherwise(F.col(text))
    return found.withColumn(text, masked).drop(name)


def _joined(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds mail or IP addresses, card or phone numbers, identifiers and secrets."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal_data.base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_joined("personal_data.base"), 256).alias("base_sha256"),
        _joined("personal_data.all").alias("spans"),
    )
