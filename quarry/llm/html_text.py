"""Main text of web pages: a recurrent labeller over the blocks of a page.

A page becomes a sequence of text blocks. Each block is described by its tag
path (tags and class names, hashed), its words (hashed) and its share of link
text. A bidirectional LSTM reads the whole sequence in both directions, so
every block is judged in the light of the page around it, and marks the blocks
that belong to the article. It is trained on generated page layouts.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from quarry.llm.texts import NOT_SPACE, append_results, blocks, find_words
from quarry.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|<[a-z/!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
#: What hides the rest of a page that has no further ``>``.
UNENDED = re.compile(r"<(?:!--|(?:script|style|template|noscript|svg|iframe|object)\b)", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start tag ends an open element of the same kind.
SELF_ENDING = frozenset("p li dt dd option tr td th".split())
PATH_SIZE, WORD_SIZE = 96, 16
FEATURES = PATH_SIZE + WORD_SIZE + 3
HIDDEN = 16
MAX_CELLS = 40_000

Path = tuple[str, ...]


@dataclass
class PageBlock:
    """One run of text between block-level tags."""

    path: Path
    text: str
    linked: int


@lru_cache(maxsize=100_000)
def _deeper(path: Path, names: Path) -> Path:
    """The path with more names; one that adds nothing to the path's vector is left out, so deep pages have short paths."""
    taken = {_slot(name) for name in path}
    for name in names:
        if _slot(name) not in taken:
            taken.add(_slot(name))
            path = (*path, name)
    return path


def _slot(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_SIZE


def _tokens(html: str) -> Iterator[tuple[str | None, str, str | None, str | None]]:
    """Text, or tag, closing slash and attributes. What follows the last ``>`` holds no tag, so none is sought there."""
    end, hidden = html.rfind(">") + 1, False
    for match in TOKEN.finditer(html, 0, end):
        yield match["text"], (match["tag"] or "").lower(), match["close"], match["attributes"]
        if match.end() == end:
            raw, comment = match["raw"], match[0].startswith("<!--")
            hidden = not re.search("-->$" if comment else rf"</{raw}\s*>$", match[0][4:], re.IGNORECASE | re.DOTALL) if raw or comment else False
    if end < len(html) and not hidden:
        rest = UNENDED.search(html, end)
        yield html[end : rest.start() if rest else len(html)], "", None, None


def page_blocks(html: str) -> list[PageBlock]:
    """Text blocks in page order: references decoded, white space made single; unclosed tags are tolerated."""
    found: list[PageBlock] = []
    stack: list[tuple[str, Path, bool]] = [("", (), False)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    path: Path = ()
    linked = 0

    def close(place: int) -> None:
        opened.subtract(tag for tag, *_ in stack[place:])
        del stack[place:]

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append(PageBlock(path, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    for text, tag, closing, attributes in _tokens(html):
        if text is not None:
            text = unescape(text) if "&" in text else text
            if not pieces:
                path = stack[-1][1]
            pieces.append(text)
            if stack[-1][2]:
                linked += len(text)
            continue
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        if closing:
            if opened[tag]:
                close(next(at for at in range(len(stack) - 1, 0, -1) if stack[at][0] == tag))
        elif tag not in VOID:
            if tag in SELF_ENDING and opened[tag]:
                for at in range(len(stack) - 1, 0, -1):
                    if stack[at][0] == tag:
                        close(at)
                        break
                    if stack[at][0] not in INLINE:
                        break
            names = " ".join("".join(part) for part in NAMES.findall(attributes))
            own = (tag, *(f".{name}" for name in re.findall(r"[a-z]+", names.lower())))
            stack.append((tag, _deeper(stack[-1][1], own), stack[-1][2] or tag == "a"))
            opened[tag] += 1
    finish()
    return found


@lru_cache(maxsize=100_000)
def _path_vector(path: Path) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        out[_slot(name)] = 1
    return out


def block_features(found: list[PageBlock]) -> np.ndarray:
    """One row of inputs for each block."""
    out = np.zeros((len(found), FEATURES), np.float32)
    if not found:
        return out
    out[:, :PATH_SIZE] = [_path_vector(block.path) for block in found]
    for part in blocks(pa.array([block.text for block in found], pa.large_string())):
        words = find_words(part, NOT_SPACE, lower=True)
        size = len(part.bounds) - 1
        row = np.repeat(np.arange(size), np.diff(words.bounds))
        counts = np.bincount(row * WORD_SIZE + (words.hashes % np.uint64(WORD_SIZE)).astype(np.int64), minlength=size * WORD_SIZE)
        rows = slice(part.first, part.first + size)
        out[rows, PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts.reshape(size, WORD_SIZE) / np.maximum(1, np.diff(words.bounds))[:, None]
        out[rows, -3] = np.log1p(np.diff(words.bounds)) / 5
    out[:, -2] = [block.linked / len(block.text) for block in found]
    out[:, -1] = [block.text[-1] in ".!?…:;\"" for block in found]
    return out


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(rng: np.random.Generator) -> BlockLabeller:
        weights = {"out": rng.normal(0, 0.2, 2 * HIDDEN), "bias": np.zeros(1)}
        for side in ("ahead", "back"):
            weights[f"{side}_in"] = rng.normal(0, 0.1, (FEATURES, 4 * HIDDEN))
            weights[f"{side}_state"] = rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN))
            weights[f"{side}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        return BlockLabeller({name: value.astype(np.float32) for name, value in weights.items()})

    def _run(self, side: str, inputs: np.ndarray, real: np.ndarray, trace: list | None) -> np.ndarray:
        """States after each step; steps beyond a page's end leave its state alone."""
        steps, pages, _ = inputs.shape
        given = inputs @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        state, cell = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        out = np.zeros((steps, pages, HIDDEN), np.float32)
        for step in range(steps) if side == "ahead" else range(steps - 1, -1, -1):
            gates = given[step] + state @ self.weights[f"{side}_state"]
            let_in, keep, show = (_sigmoid(gates[:, part * HIDDEN : (part + 1) * HIDDEN]) for part in (0, 1, 2))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            mask = real[step][:, None]
            next_cell = np.where(mask, keep * cell + let_in * new, cell)
            shown = np.tanh(next_cell)
            if trace is not None:
                trace.append((step, state, cell, let_in, keep, show, new, shown, mask))
            cell = next_cell
            state = np.where(mask, show * shown, state)
            out[step] = state
        return out

    def chances(self, inputs: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Probability that each block is main text, for inputs of shape (step, page, feature)."""
        states = np.concatenate([self._run(side, inputs, real, None) for side in ("ahead", "back")], axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])

    def gradients(self, inputs: np.ndarray, real: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean log-loss."""
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(side, inputs, real, traces[side]) for side in traces], axis=2)
        error = (_sigmoid(states @ self.weights["out"] + self.weights["bias"]) - truth) * real / real.sum()
        out = {"out": np.einsum("sp,sph->h", error, states), "bias": np.array([error.sum()])}
        for number, side in enumerate(traces):
            from_out = error[:, :, None] * self.weights["out"][number * HIDDEN : (number + 1) * HIDDEN]
            of_gates = np.zeros((*inputs.shape[:2], 4 * HIDDEN), np.float32)
            of_weights = np.zeros_like(self.weights[f"{side}_state"])
            of_state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
            of_cell = np.zeros_like(of_state)
            for step, state, cell, let_in, keep, show, new, shown, mask in reversed(traces[side]):
                of_state = of_state + from_out[step]
                inner = of_cell + of_state * show * (1 - shown**2)
                gates = np.concatenate([
                    inner * new * let_in * (1 - let_in),
                    inner * cell * keep * (1 - keep),
                    of_state * shown * show * (1 - show),
                    inner * let_in * (1 - new**2),
                ], axis=1) * mask
                of_gates[step] = gates
                of_weights += state.T @ gates
                of_state = np.where(mask, gates @ self.weights[f"{side}_state"].T, of_state)
                of_cell = np.where(mask, inner * keep, of_cell)
            out[f"{side}_in"] = np.einsum("spf,spg->fg", inputs, of_gates, optimize=True)
            out[f"{side}_state"] = of_weights
            out[f"{side}_bias"] = of_gates.sum((0, 1))
        return out


BESIDE = (
    "nav", "header", "footer", "aside", "form", "button", ".ad", ".ads", ".advert", ".advertisement", ".banner", ".sidebar",
    ".menu", ".navigation", ".breadcrumb", ".breadcrumbs", ".cookie", ".consent", ".notice", ".share", ".social", ".related",
    ".newsletter", ".subscribe", ".promo", ".sponsored", ".comments", ".comment", ".login", ".search", ".footer", ".header",
    ".copyright", ".pagination", ".tags", ".widget", ".popup", ".modal", ".alert", ".toolbar",
)
MAIN = ("article", "main", ".content", ".post", ".article", ".entry", ".story", ".body", ".text")


def example_page(rng: random.Random) -> tuple[list[PageBlock], list[bool]]:
    """A made-up page layout and which of its blocks are the article; words are random letters."""
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(1, 9)))
    found: list[PageBlock] = []
    truth: list[bool] = []

    def add(path: Path, size: int, main: bool, linked: bool = False) -> None:
        text = " ".join(word() for _ in range(max(1, size))) + rng.choice([".", ".", ".", "", "?"])
        found.append(PageBlock(("html", *path), text, len(text) if linked else 0))
        truth.append(main)

    def named(name: str) -> Path:
        return (rng.choice(["div", "section", "ul"]), name) if name[0] == "." else (name,)

    def beside(inside: Path) -> None:
        name = named(rng.choice(BESIDE))
        if rng.random() < 0.5:
            for _ in range(rng.randint(1, 7)):
                add((*inside, *name, *rng.choice([("ul", "li", "a"), ("li", "a"), ("a",)])), rng.randint(1, 4), False, True)
        else:
            for _ in range(rng.randint(1, 3)):
                add((*inside, *name, *rng.choice([(), (), ("p",), ("div",), ("span",), ("h3",)])), int(rng.lognormvariate(2.3, 0.9)), False)

    if rng.random() < 0.9:
        add(("head", "title"), rng.randint(1, 9), False)
    for _ in range(rng.randint(0, 4)):
        beside(("body",))
    place = ("body", *(named(rng.choice(MAIN)) if rng.random() < 0.9 else ()))
    place += named(rng.choice(MAIN)) if rng.random() < 0.2 else ()
    if rng.random() < 0.8:
        add((*place, "h1"), rng.randint(1, 10), True)
    for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 15, 30])):
        kind = rng.choice([("p",)] * 8 + [("h2",), ("ul", "li"), ("blockquote",), ("p", "b"), ("pre",), ("table", "tr", "td"), ()])
        add((*place, *kind), int(rng.lognormvariate(2.8, 1.3)), True, rng.random() < 0.03)
        if rng.random() < 0.06:
            beside(place)
    for _ in range(rng.randint(0, 4)):
        beside(rng.choice([("body",), ("body",), place]))
    return found, truth


def _side_by_side(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (step, page, feature), and which steps are real."""
    steps = max(map(len, rows))
    inputs = np.zeros((steps, len(rows), rows[0].shape[1]), np.float32)
    for page, row in enumerate(rows):
        inputs[: len(row), page] = row
    return inputs, np.arange(steps)[:, None] < np.array([len(row) for row in rows])


@lru_cache(maxsize=1)
def train_block_labeller(pages: int = 1500, rounds: int = 8, batch: int = 50, seed: int = 3, rate: float = 0.01) -> BlockLabeller:
    """Fit the labeller to generated layouts by Adam."""
    rng = random.Random(seed)
    examples = []
    while len(examples) < pages:
        found, truth = example_page(rng)
        if found:
            examples.append(np.column_stack([block_features(found), truth]).astype(np.float32))
    model = BlockLabeller.new(np.random.default_rng(seed))
    mean = {name: np.zeros_like(value) for name, value in model.weights.items()}
    square = {name: np.zeros_like(value) for name, value in model.weights.items()}
    step = 0
    for turn in range(rounds):
        rng.shuffle(examples)
        for start in range(0, pages, batch):
            step += 1
            inputs, real = _side_by_side(examples[start : start + batch])
            for name, slope in model.gradients(inputs[:, :, :-1], real, inputs[:, :, -1]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
                model.weights[name] = (model.weights[name] - rate * (1 - turn / rounds) * change).astype(np.float32)
    return model


def label_pages(pages: list[list[PageBlock]], model: BlockLabeller) -> Iterator[tuple[int, np.ndarray]]:
    """(page, which blocks are main text), reading pages of similar length side by side."""
    order = sorted((page for page in range(len(pages)) if pages[page]), key=lambda page: len(pages[page]))
    while order:
        size = max(1, min(len(order), MAX_CELLS // len(pages[order[-1]])))
        group, order = order[-size:], order[:-size]
        inputs, real = _side_by_side([block_features(pages[page]) for page in group])
        chances = model.chances(inputs, real)
        for at, page in enumerate(group):
            yield page, chances[: len(pages[page]), at] >= 0.5


MAIN_TEXT_TYPE = StructType().add("text", StringType()).add("n_chars", LongType()).add("found", BooleanType())


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "main") -> DataFrame:
    """Add a struct with the article's ``text`` (blocks joined by a space), ``n_chars`` and ``found``.

    Null or empty pages and pages without an article give an empty text. An
    existing column called ``name`` is replaced.
    """
    model = train_block_labeller()

    def compute(column: pa.Array) -> pa.StructArray:
        texts: list[str] = []
        for start in range(0, len(column), 500):
            found = [page_blocks(page.as_py() or "") for page in column[start : start + 500]]
            part = [""] * len(found)
            for page, main in label_pages(found, model):
                part[page] = " ".join(block.text for block, keep in zip(found[page], main, strict=True) if keep)
            texts += part
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()), pa.array([bool(text) for text in texts])],
            names=["text", "n_chars", "found"],
        )

    return append_results(pages.drop(name), html, name, MAIN_TEXT_TYPE, compute)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main.text").alias("text"), F.col("main.n_chars").alias("n_chars"))
