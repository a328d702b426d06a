"""Packing into sequences, periodic runs and hard negatives against plain versions over small made-up rows."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from quarry.llm import hard_negatives, packing, word_runs

WORDS = re.compile("[^\x20\x09-\x0d]+")


def _definition() -> str:
    """A small byte-level tokenizer: single bytes and a few merges."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("a", "b"), ("Ġ", "a"), ("Ġ", "ab"), ("c", "c"), ("cc", "cc")]
    vocabulary = {token: at for at, token in enumerate([*alphabet, *("".join(pair) for pair in merges)])}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def _odd_texts() -> list[str | None]:
    rng = random.Random(8)
    texts = [None, "", " ", "ab", "  ab\n\n cc ab  ", "it 's  ab", "ab   cc \x1c ab", "é" * 50, "cccc" * 700]
    return texts + ["".join(rng.choice("abc  \n'é1,") for _ in range(rng.randint(1, 300))) for _ in range(40)]


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_words_encoded_alone_give_the_ids_of_the_text(monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_CHARS", block)
    texts = [text or "" for text in _odd_texts()]
    plain = Tokenizer.from_str(_definition())
    expected = [np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(packing.WordEncoder(_definition()).encode(texts)) == expected


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_white_space_of_every_kind_gives_the_ids_of_the_text(monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_CHARS", block)
    monkeypatch.setattr(packing, "KNOWN_WORDS", 5)
    rng = random.Random(2)
    characters = "ab,1'\u00e0\u00e9\u4e2d\u200b\x00\x1c\x7f\x85\xa0\u2003\u2028\u3000\t\r\n  "
    texts = ["".join(rng.choice(characters) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    plain = Tokenizer.from_str(_definition())
    expected = [np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(packing.WordEncoder(_definition()).encode(texts)) == expected


def test_a_word_is_encoded_once_whatever_stands_around_it():
    encoder = packing.WordEncoder(_definition())
    model, calls = encoder.model, []
    encoder.model = SimpleNamespace(tokenize=lambda word: calls.append(word) or model.tokenize(word))
    assert len(list(encoder.encode(["x ab, ab. ab! ab\nab", "ab, x ab; ab"]))) == 2
    assert calls and len(calls) == len(set(calls))


def test_pieces_cover_each_document_once(spark, tmp_path):
    texts = _odd_texts()
    rows = [(None if at == 5 else at, text, "x", 0) for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, tokens string, start int").repartition(3)
    pieces = packing.split_documents(docs, _definition(), longest=256)
    stored = packing.write_length_buckets(pieces, str(tmp_path / "buckets"), longest=256).collect()
    assert len({row.sequence_id for row in stored}) == len(stored)
    plain = Tokenizer.from_str(_definition())
    for at, text in enumerate(texts):
        found = sorted((row for row in stored if row.document == rows[at][0]), key=lambda row: row.start)
        ids = np.concatenate([np.frombuffer(row.tokens, "<u4") for row in found]).tolist()
        assert ids == [*plain.encode(text or "").ids, 1] and all(row.document_tokens == len(ids) for row in found)
        lengths = [row.length for row in found]
        assert lengths == sorted(lengths, reverse=True) and all(256 % length == 0 for length in lengths)
        assert len(set(lengths) - {256}) == len([length for length in lengths if length < 256])
    assert packing.split_documents(docs.limit(0), _definition()).count() == 0


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _looping_words(rng: random.Random, most: int) -> list[str]:
    words = [rng.choice("a b c d é".split()[: rng.choice([1, 2, 5])]) for _ in range(rng.randint(0, most))]
    for _ in range(rng.randint(0, 3) if len(words) > 10 else 0):
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 4))
        for at in range(start + period, min(len(words), start + rng.randint(1, 8) * period)):
            words[at] = words[at - period]
    return words


@pytest.mark.parametrize("tile", [32, 64, 1 << 13])
def test_runs_match_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(word_runs, "TILE_WORDS", tile)
    rng = random.Random(3)
    texts = [None, "", "a", "a a a a a", "a a a a a a"] + ["\n ".join(_looping_words(rng, 300)) for _ in range(60)]
    texts += texts[-3:]
    rows = [(at, text, 1, "y") for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int, a string").repartition(3)
    frame = word_runs.collapse_runs(word_runs.find_runs(docs), runs="runs_")
    got = {row.doc_id: row for row in frame.collect()}
    assert len(got) == len(texts)
    for at, text in enumerate(texts):
        words = WORDS.findall(text or "")
        runs = _plain_runs(words)
        assert [tuple(run) for run in got[at].runs_] == runs
        dropped = {word for start, period, length in runs for word in range(start + period, start + length)}
        kept = " ".join(word for place, word in enumerate(words) if place not in dropped)
        assert (got[at].collapsed.n_words, got[at].collapsed.text) == (len(words), kept)
    assert word_runs.run_summary(docs.limit(0)).count() == 0


def test_summary_names_the_most_repeated_run(spark):
    text = "x y x y x y x y z q q q q q q q"
    row = word_runs.run_summary(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (2, 9, 7, 1, 7000)
    assert row[1][1:6] == (0, None, None, None, None) and row[1].runs_sha256 == row[1].collapsed_sha256


def _plain_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    fit = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in rows
           if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector)}
    out = []
    for anchor in anchors & fit.keys():
        score = {i: sum(a * b for a, b in zip(fit[anchor][1], vector)) for i, (_, vector) in fit.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if fit[i][0] == fit[anchor][0]][:5]:
            top = score[positive]
            near = [i for i in order if fit[i][0] != fit[anchor][0] and 80 * top <= 100 * score[i] <= 100 * top][:5]
            out += [(anchor, positive, rank, i, top, score[i]) for rank, i in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, scale):
    """Vectors in tight groups, so that bounds leave windows out; with ties, repeats, zeros and unfit rows."""
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 150)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * scale
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) * 0.05 * scale).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[i][2]) for i in range(30)] + [(2000, 1, [0.0] * 8), (2010, 2, [0.0] * 8)]
    rows += [(3000, None, [1.0] * 8), (3010, 1, None), (3020, 1, [float("nan")] * 8), (3030, 1, [None] + [1.0] * 7), (3040, 1, [])]
    frame = spark.createDataFrame([(*row, "z") for row in [*rows, rows[3], rows[10]]], "vec_id int, label int, embedding array<double>, id string")
    got = hard_negatives.mine_hard_negatives(frame.repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _plain_negatives(rows, {row[0] for row in rows if row[0] % 10 == 0})
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_and_leave_windows_out():
    rng = np.random.default_rng(9)
    references = np.eye(4)
    left_out = 0
    for _ in range(300):
        window = hard_negatives.measure(np.floor(rng.normal(size=4) * 200 + rng.normal(size=(20, 4)) * 10).astype(np.int64), references)
        anchors = hard_negatives.measure(np.floor(rng.normal(size=(5, 4)) * 200).astype(np.int64), references)
        about = {"low": window.angles.min(0).tobytes(), "high": window.angles.max(0).tobytes(), "shortest": window.lengths.min(), "longest": window.lengths.max()}
        least, most = hard_negatives.score_bounds(anchors, about)
        scores = anchors.rows @ window.rows.T
        assert (scores.min(1) >= least).all() and (scores.max(1) <= most).all()
        left_out += (most < 0.9 * anchors.lengths * window.lengths.max()).sum()
    assert left_out > 300
