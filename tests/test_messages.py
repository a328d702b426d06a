"""Message jobs checked against plain-Python versions of their rules on the small tables."""

import hashlib
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quarry.plans import messages as msg

SEPARATORS = re.compile("[ \t\n\x0b\f\r]")


def _u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def _py_tokens(message):
    if message == "":
        return [""]
    toks = SEPARATORS.split(message.lower())
    while toks and toks[-1] == "":
        toks.pop()
    return toks


def _py_lines(root):
    t = pq.read_table(f"{root}/sms_lines.parquet").to_pylist()
    valid, bad = {}, {}
    for r in t:
        parts = r["line"].split("\t")
        label = parts[0].strip()
        if len(parts) < 2:
            bad[r["line_id"]] = "no_tab"
        elif label not in ("ham", "spam"):
            bad[r["line_id"]] = "bad_label"
        else:
            valid[r["line_id"]] = (label, " ".join(parts[1:]))
    return valid, bad


@pytest.fixture(scope="module")
def py_lines(small):
    return _py_lines(small)


def test_split_for_fits_has_few_partitions(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        split, train, test = msg.split_messages(spark, small)
        assert train.count() + test.count() == msg.messages(spark, small).count()
        assert split.rdd.getNumPartitions() <= max(8, 2 * spark.sparkContext.defaultParallelism)
        split.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_parse_matches_python_rules(spark, small, py_lines):
    valid, bad = py_lines
    got_valid, got_bad = msg.parse_lines(msg.sms_lines(spark, small))
    assert {r.line_id: (r.label, r.message) for r in got_valid.collect()} == valid
    assert {r.line_id: r.reason for r in got_bad.collect()} == bad


def test_odd_lines_parse(spark, data_root):
    valid, bad = _py_lines(f"{data_root}/odd")
    got_valid, got_bad = msg.parse_lines(msg.sms_lines(spark, f"{data_root}/odd"))
    assert got_valid.count() == len(valid) and got_bad.count() == len(bad)


def test_tokenize_matches_python_rules(spark, small, py_lines):
    valid, _ = py_lines
    got = {r.line_id: r.tokens for r in msg.tokenize(spark, small).collect()}
    assert got == {k: _py_tokens(m) for k, (_, m) in valid.items()}


def test_filter_tokens_rule(spark, small):
    for r in msg.filter_tokens(spark, small).collect():
        assert all(len(t) >= 2 and all(ch.isalpha() or ch.isdigit() for ch in t) for t in r.tokens)


def test_hashing_counts_sum_to_tokens(spark, small, py_lines):
    valid, _ = py_lines
    sums = Counter()
    for r in msg.hashing_tf(spark, small).collect():
        assert 0 <= r.bucket < 5000
        sums[r.line_id] += r["count"]
    for k, (_, m) in valid.items():
        assert sums.get(k, 0) == len(_py_tokens(m))


def test_stratified_split_exact(spark, small, py_lines):
    valid, _ = py_lines
    got = {r.line_id: r.split for r in msg.stratified_split(spark, small).collect()}
    for label in ("ham", "spam"):
        ids = sorted((k for k, (l, _) in valid.items() if l == label), key=lambda k: (_u("12345", k), k))
        cut = math.floor(0.8 * len(ids) + 0.5)
        assert all(got[k] == "train" for k in ids[:cut]) and all(got[k] == "test" for k in ids[cut:])


def test_naive_bayes_matches_brute_force(spark, small, py_lines):
    valid, _ = py_lines
    train = {k: v for k, v in valid.items() if _u("42", k) < 0.8}
    test = {k: v for k, v in valid.items() if _u("42", k) >= 0.8}
    toks = {k: [t for t in _py_tokens(m) if t] for k, (_, m) in valid.items()}
    vocab = {t for k in train for t in toks[k]}
    counts = {c: Counter(t for k, (l, _) in train.items() if l == c for t in toks[k]) for c in ("spam", "ham")}
    totals = {c: sum(counts[c].values()) for c in counts}
    n = {c: sum(1 for l, _ in train.values() if l == c) for c in counts}

    def score(c, k):
        s = math.log((n[c] + 1) / (len(train) + 2))
        for t, cnt in Counter(toks[k]).items():
            if t in vocab:
                s += cnt * math.log((counts[c][t] + 1) / (totals[c] + len(vocab)))
        return s

    got = {r.line_id: r for r in msg.spam_naive_bayes(spark, small).collect()}
    assert set(got) == set(test)
    for k in test:
        expect = score("spam", k) - score("ham", k)
        assert abs(got[k].log_odds - expect) < 1e-9
        assert got[k].prediction == (1.0 if expect > 0 else 0.0)


def test_lemmas_keep_order_and_length(spark, small, py_lines):
    rows = msg.lemmatize(spark, small).collect()
    assert {r.line_id for r in rows} == set(py_lines[0])
    for r in rows:
        assert len(r.tokens) == len(r.lemmas)
        assert all(lemma[:1] == token.lower()[:1] or token.lower() in msg.IRREGULAR_LEMMAS for token, lemma in zip(r.tokens, r.lemmas))


def test_mentions_of_odd_messages(spark):
    # All addresses, numbers and sums are made up for the test.
    texts = ["😀 Win £1,000.50, call 09001234567!", "HTTPS://x.example/a?b=£5 $5. 123456789", "http:// 12345678901234", ""]
    valid = spark.createDataFrame([(i, "spam", t) for i, t in enumerate(texts)], "line_id bigint, label string, message string")
    got = sorted((r.line_id, r.start, r.kind, r.mention) for r in msg.find_mentions(valid).collect())
    assert got == [
        (0, 7, "money", "£1,000.50"), (0, 23, "phone", "09001234567"),
        (1, 1, "url", "HTTPS://x.example/a?b=£5"), (1, 26, "money", "$5"), (2, 9, "phone", "12345678901234"),
    ]
    shout = lambda: lambda column: column.map(lambda t: [{"start": 1, "kind": "text", "mention": t.upper()}])
    assert msg.find_mentions(valid, shout).count() == len(texts)


def test_spam_models_laws(spark, small):
    rows = msg.spam_model_comparison(spark, small).collect()
    assert len({r.test_rows for r in rows}) == 1
    assert all(0 <= r.roc_auc <= 1 and 0 <= r.accuracy <= 1 for r in rows)
    pca = msg.spam_pca_classifier(spark, small).first()
    assert 0 < pca.explained <= 1
