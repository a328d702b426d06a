"""Operators on raw text against plain versions, over small rows with nulls, repeats and odd texts."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import decontamination, html_text, language_model, mixing, near_copies, personal_data, quality_rules
from quarry.llm import repeated_passages, url_filter, web_archives

WORDS = re.compile("[^\x20\x09-\x0d]+")


def _texts() -> list[tuple[int, str | None]]:
    """Made-up documents: random words, copies, near copies, a shared passage, and odd texts."""
    rng = random.Random(4)
    line = lambda size: " ".join(rng.choice("alpha beta gamma delta Épsilon zeta eta theta iota kappa".split()) + str(rng.randint(0, 40)) for _ in range(size))
    base, passage = line(120), line(70)
    near = base.split()
    near[60] = "changed"
    rows = [base, base, " ".join(near), line(80) + "\n" + passage, passage + " " + line(90), line(3000), None, "", "  \n ", "one", "Two words", "same line\nsame line\n\nsame line"]
    rows += [line(rng.randint(3, 60)) for _ in range(20)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, key string")
    return made.repartition(3).cache()


def _by_id(frame):
    found = frame.collect()
    out = {row.doc_id: row for row in found}
    assert len(out) == len(found)
    return out


def test_statistics_match_a_plain_count(docs, rows):
    got = _by_id(quality_rules.text_statistics(docs))
    for i, text in rows:
        words, seen, again = WORDS.findall(text or ""), set(), 0
        for part in (text or "").split("\n"):
            if WORDS.search(part):
                again += part in seen
                seen.add(part)
        found = got[i].statistics
        assert (found.n_words, found.word_chars, found.n_dup_lines) == (len(words), sum(map(len, words)), again)


def test_decision_list_finds_a_planted_rule(spark):
    import numpy as np

    noise = np.random.default_rng(2).random((2, 900))
    bad = (noise[0] > 0.7) & (noise[1] <= 0.5)
    rules = quality_rules.learn_decision_list({"a": noise[0], "b": noise[1]}, bad)
    hit = np.logical_or.reduce([quality_rules._matches(rule, {"a": noise[0], "b": noise[1]}) for rule in rules])
    assert (hit == bad).mean() > 0.98
    assert quality_rules.learn_decision_list({"a": noise[0]}, np.zeros(900, bool)) == []


def test_near_copies_match_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        words = [w.lower() if w.isascii() else w for w in WORDS.findall(text or "")]
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = _by_id(near_copies.near_copy_components(docs))
    assert {i: (got[i].n_shingles, got[i].component_id) for i in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_passages_match_a_plain_search(docs, rows):
    texts = {i: (text or "").encode() for i, text in rows}
    counts = collections.Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    got = _by_id(repeated_passages.remove_repeated_passages(docs))
    for i, text in texts.items():
        cut = set()
        for k in range(len(text) - 399):
            if counts[text[k : k + 400]] > 1:
                cut.update(range(k, k + 400))
        kept = bytes(byte for at, byte in enumerate(text) if at not in cut)
        assert (got[i].n_removed, bytes(got[i].kept), got[i].kept_sha256) == (len(cut), kept, hashlib.sha256(kept).hexdigest())


def test_texts_around_a_passage_are_not_copied(docs, capsys):
    repeated_passages.remove_repeated_passages(docs).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Generate" not in plan


def test_runs_merge_in_order_and_mark_repeats():
    rng = random.Random(1)
    runs = [sorted({bytes(rng.choice(b"ab") for _ in range(8)) for _ in range(size)}) for size in (30, 1, 50, 9, 40)]

    def coded(run):
        before = b""
        for entry in run:
            shared = next((k for k, (a, b) in enumerate(zip(before, entry, strict=False)) if a != b), 0)
            yield shared, entry
            before = entry

    left = [iter(run) for run in runs]
    merged = [(next(left[run]), same) for run, same in repeated_passages.merge_runs([coded(run) for run in runs])]
    assert [entry for entry, _ in merged] == sorted(entry for run in runs for entry in run)
    assert all(same == (at > 0 and merged[at - 1][0] == entry) for at, (entry, same) in enumerate(merged))


def test_benchmark_passages_are_found_in_every_grouping(spark, docs, rows):
    taken = " ".join(WORDS.findall(rows[5][1])[100:115])
    items = spark.createDataFrame([("a", taken.upper()), ("b", "one"), ("c", None), ("d", "!"), ("a", taken)], "item_id string, text string")
    for size in (1, 1000):
        got = _by_id(decontamination.find_contamination(docs, items, max_patterns=size))
        assert {i: (row.contamination.n_hit, row.contamination.items) for i, row in got.items() if row.contamination.n_hit} == {
            5: (15, ["a"]), 9: (1, ["b"]),
        }
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_short_items_remove_no_long_text(spark):
    # Made-up benchmark items: a single word, and twelve words.
    item = "which of these twelve plain words comes last in the whole row"
    items = spark.createDataFrame([("short", "yes"), ("long", item), ("none", None)], "item_id string, text string")
    texts = [(1, f"she said yes and {'went on ' * 30}"), (2, "Yes!"), (3, f"so, {item.upper()}?"), (4, None), (5, "which of these")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert {row.doc_id for row in decontamination.drop_contaminated(docs, items).collect()} == {1, 4, 5}


def test_copies_go_and_rows_with_odd_keys_stay(spark, rows):
    texts = dict(rows)
    table = [(None, texts[0]), (None, texts[5]), (7, texts[20]), (7, texts[21]), (7, texts[21]), (8, texts[2]), (None, None), (9, "")]
    docs = spark.createDataFrame([(*row, "x") for row in table], "doc_id bigint, text string, row string").repartition(3)
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    found = collections.Counter(row.text for row in kept.collect())
    assert found.pop(texts[0], 0) + found.pop(texts[2], 0) == 1
    assert found == {texts[5]: 1, texts[20]: 1, texts[21]: 1, None: 1, "": 1}


def test_long_odd_texts_take_linear_time():
    started = time.monotonic()
    model = personal_data.train_span_model()
    trained = time.monotonic()
    assert personal_data.pattern_spans("7" * 1_000_000 + ".1.2.3 10.0.0.1") == [("ip", 1_000_007, 1_000_015)]
    personal_data.personal_spans("a b " + "7" * 1_000_000 + " c d", model)
    assert [block.text for block in html_text.page_blocks("x" + "<a " * 100_000)] == ["x" + ("<a " * 100_000).strip()]
    assert len(html_text.page_blocks("<div>x" * 10_000)) == 10_000
    assert time.monotonic() - trained < 20, trained - started


def test_text_after_the_last_tag(spark):
    texts = lambda html: [block.text for block in html_text.page_blocks(html)]
    assert texts("a > b <!-- c") == ["a > b"]
    assert texts("a<script>b</i>c") == texts("a<!-->b") == ["a"]
    assert texts("<p>a</p><SCRIPT>b</script>c <i") == ["a", "c <i"]


def test_personal_data_is_found_and_masked(spark):
    # All addresses, numbers and keys are made up for the test.
    text = "Écrire à jo.doe@mail.example.org, +1 (555) 010-2345 or 10.0.0.300 then 192.0.2.7; password=9f8e7d6c5b4a39281f fin"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "nothing in 1999 at 10:30")], "doc_id bigint, text string")
    got = {row.doc_id: row.text for row in personal_data.mask_personal_data(frame).collect()}
    assert got[1].startswith("Écrire à [email], [phone] or ") and "[ip]" in got[1] and "9f8e7d6c5b4a" not in got[1]
    assert got[2] is None and got[3] == "nothing in 1999 at 10:30"


def test_scores_count_tokens_and_add_up(docs, rows):
    got = _by_id(language_model.language_model_scores(docs))
    assert all(row.n_tokens == len(WORDS.findall(text or "")) + 1 for i, text in rows for row in [got[i]])
    automaton = language_model.build_automaton([(0, 0, 10, 2, [(97, 6), (10, 4)]), (1, 97, 6, 1, [(10, 5)])])
    chances = 10.0 ** automaton.costs.astype(float)
    rare = 256 - (chances.shape[1] - 1)
    assert abs(chances[:, :-1].sum(1) + rare * chances[:, -1] - 1).max() < 1e-5


def test_rare_ngrams_count_in_a_large_corpus(spark, rows):
    """Against a plain recursion, next to a text so long that most n-grams are a tiny share of the corpus."""
    texts = dict(rows) | {1000: "la " * 400_000}
    read = {i: b" ".join(w.lower() for w in re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode())) + b"\n" for i, t in texts.items()}
    counts, followers = collections.Counter(), collections.defaultdict(set)
    for i, text in read.items():
        if zlib.crc32(str(i).encode()) % 10:
            marked = b"\n" * 5 + text
            for size in range(1, 7):
                counts.update(marked[k - size : k] for k in range(6, len(marked) + 1))
    totals = collections.Counter()
    for gram, count in counts.items():
        totals[gram[:-1]] += count
        followers[gram[:-1]].add(gram[-1])

    def chance(gram):
        lower = chance(gram[1:]) if len(gram) > 1 else 1 / 256
        kinds = len(followers.get(gram[:-1], ()))
        return (counts[gram] + kinds * lower) / (totals[gram[:-1]] + kinds) if kinds else lower

    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    got = _by_id(language_model.language_model_scores(docs))
    for i, _ in rows:
        marked = b"\n" * 5 + read[i]
        assert got[i].score == pytest.approx(sum(math.log10(chance(marked[k - 6 : k])) for k in range(6, len(marked) + 1)), rel=1e-4)


def test_held_out_layouts_are_labelled(spark):
    rng, right, total = random.Random(77), 0, 0
    model = html_text.train_block_labeller()
    for _ in range(200):
        found, truth = html_text.example_page(rng)
        for _, main in html_text.label_pages([found], model):
            right, total = right + int((main == truth).sum()), total + len(truth)
    assert right / total > 0.97
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First<b>ly</b>,\n this<p>and that.</article><footer>c</footer>"
    got = html_text.extract_main_text(spark.createDataFrame([(1, page), (2, None)], "id int, html string")).orderBy("id").collect()
    assert [row.main.text for row in got] == ["A & B Firstly, this and that.", ""]


def test_url_rules_and_odd_addresses(spark):
    urls = ["http://a.Example.net/en/1?x", "https://b.net/de", "http://x.org/fr/", "no address", None, "http://example.com/de/2#a", "http://b.net"]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).orderBy("page_id").collect()
    assert [row.rule for row in got] == ["example.net/en/", "net/", "org/fr/", None, None, "example.com/de/", None]
    assert [row.verdict for row in got][:6] == ["allow", "block", "allow", "allow", "allow", "block"]
    assert (got[0].host, got[0].path, got[3].host) == ("a.example.net", "/en/1", "")


def test_both_arc_versions_survive_conversion(spark, tmp_path):
    about = "2 0 Test\nfields\n"
    body = "HTTP/1.0 200 OK\r\nX-Key: {}\r\nContent-Length: 3\r\n\r\né\n"
    lines = [f"filedesc://x 0.0.0.0 19990101000000 text/plain 200 - - 0 x {len(about)}\n{about}"]
    lines += [f"http://a/ b 192.0.2.1 19990102 text/html 200 - - 0 x {len(body.format(k).encode())}\n{body.format(k)}" for k in (1, 2)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_text("\n".join(lines) + "\n", newline="")
    key = F.regexp_extract("http_headers", r"X-Key: (\d+)", 1).cast("int")
    warc = web_archives.read_warc(spark, web_archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "out"), key))
    got = sorted(map(tuple, web_archives.archived_payloads(warc, key).drop("payload_digest").collect()))
    assert got == [(1, 3, "revisit", 2), (2, 3, "response", None)]


def test_rates_reach_the_targets(spark):
    rows = [(k, 10, [0.9, 0.05, 0.05] if k % 3 else [0.1, 0.8, 0.1]) for k in range(300)]
    docs = spark.createDataFrame(rows, "id int, tokens int, chances array<double>")
    targets = {"plain": 0.7, "toxic": 0.23, "junk": 0.07}
    rate = mixing.document_rate("chances", mixing.fit_rates(docs, "tokens", "chances", targets))
    shares = docs.agg(*(F.sum(rate * F.get("chances", F.lit(k))) / 300 for k in range(3)), F.min(rate)).first()
    assert abs(shares[0] - 0.7) < 0.02 and shares[3] >= 0


def test_mixture_repeats_and_drops_documents(spark, tmp_path):
    # Made-up documents and labels: a third is toxic, the wanted share is a hundredth.
    texts = [(k, f"vile slur number {k}" if k % 3 == 0 else f"calm words about topic {k}") for k in range(300)]
    labels = [(k, int(k % 3 == 0), 1) for k, _ in texts]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    rows = corpus_pipeline.mixture(spark, docs, str(tmp_path)).collect()
    times = collections.Counter(row.doc_id for row in rows)
    assert all(times[row.doc_id] == row.copies for row in rows)
    assert max(times.values()) > 1 and sum(row.doc_id % 3 == 0 for row in rows) < 0.05 * len(rows)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for job in (near_copies.near_copy_components, repeated_passages.remove_repeated_passages, language_model.language_model_scores, personal_data.find_personal_data, quality_rules.text_statistics):
        assert job(none).count() == 0
