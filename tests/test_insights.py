"""Survival, drift and marker words against plain versions."""

from __future__ import annotations

import collections
import math

from quarry.operators import drift, selection, survival
from quarry.plans import churn, flights, messages
from tests.oracle import assert_same


def test_survival_matches_sql(spark, medium):
    assert_same(churn.churn_survival_curve(spark, medium), medium, churn.ACCOUNT_SURVIVAL_SQL, ["churn_accounts"])


def test_survival_reaches_nothing_when_the_last_one_ends(spark):
    rows = [("a", 1, True), ("a", 2, False), ("a", 3, True), ("b", 5, False), ("a", None, True)]
    df = spark.createDataFrame(rows, "plan string, days int, gone boolean")
    got = survival.survival_curve(df, "plan", "days", df.gone).orderBy("days").collect()
    assert [tuple(row)[1:4] for row in got] == [(1, 3, 1), (3, 1, 1)]
    assert math.isclose(got[0].survival, 2 / 3) and got[1].survival == 0


def test_drift_matches_sql(spark, medium):
    assert_same(flights.flight_year_drift(spark, medium), medium, flights.INPUT_DRIFT_SQL, ["flights"])


def test_drift_without_values_is_unknown(spark):
    rows = [(1, 1, "x"), (1, 2, None), (2, None, "y"), (2, None, "x"), (3, 9, None)]
    df = spark.createDataFrame(rows, "Year int, number int, kind string")
    got = {(r.feature, r.Year): tuple(r)[2:] for r in drift.distribution_shift(df, "Year", ["number"], ["kind"]).collect()}
    assert got == {("number", 2): (2, 0, None), ("number", 3): (2, 1, 1.0), ("kind", 2): (1, 2, 0.5), ("kind", 3): (1, 0, None)}


def test_marker_words_match_a_plain_test(spark, medium):
    lines = [(r.label == "spam", set(r.message.lower().split())) for r in messages.messages(spark, medium).collect() if r.message.isascii()]
    df = spark.createDataFrame([(spam, sorted(words)) for spam, words in lines], "spam boolean, words array<string>")
    counts = collections.Counter((word, spam) for spam, words in lines for word in words)
    spam_lines = sum(spam for spam, _ in lines)
    expected = {}
    for word in {word for word, _ in counts}:
        a, b = counts[word, True], counts[word, False]
        c, d = spam_lines - a, len(lines) - spam_lines - b
        if a + b >= 5:
            margins = (a + b) * (c + d) * (a + c) * (b + d)
            expected[word] = len(lines) * (a * d - b * c) ** 2 / margins if margins else 0.0
    chances = sorted((math.erfc(math.sqrt(x / 2)), x) for x in expected.values())
    least = min((x for at, (p, x) in enumerate(chances, 1) if p <= 0.05 * at / len(chances)), default=math.inf)
    got = {r.term: r for r in selection.marker_terms(df, "words", df.spam).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[word].chi_square, x, rel_tol=1e-9, abs_tol=1e-12) for word, x in expected.items())
    assert {word for word in got if got[word].selected} == {word for word, x in expected.items() if x >= least * (1 - 1e-12)}
    assert messages.spam_marker_words(spark, medium).where("selected").count() > 0
