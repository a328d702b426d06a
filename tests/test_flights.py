import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.plans import flights as fl
from tests.oracle import assert_same

CASES = [
    (fl.global_aggregates, fl.GLOBAL_DELAY_AGGREGATES_SQL),
    (fl.exact_quantiles, fl.ARRIVAL_DELAY_QUANTILES_SQL),
    (fl.crosstab, fl.CARRIER_WEEKDAY_CROSSTAB_SQL),
    (fl.frequent_items, fl.FREQUENT_AIRPORTS_CARRIERS_SQL),
    (fl.filter_rows, fl.HUB_FLIGHTS_SQL),
    (fl.binarize, fl.DELAY_FLAGS_SQL),
    (fl.flight_record_ingest, fl.TYPED_FLIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_flight_jobs_match_reference_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql, ["flights"])


def test_parse_int_rules(spark):
    from quarry.functions.parsing import parse_int

    rows = [(" 12 ",), ("-7",), ("NA",), ("",), (None,), ("1.5",), ("+3",), ("99999999999",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_int("s")).collect()]
    assert got == [12, -7, None, None, None, None, None, None]


def test_approx_distinct_within_error(spark, medium):
    got = {r.column_name: r.approx_distinct for r in fl.approx_distinct_counts(spark, medium).collect()}
    raw = fl.flights(spark, medium)
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first().asDict()
    for c, e in exact.items():
        assert abs(got[c] - e) <= 0.05 * e
        if e <= 100:
            assert got[c] == e


def test_bernoulli_sample_size_and_repeatable(spark, medium):
    n = fl.flights(spark, medium).count()
    a = fl.bernoulli_sample(spark, medium)
    s = a.count()
    assert abs(s - 0.2 * n) <= 5 * (0.16 * n) ** 0.5 + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, fl.bernoulli_sample(spark, medium).collect()))


def test_delay_classifier_laws(spark, small):
    r = fl.flight_delay_classifier(spark, small).first()
    assert r.shared_labels <= min(r.train_labels, r.test_labels)
    assert 0 <= r.accuracy <= 1


def test_one_sided_delays_match_a_plain_count(spark, small):
    raw = fl.flights(spark, small)
    sides = defaultdict(list)
    for text, typed in zip(raw.collect(), fl.typed_flights(raw).select("ArrDelay").collect()):
        if typed.ArrDelay is not None:
            record = "|".join("" if value is None else str(value) for value in text)
            share = int(hashlib.md5(f"9999999999:{record}".encode()).hexdigest()[:8], 16) / 2**32
            sides[typed.ArrDelay].append("train" if share < 0.7 else "test")
    expected = {(delay, found[0], len(found)) for delay, found in sides.items() if len(set(found)) == 1}
    got = [tuple(r) for r in fl.flight_delay_label_mismatch(spark, small).select("arr_delay", "side", "records").collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected
