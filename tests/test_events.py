"""Jobs over time and intervals against plain versions, on small made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from quarry.operators.asof import last_before
from quarry.operators.difference import row_differences
from quarry.operators.intervals import busiest_per_period
from quarry.plans import commerce, flights
from quarry.streaming import sessions
from tests.oracle import assert_same

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (commerce.purchase_last_view, commerce.PURCHASE_LAST_VIEW_SQL, "events"),
        (commerce.order_subtotals, commerce.ORDER_SUBTOTALS_SQL, "orders"),
        (flights.flights_in_air, flights.FLIGHTS_IN_AIR_SQL, "flights"),
        (sessions.user_sessions_stream, sessions.USER_SESSIONS_SQL, "events"),
    ],
)
def test_jobs_match_sql(spark, data_root, folder, job, sql, table):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder}")
    assert_same(job(spark, root), root, sql, [table], digits=12)


def test_last_before_with_a_busy_key_and_ties(spark):
    rng = random.Random(2)
    moment = lambda: None if rng.random() < 0.03 else START + dt.timedelta(hours=rng.randint(0, 60))
    make = lambda count: [(rng.choice([1, 1, 1, 2, None]), moment(), rng.randint(0, 9)) for _ in range(count)]
    left, right = make(120) + [(3, START, 0)] * 2, make(60)
    frames = [spark.createDataFrame(rows, "key int, at timestamp_ntz, id int") for rows in (left, right)]
    got = last_before(*frames, by="key", time="at", tie="id", within_hours=7, slice_hours=2).collect()

    def plain(key, at):
        near = [(t, i) for k, t, i in right if None not in (key, at, t) and k == key and t <= at <= t + dt.timedelta(hours=7)]
        return max(near, default=None)

    expected = [(*row, plain(row[0], row[1])) for row in left]
    assert sorted(map(str, expected)) == sorted(str((r.key, r.at, r.id, r.match and tuple(r.match))) for r in got)


def test_busiest_moment_without_comparing_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), start := rng.randint(-30, 90), start + rng.choice([0, 1, 5, 45, -2])) for _ in range(80)]
    frame = spark.createDataFrame([*rows, ("c", 5, None)], "who string, start int, end int")
    got = {(r.who, r.period): (r.most, r.first_at) for r in busiest_per_period(frame, "who", "start", "end", 10).collect()}
    expected = {}
    for who in ("a", "b", None):
        for unit in range(-40, 140):
            flying = sum(w == who and start <= unit < end for w, start, end in rows)
            if flying > expected.get((who, unit // 10), (0, 0))[0]:
                expected[who, unit // 10] = (flying, unit)
    assert got == expected


def test_late_events_join_sessions_across_restarts(spark, tmp_path):
    hours = {1: [0, 20, 7.99, 15.9, 40, 48], 2: [5]}
    rows = [(user, START + dt.timedelta(hours=hour), "purchase" if hour == 20 else "view", 2.5) for user, at in hours.items() for hour in at]
    rows += [(None, START, "view", 1.0), (1, None, "view", 1.0)]
    frame = lambda part: spark.createDataFrame(part, "user_id bigint, ts timestamp_ntz, event_type string, value double")
    arrived, job = str(tmp_path / "events"), str(tmp_path / "job")
    counts = []
    for part in (rows[:2], rows[2:3], rows[3:]):
        frame(part).coalesce(1).write.mode("append").parquet(arrived)
        got = sessions.run_sessions(spark, arrived, frame([]).schema, job, files_per_batch=1)
        counts.append(got.count())
    found = sorted((r.user_id, (r.session_start - START).total_seconds() / 3600, r.events, r.purchases, r.purchase_value) for r in got.collect())
    assert counts == [2, 2, 4]
    assert found == [(1, 0, 4, 1, 2.5), (1, 40, 1, 0, 0), (1, 48, 1, 0, 0), (2, 5, 1, 0, 0)]


def test_differences_count_repeats_and_nulls(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a int, b double")
    nan = float("nan")
    got = row_differences(frame([(1, None), (1, None), (2, nan), (3, -0.0)]), frame([(1, None), (2, nan), (3, 0.0), (4, 1.0)]), "old", "new")
    assert sorted(map(tuple, got.collect())) == [(1, None, 2, 1), (4, 1.0, 0, 1)]
