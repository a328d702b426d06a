"""The running delay profile against exact figures, with months added one after another."""

from __future__ import annotations

import math

from quarry.plans.flights import flights, typed_flights
from quarry.plans.running_profile import SHARES, flight_delay_running_profile


def test_months_are_added_without_changing_earlier_ones(spark, medium, tmp_path):
    records, folder = flights(spark, medium), str(tmp_path / "profile")
    roots = []
    for name, part in (("early", records.where("Year = 2024 AND Month <= 3")), ("all", records)):
        roots.append(str(tmp_path / name))
        part.write.parquet(f"{roots[-1]}/flights.parquet")
    first = {row.month: row for row in flight_delay_running_profile(spark, roots[0], folder).collect()}
    full = {row.month: row for row in flight_delay_running_profile(spark, roots[1], folder).collect()}
    assert len(first) == 3 and all(full[month] == row for month, row in first.items())
    assert len(flight_delay_running_profile(spark, roots[1], folder).collect()) == len(full)

    typed = [(r.flight_date.replace(day=1), r.ArrDelay) for r in typed_flights(records).where("flight_date IS NOT NULL").select("flight_date", "ArrDelay").collect()]
    assert set(full) == {month for month, _ in typed}
    for month, row in full.items():
        known = sorted(delay for at, delay in typed if at <= month and delay is not None)
        assert (row.records, row.known) == (sum(at <= month for at, _ in typed), len(known))
        assert (row.lowest, row.highest) == (known[0], known[-1]) and math.isclose(row.mean, sum(known) / len(known))
        for name, share in SHARES.items():
            ranks = [rank for rank, delay in enumerate(known, 1) if delay == row[name]]
            wanted, slack = math.ceil(share * len(known)), 0.01 * len(known)
            assert ranks and ranks[0] - slack <= wanted <= ranks[-1] + slack


def test_unknown_delays_give_nulls(spark, small, tmp_path):
    records = flights(spark, small).where("ArrDelay = 'NA'")
    records.write.parquet(f"{tmp_path}/flights.parquet")
    rows = flight_delay_running_profile(spark, str(tmp_path)).collect()
    assert rows and all(row.known == 0 and row.records > 0 and set(row[3:]) == {None} for row in rows)
