"""Reproduction numbers and hotspots on small series with results worked out by hand."""

import datetime as dt

import pytest

from countyline.operators.spread import hotspot_episodes, reproduction_numbers

DAY = dt.date(2021, 1, 1)


def test_reproduction_numbers_of_steady_growing_and_silent_states(spark):
    rows = [("steady", DAY + dt.timedelta(i), 50.0) for i in range(30)]
    # Every case leads to two others on the next day.
    rows += [("doubling", DAY + dt.timedelta(i), 2.0**i) for i in range(12)]
    rows += [("silent", DAY + dt.timedelta(i), -3.0) for i in range(0, 30, 10)]
    report = spark.createDataFrame(rows, "state string, date date, new_cases double")
    got = {(r.state, (r.date - DAY).days): r.r for r in reproduction_numbers(report).collect()}
    assert {d for s, d in got if s == "steady"} == set(range(20, 30))
    assert all(r == pytest.approx(1.0) for (s, _), r in got.items() if s == "steady")
    assert got["silent", 20] is None and not any(s == "doubling" for s, _ in got)
    got = {(r.state, (r.date - DAY).days): r.r for r in reproduction_numbers(report, weights=[1.0]).collect()}
    assert got["doubling", 11] == pytest.approx(2.0)


def test_hotspots_over_gaps_and_ties(spark):
    def row(uid, day, cases, residents=1000.0):
        return uid, DAY + dt.timedelta(day), cases, residents

    rows = [
        # One report of 2 in 1,000 counts for seven days; the tenth day ends the series.
        *[row("a", 0, 2.0), row("a", 10, 1.0)],
        # Without new cases the last report still ends the series; the latest known population counts.
        *[row("b", 0, 5.0, 10.0), row("b", 2, 0.0, 5000.0), row("b", 3, None, None), row("b", 4, float("nan"), 0.0)],
        *[row("c", 0, 9.0, None), row("d", 0, 0.0)],
    ]
    snapshot = spark.createDataFrame(rows, "uid string, date date, new_cases double, total_population double")
    got = sorted((r.uid, (r.start_date - DAY).days, (r.end_date - DAY).days, r.days, (r.peak_date - DAY).days, r.peak_rate) for r in hotspot_episodes(snapshot).collect())
    assert got == [("a", 0, 6, 7, 0, 200.0), ("a", 10, 10, 1, 10, 100.0), ("b", 0, 2, 3, 0, 100.0)]
    assert hotspot_episodes(snapshot.limit(0)).count() == 0
