"""Edge cases of the model on small feeds made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from countyline.operators.feed import type_feed
from countyline.operators.ingest import after_cutoff, replay_daily_ingest
from countyline.operators.reports import rates_per_100k, rolling_7_day_avg
from countyline.operators.star import clean_rows, key_violations
from countyline.plans.model import build_star
from countyline.streaming.sources import LANDED_SCHEMA

T0 = dt.datetime(2022, 1, 20, 7, 0)


def lake_of(spark, rows):
    """Rows of (name, code, state, date, population, cum_cases, cum_deaths, new_cases,
    new_deaths), all landed on one day; made up for the test."""
    full = [(f"u{i}", "county", *r, 1, T0) for i, r in enumerate(rows)]
    return replay_daily_ingest(type_feed(spark.createDataFrame(full, LANDED_SCHEMA)))


def test_one_missing_value_per_column_never_reaches_the_fact(spark):
    good = ["A", "01001", "N", "2022-01-01", "100", "1", "0", "1", "0"]
    rows = []
    for i in range(9):
        r = list(good)
        r[i] = None
        rows.append(tuple(r))
    lake = lake_of(spark, rows[:3] + rows[4:])  # a missing date is rejected before the lake
    assert lake.count() == 8
    assert build_star(clean_rows(lake)).fact.count() == 0


def test_padding_and_code_spelling_join_one_member(spark):
    rows = [
        ("  Birch ", "01001", "N", "2022-01-01", "100", "1", "0", "1", "0"),
        ("Birch", "1001", " N", "2022-01-02", "100.0", "2", "0", "1", "0"),
        ("BIRCH", "1001", "N", "2022-01-03", "100", "3", "0", " ", "0"),
    ]
    clean = clean_rows(lake_of(spark, rows))
    star = build_star(clean)
    members = star.locations.collect()
    # The upper-cased name is another member, but its row has a blank measure and drops out.
    assert [(m["county"], m["fips_code"], m["total_population"]) for m in members] == [("Birch", 1001, 100.0)]
    assert star.fact.count() == 2


def test_population_change_makes_two_members_in_numeric_order(spark):
    rows = [
        ("A", "1", "N", "2022-01-01", "10000", "1", "0", "1", "0"),
        ("A", "1", "N", "2022-01-02", "9000", "2", "0", "1", "0"),
    ]
    star = build_star(clean_rows(lake_of(spark, rows)))
    ordered = [r["total_population"] for r in star.locations.orderBy("location_key").collect()]
    assert ordered == [9000.0, 10000.0]


def test_duplicate_row_gives_two_fact_rows_and_a_key_violation(spark):
    row = ("A", "1", "N", "2022-01-01", "100", "1", "0", "1", "0")
    star = build_star(clean_rows(lake_of(spark, [row, row])))
    assert star.fact.count() == 2
    assert [tuple(r) for r in key_violations(star.fact).collect()] == [(1, 1, 2)]


def test_zero_population_gives_no_rate(spark):
    rows = [("A", "1", "N", "2022-01-01", "0", "5", "0", "5", "0")]
    rates = rates_per_100k(clean_rows(lake_of(spark, rows))).collect()
    assert rates[0]["new_cases_per_100k"] is None


def test_rolling_average_skips_missing_days(spark):
    rows = [
        ("A", "1", "N", "2022-01-01", "100", "1", "0", "1", "0"),
        ("A", "1", "N", "2022-01-02", "100", "4", "0", "3", "0"),
        ("A", "1", "N", "2022-01-09", "100", "14", "0", "10", "0"),
    ]
    avg = {r["date"]: r["avg_new_cases"] for r in rolling_7_day_avg(clean_rows(lake_of(spark, rows))).collect()}
    assert avg == {dt.date(2022, 1, 1): 1.0, dt.date(2022, 1, 2): 2.0, dt.date(2022, 1, 9): 10.0}


def test_cutoff_keeps_only_later_days(spark):
    rows = [
        ("A", "1", "N", "2022-01-01", "100", "1", "0", "1", "0"),
        ("A", "1", "N", "2022-01-02", "100", "2", "0", "1", "0"),
    ]
    kept = after_cutoff(lake_of(spark, rows), "2022-01-01").select(F.col("date")).collect()
    assert [r[0] for r in kept] == [dt.date(2022, 1, 2)]
