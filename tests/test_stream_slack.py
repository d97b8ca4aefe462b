"""Which streamed rows are still taken once newer days have landed."""

from __future__ import annotations

import datetime as dt

from countyline.streaming.jobs import accept_within_slack, first_landings

SCHEMA = "name string, date date, landed_at timestamp_ntz"


def _row(name: str, day: int, hour: int):
    return name, dt.date(2021, 3, day), dt.datetime(2021, 3, 20, hour)


def _kept(rows):
    return {r["name"] for r in rows.collect()}


def test_rows_close_only_after_a_strictly_earlier_newer_day(spark):
    rows = [_row("newest", 10, 5), _row("same time", 1, 5), _row("later", 1, 6), _row("in slack", 8, 6), _row("before", 1, 4)]
    batch = spark.createDataFrame(rows, SCHEMA)
    assert _kept(accept_within_slack(batch, None, 2)) == {"newest", "same time", "in slack", "before"}


def test_equal_landing_times_in_two_batches_do_not_count_as_earlier(spark):
    first = spark.createDataFrame([_row("newest", 10, 5)], SCHEMA)
    second = spark.createDataFrame([_row("same time", 1, 5), _row("later", 1, 6)], SCHEMA)
    assert _kept(accept_within_slack(second, first_landings(first), 2)) == {"same time"}
