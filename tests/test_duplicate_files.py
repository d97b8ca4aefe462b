"""Copies of one landed file compared by their rows, all made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from countyline.operators.audit import duplicate_deliveries
from countyline.schemas import FEED_TEXT_COLUMNS

T0 = dt.datetime(2023, 1, 10, 7, 0)


def test_copies_are_compared_as_multisets_of_rows(spark):
    a, b = ("u1", None, ""), ("u1", "", None)
    contents = {
        "1": ([a, b, b], [b, a, b]),  # another order
        "2": ([a, b, b], [a, a, b]),  # other repeats
        "3": ([a], [b]),  # NULL is not empty text
        "4": ([], []),
        "5": ([a], []),
        "6": ([("u", "12", "3")], [("u", "1", "23")]),  # the same text, cut elsewhere
        "7": ([a], [a], [a]),
    }
    files, rows = [], []
    for group, copies in contents.items():
        for copy in copies:
            files.append((len(files), f"cases_by_county_s{group}_20230110_07{len(files):02d}.csv", 200, T0))
            rows += [(files[-1][0], *r, *["1"] * (len(FEED_TEXT_COLUMNS) - 3)) for r in copy]
    deliveries = spark.createDataFrame(files, "delivery_id long, file_name string, http_status int, landed_at timestamp_ntz")
    feed = spark.createDataFrame(rows, "delivery_id long, " + ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS))
    result = duplicate_deliveries(deliveries, feed)
    got = {r["file_group"]: (r["deliveries"], r["identical"]) for r in result.collect()}
    assert got == {"1": (2, True), "2": (2, False), "3": (2, False), "4": (2, True), "5": (2, False), "6": (2, False), "7": (3, True)}
    shuffled = re.findall(r"hashpartitioning\(([^)]*)\)", result._jdf.queryExecution().executedPlan().toString())
    assert shuffled and not any("location_name" in keys for keys in shuffled)
