"""Upserts on small hand-built dimensions: inserts, re-keying, conflicts and reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from countyline.operators import merge
from countyline.schemas import DATE_DIM_SCHEMA, LOCATION_DIM_SCHEMA, STATE_REPORT_SCHEMA
from tests.conftest import as_bag

D = dt.date


def dates(spark, rows):
    return spark.createDataFrame([(k, d, d.year, d.month, d.day) for k, d in rows], DATE_DIM_SCHEMA)


def locations(spark, rows):
    return spark.createDataFrame(rows, LOCATION_DIM_SCHEMA)


def test_new_date_keys_are_inserted_once(spark):
    target = dates(spark, [(1, D(2022, 1, 1)), (2, D(2022, 1, 2))])
    staged = dates(spark, [(1, D(2022, 1, 1)), (2, D(2022, 1, 2)), (3, D(2022, 1, 3))])
    once = merge.upsert_date_dim(target, staged)
    assert [r["date_key"] for r in once.orderBy("date_key").collect()] == [1, 2, 3]
    assert as_bag(merge.upsert_date_dim(once, staged).collect()) == as_bag(once.collect())


def test_backfilled_date_conflicts(spark):
    # The target holds Jan 2 and 3; a backfilled Jan 1 shifts every staged key by one.
    target = dates(spark, [(1, D(2022, 1, 2)), (2, D(2022, 1, 3))])
    staged = dates(spark, [(1, D(2022, 1, 1)), (2, D(2022, 1, 2)), (3, D(2022, 1, 3))])
    with pytest.raises(merge.MergeConflict):
        merge.upsert_date_dim(target, staged)


def test_rekey_moves_known_members_and_adds_new_ones(spark):
    target = locations(spark, [(1, "N", "Birch", 1003, 20000.0), (2, "N", "Cedar", 1005, 50000.0)])
    staged = locations(
        spark,
        [(1, "N", "Alder", 1001, 5000.0), (2, "N", "Birch", 1003, 20000.0), (3, "N", "Cedar", 1005, 50000.0)],
    )
    rekeyed = merge.rekey_locations(target, staged)
    assert as_bag(rekeyed.collect()) == as_bag(
        [(2, "N", "Birch", 1003, 20000.0), (3, "N", "Cedar", 1005, 50000.0)]
    )
    merged = merge.upsert_location_dim(target, staged)
    assert as_bag(merged.collect()) == as_bag(staged.collect())
    assert as_bag(merge.upsert_location_dim(merged, staged).collect()) == as_bag(merged.collect())


def test_three_column_rekey_refuses_ambiguous_members(spark):
    # Two staged members differ only in their code, so a match without the code is ambiguous.
    target = locations(spark, [(1, "N", "Birch", 1003, 20000.0)])
    staged = locations(spark, [(1, "N", "Birch", 1003, 20000.0), (2, "N", "Birch", 1004, 20000.0)])
    with pytest.raises(merge.MergeConflict):
        merge.rekey_locations(target, staged, on=["state", "county", "total_population"])
    # Matching on all four columns keeps both members.
    assert merge.upsert_location_dim(target, staged).count() == 2


def test_reported_days_are_never_restated(spark):
    report = spark.createDataFrame([("N", D(2022, 1, 1), 4.0, 1.0)], STATE_REPORT_SCHEMA)
    totals = spark.createDataFrame(
        [("N", D(2022, 1, 1), 6.0, 1.0), ("N", D(2022, 1, 2), 13.0, 1.0)], STATE_REPORT_SCHEMA
    )
    out = merge.upsert_state_report(report, totals)
    assert as_bag(out.collect()) == as_bag([("N", D(2022, 1, 1), 4.0, 1.0), ("N", D(2022, 1, 2), 13.0, 1.0)])
    assert as_bag(merge.upsert_state_report(out, totals).collect()) == as_bag(out.collect())
