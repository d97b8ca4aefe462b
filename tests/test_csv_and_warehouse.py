"""Landed CSV read by header name, star exports read back by position, and warehouse
commits that leave earlier tables whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countyline.operators.merge import MergeConflict
from countyline.operators.star import location_dim
from countyline.plans import warehouse as wh_plan
from countyline.plans.model import Star, build_star, clean_lake
from countyline.schemas import LOCATION_DIM_SCHEMA, LOCATION_NATURAL_KEY
from countyline.session import fresh_path
from countyline.sources.warehouse import Warehouse
from tests.conftest import as_bag


def _write_text(spark, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def test_failed_refresh_leaves_tables_whole(spark, small_tables):
    clean = clean_lake(spark, small_tables).where(F.col("date") <= F.lit(dt.date(2021, 6, 30)))
    star = build_star(clean)
    wh = Warehouse(spark, fresh_path(spark, "warehouse"))
    wh.create_if_absent()
    wh.write("dw.location_dim", star.locations)
    wh.commit(None)
    before = wh.current()
    # Without the first member, every staged key shifts down by one: the second target member
    # takes key 1 while the first keeps it, so key 1 would name two members.
    first = star.locations.where(F.col("location_key") == 1).select(*LOCATION_NATURAL_KEY)
    shifted = location_dim(clean.join(first, LOCATION_NATURAL_KEY, "left_anti"))
    wh.write("staging.location_dim", shifted)
    with pytest.raises(MergeConflict):
        wh_plan.upsert_locations(wh)
    wh.discard()
    assert wh.current() == before
    assert as_bag(wh.read("dw.location_dim").collect()) == as_bag(star.locations.collect())


def test_publish_refuses_missing_values(spark):
    wh = Warehouse(spark, fresh_path(spark, "warehouse"))
    wh.create_if_absent()
    fact = spark.createDataFrame(
        [(1, 1, 1.0, 0.0, float("nan"), 0.0)],
        "location_key int, date_key int, cumulative_cases double, cumulative_deaths double, new_cases double, new_deaths double",
    )
    locations = spark.createDataFrame([], LOCATION_DIM_SCHEMA)
    dates = spark.createDataFrame([], "date_key int, date date, year int, month int, day int")
    exports = wh_plan.export_star(Star(locations, dates, fact), fresh_path(spark, "export"))
    with pytest.raises(wh_plan.PublishRefused):
        wh_plan.publish_fact(spark, wh, exports)
    wh.discard()
    assert wh.read("dw.daily_fact").count() == 0


def test_append_by_position_and_sql_views(spark):
    wh = Warehouse(spark, fresh_path(spark, "warehouse"))
    wh.create_if_absent()
    totals = spark.createDataFrame(
        [("S", dt.date(2022, 1, 1), 3.0, 1.0)],
        "state string, date date, total_new_cases double, total_new_deaths double",
    )
    wh.append("report.state_daily_new", totals, by_position=True)
    wh.commit(None)
    assert "report_state_daily_new" in wh.register_views()
    got = spark.sql("SELECT state, new_cases, new_deaths FROM report_state_daily_new").collect()
    assert [tuple(r) for r in got] == [("S", 3.0, 1.0)]


def test_compact_keeps_rows_in_one_folder(spark):
    wh = Warehouse(spark, fresh_path(spark, "warehouse"))
    wh.create_if_absent()
    for day in (1, 2, 3):
        rows = spark.createDataFrame([("S", dt.date(2022, 1, day), float(day), 0.0)], "state string, date date, new_cases double, new_deaths double")
        wh.append("report.state_daily_new", rows)
    wh.commit(None)
    before = as_bag(wh.read("report.state_daily_new").collect())
    assert len(wh.paths("report.state_daily_new")) == 4  # the empty first version and three appends
    wh.compact("report.state_daily_new")
    wh.commit(None)
    assert len(wh.paths("report.state_daily_new")) == 1
    assert as_bag(wh.read("report.state_daily_new").collect()) == before
