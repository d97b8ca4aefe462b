"""The command line runs the ingest and the refresh against real folders."""

from __future__ import annotations

from countyline.__main__ import main
from countyline.operators.feed import type_feed, with_calendar
from countyline.session import fresh_path
from countyline.sources import tables
from countyline.sources.lake import read_lake
from countyline.sources.warehouse import Warehouse
from tests.conftest import as_bag


def test_ingest_then_refresh(spark, small_tables):
    lake, quarantine = fresh_path(spark, "lake"), fresh_path(spark, "quarantine")
    main(["ingest", "--landed", small_tables, "--lake", lake, "--quarantine", quarantine])
    # The first download fills the empty lake as a whole.
    expected = with_calendar(type_feed(tables.case_feed(spark, small_tables)))
    assert as_bag(read_lake(spark, lake).collect()) == as_bag(expected.collect())
    warehouse, exports = fresh_path(spark, "warehouse"), fresh_path(spark, "exports")
    main([
        "refresh", "--landed", small_tables, "--lake", lake, "--quarantine", quarantine,
        "--warehouse", warehouse, "--exports", exports,
    ])
    assert Warehouse(spark, warehouse).read("report.state_daily_new").count() > 0
    main(["update", "--landed", small_tables, "--lake", lake, "--quarantine", quarantine, "--warehouse", fresh_path(spark, "daily-warehouse")])
    out = fresh_path(spark, "report")
    main(["report", "--lake", lake, "--start", "2021-01-01", "--end", "2021-12-31", "--out", out])
    written = spark.read.csv(out, header=True, schema="state string, date date, new_cases double, new_deaths double")
    published = Warehouse(spark, warehouse).read("report.state_daily_new").where("year(date) = 2021")
    assert as_bag(written.collect()) == as_bag(published.collect())
    assert spark.table("report.state_daily_new").count() == Warehouse(spark, warehouse).read("report.state_daily_new").count()
