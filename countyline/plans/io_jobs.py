"""Named jobs that write: the lake, star exports, staging and warehouse tables.

Each job writes under fresh folders of the shared root (``spark.checkpoint.dir``) and returns
what it wrote, read back, so the result shows what a reader of those tables sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from countyline.plans import ingest as ingest_plan
from countyline.plans import statements as sql
from countyline.plans import warehouse as wh_plan
from countyline.plans.model import latest_versions
from countyline.schemas import DAILY_FACT_SCHEMA
from countyline.session import file_system, fresh_path
from countyline.sources import tables
from countyline.sources.feed_csv import read_typed_csv
from countyline.sources.lake import read_lake, read_month_lake
from countyline.sources.warehouse import Warehouse


def _ingested_lake(spark: SparkSession, folder: str) -> str:
    """Run the daily ingest over every landing day of the landed feed into a new lake."""
    root = fresh_path(spark, "lake")
    ingest_plan.ingest(spark, tables.case_feed(spark, folder), root, fresh_path(spark, "quarantine"))
    return root


def feed_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the whole landed feed into an empty lake, read back."""
    root = fresh_path(spark, "lake")
    ingest_plan.initial_load(spark, tables.case_feed(spark, folder), root, fresh_path(spark, "quarantine"))
    return read_lake(spark, root)


FEED_INITIAL_LOAD_SQL = sql.with_ctes(
    sql.TYPED_FEED_CTE,
    """SELECT county, fips_code, state, date, total_population, cumulative_cases,
              cumulative_deaths, new_cases, new_deaths, CAST(year(date) AS INTEGER) AS year,
              CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
       FROM typed""",
)


def feed_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The lake after one daily ingest per landing day, read back."""
    return read_lake(spark, _ingested_lake(spark, folder))


FEED_INCREMENTAL_LOAD_SQL = sql.with_ctes(sql.LAKE_CTE, "SELECT * FROM lake")


def lake_partition_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole date-partitioned lake read back with year, month and day from its folders."""
    return read_lake(spark, _ingested_lake(spark, folder))


LAKE_PARTITION_SCAN_SQL = FEED_INCREMENTAL_LOAD_SQL


def lake_month_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The lake rewritten with one folder per month, read back; it replaces the lake by days."""
    day_root = _ingested_lake(spark, folder)
    month_root = ingest_plan.relayout_by_month(spark, day_root, fresh_path(spark, "lake-by-month"))
    # The month folders are complete, and the day folders were made by this job.
    system, old = file_system(spark, day_root)
    system.delete(old, True)
    return read_month_lake(spark, month_root)


LAKE_MONTH_LAYOUT_SQL = FEED_INCREMENTAL_LOAD_SQL


def lake_restate_from_date(spark: SparkSession, folder: str, day: dt.date | str = "2023-03-01") -> DataFrame:
    """The lake with its rows from ``day`` on replaced by the latest revisions, read back."""
    root = _ingested_lake(spark, folder)
    snapshot = latest_versions(spark, folder)
    ingest_plan.restate_from_date(root, snapshot, day)
    return read_lake(spark, root)


LAKE_RESTATE_FROM_DATE_SQL = sql.with_ctes(
    sql.LAKE_CTE + sql.SNAPSHOT_BLOCK,
    """SELECT * FROM lake WHERE date < DATE '2023-03-01'
       UNION ALL
       SELECT county, fips_code, state, date, total_population, cumulative_cases,
              cumulative_deaths, new_cases, new_deaths, CAST(year(date) AS INTEGER) AS year,
              CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
       FROM snapshot WHERE date >= DATE '2023-03-01'""",
)


def _exported_star(spark: SparkSession, folder: str) -> wh_plan.Exports:
    lake = read_lake(spark, _ingested_lake(spark, folder))
    return wh_plan.build_and_export_star(lake, fresh_path(spark, "star-export"))


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and export the star schema of the lake; returns the fact export read back."""
    exports = _exported_star(spark, folder)
    return read_typed_csv(spark, exports.daily_fact, DAILY_FACT_SCHEMA)


STAR_SCHEMA_BUILD_SQL = sql.with_ctes(sql.STAR_CTE, "SELECT * FROM fact")


def star_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star tables as headered CSV; returns the fact read back by position."""
    return star_schema_build(spark, folder)


STAR_CSV_EXPORT_SQL = STAR_SCHEMA_BUILD_SQL


def typed_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the location export into typed staging by position; returns staging."""
    exports = _exported_star(spark, folder)
    wh = Warehouse(spark, fresh_path(spark, "warehouse"))
    wh.create_if_absent()
    wh_plan.load_staged_dims(spark, wh, exports)
    wh.commit(None)
    return wh.read("staging.location_dim")


TYPED_STAR_LOAD_SQL = sql.with_ctes(sql.STAR_CTE, "SELECT * FROM location_dim")


def fact_staging_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact export into staging, check it and publish it; returns the warehouse fact."""
    exports = _exported_star(spark, folder)
    root = fresh_path(spark, "warehouse")
    wh = Warehouse(spark, root)
    wh.create_if_absent()
    wh_plan.publish_fact(spark, wh, exports, f"{root}/_audit/key_violations")
    wh.commit(None)
    return wh.read("dw.daily_fact")


FACT_STAGING_PUBLISH_SQL = STAR_SCHEMA_BUILD_SQL


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One full refresh from empty tables; returns the state report table."""
    wh = wh_plan.refresh_warehouse(
        spark,
        tables.case_feed(spark, folder),
        fresh_path(spark, "lake"),
        fresh_path(spark, "quarantine"),
        fresh_path(spark, "warehouse"),
        fresh_path(spark, "star-export"),
    )
    return wh.read("report.state_daily_new")


WAREHOUSE_REFRESH_SQL = sql.with_ctes(sql.STAR_CTE, "SELECT * FROM report")
