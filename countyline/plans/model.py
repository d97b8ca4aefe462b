"""The derivation chain from landed tables to the star schema, as lazy DataFrames.

Each step is a plain function of the previous one, so a job asks only for what it needs and
Catalyst prunes the rest: a report over clean rows never materialises the quarantine, and a
scan reads only the columns its step uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyline.operators.feed import type_feed
from countyline.operators.ingest import appended_rows, landing_day, replay_daily_ingest
from countyline.operators.revisions import latest_revision_snapshot
from countyline.operators.star import clean_rows, daily_fact, date_dim, is_complete, location_dim, state_date_sums
from countyline.session import materialize
from countyline.sources.lake import read_lake
from countyline.sources.tables import case_feed, sorting_shares, spread_for_cpu


def typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, typed rows of the whole landed feed (lazy: typed where it is read)."""
    return type_feed(spread_for_cpu(case_feed(spark, folder)))


def latest_versions(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The latest version of every location-day of the whole landed feed (lazy)."""
    return latest_revision_snapshot(typed_feed(spark, folder), as_of, sorting_shares(case_feed(spark, folder)))


def stored_typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The typed feed written once to the shared folder and read back.

    Typing is the costliest per-row step; jobs whose plans read the typed rows more than once
    (the lake rule reads them for its marks and for its rows) type them only once this way.
    """
    return materialize(typed_feed(spark, folder), "typed-feed")


def daily_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The lake as the daily ingest leaves it after one run per landing day."""
    return replay_daily_ingest(stored_typed_feed(spark, folder))


def clean_lake_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The ``date`` of the clean lake rows, for jobs that need to know only which days there are.

    The ingest rule compares days, so rows alike in date, landing day and completeness are stored as one:
    the stored table grows with the calendar.
    """
    complete = F.when(is_complete(), F.lit(True)).alias("complete")
    days = typed_feed(spark, folder).select("date", landing_day().cast("timestamp_ntz").alias("landed_at"), complete)
    typed = materialize(days.distinct(), "typed-feed")
    return clean_rows(appended_rows(typed), ["complete"]).select("date")


def clean_lake_columns(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the clean lake rows, for jobs that need few of them.

    The typed feed is stored with these columns and whether the row is complete in all nine.
    """
    stored = {"date": F.col("date"), "landed_at": F.col("landed_at"), **{c: F.col(c) for c in columns}}
    complete = F.when(is_complete(), F.lit(True)).alias("complete")
    typed = materialize(typed_feed(spark, folder).select(*stored.values(), complete), "typed-feed")
    return clean_rows(appended_rows(typed), ["complete"]).select(*columns)


def clean_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows complete in all nine data columns."""
    return clean_rows(daily_lake(spark, folder))


@dataclass(frozen=True)
class Star:
    """Location and date dimensions and the daily fact, built from one set of clean rows."""

    locations: DataFrame
    dates: DataFrame
    fact: DataFrame


def build_star(clean: DataFrame) -> Star:
    """Both dimensions and the fact from the same clean rows, so their keys agree."""
    locations = location_dim(clean)
    dates = date_dim(clean)
    return Star(locations, dates, daily_fact(clean, locations, dates))


def lake_state_report(spark: SparkSession, lake_root: str, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """New cases and new deaths per state and day, straight from an existing lake.

    Nothing is typed again or written: only the day folders from ``start`` to ``end`` (inclusive) are
    read.  The sums equal those over the star schema.
    """
    return state_date_sums(clean_rows(read_lake(spark, lake_root, start, end)))


def star_of(spark: SparkSession, folder: str) -> Star:
    """The star schema of the whole daily lake."""
    return build_star(clean_lake(spark, folder))
