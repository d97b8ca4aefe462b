"""The daily ingest rule as set operations.

The project's ingest runs once per landing day and appends the day's typed rows dated strictly
after the lake's latest day (the mark).  The lake's latest day before a run is the greatest
date of all typed rows landed on earlier days, because the row carrying a new maximum is always
appended.  So a typed row is in the lake exactly when its date is later than every date landed
on earlier days, and the whole history of runs is one aggregation per landing day, one running
maximum and one join.

The per-landing-day table has one row per calendar day the feed spans (a few thousand rows for
decades of data), whatever the number of rows; that bound is what makes its window and its
broadcast safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyline.operators.feed import with_calendar


def landing_day(ts: Column | str = "landed_at") -> Column:
    """The calendar date on which a row landed."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def landing_marks(typed: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """(landing_day, mark): the lake's latest day as each landing day's run finds it.

    ``landings`` lists the landing days to report (any DataFrame with ``landed_at``); it
    defaults to the landing days of ``typed``.  A day's mark is the greatest date of typed
    rows landed on earlier days, NULL before the first.
    """
    per_day = typed.groupBy(landing_day().alias("landing_day")).agg(F.max("date").alias("_day_max"))
    if landings is not None:
        days = landings.select(landing_day().alias("landing_day")).distinct()
        per_day = days.join(per_day, "landing_day", "left")
    earlier = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("landing_day", F.max("_day_max").over(earlier).alias("mark"))


def replay_daily_ingest(typed: DataFrame, initial_mark: dt.date | str | None = None) -> DataFrame:
    """The rows one ingest run per landing day appends, in lake columns, repeats kept.

    ``initial_mark`` is the lake's latest day before the first of these runs (None for an
    empty lake).  Running the landing days one by one or all at once gives the same rows.
    """
    return with_calendar(appended_rows(typed, initial_mark))


def appended_rows(typed: DataFrame, initial_mark: dt.date | str | None = None) -> DataFrame:
    """The rows of ``replay_daily_ingest`` with the columns of ``typed``, which needs only ``date`` and ``landed_at``."""
    marks = landing_marks(typed)
    if initial_mark is not None:
        marks = marks.withColumn("mark", F.greatest("mark", F.lit(initial_mark).cast("date")))
    return (
        typed.withColumn("landing_day", landing_day())
        .join(F.broadcast(marks), "landing_day")
        .where(F.col("mark").isNull() | (F.col("date") > F.col("mark")))
        .select(*typed.columns)
    )


def after_mark(rows: DataFrame, mark: dt.date | str | None) -> DataFrame:
    """Rows dated strictly after ``mark``; every row when there is no mark."""
    if mark is None:
        return rows
    return rows.where(F.col("date") > F.lit(mark).cast("date"))


def after_cutoff(rows: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Rows dated strictly after a start day (the period the warehouse keeps)."""
    return rows.where(F.col("date") > F.lit(cutoff).cast("date"))
