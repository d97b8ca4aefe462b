"""Revisions: the publisher's latest statement of every location-day.

The lake keeps the first statement of a day and ignores later ones; these operators use every
landed row instead.  The latest version of a (uid, date) is one aggregation: the greatest
struct of (landed_at, delivery_id, the measures, ...) per key.  Struct comparison puts NULL
first and NaN above every number, which is the tie-break order wanted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyline.operators.star import clean_rows
from countyline.schemas import MEASURES, TYPED_COLUMNS

# Order that decides the winning version of a (uid, date), most significant first.
WINNER_ORDER = [
    "landed_at",
    "delivery_id",
    "new_cases",
    "cumulative_cases",
    "new_deaths",
    "cumulative_deaths",
    "total_population",
    "fips_code",
    "county",
    "state",
]

KEY = ["uid", "date"]


def winning_version(rows: DataFrame, shares: int | None = None) -> DataFrame:
    """One row per (uid, date): the version that wins under ``WINNER_ORDER``.

    Spark finds the greatest struct by sorting, and few rows are revisions of another.  So rows are spread
    first and sorted once, in small shares, instead of also sorting each part of the input.  They are
    spread by uid alone: steps that follow a location through its days then find its rows together and
    in order, and neither shuffle nor sort them again.  ``shares`` is the number of tasks for a large
    input; Spark's usual number serves others.
    """
    best = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("_best")
    spread = rows.repartition(shares, "uid") if shares else rows.repartition("uid")
    latest = spread.groupBy(*KEY).agg(best)
    return latest.select(*[F.col(c) if c in KEY else F.col(f"_best.{c}").alias(c) for c in TYPED_COLUMNS])


def latest_revision_snapshot(typed: DataFrame, as_of: dt.datetime | str | None = None, shares: int | None = None) -> DataFrame:
    """The feed as last stated at ``as_of`` (no limit by default): one row per (uid, date).

    ``shares`` is passed to ``winning_version``.
    """
    if as_of is not None:
        typed = typed.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return winning_version(typed, shares)


def restated_state_report(snapshot: DataFrame) -> DataFrame:
    """State report from the latest version of each location-day, counting each once."""
    clean = clean_rows(snapshot)
    return clean.groupBy("state", "date").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )


def revision_log(typed: DataFrame) -> DataFrame:
    """Location-days sent with differing figures: number of versions, first and last landing.

    Versions are distinct tuples of the four typed measures (NULL equals NULL, NaN equals
    NaN).  Two grouping passes: first per version, then per location-day.
    """
    per_version = typed.groupBy(*KEY, *MEASURES).agg(
        F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")
    )
    per_key = per_version.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
    )
    return per_key.where(F.col("versions") >= 2)
