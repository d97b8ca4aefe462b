"""Slowly changing location attributes: population periods and keys that never move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyline.operators.star import dense_keys
from countyline.schemas import LOCATION_NATURAL_KEY, LOCATION_ORDER, PLACE_COLUMNS

STABLE_ORDER = ["first_date", *LOCATION_ORDER]
STABLE_COLUMNS = ["location_key", "state", "county", "fips_code", "total_population", "first_date"]


def location_population_history(clean: DataFrame) -> DataFrame:
    """Population validity periods per place (state, county, fips_code).

    Rows are ordered by date, then population; a period is a maximal run of equal population.
    Repeated (date, population) rows sit next to each other in that order and never start a
    period, so they are reduced first: a place's window then holds at most a few rows per
    day, however many copies were landed.  Gaps and islands: a change flag, a running sum of
    flags as period number, one aggregate per period, then the next period's start closes
    each period.
    """
    order = Window.partitionBy(*PLACE_COLUMNS).orderBy("date", "total_population")
    flagged = clean.select(*PLACE_COLUMNS, "date", "total_population").distinct().withColumn(
        "_change",
        F.when(F.lag("total_population").over(order) == F.col("total_population"), 0).otherwise(1),
    )
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("_period", F.sum("_change").over(running))
    periods = numbered.groupBy(*PLACE_COLUMNS, "_period").agg(
        F.first("total_population").alias("total_population"), F.min("date").alias("valid_from")
    )
    nxt = F.lead("valid_from").over(Window.partitionBy(*PLACE_COLUMNS).orderBy("_period"))
    return periods.select(
        *PLACE_COLUMNS,
        "total_population",
        "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def stable_location_dim(clean: DataFrame) -> DataFrame:
    """Location members keyed 1..N by first date seen, then state, county, code, population.

    The lake only gains later dates, so members first seen in a later run always sort after
    all earlier ones: rebuilding from scratch and extending give the same keys.
    """
    members = clean.groupBy(*LOCATION_NATURAL_KEY).agg(F.min("date").alias("first_date"))
    keyed = dense_keys(members, STABLE_ORDER, "location_key")
    return keyed.select(*STABLE_COLUMNS)


def extend_stable_location_dim(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """New members of ``clean`` not yet in ``existing``, keyed after its greatest key.

    Existing members keep their keys; only the returned rows are to be appended.
    """
    members = clean.groupBy(*LOCATION_NATURAL_KEY).agg(F.min("date").alias("first_date"))
    new = members.join(existing.select(*LOCATION_NATURAL_KEY), LOCATION_NATURAL_KEY, "left_anti")
    base = existing.agg(F.max("location_key")).first()[0] or 0
    keyed = dense_keys(new, STABLE_ORDER, "_n")
    return keyed.select(
        (F.lit(base) + F.col("_n")).cast("int").alias("location_key"),
        "state",
        "county",
        "fips_code",
        "total_population",
        "first_date",
    )


def stable_fact_rows(clean: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows keyed by stable location keys, for appending a run's new rows."""
    keyed = clean.join(locations.select("location_key", *LOCATION_NATURAL_KEY), LOCATION_NATURAL_KEY).join(
        F.broadcast(dates.select("date_key", "date")), "date"
    )
    return keyed.select(
        "location_key", "date_key", "cumulative_cases", "cumulative_deaths", "new_cases", "new_deaths"
    )
