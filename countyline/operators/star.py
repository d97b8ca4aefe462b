"""Clean rows, the two dimensions, the daily fact and joins over them.

Surrogate keys are positions in a sort order, numbered densely from 1.  Numbering uses a
two-level scheme instead of one global window: rows are cut into ranges of the sort order and
numbered inside each, and a range's offset is the number of rows in all earlier ranges.  Only the
counts, one row per range, pass through a single task.  The result equals a global numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyline.functions import calendar_parts, is_missing
from countyline.schemas import (
    DAILY_FACT_COLUMNS,
    DATE_DIM_COLUMNS,
    LAKE_DATA_COLUMNS,
    LOCATION_DIM_COLUMNS,
    LOCATION_NATURAL_KEY,
    LOCATION_ORDER,
    MEASURES,
)
from countyline.session import materialize


def clean_rows(lake: DataFrame, columns: Sequence[str] = LAKE_DATA_COLUMNS) -> DataFrame:
    """Lake rows with no NULL and no NaN in ``columns``: the rows the star schema is built from.

    A row whose cases are known but whose code or population is missing drops out here, and
    so do its cases from every later total.
    """
    return lake.where(is_complete(columns))


def is_complete(columns: Sequence[str] = LAKE_DATA_COLUMNS) -> Column:
    """Whether a row has neither NULL nor NaN in ``columns``."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~is_missing(c) if c in _FLOATING else keep & F.col(c).isNotNull()
    return keep


_FLOATING = {"total_population", *MEASURES}


def dense_keys(df: DataFrame, order: Sequence[str], key: str) -> DataFrame:
    """Add ``key`` numbering the rows 1..N in ascending ``order`` (which must have no ties).

    The ranges are written to the shared folder, so that their numbers hold for both the rows
    and the offsets.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "key-ranges")
    numbered = ranges.withColumn("_place", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, "_range")
        .withColumn(key, (F.col("_offset") + F.col("_place")).cast("int"))
        .drop("_range", "_place", "_offset")
    )


def distinct_locations(clean: DataFrame) -> DataFrame:
    """One row per distinct (county, fips_code, state, total_population)."""
    return clean.select(*LOCATION_NATURAL_KEY).distinct()


def location_dim(clean: DataFrame) -> DataFrame:
    """Location members numbered 1..N by state, county, fips_code, total_population.

    Text orders by Unicode code point (Spark compares UTF-8 bytes), so case matters.
    """
    members = distinct_locations(clean)
    keyed = dense_keys(members, LOCATION_ORDER, "location_key")
    return keyed.select(*LOCATION_DIM_COLUMNS)


def date_dim(clean: DataFrame) -> DataFrame:
    """One row per observed day, numbered 1..N in date order, with its calendar parts.

    The table has one row per calendar day, so one window over it is cheap at any scale.
    """
    days = clean.select("date").distinct()
    keyed = days.withColumn("date_key", F.row_number().over(Window.orderBy("date")).cast("int"))
    return keyed.withColumns(calendar_parts("date")).select(*DATE_DIM_COLUMNS)


def daily_fact(clean: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Each clean row with its location and date replaced by surrogate keys.

    Both joins are inner equi-joins on non-NULL values; the dimensions are small, so the
    adaptive planner broadcasts them once their size is measured.
    """
    keyed = clean.join(locations.select("location_key", *LOCATION_NATURAL_KEY), LOCATION_NATURAL_KEY).join(
        F.broadcast(dates.select("date_key", "date")), "date"
    )
    return keyed.select(*DAILY_FACT_COLUMNS)


def fact_star_join(fact: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows carrying their member's attributes and their day; unmatched keys drop out."""
    joined = fact.join(locations, "location_key").join(F.broadcast(dates.select("date_key", "date")), "date_key")
    return joined.select(
        "location_key",
        "date_key",
        "state",
        "county",
        "fips_code",
        "total_population",
        "date",
        *MEASURES,
    )


def state_daily_report(fact: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """New cases and new deaths per state and day over the star schema.

    The aggregation combines map-side before its shuffle, so a state holding a large share of
    the rows sends one partial sum per task and day, not its rows.
    """
    joined = fact.join(F.broadcast(dates.select("date_key", "date")), "date_key").join(
        locations.select("location_key", "state"), "location_key"
    )
    return joined.groupBy("state", "date").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )


def state_date_sums(clean: DataFrame) -> DataFrame:
    """The same sums straight from clean rows, without the star schema."""
    return clean.groupBy("state", "date").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )


def key_violations(fact: DataFrame, key: Sequence[str] = ("location_key", "date_key")) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding each."""
    key = list(key)
    return fact.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
