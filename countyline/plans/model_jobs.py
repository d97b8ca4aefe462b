"""Named jobs over the typed feed, the daily lake and the star schema.

Each job reads the landed tables under ``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from countyline.operators import feed as feed_ops
from countyline.operators import ingest as ingest_ops
from countyline.operators import quality
from countyline.operators import star as star_ops
from countyline.plans import statements as sql
from countyline.plans.ingest import annotated_batch
from countyline.plans.model import clean_lake, daily_lake, star_of, typed_feed
from countyline.sources import tables
from countyline.sources.lake import write_quarantine
from countyline.session import fresh_path, materialize


def feed_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of the landed feed, typed; rejected rows go to a quarantine folder."""
    annotated = materialize(annotated_batch(tables.case_feed(spark, folder)), "staged-batch")
    write_quarantine(feed_ops.rejected_rows(annotated), fresh_path(spark, "quarantine"))
    return feed_ops.typed_rows(annotated)


FEED_TYPING_SQL = sql.with_ctes(
    sql.TYPED_FEED_CTE,
    """SELECT uid, county, fips_code, state, date, total_population, cumulative_cases,
              cumulative_deaths, new_cases, new_deaths, delivery_id, landed_at FROM typed""",
)


def feed_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The nine feed columns as text, county renamed, with calendar parts of valid dates."""
    return feed_ops.project_feed(tables.case_feed(spark, folder))


FEED_PROJECTION_SQL = """
WITH days AS (
  SELECT *, CASE WHEN regexp_full_match(NULLIF(trim(date, ' ' || chr(9) || chr(13) || chr(10)), ''),
                                        '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(trim(date, ' ' || chr(9) || chr(13) || chr(10)) AS DATE) END AS d
  FROM case_feed)
SELECT location_name AS county, fips_code, state, date, total_population, cumulative_cases,
       cumulative_deaths, new_cases, new_deaths, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM days"""


def feed_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each rejected landed row with the columns that failed to parse."""
    return feed_ops.reject_report(tables.case_feed(spark, folder))


FEED_REJECT_REPORT_SQL = sql.with_ctes(
    sql.ANNOTATED_FEED_CTE,
    """SELECT uid, delivery_id, date, list_filter([
         CASE WHEN t_date IS NULL THEN 'date' END,
         CASE WHEN x_fips_code IS NOT NULL AND t_fips_code IS NULL THEN 'fips_code' END,
         CASE WHEN x_total_population IS NOT NULL AND t_total_population IS NULL THEN 'total_population' END,
         CASE WHEN x_cumulative_cases IS NOT NULL AND t_cumulative_cases IS NULL THEN 'cumulative_cases' END,
         CASE WHEN x_cumulative_deaths IS NOT NULL AND t_cumulative_deaths IS NULL THEN 'cumulative_deaths' END,
         CASE WHEN x_new_cases IS NOT NULL AND t_new_cases IS NULL THEN 'new_cases' END,
         CASE WHEN x_new_deaths IS NOT NULL AND t_new_deaths IS NULL THEN 'new_deaths' END],
         lambda x: x IS NOT NULL) AS failed
       FROM flagged WHERE NOT accepted""",
)


def lake_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's latest day as each landing day's ingest run finds it."""
    landed = tables.case_feed(spark, folder)
    return ingest_ops.landing_marks(feed_ops.type_feed(landed), landings=landed)


LAKE_HIGH_WATER_MARK_SQL = sql.with_ctes(
    sql.TYPED_FEED_CTE,
    """SELECT d.landing_day,
              (SELECT max(t.date) FROM typed t WHERE t.landing_day < d.landing_day) AS mark
       FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS landing_day FROM case_feed) d""",
)


def after_mark_filter(spark: SparkSession, folder: str, mark: dt.date | str = "2023-06-30") -> DataFrame:
    """Typed rows dated strictly after a mark day."""
    return ingest_ops.after_mark(typed_feed(spark, folder), mark)


AFTER_MARK_FILTER_SQL = sql.with_ctes(
    sql.TYPED_FEED_CTE,
    """SELECT uid, county, fips_code, state, date, total_population, cumulative_cases,
              cumulative_deaths, new_cases, new_deaths, delivery_id, landed_at
       FROM typed WHERE date > DATE '2023-06-30'""",
)


def cutoff_filter(spark: SparkSession, folder: str, cutoff: dt.date | str = "2022-01-01") -> DataFrame:
    """Lake rows dated strictly after a start day."""
    return ingest_ops.after_cutoff(daily_lake(spark, folder), cutoff)


CUTOFF_FILTER_SQL = sql.with_ctes(sql.LAKE_CTE, "SELECT * FROM lake WHERE date > DATE '2022-01-01'")


def incomplete_row_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows with no NULL and no NaN among the nine data columns."""
    return clean_lake(spark, folder)


INCOMPLETE_ROW_DROP_SQL = sql.with_ctes(sql.CLEAN_CTE, "SELECT * FROM clean")


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows that would break the warehouse's NOT NULL columns, naming them."""
    return quality.not_null_violations(daily_lake(spark, folder))


NOT_NULL_VIOLATIONS_SQL = sql.with_ctes(
    sql.LAKE_CTE,
    """SELECT * FROM (
         SELECT county, fips_code, state, date, total_population, cumulative_cases,
                cumulative_deaths, new_cases, new_deaths, list_filter([
           CASE WHEN county IS NULL THEN 'county' END,
           CASE WHEN fips_code IS NULL THEN 'fips_code' END,
           CASE WHEN state IS NULL THEN 'state' END,
           CASE WHEN date IS NULL THEN 'date' END,
           CASE WHEN total_population IS NULL OR isnan(total_population) THEN 'total_population' END,
           CASE WHEN cumulative_cases IS NULL OR isnan(cumulative_cases) THEN 'cumulative_cases' END,
           CASE WHEN cumulative_deaths IS NULL OR isnan(cumulative_deaths) THEN 'cumulative_deaths' END,
           CASE WHEN new_cases IS NULL OR isnan(new_cases) THEN 'new_cases' END,
           CASE WHEN new_deaths IS NULL OR isnan(new_deaths) THEN 'new_deaths' END],
           lambda x: x IS NOT NULL) AS violations
         FROM lake)
       WHERE len(violations) > 0""",
)


def distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (county, fips_code, state, total_population) among clean rows."""
    return star_ops.distinct_locations(clean_lake(spark, folder))


DISTINCT_LOCATIONS_SQL = sql.with_ctes(
    sql.CLEAN_CTE, "SELECT DISTINCT county, fips_code, state, total_population FROM clean"
)


def location_dim_build(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension, numbered densely in sorted order."""
    return star_ops.location_dim(clean_lake(spark, folder))


LOCATION_DIM_BUILD_SQL = sql.with_ctes(sql.STAR_CTE, "SELECT * FROM location_dim")


def date_dim_build(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension, numbered in date order, with calendar parts."""
    return star_ops.date_dim(clean_lake(spark, folder))


DATE_DIM_BUILD_SQL = sql.with_ctes(sql.STAR_CTE, "SELECT * FROM date_dim")


def daily_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """The daily fact: clean rows keyed by the two dimensions."""
    return star_of(spark, folder).fact


DAILY_FACT_BUILD_SQL = sql.with_ctes(sql.STAR_CTE, "SELECT * FROM fact")


def fact_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows carrying their location attributes and their date."""
    star = star_of(spark, folder)
    return star_ops.fact_star_join(star.fact, star.locations, star.dates)


FACT_STAR_JOIN_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """SELECT f.location_key, f.date_key, l.state, l.county, l.fips_code, l.total_population,
              d.date, f.cumulative_cases, f.cumulative_deaths, f.new_cases, f.new_deaths
       FROM fact f JOIN location_dim l USING (location_key) JOIN date_dim d USING (date_key)""",
)


def state_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per state and day, summed over the star schema."""
    star = star_of(spark, folder)
    return star_ops.state_daily_report(star.fact, star.locations, star.dates)


STATE_DAILY_REPORT_SQL = sql.with_ctes(sql.STAR_CTE, "SELECT * FROM report")


def state_date_sums(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per state and day, straight from the clean rows."""
    return star_ops.state_date_sums(clean_lake(spark, folder))


STATE_DATE_SUMS_SQL = sql.with_ctes(
    sql.CLEAN_CTE,
    """SELECT state, date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
       FROM clean GROUP BY state, date""",
)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """(location_key, date_key) pairs held by more than one fact row."""
    return star_ops.key_violations(star_of(spark, folder).fact)


KEY_VIOLATIONS_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """SELECT location_key, date_key, count(*) AS rows FROM fact
       GROUP BY location_key, date_key HAVING count(*) > 1""",
)
