"""Named jobs for sketches, series repair, identity resolution, forecasts and anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyline.operators import approx, identity, series, signals
from countyline.operators import star as star_ops
from countyline.plans import statements as sql
from countyline.plans.model import clean_lake, latest_versions, typed_feed


def _clean_latest(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.clean_rows(latest_versions(spark, folder))


def approx_locations_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct locations reporting per state."""
    return approx.approx_locations_per_state(typed_feed(spark, folder))


def approx_new_cases_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily new cases per state."""
    return approx.approx_new_cases_quantiles(clean_lake(spark, folder))


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The places carrying the largest shares of all positive new cases."""
    return approx.top_locations(clean_lake(spark, folder))


def cumulative_isotonic_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's running case total repaired into a never-decreasing series."""
    return series.cumulative_isotonic_repair(latest_versions(spark, folder))


def location_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Location members grouped into identities by shared code or by name and population."""
    return identity.resolve_identities(star_ops.location_dim(clean_lake(spark, folder)))


def weekly_report_disaggregation(spark: SparkSession, folder: str) -> DataFrame:
    """Reports covering several days split into whole-number daily estimates."""
    return series.split_multi_day_reports(star_ops.clean_rows(series.with_covered_days(latest_versions(spark, folder))))


WEEKLY_REPORT_DISAGGREGATION_SQL = sql.with_ctes(
    sql.TYPED_FEED_CTE + sql.SNAPSHOT_BLOCK,
    """, spaced AS (
         SELECT *, CAST(coalesce(date_diff('day', lag(date) OVER (PARTITION BY uid ORDER BY date), date), 1)
                        AS INTEGER) AS g
         FROM snapshot),
       clean AS (
         SELECT * FROM spaced
         WHERE county IS NOT NULL AND fips_code IS NOT NULL AND state IS NOT NULL
           AND total_population IS NOT NULL AND NOT isnan(total_population)
           AND cumulative_cases IS NOT NULL AND NOT isnan(cumulative_cases)
           AND cumulative_deaths IS NOT NULL AND NOT isnan(cumulative_deaths)
           AND new_cases IS NOT NULL AND NOT isnan(new_cases)
           AND new_deaths IS NOT NULL AND NOT isnan(new_deaths)),
       reports AS (
         SELECT uid, state, county, fips_code, date, new_cases, new_deaths, g FROM clean)
       SELECT uid, state, county, fips_code, CAST(date - CAST(g - i AS INTEGER) AS DATE) AS date, date AS report_date,
              g AS covered_days,
              floor(new_cases * i / g) - floor(new_cases * (i - 1) / g) AS new_cases,
              floor(new_deaths * i / g) - floor(new_deaths * (i - 1) / g) AS new_deaths
       FROM reports, LATERAL (SELECT unnest(range(1, g + 1)) AS i)""",
)


def backlog_spread(spark: SparkSession, folder: str) -> DataFrame:
    """A non-negative daily series per location with dumps and corrections spread back."""
    daily = series.split_multi_day_reports(star_ops.clean_rows(series.with_covered_days(latest_versions(spark, folder))))
    per_day = daily.groupBy("uid", "date").agg(F.sum("new_cases").alias("new_cases"))
    return series.backlog_spread(per_day)


def new_cases_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's daily new cases for the 14 days after its last report."""
    return signals.forecast_new_cases(star_ops.state_date_sums(clean_lake(spark, folder)))


def reporting_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly flags and a score for each location-day of the latest revisions."""
    return signals.score_anomalies(_clean_latest(spark, folder))
