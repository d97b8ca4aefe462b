"""Named jobs for the dashboard reports, revisions, audits and location history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from countyline.operators import audit, history, quality, reports, revisions, spread
from countyline.operators import star as star_ops
from countyline.plans import statements as sql
from countyline.operators.feed import annotate_feed, rejected_rows
from countyline.plans.model import clean_lake, daily_lake, latest_versions, typed_feed
from countyline.plans.warehouse import extend_stable_star
from countyline.session import fresh_path
from countyline.sources import tables


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.state_date_sums(clean_lake(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per day over all states."""
    return reports.daily_totals(_report(spark, folder))


DAILY_TOTALS_SQL = sql.with_ctes(
    sql.STAR_CTE,
    "SELECT date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths FROM report GROUP BY date",
)


def region_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per region and day."""
    return reports.region_daily_totals(_report(spark, folder), tables.state_areas(spark, folder))


REGION_DAILY_TOTALS_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """SELECT s.region, r.date, sum(r.new_cases) AS new_cases, sum(r.new_deaths) AS new_deaths
       FROM report r JOIN state_areas s ON r.state = s.state GROUP BY s.region, r.date""",
)


def rates_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row's measures per 100,000 residents."""
    return reports.rates_per_100k(clean_lake(spark, folder))


RATES_PER_100K_SQL = sql.with_ctes(
    sql.CLEAN_CTE,
    """SELECT state, county, fips_code, date,
         CASE WHEN total_population <> 0 THEN cumulative_cases * 100000 / total_population END
           AS cumulative_cases_per_100k,
         CASE WHEN total_population <> 0 THEN cumulative_deaths * 100000 / total_population END
           AS cumulative_deaths_per_100k,
         CASE WHEN total_population <> 0 THEN new_cases * 100000 / total_population END
           AS new_cases_per_100k,
         CASE WHEN total_population <> 0 THEN new_deaths * 100000 / total_population END
           AS new_deaths_per_100k
       FROM clean""",
)


def rolling_7_day_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and day, the mean new cases and deaths over the last seven days' rows."""
    return reports.rolling_7_day_avg(clean_lake(spark, folder))


ROLLING_7_DAY_AVG_SQL = sql.with_ctes(
    sql.CLEAN_CTE,
    """SELECT k.state, k.county, k.fips_code, k.date,
              avg(c.new_cases) AS avg_new_cases, avg(c.new_deaths) AS avg_new_deaths
       FROM (SELECT DISTINCT state, county, fips_code, date FROM clean) k
       JOIN clean c ON c.state = k.state AND c.county = k.county AND c.fips_code = k.fips_code
            AND c.date BETWEEN k.date - 6 AND k.date
       GROUP BY k.state, k.county, k.fips_code, k.date""",
)


def state_rolling_7_day_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and day, the mean of the report over its days in the last week."""
    return reports.state_rolling_7_day_avg(_report(spark, folder))


STATE_ROLLING_7_DAY_AVG_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """SELECT k.state, k.date, avg(r.new_cases) AS avg_new_cases, avg(r.new_deaths) AS avg_new_deaths
       FROM report k JOIN report r ON r.state = k.state AND r.date BETWEEN k.date - 6 AND k.date
       GROUP BY k.state, k.date""",
)


def state_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report sums per state and Monday-to-Sunday week."""
    return reports.state_weekly_totals(_report(spark, folder))


STATE_WEEKLY_TOTALS_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """SELECT state, CAST(date_trunc('week', date) AS DATE) AS week_start,
              sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, count(*) AS days
       FROM report GROUP BY 1, 2""",
)


def state_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report sums per state and calendar month."""
    return reports.state_monthly_totals(_report(spark, folder))


STATE_MONTHLY_TOTALS_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """SELECT state, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
              sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, count(*) AS days
       FROM report GROUP BY 1, 2, 3""",
)


def top_counties_per_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five places with the most new cases per state and month."""
    return reports.top_counties_per_state_month(clean_lake(spark, folder))


TOP_COUNTIES_PER_STATE_MONTH_SQL = sql.with_ctes(
    sql.CLEAN_CTE,
    """SELECT state, year, month, rank, county, fips_code, new_cases FROM (
         SELECT *, CAST(row_number() OVER (PARTITION BY state, year, month
                        ORDER BY new_cases DESC, county, fips_code) AS INTEGER) AS rank
         FROM (SELECT state, CAST(year(date) AS INTEGER) AS year,
                      CAST(month(date) AS INTEGER) AS month, county, fips_code,
                      sum(new_cases) AS new_cases
               FROM clean GROUP BY 1, 2, 3, 4, 5))
       WHERE rank <= 5""",
)


def state_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's report day with the most new cases."""
    return reports.state_peak_day(_report(spark, folder))


STATE_PEAK_DAY_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """SELECT state, date AS peak_date, new_cases AS peak_new_cases, new_deaths FROM (
         SELECT *, row_number() OVER (PARTITION BY state ORDER BY new_cases DESC, date) AS rn
         FROM report) WHERE rn = 1""",
)


def state_cumulative_series(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of the state report."""
    return reports.state_cumulative_series(_report(spark, folder))


STATE_CUMULATIVE_SERIES_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """SELECT k.state, k.date, sum(r.new_cases) AS total_cases, sum(r.new_deaths) AS total_deaths
       FROM report k JOIN report r ON r.state = k.state AND r.date <= k.date
       GROUP BY k.state, k.date""",
)


def location_daily_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free daily series per place, zeros on days without reports."""
    return reports.location_daily_gap_fill(clean_lake(spark, folder))


LOCATION_DAILY_GAP_FILL_SQL = sql.with_ctes(
    sql.CLEAN_CTE,
    """, per_day AS (
         SELECT state, county, fips_code, date, sum(new_cases) AS new_cases,
                sum(new_deaths) AS new_deaths
         FROM clean GROUP BY 1, 2, 3, 4),
       calendar AS (
         SELECT state, county, fips_code,
                CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM per_day GROUP BY 1, 2, 3)
       SELECT c.state, c.county, c.fips_code, c.date,
              coalesce(p.new_cases, 0.0) AS new_cases, coalesce(p.new_deaths, 0.0) AS new_deaths,
              p.new_cases IS NOT NULL AS reported
       FROM calendar c LEFT JOIN per_day p
         ON p.state = c.state AND p.county = c.county AND p.fips_code = c.fips_code AND p.date = c.date""",
)


def latest_revision_snapshot(
    spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """One row per (uid, date): the latest landed version as of a time."""
    return latest_versions(spark, folder, as_of)


_SNAPSHOT_CTE = sql.TYPED_FEED_CTE + sql.SNAPSHOT_BLOCK

LATEST_REVISION_SNAPSHOT_SQL = sql.with_ctes(_SNAPSHOT_CTE, "SELECT * FROM snapshot")


def restated_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """The state report over the latest version of every location-day."""
    snapshot = latest_versions(spark, folder)
    return revisions.restated_state_report(snapshot)


_RESTATED = """SELECT state, date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
       FROM snapshot
       WHERE county IS NOT NULL AND fips_code IS NOT NULL AND state IS NOT NULL
         AND total_population IS NOT NULL AND NOT isnan(total_population)
         AND cumulative_cases IS NOT NULL AND NOT isnan(cumulative_cases)
         AND cumulative_deaths IS NOT NULL AND NOT isnan(cumulative_deaths)
         AND new_cases IS NOT NULL AND NOT isnan(new_cases)
         AND new_deaths IS NOT NULL AND NOT isnan(new_deaths)
       GROUP BY state, date"""

RESTATED_STATE_REPORT_SQL = sql.with_ctes(_SNAPSHOT_CTE, _RESTATED)


def reproduction_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's effective reproduction number by day: above 1 its cases grow."""
    return spread.reproduction_numbers(restated_state_report(spark, folder))


REPRODUCTION_NUMBERS_SQL = sql.with_ctes(
    _SNAPSHOT_CTE,
    f""", restated AS ({_RESTATED}),
       cases AS (SELECT state, date, greatest(new_cases, 0) AS cases FROM restated),
       weights AS (SELECT CAST(s AS INTEGER) AS s, s * exp(-s / 2.5) / sum(s * exp(-s / 2.5)) OVER () AS w FROM range(1, 15) t(s)),
       expected AS (SELECT state, date + s AS date, sum(cases * w) AS cases FROM cases, weights GROUP BY 1, 2),
       starts AS (SELECT state, min(date) AS first FROM restated GROUP BY state),
       seen AS (SELECT r.state, r.date, sum(c.cases) AS cases
                FROM restated r JOIN cases c ON c.state = r.state AND c.date BETWEEN r.date - 6 AND r.date GROUP BY 1, 2),
       due AS (SELECT r.state, r.date, sum(e.cases) AS cases
               FROM restated r JOIN expected e ON e.state = r.state AND e.date BETWEEN r.date - 6 AND r.date GROUP BY 1, 2)
       SELECT s.state, s.date, s.cases / nullif(d.cases, 0) AS r
       FROM seen s JOIN starts ON starts.state = s.state LEFT JOIN due d ON d.state = s.state AND d.date = s.date
       WHERE s.date >= starts.first + 20""",
)


def hotspot_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When each location had 100 or more new cases a week per 100,000 residents."""
    return spread.hotspot_episodes(latest_revision_snapshot(spark, folder))


HOTSPOT_EPISODES_SQL = sql.with_ctes(
    _SNAPSHOT_CTE,
    """, reports AS (SELECT uid, date, new_cases FROM snapshot WHERE new_cases IS NOT NULL AND NOT isnan(new_cases)),
       residents AS (SELECT uid, arg_max(total_population, date) AS residents FROM snapshot
                     WHERE total_population > 0 AND NOT isnan(total_population) GROUP BY uid),
       days AS (SELECT uid, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
                FROM reports GROUP BY uid),
       rates AS (SELECT d.uid, d.date, sum(r.new_cases) * 100000 / any_value(p.residents) AS rate
                 FROM days d JOIN residents p ON p.uid = d.uid
                 JOIN reports r ON r.uid = d.uid AND r.date BETWEEN d.date - 6 AND d.date GROUP BY 1, 2),
       hot AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY uid ORDER BY date) AS INTEGER) AS episode
               FROM rates WHERE rate >= 100)
       SELECT uid, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
              first(date ORDER BY rate DESC, date) AS peak_date, max(rate) AS peak_rate
       FROM hot GROUP BY uid, episode""",
)


def revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Location-days sent with differing figures."""
    return revisions.revision_log(typed_feed(spark, folder))


REVISION_LOG_SQL = sql.with_ctes(
    sql.TYPED_FEED_CTE,
    """SELECT uid, date, count(*) AS versions, min(f) AS first_landed_at, max(l) AS last_landed_at
       FROM (SELECT uid, date, min(landed_at) AS f, max(landed_at) AS l FROM typed
             GROUP BY uid, date, cumulative_cases, cumulative_deaths, new_cases, new_deaths)
       GROUP BY uid, date HAVING count(*) >= 2""",
)


def cumulative_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose running total is not the previous total plus the new cases."""
    snapshot = latest_versions(spark, folder)
    return quality.cumulative_breaks(snapshot)


CUMULATIVE_CONSISTENCY_CHECK_SQL = sql.with_ctes(
    _SNAPSHOT_CTE,
    """SELECT uid, date, cumulative_cases, expected FROM (
         SELECT uid, date, cumulative_cases,
                lag(cumulative_cases) OVER (PARTITION BY uid ORDER BY date) + new_cases AS expected
         FROM snapshot)
       WHERE cumulative_cases IS NOT NULL AND expected IS NOT NULL
         AND NOT isnan(cumulative_cases) AND NOT isnan(expected) AND cumulative_cases <> expected""",
)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, how late typed rows land after the day they describe."""
    return audit.late_arrival_report(typed_feed(spark, folder))


LATE_ARRIVAL_REPORT_SQL = sql.with_ctes(
    sql.TYPED_FEED_CTE,
    """SELECT state, count(*) AS rows, count(*) FILTER (WHERE lag >= 2) AS late_rows,
              CAST(max(lag) AS INTEGER) AS max_lag_days, avg(lag) AS mean_lag_days
       FROM (SELECT state, date_diff('day', date, landing_day) AS lag FROM typed)
       GROUP BY state""",
)


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows carried, rows rejected, days covered by good rows."""
    return audit.delivery_audit(tables.feed_deliveries(spark, folder), tables.case_feed(spark, folder))


DELIVERY_AUDIT_SQL = sql.with_ctes(
    sql.ANNOTATED_FEED_CTE,
    """SELECT d.delivery_id, d.file_name, d.http_status, d.landed_at,
              coalesce(a.rows, 0) AS rows, coalesce(a.rejected, 0) AS rejected,
              a.min_date, a.max_date
       FROM feed_deliveries d LEFT JOIN (
         SELECT delivery_id, count(*) AS rows, count(*) FILTER (WHERE NOT accepted) AS rejected,
                min(t_date) FILTER (WHERE accepted) AS min_date,
                max(t_date) FILTER (WHERE accepted) AS max_date
         FROM flagged GROUP BY delivery_id) a USING (delivery_id)""",
)

_FILES_CTE = r"""
files AS (
  SELECT *, regexp_extract(file_name, '^cases_by_county_s([^_]+)_([0-9]{8})_([0-9]{4})\.csv$', 1)
              AS file_group,
         try_strptime(regexp_extract(file_name,
              '^cases_by_county_s([^_]+)_([0-9]{8})_([0-9]{4})\.csv$', 2), '%Y%m%d')::DATE AS file_date
  FROM feed_deliveries
  WHERE regexp_full_match(file_name, 'cases_by_county_s([^_]+)_([0-9]{8})_([0-9]{4})\.csv')
)"""


def failed_delivery_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Per file with a failed attempt: failures and the first later success."""
    return audit.failed_delivery_retries(tables.feed_deliveries(spark, folder))


FAILED_DELIVERY_RETRIES_SQL = sql.with_ctes(
    _FILES_CTE,
    """SELECT f.file_group, f.file_date, f.failures, f.first_failure_at,
              (SELECT min(g.landed_at) FROM files g
               WHERE g.file_group = f.file_group AND g.file_date = f.file_date
                 AND g.http_status = 200 AND g.landed_at >= f.first_failure_at) AS recovered_at
       FROM (SELECT file_group, file_date, count(*) AS failures, min(landed_at) AS first_failure_at
             FROM files WHERE http_status <> 200 AND file_date IS NOT NULL
             GROUP BY 1, 2) f""",
)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed successfully more than once, and whether the copies agree."""
    return audit.duplicate_deliveries(tables.feed_deliveries(spark, folder), tables.case_feed(spark, folder))


DUPLICATE_DELIVERIES_SQL = sql.with_ctes(
    _FILES_CTE,
    """, good AS (SELECT file_group, file_date, delivery_id FROM files
                  WHERE http_status = 200 AND file_date IS NOT NULL),
       copies AS (SELECT file_group, file_date, count(*) AS deliveries,
                         min(delivery_id) AS first_delivery_id
                  FROM good GROUP BY 1, 2 HAVING count(*) > 1),
       contents AS (
         SELECT g.file_group, g.file_date, g.delivery_id,
                coalesce(list(struct_pack(uid := c.uid, location_type := c.location_type,
                                          location_name := c.location_name, fips_code := c.fips_code,
                                          state := c.state, date := c.date,
                                          total_population := c.total_population,
                                          cumulative_cases := c.cumulative_cases,
                                          cumulative_deaths := c.cumulative_deaths,
                                          new_cases := c.new_cases, new_deaths := c.new_deaths)
                              ORDER BY c.uid, c.location_type, c.location_name, c.fips_code, c.state,
                                       c.date, c.total_population, c.cumulative_cases,
                                       c.cumulative_deaths, c.new_cases, c.new_deaths)
                         FILTER (WHERE c.delivery_id IS NOT NULL), []) AS rows
         FROM good g JOIN copies USING (file_group, file_date)
         LEFT JOIN case_feed c ON c.delivery_id = g.delivery_id
         GROUP BY 1, 2, 3)
       SELECT c.file_group, c.file_date, c.deliveries, c.first_delivery_id,
              (SELECT count(DISTINCT rows) FROM contents x
               WHERE x.file_group = c.file_group AND x.file_date = c.file_date) = 1 AS identical
       FROM copies c""",
)


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that occur more than once in every column."""
    return audit.duplicate_feed_rows(tables.case_feed(spark, folder))


DUPLICATE_FEED_ROWS_SQL = """
SELECT uid, location_type, location_name, fips_code, state, date, total_population,
       cumulative_cases, cumulative_deaths, new_cases, new_deaths, delivery_id, landed_at,
       count(*) AS copies
FROM case_feed GROUP BY ALL HAVING count(*) > 1"""


def location_population_history(spark: SparkSession, folder: str) -> DataFrame:
    """Population validity periods per place."""
    return history.location_population_history(clean_lake(spark, folder))


LOCATION_POPULATION_HISTORY_SQL = sql.with_ctes(
    sql.CLEAN_CTE,
    """, changes AS (
         SELECT state, county, fips_code, date, total_population,
                CASE WHEN lag(total_population) OVER w = total_population THEN 0 ELSE 1 END AS chg,
                row_number() OVER w AS pos
         FROM clean
         WINDOW w AS (PARTITION BY state, county, fips_code ORDER BY date, total_population)),
       periods AS (
         SELECT state, county, fips_code, grp, min(total_population) AS total_population,
                min(date) AS valid_from
         FROM (SELECT *, sum(chg) OVER (PARTITION BY state, county, fips_code ORDER BY pos) AS grp
               FROM changes)
         GROUP BY 1, 2, 3, 4)
       SELECT state, county, fips_code, total_population, valid_from,
              CAST(lead(valid_from) OVER p - 1 AS DATE) AS valid_to,
              lead(valid_from) OVER p IS NULL AS is_current
       FROM periods WINDOW p AS (PARTITION BY state, county, fips_code ORDER BY grp)""",
)


def stable_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Location members keyed by first appearance, so keys never move between runs.

    Builds the append-only star, its fact rows included, and reads its members back.
    """
    root = fresh_path(spark, "stable-star")
    extend_stable_star(spark, daily_lake(spark, folder), root)
    return spark.read.parquet(f"{root}/location_dim").select(*history.STABLE_COLUMNS)


STABLE_LOCATION_KEYS_SQL = sql.with_ctes(
    sql.CLEAN_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY first_date, state, county, fips_code, total_population)
                   AS INTEGER) AS location_key,
              state, county, fips_code, total_population, first_date
       FROM (SELECT state, county, fips_code, total_population, min(date) AS first_date
             FROM clean GROUP BY 1, 2, 3, 4)""",
)


def state_per_capita_daily(spark: SparkSession, folder: str) -> DataFrame:
    """State report per 100,000 residents."""
    clean = clean_lake(spark, folder)
    return reports.state_per_capita_daily(star_ops.state_date_sums(clean), clean)


STATE_PER_CAPITA_DAILY_SQL = sql.with_ctes(
    sql.STAR_CTE,
    """, latest AS (
         SELECT state, county, fips_code,
                arg_max(total_population, (date, total_population)) AS population
         FROM clean GROUP BY 1, 2, 3),
       pops AS (SELECT state, sum(population) AS population FROM latest GROUP BY state)
       SELECT r.state, r.date, p.population,
              CASE WHEN p.population <> 0 THEN r.new_cases * 100000 / p.population END AS new_cases_per_100k,
              CASE WHEN p.population <> 0 THEN r.new_deaths * 100000 / p.population END AS new_deaths_per_100k
       FROM report r JOIN pops p USING (state)""",
)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected landed rows per landing day and failing column."""
    return audit.quarantine_summary(rejected_rows(annotate_feed(tables.case_feed(spark, folder))))


QUARANTINE_SUMMARY_SQL = sql.with_ctes(
    sql.ANNOTATED_FEED_CTE,
    """, per_column AS (
         SELECT CAST(landed_at AS DATE) AS landing_day, unnest([
           CASE WHEN t_date IS NULL THEN 'date' END,
           CASE WHEN x_fips_code IS NOT NULL AND t_fips_code IS NULL THEN 'fips_code' END,
           CASE WHEN x_total_population IS NOT NULL AND t_total_population IS NULL THEN 'total_population' END,
           CASE WHEN x_cumulative_cases IS NOT NULL AND t_cumulative_cases IS NULL THEN 'cumulative_cases' END,
           CASE WHEN x_cumulative_deaths IS NOT NULL AND t_cumulative_deaths IS NULL THEN 'cumulative_deaths' END,
           CASE WHEN x_new_cases IS NOT NULL AND t_new_cases IS NULL THEN 'new_cases' END,
           CASE WHEN x_new_deaths IS NOT NULL AND t_new_deaths IS NULL THEN 'new_deaths' END]) AS col
         FROM flagged WHERE NOT accepted)
       SELECT landing_day, col AS column, count(*) AS rejected_rows
       FROM per_column WHERE col IS NOT NULL GROUP BY 1, 2""",
)


def location_reporting_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per uid: report span, report days, coverage and the median gap between reports."""
    return audit.location_reporting_profile(typed_feed(spark, folder))


LOCATION_REPORTING_PROFILE_SQL = sql.with_ctes(
    sql.TYPED_FEED_CTE,
    """, days AS (SELECT DISTINCT uid, date FROM typed),
       gaps AS (SELECT uid, date, date_diff('day', lag(date) OVER (PARTITION BY uid ORDER BY date), date) AS gap
                FROM days)
       SELECT uid, min(date) AS first_date, max(date) AS last_date, count(*) AS reports,
              count(*) / (date_diff('day', min(date), max(date)) + 1) AS coverage,
              median(gap) AS median_gap_days
       FROM gaps GROUP BY uid""",
)
