"""Reports over the state report and over clean rows.

Windows are partitioned by a place (a state, or a county) and ordered by day, so one task
holds one place's series: its length is bounded by the number of days, not by the data size.
Aggregations combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyline.functions import week_start
from countyline.schemas import MEASURES, PLACE_COLUMNS


def _sums(*names: str) -> list:
    return [F.sum(n).alias(n) for n in names]


def daily_totals(report: DataFrame, states: list[str] | None = None) -> DataFrame:
    """New cases and new deaths per day over all states, or over ``states`` when given."""
    if states is not None:
        report = report.where(F.col("state").isin(list(states)))
    return report.groupBy("date").agg(*_sums("new_cases", "new_deaths"))


def region_daily_totals(report: DataFrame, states: DataFrame) -> DataFrame:
    """New cases and deaths per region and day; report rows of unknown states are left out.

    ``states`` is the fixed list of states (one row each), so it is broadcast.
    """
    joined = report.join(F.broadcast(states.select("state", "region")), "state")
    return joined.groupBy("region", "date").agg(*_sums("new_cases", "new_deaths"))


def rates_per_100k(clean: DataFrame) -> DataFrame:
    """Each measure per 100,000 residents; NULL when the population is zero."""
    pop = F.col("total_population")
    rates = [
        F.when(pop != 0, F.col(m) * F.lit(100000) / pop).alias(f"{m}_per_100k") for m in MEASURES
    ]
    return clean.select("state", "county", "fips_code", "date", *rates)


def _trailing_days(partition: list[str], days: int = 7) -> Window:
    return (
        Window.partitionBy(*partition)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), 0)
    )


def rolling_7_day_avg(clean: DataFrame) -> DataFrame:
    """Per place and day, mean new cases and deaths over its rows of the last seven days.

    Rows are first summed per place and day, so the window sees one row per day; the mean is
    the windowed sum over the windowed row count, so repeated rows still count.
    """
    per_day = clean.groupBy(*PLACE_COLUMNS, "date").agg(
        F.sum("new_cases").alias("_c"), F.sum("new_deaths").alias("_d"), F.count(F.lit(1)).alias("_n")
    )
    w = _trailing_days(PLACE_COLUMNS)
    n = F.sum("_n").over(w)
    return per_day.select(
        *PLACE_COLUMNS,
        "date",
        (F.sum("_c").over(w) / n).alias("avg_new_cases"),
        (F.sum("_d").over(w) / n).alias("avg_new_deaths"),
    )


def state_rolling_7_day_avg(report: DataFrame) -> DataFrame:
    """Per state and day, the mean of the report over its days present in the last week."""
    w = _trailing_days(["state"])
    return report.select(
        "state",
        "date",
        F.avg("new_cases").over(w).alias("avg_new_cases"),
        F.avg("new_deaths").over(w).alias("avg_new_deaths"),
    )


def state_weekly_totals(report: DataFrame) -> DataFrame:
    """Sums per state and week (Monday to Sunday), with the number of report days."""
    return report.groupBy("state", week_start("date").alias("week_start")).agg(
        *_sums("new_cases", "new_deaths"), F.count(F.lit(1)).alias("days")
    )


def state_monthly_totals(report: DataFrame) -> DataFrame:
    """Sums per state and calendar month, with the number of report days."""
    return report.groupBy(
        "state", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(*_sums("new_cases", "new_deaths"), F.count(F.lit(1)).alias("days"))


def top_counties_per_state_month(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` places with the most new cases in each state and month.

    Totals are summed per place and month first; the ranking window then holds one row per
    place of a state and month.  Ties go to the smaller county, then the smaller code.
    """
    totals = clean.groupBy(
        "state", F.year("date").alias("year"), F.month("date").alias("month"), "county", "fips_code"
    ).agg(F.sum("new_cases").alias("new_cases"))
    w = Window.partitionBy("state", "year", "month").orderBy(
        F.desc("new_cases"), F.asc("county"), F.asc("fips_code")
    )
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state", "year", "month", "rank", "county", "fips_code", "new_cases")


def state_peak_day(report: DataFrame) -> DataFrame:
    """Each state's day with the most new cases (the earliest on ties), with its deaths.

    One aggregation: the greatest (new_cases, -day) pair per state, combined map-side.
    """
    best = F.max(
        F.struct(
            F.col("new_cases").alias("v"),
            (-F.unix_date("date")).alias("neg_day"),
            F.col("date").alias("date"),
            F.col("new_deaths").alias("deaths"),
        )
    ).alias("best")
    peaks = report.groupBy("state").agg(best)
    return peaks.select(
        "state",
        F.col("best.date").alias("peak_date"),
        F.col("best.v").alias("peak_new_cases"),
        F.col("best.deaths").alias("new_deaths"),
    )


def state_cumulative_series(report: DataFrame) -> DataFrame:
    """Running totals of new cases and deaths per state up to each reported day."""
    w = Window.partitionBy("state").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return report.select(
        "state",
        "date",
        F.sum("new_cases").over(w).alias("total_cases"),
        F.sum("new_deaths").over(w).alias("total_deaths"),
    )


def location_daily_gap_fill(clean: DataFrame) -> DataFrame:
    """Every day from each place's first to last report, with zeros where nothing came in.

    The calendar per place is generated from its first and last day (``sequence``), which is
    exactly the output's size, and joined to the per-day sums on (place, date).
    """
    per_day = clean.groupBy(*PLACE_COLUMNS, "date").agg(*_sums("new_cases", "new_deaths"))
    spans = per_day.groupBy(*PLACE_COLUMNS).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    calendar = spans.select(
        *PLACE_COLUMNS, F.explode(F.sequence("_first", "_last")).alias("date")
    )
    filled = calendar.join(per_day.withColumn("reported", F.lit(True)), [*PLACE_COLUMNS, "date"], "left")
    return filled.select(
        *PLACE_COLUMNS,
        "date",
        F.coalesce("new_cases", F.lit(0.0)).alias("new_cases"),
        F.coalesce("new_deaths", F.lit(0.0)).alias("new_deaths"),
        F.coalesce("reported", F.lit(False)).alias("reported"),
    )


def state_populations(clean: DataFrame) -> DataFrame:
    """Each state's population: the sum over its places of their latest population.

    A place's latest population is the one on its latest clean date (the larger on a tie);
    the table has one row per state.
    """
    latest = clean.groupBy(*PLACE_COLUMNS).agg(
        F.max(F.struct("date", "total_population")).alias("_latest")
    )
    return latest.groupBy("state").agg(F.sum("_latest.total_population").alias("population"))


def state_per_capita_daily(report: DataFrame, clean: DataFrame) -> DataFrame:
    """New cases and deaths per 100,000 residents per state and day (NULL for population 0)."""
    pops = state_populations(clean)
    pop = F.col("population")
    return report.join(pops, "state").select(
        "state",
        "date",
        "population",
        F.when(pop != 0, F.col("new_cases") * F.lit(100000) / pop).alias("new_cases_per_100k"),
        F.when(pop != 0, F.col("new_deaths") * F.lit(100000) / pop).alias("new_deaths_per_100k"),
    )
