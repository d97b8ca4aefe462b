"""Dashboard signals over report series: short-term forecasts and reporting anomaly scores.

Both are window aggregates per series (a state, or a uid), so one task holds one series and
the work spreads over series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyline.functions import names_where


def forecast_new_cases(
    report: DataFrame,
    horizon: int = 14,
    history_days: int = 28,
    trend_weight: float = 0.0,
    weekday_weight: float = 1.0,
) -> DataFrame:
    """Per state, new cases for each of the ``horizon`` days after its last report day.

    Level and trend come from the last ``history_days`` days: the level is the mean of the
    last 7 days, the weekly growth is that mean over the mean of the 7 days before it
    (bounded to [0.5, 2], 1 without data), and a weekday factor is the weekday's mean over the
    mean of the whole history window.  Both are damped toward 1 by their weights, since a
    state with few counties has a noisy series: growth' = 1 + trend_weight * (growth - 1),
    factor' = 1 + weekday_weight * (factor - 1).  Forecast for day h:
    level * growth'^(h/7) * factor'.  With both weights 0 it is the last week's mean.
    Negative means are treated as zero.  The defaults come from held-out error over many past
    cut-off days: the weekday pattern helps at every scale, a week-on-week trend did not, so
    it is off unless asked for.
    """
    last = report.groupBy("state").agg(F.max("date").alias("_last"))
    recent = report.join(last, "state").withColumn("_age", F.datediff("_last", "date")).where(
        F.col("_age") < history_days
    )
    v = F.greatest(F.col("new_cases"), F.lit(0.0))
    stats = recent.groupBy("state", "_last").agg(
        F.avg(F.when(F.col("_age") < 7, v)).alias("_level"),
        F.avg(F.when((F.col("_age") >= 7) & (F.col("_age") < 14), v)).alias("_before"),
        F.avg(v).alias("_mean"),
    )
    weekday = recent.groupBy(F.col("state").alias("_wstate"), F.dayofweek("date").alias("_dow")).agg(
        F.avg(v).alias("_dow_mean")
    )
    growth = F.when(F.col("_before") > 0, F.col("_level") / F.col("_before")).otherwise(F.lit(1.0))
    growth = F.least(F.greatest(growth, F.lit(0.5)), F.lit(2.0))
    growth = F.lit(1.0) + F.lit(trend_weight) * (growth - F.lit(1.0))
    days = stats.select(
        "state",
        "_last",
        F.coalesce("_level", F.lit(0.0)).alias("_level"),
        growth.alias("_growth"),
        "_mean",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    ).withColumn("forecast_date", F.date_add("_last", F.col("horizon")))
    joined = days.join(
        weekday, (F.col("state") == F.col("_wstate")) & (F.dayofweek("forecast_date") == F.col("_dow")), "left"
    )
    factor = F.when(F.col("_mean") > 0, F.coalesce(F.col("_dow_mean"), F.col("_mean")) / F.col("_mean")).otherwise(
        F.lit(1.0)
    )
    factor = F.lit(1.0) + F.lit(weekday_weight) * (factor - F.lit(1.0))
    value = F.col("_level") * F.pow(F.col("_growth"), F.col("horizon") / F.lit(7.0)) * factor
    return joined.select(
        "state",
        "forecast_date",
        F.col("horizon").cast("int").alias("horizon"),
        value.alias("forecast_new_cases"),
    )


def score_anomalies(
    rows: DataFrame, baseline_days: int = 28, spike_z: float = 4.0, dump_factor: float = 10.0, min_count: float = 20.0
) -> DataFrame:
    """Score each location-day of a per-uid daily series for reporting anomalies.

    Baseline: mean and standard deviation of new cases over the uid's previous
    ``baseline_days`` days (the day itself excluded).  Flags:

    * ``negative_new``      new cases below zero (a correction);
    * ``cumulative_drop``   the running total below the previous report's;
    * ``spike``             z-score above ``spike_z`` with at least ``min_count`` cases;
    * ``dump``              at least ``dump_factor`` times the baseline mean and ``min_count``;
    * ``silent_after_activity``  zero after a baseline mean of at least ``min_count``.

    ``score`` is the number of flags plus the z-score beyond ``spike_z`` (0 if below).
    """
    w = (
        Window.partitionBy("uid")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    prev = Window.partitionBy("uid").orderBy("date")
    v = F.col("new_cases")
    scored = rows.select(
        "uid",
        "state",
        "county",
        "date",
        "new_cases",
        "cumulative_cases",
        F.avg(v).over(w).alias("baseline_mean"),
        F.stddev_samp(v).over(w).alias("_sd"),
        F.lag("cumulative_cases").over(prev).alias("_prev_cum"),
    )
    z = F.when(F.col("_sd") > 0, (v - F.col("baseline_mean")) / F.col("_sd"))
    flags = names_where(
        [
            ("negative_new", v < 0),
            ("cumulative_drop", F.col("cumulative_cases") < F.col("_prev_cum")),
            ("spike", (z > spike_z) & (v >= min_count)),
            ("dump", (v >= min_count) & (v >= dump_factor * F.greatest(F.col("baseline_mean"), F.lit(1.0)))),
            ("silent_after_activity", (v == 0) & (F.col("baseline_mean") >= min_count)),
        ]
    )
    out = scored.select(
        "uid", "state", "county", "date", "new_cases", "baseline_mean", z.alias("zscore"), flags.alias("flags")
    )
    excess = F.greatest(F.coalesce(F.col("zscore") - F.lit(spike_z), F.lit(0.0)), F.lit(0.0))
    return out.withColumn("score", F.size("flags").cast("double") + excess)
