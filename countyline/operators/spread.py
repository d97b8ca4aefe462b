"""How an epidemic spreads: reproduction numbers per state and hotspot episodes per location.

Windows hold one state's or one location's days, so their length follows the calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def infection_weights(days: int = 14, decay: float = 2.5) -> list[float]:
    """Share of the infections passed on 1 to ``days`` days after one's own: s * exp(-s / decay), summing to 1."""
    raw = [s * math.exp(-s / decay) for s in range(1, days + 1)]
    return [x / sum(raw) for x in raw]


def reproduction_numbers(report: DataFrame, weights: list[float] | None = None, days: int = 7) -> DataFrame:
    """Per state and report day: ``r``, how many new cases one earlier case led to.

    ``r`` divides the cases of the last ``days`` days by those expected if each case led to exactly one
    other, spread over the following days by ``weights``.  Days without a report and negative counts
    are zero cases.  Report days within the first len(weights) + ``days`` - 1 days of a state are left out,
    as their past is unknown; ``r`` is NULL where no case was expected.
    """
    weights = infection_weights() if weights is None else weights
    # Expected cases summed over the last days, as one weight for each day of the past.
    reach = len(weights) + days
    past = [sum(weights[k - j - 1] for j in range(days) if 1 <= k - j <= len(weights)) for k in range(reach)]
    by_day = Window.partitionBy("state").orderBy(F.unix_date("date"))
    cases = F.greatest(F.col("new_cases"), F.lit(0.0))
    out = report.select(
        "state",
        "date",
        F.min("date").over(Window.partitionBy("state")).alias("_first"),
        F.sum(cases).over(by_day.rangeBetween(1 - days, 0)).alias("_seen"),
        F.collect_list(F.struct("date", cases.alias("cases"))).over(by_day.rangeBetween(1 - reach, 0)).alias("_past"),
    )
    expected = F.aggregate("_past", F.lit(0.0), lambda total, x: total + x["cases"] * F.get(F.lit(past), F.date_diff("date", x["date"])))
    out = out.where(F.date_diff("date", "_first") >= reach - 1)
    return out.select("state", "date", (F.col("_seen") / F.nullif(expected, F.lit(0.0))).alias("r"))


def hotspot_episodes(snapshot: DataFrame, min_rate: float = 100.0, days: int = 7) -> DataFrame:
    """Unbroken stretches of days on which a location had a high case rate, and their peaks.

    ``snapshot`` has one row per (uid, date).  The rate of a day is the sum of new cases over the last
    ``days`` calendar days per 100,000 residents, by the location's latest known population.  Only days
    from the first to the last report count; ``min_rate`` must be above zero.  Of equal peaks the first
    day is named.  Locations without a population have no episodes.
    """
    by_date = Window.partitionBy("uid").orderBy("date")
    by_day = Window.partitionBy("uid").orderBy(F.unix_date("date"))
    known = (F.col("total_population") > 0) & ~F.isnan("total_population")
    latest = F.max(F.when(known, F.struct("date", "total_population"))).over(Window.partitionBy("uid"))
    reports = snapshot.select("uid", "date", "new_cases", latest["total_population"].alias("_residents"))
    reports = reports.where(F.col("new_cases").isNotNull() & ~F.isnan("new_cases") & F.col("_residents").isNotNull())

    # A report counts for some days; those without another report get a row of their own.
    until = F.least(F.date_sub(F.lead("date").over(by_date), 1), F.date_add("date", days - 1))
    filled = reports.withColumn("_until", F.when(F.lead("date").over(by_date).isNull(), F.col("date")).otherwise(until))
    filled = filled.select("uid", "_residents", F.posexplode(F.sequence("date", "_until")).alias("_n", "date"), "new_cases")
    cases = F.sum(F.when(F.col("_n") == 0, F.col("new_cases")).otherwise(F.lit(0.0))).over(by_day.rangeBetween(1 - days, 0))
    hot = filled.select("uid", "date", (cases * 100000 / F.col("_residents")).alias("_rate")).where(F.col("_rate") >= min_rate)

    hot = hot.withColumn("_episode", F.date_sub("date", F.row_number().over(by_day)))
    peak = F.max(F.struct("_rate", (-F.unix_date("date")).alias("day")))
    out = hot.groupBy("uid", "_episode").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days"), peak.alias("_peak"))
    return out.select("uid", "start_date", "end_date", "days", F.date_from_unix_date(-F.col("_peak.day")).alias("peak_date"), F.col("_peak._rate").alias("peak_rate"))
