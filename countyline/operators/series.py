"""Per-location series repair: isotonic running totals, backlog spreading and weekly reports
split into days.

A location's series has at most one row per day, so one task can hold it whatever the data
size; series are spread over tasks by their uid.  Where the repair is a sequential scan that no
built-in expression writes, it runs as ``applyInPandas`` on that one series.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The per-series functions below run in Python workers.  Shipping them by value means the
# workers need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def isotonic_fit(y: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit of ``y`` (pool adjacent violators).

    Blocks of equal fitted value are kept on a stack as (sum, count); a new value that is
    below the last block's mean merges with it until the means are ordered again.
    """
    sums: list[float] = []
    counts: list[int] = []
    for v in y.tolist():
        s, n = v, 1
        while sums and sums[-1] / counts[-1] > s / n:
            s += sums.pop()
            n += counts.pop()
        sums.append(s)
        counts.append(n)
    return np.repeat(np.array(sums) / np.array(counts), counts)


_ISOTONIC_SCHEMA = "uid string, date date, cumulative_cases double, repaired double"


def _isotonic_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    pdf["repaired"] = isotonic_fit(pdf["cumulative_cases"].to_numpy(dtype="float64"))
    return pdf[["uid", "date", "cumulative_cases", "repaired"]]


def cumulative_isotonic_repair(snapshot: DataFrame) -> DataFrame:
    """Each uid's running case total repaired into the closest never-decreasing series.

    Rows with NULL or NaN totals are left out; series that never decrease come back as they
    are.  One series per group, by uid.
    """
    rows = snapshot.where(F.col("cumulative_cases").isNotNull() & ~F.isnan("cumulative_cases"))
    return rows.select("uid", "date", "cumulative_cases").groupBy("uid").applyInPandas(
        _isotonic_group, _ISOTONIC_SCHEMA
    )


def with_covered_days(snapshot: DataFrame) -> DataFrame:
    """Add ``covered_days``: days since the uid's previous report, 1 for its first.

    Apply it before incomplete reports are dropped: a report with a missing value still ends the
    days that it covers.
    """
    previous = F.lag("date").over(Window.partitionBy("uid").orderBy("date"))
    return snapshot.withColumn("covered_days", F.coalesce(F.datediff("date", previous), F.lit(1)))


def split_multi_day_reports(snapshot: DataFrame) -> DataFrame:
    """Reports that cover several days (weekly reporters, or after an outage) split into days.

    A report's new cases and deaths cover the days after the uid's previous report up to its
    own date.  Each covered day gets a whole-number share: day i of g gets
    floor(v*i/g) - floor(v*(i-1)/g), so the shares add up to the reported value exactly.  The
    first report of a uid covers its own day only.  ``covered_days`` is added where it is missing.
    """
    rows = snapshot if "covered_days" in snapshot.columns else with_covered_days(snapshot)
    rows = rows.select("uid", "state", "county", "fips_code", "date", "new_cases", "new_deaths", "covered_days")
    days = rows.select(
        "*", F.explode(F.sequence(F.lit(1), F.col("covered_days"))).alias("_i")
    )
    g = F.col("covered_days")
    i = F.col("_i")

    def share(c: str):
        v = F.col(c)
        return F.floor(v * i / g) - F.floor(v * (i - 1) / g)

    return days.select(
        "uid",
        "state",
        "county",
        "fips_code",
        F.date_sub("date", g - i).alias("date"),
        F.col("date").alias("report_date"),
        "covered_days",
        share("new_cases").cast("double").alias("new_cases"),
        share("new_deaths").cast("double").alias("new_deaths"),
    )


_SPREAD_SCHEMA = (
    "uid string, date date, new_cases double, spread_new_cases double, adjustment double, kind string"
)


def spread_backlog(values: np.ndarray, window: int = 14, factor: float = 5.0, min_excess: float = 20.0):
    """Spread dumps and negative corrections back over earlier days.

    Walks the daily series in order.  A negative value is taken back from the most recent
    earlier days, never below zero.  A value above ``factor`` times the mean of the previous
    ``window`` days (and above it by at least ``min_excess``) is a dump: its excess over that
    mean is spread over the previous ``window`` days in proportion to their values (evenly if
    they are all zero).  Returns the spread series, each day's change, and the day's kind
    (``dump``, ``correction`` or ``None``).  Totals are kept unless a correction is larger
    than everything before it.
    """
    values = np.asarray(values, dtype="float64")
    out = values.tolist()
    kinds: list[str | None] = [None] * len(out)
    for t, v in enumerate(values.tolist()):
        start = max(0, t - window)
        if v < 0:
            kinds[t] = "correction"
            need = -v
            out[t] = 0.0
            j = t - 1
            while need > 0 and j >= 0:
                take = min(out[j], need)
                out[j] -= take
                need -= take
                j -= 1
        # Earlier days are never negative, so most days are told from a dump by plain sums; the
        # allowance leaves close cases to the exact test.
        elif t > start and v >= min_excess and v * (1 + 1e-9) > factor * sum(out[start:t]) / (t - start):
            prior = np.array(out[start:t])
            base = float(prior.mean())
            if v > factor * base and v - base >= min_excess:
                kinds[t] = "dump"
                excess = v - base
                weights = prior / prior.sum() if prior.sum() > 0 else np.full(t - start, 1.0 / (t - start))
                out[start:t] = (prior + excess * weights).tolist()
                out[t] = base
    return np.array(out), np.array(out) - values, kinds


def _spread_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    spread, adjustment, kinds = spread_backlog(pdf["new_cases"].to_numpy(dtype="float64"))
    return pd.DataFrame(
        {
            "uid": pdf["uid"].to_numpy(),
            "date": pdf["date"].to_numpy(),
            "new_cases": pdf["new_cases"].to_numpy(dtype="float64"),
            "spread_new_cases": spread,
            "adjustment": adjustment,
            "kind": kinds,
        }
    )


def backlog_spread(daily: DataFrame) -> DataFrame:
    """Per uid, a non-negative daily series with dumps and corrections spread back.

    ``daily`` holds one row per (uid, date) with ``new_cases`` (for example weekly reports
    already split into days); each uid's series is repaired in one group.
    """
    rows = daily.select("uid", "date", "new_cases").where(
        F.col("new_cases").isNotNull() & ~F.isnan("new_cases")
    )
    return rows.groupBy("uid").applyInPandas(_spread_group, _SPREAD_SCHEMA)
