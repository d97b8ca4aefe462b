"""Cheap summaries for dashboards: sketches that combine map-side and never gather a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyline.schemas import PLACE_COLUMNS
from countyline.session import materialize


def approx_locations_per_state(typed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct uids per state (NULL state its own group).

    HyperLogLog++ with the given relative standard error; small counts are near exact.
    """
    return typed.groupBy("state").agg(
        F.approx_count_distinct("uid", rsd=relative_error).cast("bigint").alias("approx_locations")
    )


def approx_new_cases_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of new cases per state.

    Each value returned is a value of the state's rows; its rank is within ``1/accuracy`` of
    the exact rank.
    """
    q = F.percentile_approx("new_cases", [0.5, 0.9, 0.99], accuracy)
    out = clean.groupBy("state").agg(q.alias("_q"))
    return out.select(
        "state",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_locations(clean: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """Places carrying the largest shares of all positive new cases, with their totals.

    One aggregation pass (partial sums per task, then per place) gives every place's exact
    total.  The result holds the ``k`` largest places and, beyond them, every place whose
    total is at least ``min_share`` of the grand total, so no large share is ever cut off by
    the row limit.  The ``k`` largest come from a distributed top-k, the grand total from one
    aggregate; totals are exact, so the estimate error is zero.
    """
    positive = F.when(F.col("new_cases") > 0, F.col("new_cases")).otherwise(F.lit(0.0))
    # Read twice below: one row per place, written once.
    totals = materialize(clean.groupBy(*PLACE_COLUMNS).agg(F.sum(positive).alias("est_total")), "place-totals")
    grand = totals.agg(F.sum("est_total")).first()[0] or 0.0
    largest = totals.orderBy(F.desc("est_total"), *PLACE_COLUMNS).limit(k)
    large_share = totals.where(F.col("est_total") >= F.lit(min_share * grand))
    return largest.unionByName(large_share).distinct()
