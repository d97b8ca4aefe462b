"""Audits of the landing process: files, attempts, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyline.operators.feed import annotate_feed
from countyline.schemas import FEED_COLUMNS, FEED_TEXT_COLUMNS

# Feed file names: cases_by_county_s<group>_<yyyymmdd>_<HHMM>.csv
FILE_NAME_PATTERN = r"^cases_by_county_s([^_]+)_([0-9]{8})_([0-9]{4})\.csv$"


def delivery_audit(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Per landing attempt: rows carried, rows rejected, and the days its good rows cover.

    The feed is reduced to one row per delivery before the join, so the join's feed side is
    as small as the deliveries table.
    """
    annotated = annotate_feed(feed)
    ok = F.col("accepted")
    per_delivery = annotated.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.min(F.when(ok, F.col("t_date"))).alias("min_date"),
        F.max(F.when(ok, F.col("t_date"))).alias("max_date"),
    )
    joined = deliveries.select("delivery_id", "file_name", "http_status", "landed_at").join(
        per_delivery, "delivery_id", "left"
    )
    return joined.select(
        "delivery_id",
        "file_name",
        "http_status",
        "landed_at",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "min_date",
        "max_date",
    )


def parse_file_names(deliveries: DataFrame) -> DataFrame:
    """Deliveries with ``file_group`` and ``file_date`` taken from the file name.

    Names that do not fit the pattern, or whose date is not a real day, are left out.
    """
    name = F.col("file_name")
    parsed = deliveries.withColumns(
        {
            "file_group": F.regexp_extract(name, FILE_NAME_PATTERN, 1),
            "file_date": F.try_to_date(F.regexp_extract(name, FILE_NAME_PATTERN, 2), "yyyyMMdd"),
        }
    )
    return parsed.where(name.rlike(FILE_NAME_PATTERN) & F.col("file_date").isNotNull())


FILE_KEY = ["file_group", "file_date"]


def failed_delivery_retries(deliveries: DataFrame) -> DataFrame:
    """Per file with a failed attempt: failures, the first failure, and the first success
    at or after it (NULL if none)."""
    files = parse_file_names(deliveries)
    failed = files.where(F.col("http_status") != 200)
    per_file = failed.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("failures"), F.min("landed_at").alias("first_failure_at")
    )
    good = files.where(F.col("http_status") == 200).select(*FILE_KEY, F.col("landed_at").alias("_ok_at"))
    joined = per_file.join(good, FILE_KEY, "left")
    after_failure = F.when(F.col("_ok_at") >= F.col("first_failure_at"), F.col("_ok_at"))
    return joined.groupBy(*FILE_KEY, "failures", "first_failure_at").agg(
        F.min(after_failure).alias("recovered_at")
    )


def duplicate_deliveries(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Files that landed successfully more than once, and whether the copies carried the
    same multiset of rows (the eleven text columns, NULL equal to NULL).

    Each row is reduced to a digest, and each delivery to its number of rows and the sums of four
    32-bit parts of their digests, which do not depend on the rows' order.  So the feed's texts are
    never shuffled, and no delivery's rows gather in one task.
    """
    # Lengths tell where a value ends, and NULL from empty text.
    values = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in FEED_TEXT_COLUMNS]
    digest = F.sha2(F.concat(*values), 256)
    parts = [F.conv(F.substr("_digest", F.lit(1 + 8 * i), F.lit(8)), 16, 10).cast("bigint") for i in range(4)]
    rows = feed.select("delivery_id", digest.alias("_digest"))
    contents = rows.groupBy("delivery_id").agg(F.struct(F.count(F.lit(1)), *map(F.sum, parts)).alias("_content"))
    files = parse_file_names(deliveries).where(F.col("http_status") == 200)
    copies = files.select(*FILE_KEY, "delivery_id").join(contents, "delivery_id", "left").groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivery_id").alias("first_delivery_id"),
        # Deliveries without rows have no content; they are alike only among themselves.
        F.count("_content").alias("_filled"),
        F.min("_content").eqNullSafe(F.max("_content")).alias("_alike"),
    )
    identical = F.col("_alike") & F.col("_filled").isin(F.lit(0), F.col("deliveries"))
    return copies.where(F.col("deliveries") > 1).select(*FILE_KEY, "deliveries", "first_delivery_id", identical.alias("identical"))


def duplicate_feed_rows(feed: DataFrame) -> DataFrame:
    """Landed rows occurring more than once, identical in all thirteen columns.

    Nearly all rows differ, so counting them before the shuffle would only fill a task's memory with
    its whole part of the feed: rows are spread by their values first and counted there.
    """
    return (
        feed.repartition(*FEED_COLUMNS)
        .groupBy(*FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def lag_days(typed: DataFrame) -> DataFrame:
    """Typed rows with ``landing_day`` and ``lag``, the days from date to landing day."""
    day = F.to_date("landed_at")
    return typed.withColumns({"landing_day": day, "lag": F.datediff(day, F.col("date"))})


def late_arrival_report(typed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per state (NULL its own group): rows, rows landing two or more days late, the
    greatest lag and the mean lag."""
    lagged = lag_days(typed)
    return lagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") >= late_after_days, F.lit(1))).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.avg("lag").alias("mean_lag_days"),
    )


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows per landing day and failing column (a row counts once per column)."""
    per_column = rejects.select(
        F.to_date("landed_at").alias("landing_day"), F.explode("failed").alias("column")
    )
    return per_column.groupBy("landing_day", "column").agg(F.count(F.lit(1)).alias("rejected_rows"))


def location_reporting_profile(typed: DataFrame) -> DataFrame:
    """Per uid: first and last report day, distinct report days, the share of days in that
    span with a report, and the median gap in days between consecutive report days.

    Report days are first reduced to one row per (uid, date); the gap window then holds one
    uid's days, a series bounded by the calendar.
    """
    days = typed.select("uid", "date").distinct()
    gap = F.datediff("date", F.lag("date").over(Window.partitionBy("uid").orderBy("date")))
    with_gap = days.withColumn("_gap", gap)
    out = with_gap.groupBy("uid").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("reports"),
        F.median("_gap").alias("median_gap_days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return out.select(
        "uid", "first_date", "last_date", "reports", (F.col("reports") / span).alias("coverage"), "median_gap_days"
    )
