"""Streaming queries over landed feed rows.

``stream_ingest``        appends rows to the lake, accepting rows up to a slack of days older
                         than the newest day seen before them.
``stream_latest``        keeps the latest version of every (uid, date), and optionally the
                         state-by-day totals over those versions.
``stream_delivery_lag``  keeps per-landing-day timeliness counts.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from countyline.operators.feed import rejected_rows, sorted_out, type_feed, typed_rows, with_calendar
from countyline.operators.revisions import restated_state_report, winning_version
from countyline.schemas import CALENDAR_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA, STATE_REPORT_SCHEMA, TYPED_SCHEMA
from countyline.session import file_system


# Default trigger: process everything landed so far, then stop (a scheduled catch-up run).
# A continuous deployment passes e.g. {"processingTime": "5 minutes"} instead.
CATCH_UP = {"availableNow": True}


def _start(stream: DataFrame, process, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def _overwrite_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# -- ingest --------------------------------------------------------------------------------


def first_landings(typed: DataFrame) -> DataFrame:
    """When the first row of each date landed: (``date``, ``first_landed``)."""
    return typed.groupBy("date").agg(F.min("landed_at").alias("first_landed"))


def accept_within_slack(typed: DataFrame, earlier: DataFrame | None, slack_days: int) -> DataFrame:
    """Rows whose date is on or after W minus ``slack_days``, W being the greatest date among
    rows landed strictly earlier (``earlier`` holds the first landings of earlier batches).

    So a date closes once a row more than ``slack_days`` newer has landed.  The closing times
    have one row per calendar day, which makes their window and broadcast small.
    """
    landings = first_landings(typed)
    if earlier is not None:
        both = landings.unionByName(earlier.select("date", "first_landed"))
        landings = both.groupBy("date").agg(F.min("first_landed").alias("first_landed"))
    newer = Window.orderBy(F.unix_date("date")).rangeBetween(slack_days + 1, Window.unboundedFollowing)
    closes = landings.select("date", F.min("first_landed").over(newer).alias("_closes"))
    in_time = F.coalesce(F.col("landed_at") <= F.col("_closes"), F.lit(True))
    return typed.join(F.broadcast(closes), "date").where(in_time).drop("_closes")


def read_stream_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """The streamed lake: ``batch=<id>/year=/month=/day=`` folders read as one lake."""
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_root).select(*LAKE_COLUMNS)


def stream_ingest(
    spark: SparkSession,
    landed: DataFrame,
    lake_root: str,
    quarantine_root: str,
    checkpoint: str,
    slack_days: int = 2,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append streamed rows to the lake, partitioned by year, month and day.

    Each batch writes its lake rows under ``batch=<id>`` and its rejects to the quarantine
    under the same id, replacing what a failed earlier attempt of the batch left.  When each date
    first landed is kept per batch in ``<lake_root>/_seen`` and read for later batches.
    """
    seen_root = f"{lake_root.rstrip('/')}/_seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        annotated = sorted_out(batch).persist()
        try:
            _overwrite_folder(rejected_rows(annotated), f"{quarantine_root}/batch={batch_id}")
            typed = typed_rows(annotated)
            try:
                earlier = spark.read.parquet(seen_root).where(F.col("batch") < batch_id)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
                earlier = None
            kept = with_calendar(accept_within_slack(typed, earlier, slack_days))
            _overwrite_folder(kept.hint("rebalance", *CALENDAR_COLUMNS), f"{lake_root}/batch={batch_id}", CALENDAR_COLUMNS)
            _overwrite_folder(first_landings(typed), f"{seen_root}/batch={batch_id}")
        finally:
            annotated.unpersist()

    return _start(landed, process, checkpoint, trigger=trigger)


# -- latest revisions and totals -------------------------------------------------------------


_MONTH = ["year", "month"]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


def read_latest_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest-version table, one row per (uid, date)."""
    return spark.read.parquet(table_root).select(*TYPED_SCHEMA.fieldNames())


_STAGED_SCHEMA = StructType([*TYPED_SCHEMA.fields, StructField("year", IntegerType()), StructField("month", IntegerType())])


def stream_latest(
    spark: SparkSession,
    landed: DataFrame,
    table_root: str,
    checkpoint: str,
    totals_root: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert streamed rows into a table keyed by (uid, date), kept in month folders.

    A batch reduces its rows to one winner per key, reads the stored rows of only the months
    it touches (a filter on the month folders), keeps the winner of stored and new, and
    replaces those month folders.  Both are written aside first, so a batch that stopped while it
    replaced them is finished from that copy, and taking the winner again changes nothing.  With ``totals_root`` the state-by-day totals of the touched months are
    recomputed from the stored versions and replaced too, so a revision replaces the old
    version's contribution instead of adding to it.  A daily batch touches the current month
    and, through late rows, one or two before it.
    """
    # Batch ids start again with every checkpoint.
    staging_root = f"{table_root.rstrip('/')}_staging/{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"

    def merge(batch: DataFrame, copy: str) -> None:
        """Write the touched months as they will be: the winners of stored and new rows."""
        typed = type_feed(batch)
        winners = winning_version(typed)
        # The months a batch touches are few; listing them lets the read below prune the
        # month folders statically.
        touched = [dt.date(r[0], r[1], 1) for r in _with_month(typed).select(*_MONTH).distinct().collect()]
        try:
            stored = spark.read.schema(_STAGED_SCHEMA).parquet(table_root).where(F.make_date("year", "month", F.lit(1)).isin(touched))
            winners = winning_version(stored.select(*TYPED_SCHEMA.fieldNames()).unionByName(winners))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        # With a month's rows together, replacing the months writes few files.
        _overwrite_folder(_with_month(winners).hint("rebalance", *_MONTH), copy)

    def process(batch: DataFrame, batch_id: int) -> None:
        copy = f"{staging_root}/batch={batch_id}"
        system, complete = file_system(spark, f"{copy}/_SUCCESS")
        # A stop while months were being replaced leaves some of them missing from the table, but not
        # from the finished copy of that batch.
        resumed = system.exists(complete)
        if not resumed:
            merge(batch, copy)
        months = spark.read.schema(_STAGED_SCHEMA).parquet(copy)
        _overwrite_partitions(months, table_root, _MONTH)
        if totals_root is not None:
            totals = _with_month(restated_state_report(months.select(*TYPED_SCHEMA.fieldNames())))
            # A placeholder row per touched month (NULL state, never a real total) makes the
            # overwrite empty a month whose versions are no longer clean.
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATE_REPORT_SCHEMA]
            placeholders = months.select(*nothing, *_MONTH).distinct()
            _overwrite_partitions(totals.unionByName(placeholders), totals_root, _MONTH)
        if not resumed:
            system.delete(complete.getParent(), True)

    return _start(landed, process, checkpoint, trigger=trigger)


def read_totals_table(spark: SparkSession, totals_root: str) -> DataFrame:
    """State-by-day totals kept by ``stream_latest``."""
    totals = spark.read.parquet(totals_root).where(F.col("state").isNotNull() & F.col("date").isNotNull())
    return totals.select("state", "date", "new_cases", "new_deaths")


# -- timeliness ----------------------------------------------------------------------------


def stream_delivery_lag(
    spark: SparkSession,
    landed: DataFrame,
    table_root: str,
    checkpoint: str,
    late_after_days: int = 2,
    stale_after_days: int = 30,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per landing day: rows, late rows, greatest lag and stale rows, kept current.

    Each batch is counted by itself and keeps its counts under its id, so a repeated batch replaces
    them; ``read_lag_table`` adds them up.  Rows of an older day count whenever they arrive.
    """
    lag = F.datediff(F.to_date("landed_at"), F.col("date"))
    # Batch ids start again with every checkpoint.
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = type_feed(batch).groupBy(F.to_date("landed_at").alias("landing_day")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lag >= late_after_days, F.lit(1))).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
            F.count(F.when(lag >= stale_after_days, F.lit(1))).alias("stale_rows"),
        )
        _overwrite_folder(counts.withColumn("counted_at", F.current_timestamp()), f"{table_root}/run=r{run}/batch={batch_id}")

    return _start(landed, process, checkpoint, trigger=trigger)


def read_lag_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Per-landing-day timeliness counts kept by ``stream_delivery_lag``.

    A stream started anew counts all files again, so the newest one that saw a day tells its counts.
    """
    added = [F.sum(c).alias(c) for c in ("rows", "late_rows")] + [F.max("max_lag_days").alias("max_lag_days"), F.sum("stale_rows").alias("stale_rows")]
    runs = spark.read.parquet(table_root).groupBy("landing_day", "run").agg(*added, F.max("counted_at").alias("counted_at"))
    newest = F.max_by(F.struct("rows", "late_rows", "max_lag_days", "stale_rows"), "counted_at")
    return runs.groupBy("landing_day").agg(newest.alias("counts")).select("landing_day", "counts.*")
