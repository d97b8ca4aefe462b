"""The date-partitioned lake and the quarantine.

The lake is Parquet under ``year=Y/month=M/day=D`` folders.  Writes ask for a rebalance on the
partition columns, so each day's rows reach few writer tasks (few files per folder) while the
adaptive planner still splits a day that is larger than its advisory size.  Reads pass the
lake schema, keep the partition columns, and turn a date range into a partition filter so only
matching folders are listed and read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from countyline.schemas import CALENDAR_COLUMNS, FEED_COLUMNS, FEED_TEXT_SCHEMA, LAKE_COLUMNS, LAKE_SCHEMA
from countyline.session import file_system, staged


def _rebalanced(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows rebalanced on the folder columns and sorted by place inside each file.

    The writer sorts by the folder columns anyway; adding state and county to that sort
    costs nothing extra and gives each Parquet row group tight state ranges, so readers
    filtering on a state skip most of a day's file.
    """
    return rows.hint("rebalance", *columns).sortWithinPartitions(*columns, "state", "county")


def append_partitioned(rows: DataFrame, root: str, by: list[str] = CALENDAR_COLUMNS) -> None:
    """Append lake rows under ``root``, one folder per day; existing files stay untouched."""
    (
        _rebalanced(rows.select(*LAKE_COLUMNS), list(by))
        .write.mode("append")
        .partitionBy(*by)
        .parquet(root)
    )


def overwrite_partitions(rows: DataFrame, root: str, by: list[str] = CALENDAR_COLUMNS) -> None:
    """Replace exactly the day folders that ``rows`` touch; every other folder stays."""
    (
        _rebalanced(rows.select(*LAKE_COLUMNS), list(by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(root)
    )


def read_lake(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """The lake's rows with year, month and day from the folder names.

    ``start`` and ``end`` (inclusive) restrict the read to matching day folders: the filter
    on the partition columns prunes folders before any file is opened, and the filter on
    ``date`` is pushed to the Parquet reader.
    """
    lake = spark.read.schema(LAKE_SCHEMA).option("basePath", root).parquet(root)
    folder_day = F.make_date("year", "month", "day")
    if start is not None:
        s = F.lit(start).cast("date")
        lake = lake.where((folder_day >= s) & (F.col("date") >= s))
    if end is not None:
        e = F.lit(end).cast("date")
        lake = lake.where((folder_day <= e) & (F.col("date") <= e))
    return lake.select(*LAKE_COLUMNS)


def day_folders(spark: SparkSession, root: str) -> Iterator[tuple[dt.date, str]]:
    """The lake's day folders with their paths, newest first, found by listing folder names.

    Folders are listed as they are asked for: the newest day takes three listings, however many
    days the lake holds.  A missing lake has none.
    """

    def listed(folder: str, column: str) -> list[tuple[int, str]]:
        system, path = file_system(spark, folder)
        names = [f.getPath().getName() for f in system.listStatus(path)] if system.exists(path) else []
        found = [(int(n.removeprefix(f"{column}=")), f"{folder}/{n}") for n in names if re.fullmatch(rf"{column}=\d+", n)]
        return sorted(found, reverse=True)

    for year, in_year in listed(root.rstrip("/"), "year"):
        for month, in_month in listed(in_year, "month"):
            for day, path in listed(in_month, "day"):
                yield dt.date(year, month, day), path


def lake_mark(spark: SparkSession, root: str) -> dt.date | None:
    """The lake's latest observation day, from its rows; None for a lake with no rows.

    Rows are stored under the folder of their own date, so only the newest day folder that holds
    any is read.
    """
    for _, path in day_folders(spark, root):
        rows = spark.read.schema(LAKE_SCHEMA).option("basePath", root).parquet(path)
        mark = rows.agg(F.max("date")).first()[0]
        if mark is not None:
            return mark
    return None


def lake_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per day folder with files: ``date`` and ``files``, a digest of their names.

    Spark gives every file it writes a new name, so the digest changes when a day gains rows, is
    restated or repaired.  Files are listed, not opened.
    """
    names = r"/year=(\d+)/month=(\d+)/day=(\d+)/"
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "date date, files string")
    parts = [F.regexp_extract("path", names, i).cast("int") for i in (1, 2, 3)]
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(F.make_date(*parts).alias("date"), name.alias("name")).groupBy("date").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list("name")), "/"), 256).alias("files")
    )


def lake_version(spark: SparkSession, root: str) -> str | None:
    """A name for the lake's present content; None for a lake without files.

    Spark gives every file it writes a new name, so the version changes with each append,
    restatement and repair.  Only the file list is read, which a scan of the lake needs anyway.
    """
    try:
        files = spark.read.schema(LAKE_SCHEMA).option("basePath", root).parquet(root).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest() if files else None


# Quarantined rows: the landed text, the failing columns, the landing day and its month.
QUARANTINE_SCHEMA = StructType(
    [
        *FEED_TEXT_SCHEMA.fields,
        StructField("delivery_id", LongType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("failed", ArrayType(StringType())),
        StructField("landing_day", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)


def write_quarantine(rejects: DataFrame, root: str) -> None:
    """Keep rejected rows with their original text, in one folder per landing month.

    Rejects are few, so month folders keep file counts low.  A write replaces the rejects of
    the deliveries it carries and keeps all others, so running a landed file again never doubles
    its rejects and a second run on the same day loses none.  When months already hold rejects, the merged
    months are staged first (a table cannot be overwritten by a job that reads it) and then
    replace exactly those month folders.
    """
    spark = rejects.sparkSession
    day = F.to_date("landed_at")
    batch = rejects.select(*FEED_COLUMNS, "failed").withColumns(
        {"landing_day": day, "year": F.year(day), "month": F.month(day)}
    )
    try:
        stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        stored = None
    if stored is None:
        _write_quarantine_months(batch, root)
        return
    months = batch.select("year", "month").distinct()
    deliveries = batch.select("delivery_id").distinct()
    kept = stored.join(months, ["year", "month"], "left_semi").join(deliveries, "delivery_id", "left_anti")
    with staged(kept.select(*batch.columns).unionByName(batch), "quarantined-months") as merged:
        _write_quarantine_months(merged, root)


def _write_quarantine_months(rows: DataFrame, root: str) -> None:
    (
        rows.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(root)
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows, with their landing day."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(root).drop("year", "month")


def write_by_month(lake: DataFrame, root: str) -> None:
    """Write lake rows in one folder per month, each file in date order (``day`` stays a data column)."""
    (
        lake.select(*LAKE_COLUMNS)
        .hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month", "date")
        .write.mode("errorifexists")
        .partitionBy("year", "month")
        .parquet(root)
    )


def read_month_lake(spark: SparkSession, root: str) -> DataFrame:
    """A month-partitioned lake with year and month from the folder names."""
    return spark.read.schema(LAKE_SCHEMA).parquet(root).select(*LAKE_COLUMNS)
