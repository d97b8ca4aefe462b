"""Landed tables stored as Parquet, one folder or file per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``: a landed table such as ``case_feed``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def case_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed rows: the eleven text columns plus delivery_id and landed_at."""
    return read_table(spark, folder, "case_feed")


def feed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landing attempt of a feed file."""
    return read_table(spark, folder, "feed_deliveries")


def state_areas(spark: SparkSession, folder: str) -> DataFrame:
    """States with abbreviation, code and region (a fixed, small table)."""
    return read_table(spark, folder, "state_areas")


def sorting_shares(df: DataFrame) -> int | None:
    """How many tasks should sort a large landed table; None where Spark's usual number is enough.

    An input split is up to 128 MB of compressed rows, too many for one task to sort in memory.  With a
    number of tasks for each split, a task's share stays the same however large the table is.
    """
    shares = 16 * df.rdd.getNumPartitions()
    return shares if shares > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores when the scan gives fewer partitions than that.

    A landed table stored as one large unsplittable file is read by a single task; before a
    CPU-heavy step such as typing, a round-robin repartition lets every core take part.  A
    table with at least one input split per core is returned unchanged.  One with fewer splits
    than the cluster has cores is shuffled as a whole, which costs a sort of its rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
