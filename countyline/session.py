"""Session helpers: where jobs may write intermediate tables, and recommended settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should give the session.  AQE re-plans joins and shuffle sizes at
# run time and splits skewed join partitions; the time zone keeps landing days stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put intermediate tables and checkpoints only here, never on a machine-local disk.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run's output named ``name``."""
    return f"{shared_root(spark)}/countyline/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: reuse the configured folder if one is set."""
    if spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(shared_root(spark))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that file system names it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder under the shared root and read it back.

    Used where several branches of one job read the same derived rows: they then scan the
    written table (columnar, pruned, and safe from lost executors) instead of recomputing it.
    The folder is deleted when the application ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    system, folder = file_system(spark, path)
    system.deleteOnExit(folder)
    return spark.read.parquet(path)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once, as by ``materialize``, for the length of a ``with`` block.

    For jobs that have written all their results when the block ends; the folder is deleted then,
    also when the job fails.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.parquet(path)
    finally:
        system, folder = file_system(spark, path)
        system.delete(folder, True)
