"""The landed feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from countyline.schemas import FEED_TEXT_SCHEMA

LANDED_SCHEMA = StructType(
    [
        *FEED_TEXT_SCHEMA.fields,
        StructField("delivery_id", LongType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)


def landed_stream(spark: SparkSession, landing_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed feed files (Parquet, feed columns plus landing columns) as they arrive.

    Files are taken in arrival order; ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_root)
