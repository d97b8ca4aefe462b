"""Spread records over shards of nearly equal size, through a fixed number of virtual slots.

A record's slot is a hash of its id and never changes.  Which shard holds a slot is written in a
small map, one version for each write.  A later version edits the one before it: a slot moves only
if its shard holds more than an equal share, so new records or another number of shards move few
slots.  The map has one row per slot, however many records there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Enough for shards to be filled evenly, and for one slot's records to fit into a task.
SLOTS = 4096
# Counted for every record beside its text.
RECORD_BYTES = 16


def record_size(text: Column) -> Column:
    """Bytes of a record: its text in UTF-8, a null one having none, and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def slot_of(record_id: Column, text: Column, slots: int) -> Column:
    """The slot of a record: a hash of its id, or of its text where it has no id."""
    return F.pmod(F.when(record_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(record_id)), F.lit(slots)).cast("int")


def assign_slots(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Give each slot of (slot, n_bytes, n_rows) a shard, so that all shards hold about the same.

    Slots stay where ``current`` (slot, shard) has them while their shard is within an equal share,
    its largest slots first.  The rest go, largest first, to the shard that holds the least.
    """
    if current is None:
        placed = loads.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = loads.join(current.select("slot", "shard"), "slot", "left")
    share = F.sum("n_bytes").over(Window.partitionBy()) / shards
    held = F.sum("n_bytes").over(Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "slot"))
    stays = F.coalesce((F.col("shard") < shards) & (held <= share), F.lit(False))
    placed = placed.select("slot", "n_bytes", "n_rows", "shard", stays.alias("stays"))

    kept = placed.where("stays").groupBy("shard").agg(F.sum("n_bytes").alias("n_bytes"))
    every_shard = loads.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(kept, "shard", "left")
    shard_loads = every_shard.agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"), "shard"))).alias("shards"))
    # An empty slot counts as one byte, or all of them would go to the same shard.
    free = placed.where("NOT stays").agg(F.sort_array(F.collect_list(F.struct(F.greatest("n_bytes", F.lit(1)).alias("n_bytes"), "slot")), asc=False).alias("free"))

    def fill_least(state: Column, slot: Column) -> Column:
        least = state["shards"][0]
        filled = F.struct((least["n_bytes"] + slot["n_bytes"]).alias("n_bytes"), least["shard"].alias("shard"))
        return F.struct(
            F.sort_array(F.concat(F.slice(state["shards"], 2, shards), F.array(filled))).alias("shards"),
            F.concat(state["moves"], F.array(F.struct(slot["slot"].alias("slot"), least["shard"].alias("shard")))).alias("moves"),
        )

    start = F.struct(F.col("shards"), F.array().cast("array<struct<slot:int,shard:int>>").alias("moves"))
    moves = shard_loads.crossJoin(free).select(F.inline(F.aggregate("free", start, fill_least, lambda state: state["moves"])))
    return placed.where("stays").select("slot", "shard").unionByName(moves)


def write_shards(
    records: DataFrame, root: str, shards: int, version: int = 1, slots: int = SLOTS, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write all records to ``shards`` shards and the slot map that leads to them, as one version.

    A version above 1 edits the map of the version before it, which must have as many slots.  Every
    record keeps all of its columns.  Repeated records are all written; those with the same id share
    a slot.  Null ids and texts are allowed, and an empty table gives a map without records.
    """
    spark = records.sparkSession
    size, slot = record_size(F.col(text_column)), slot_of(F.col(id_column), F.col(text_column), slots)
    counted = records.groupBy(slot.alias("slot")).agg(F.sum(size).alias("n_bytes"), F.count(F.lit(1)).alias("n_rows"))
    every_slot = spark.range(slots).select(F.col("id").cast("int").alias("slot"))
    loads = every_slot.join(counted, "slot", "left").fillna(0, ["n_bytes", "n_rows"])
    current = read_map(spark, root, version - 1) if version > 1 else None
    assigned = assign_slots(loads, shards, current).join(loads, "slot")
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_map = assigned.withColumn("first_place", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)))
    slot_map.coalesce(1).write.parquet(f"{root}/maps/version={version}")

    where = read_map(spark, root, version).select("slot", "shard", "first_place")
    packed = records.select(slot.alias("slot"), F.struct(F.col(id_column), F.xxhash64(text_column)).alias("order"), F.struct("*").alias("record"))
    in_slot = F.row_number().over(Window.partitionBy("shard", "slot").orderBy("order")) - 1
    placed = packed.join(F.broadcast(where), "slot").select("shard", "slot", (F.col("first_place") + in_slot).alias("place"), "record")
    placed.write.partitionBy("shard").parquet(f"{root}/records/version={version}")


def read_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    """One version of the slot map: slot, shard, n_bytes, n_rows, first_place."""
    return spark.read.parquet(f"{root}/maps/version={version}")


def read_shards(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """The records of one version: shard, slot, place (0, 1, 2 ... in each shard), record."""
    return spark.read.parquet(f"{root}/records/version={version}").select("shard", "slot", "place", "record")
