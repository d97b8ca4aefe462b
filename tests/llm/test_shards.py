"""Sharding through virtual slots on small made-up records: whole rows, even shards, few moves."""

from pyspark.sql import functions as F

from countyline.llm import shards
from countyline.session import fresh_path

SCHEMA = "doc_id long, text string, shard string, slot int, place string, record string"


def made_up_records(spark, n=3000):
    """Texts of very different lengths, with other columns named like those of the shards."""
    rows = [(i, "é" * (1 + (i * i * 7919) % 400), f"s{i}", -i, None, "r") for i in range(n)]
    odd = [(None, None, None, None, None, None), (None, "", "x", 1, "y", "z"), (7, "again", "x", 1, "y", "z"), (7, "again", "x", 1, "y", "z")]
    return spark.createDataFrame(rows + odd, SCHEMA)


def sizes(written):
    rows = written.groupBy("shard").agg(F.sum(shards.record_size(F.col("record.text"))).alias("n_bytes"), F.count("*").alias("n"), F.collect_set("place").alias("places"))
    return {r["shard"]: r for r in rows.collect()}


def test_shards_hold_all_records_evenly(spark):
    records, root = made_up_records(spark), fresh_path(spark, "shards")
    shards.write_shards(records, root, 7, slots=500)
    written = shards.read_shards(spark, root)
    back = written.select("record.*")
    assert back.exceptAll(records).count() == records.exceptAll(back).count() == 0
    held = sizes(written)
    assert sorted(held) == list(range(7))
    assert all(sorted(r["places"]) == list(range(r["n"])) for r in held.values())
    largest_slot = shards.read_map(spark, root, 1).agg(F.max("n_bytes")).first()[0]
    loads = [r["n_bytes"] for r in held.values()]
    assert max(loads) - min(loads) <= largest_slot


def test_a_new_version_moves_only_what_an_equal_share_needs(spark):
    records, root = made_up_records(spark), fresh_path(spark, "shards")
    shards.write_shards(records, root, 7, slots=500)
    shards.write_shards(records, root, 8, version=2, slots=500)
    loads = [r["n_bytes"] for r in sizes(shards.read_shards(spark, root, 2)).values()]
    before, after = shards.read_map(spark, root, 1), shards.read_map(spark, root, 2)
    assert len(loads) == 8
    assert max(loads) - min(loads) <= after.agg(F.max("n_bytes")).first()[0]
    moved = after.join(before.select("slot", F.col("shard").alias("old")), "slot").where("shard != old")
    # An eighth has to move; each of the seven old shards may shed one more slot than that.
    assert moved.agg(F.sum("n_bytes")).first()[0] <= sum(loads) / 8 + 7 * after.agg(F.max("n_bytes")).first()[0]
    assert shards.read_shards(spark, root, 1).count() == records.count()


def test_empty_table_gives_a_map_and_no_records(spark):
    root = fresh_path(spark, "shards")
    shards.write_shards(spark.createDataFrame([], SCHEMA), root, 3, slots=10)
    assert shards.read_map(spark, root, 1).count() == 10
    assert sorted(r["n"] for r in shards.read_map(spark, root, 1).groupBy("shard").agg(F.count("*").alias("n")).collect()) == [3, 3, 4]
