"""Sharding through fixed virtual slots.

A record's id and text hash to one of a few thousand slots, for good. A small map, kept in
numbered versions, says which shard holds each slot. Rebalancing measures the bytes in each
slot and moves the few slots that even the shards out, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.session import run_dir
from pagesync.streaming.batches import exists

SLOTS = 8192
MAP_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()), T.StructField("virtual_slot", T.IntegerType()),
    T.StructField("shard", T.IntegerType()), T.StructField("bytes", T.LongType()),
])


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The map before anything is measured: slots dealt to shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(shard_of: list[int], slot_bytes: list[int], shards: int) -> list[int]:
    """Move slots from the fullest shard to the emptiest until no move brings them closer.

    Each move takes the slot that comes nearest to halving their gap. More shards than
    before start empty and fill up the same way; with fewer, the slots of those that are gone first
    go to the emptiest shards, the largest slots ahead."""
    shard_of = list(shard_of)
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            held[shard].add(slot)
    total = [sum(slot_bytes[s] for s in slots) for slots in held]
    homeless = [slot for slot, shard in enumerate(shard_of) if shard >= shards]
    for slot in sorted(homeless, key=lambda s: -slot_bytes[s]):
        shard_of[slot] = empty = min(range(shards), key=lambda i: (total[i], len(held[i])))
        held[empty].add(slot)
        total[empty] += slot_bytes[slot]
    while True:
        full, empty = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[empty]
        movable = [s for s in held[full] if 0 < slot_bytes[s] < gap]
        if not movable:
            return shard_of
        slot = min(movable, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        total[full] -= slot_bytes[slot]
        total[empty] += slot_bytes[slot]
        shard_of[slot] = empty


def write_map(spark: SparkSession, path: str, version: int, shard_of: list[int],
              slot_bytes: list[int]) -> None:
    """Append one version of the slot map to the map table at `path`."""
    rows = [(version, slot, shard, slot_bytes[slot]) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """Shard per slot in one version of the map table, by default the newest."""
    table = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return [r.shard for r in table.where(F.col("version") == version).orderBy("virtual_slot").collect()]


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Place every document: its `virtual_slot`, `shard` and gapless place (`slot`) in the
    shard, with the `size` (UTF-8 bytes of the text plus 1) and `text_crc32` it was judged by.

    `map_path` names the map table that runs share: the first run creates it, and each later one
    edits its newest version. Without it the run keeps a table of its own. Only one row per slot reaches the driver.

    Null texts have size 1 and no checksum; a null id is hashed as such. Rows equal in id and
    text share a slot, and their places follow in any order. An empty table gives an empty
    result. Other columns are not read, whatever their names.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "sharding")
    text = F.col(text_col)
    docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(slots)).cast("int").alias("virtual_slot"),
    ).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")

    measured = {r.virtual_slot: r for r in records.groupBy("virtual_slot")
                .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    slot_bytes = [measured[s].bytes if s in measured else 0 for s in range(slots)]
    map_path = map_path or f"{folder}/slot_map"
    if not exists(spark, map_path):
        write_map(spark, map_path, 0, first_map(shards, slots), [0] * slots)
    newest = spark.read.schema(MAP_SCHEMA).parquet(map_path).agg(F.max("version")).first()[0]
    shard_of = rebalance(read_map(spark, map_path, newest), slot_bytes, shards)
    write_map(spark, map_path, newest + 1, shard_of, slot_bytes)

    before, starts = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        starts.append((slot, shard, before[shard]))
        before[shard] += measured[slot].rows if slot in measured else 0
    places = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    row = F.row_number().over(W.partitionBy("virtual_slot").orderBy("id", "text_crc32"))
    return (records.withColumn("row", row).join(F.broadcast(places), "virtual_slot")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("row") - 1).alias("slot"), "virtual_slot"))
