"""Sharding by fixed virtual slots.

Every record belongs for good to one of ``SLOTS`` slots, by a hash of its id.  Bytes are summed
per slot, and a small map says which shard holds each slot.  The map is stored in versions: to
rebalance, or to add shards, only the map is edited and only the moved slots' records travel.

Defined results: a null text has no bytes; repeated rows lie in the same slot, one after the
other; null ids share a slot; an empty table gives an empty result.  Other columns play no part.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD = 8


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def assign_slots(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, slots: int = SLOTS, slack: float = 0.002) -> dict[int, int]:
    """Slot-to-shard map with near equal bytes per shard.

    Without a ``current`` map, slots go largest first to the emptiest shard.  With one, slots
    leave only shards that hold over ``slack`` more than their share (or no longer exist).
    """
    load, home = [0] * shards, {}
    share = sum(sizes.values()) / shards
    homeless = []
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        shard = (current or {}).get(slot, shards)
        if shard < shards and load[shard] + sizes.get(slot, 0) <= share * (1 + slack):
            home[slot] = shard
            load[shard] += sizes.get(slot, 0)
        else:
            homeless.append(slot)
    heap = [(n, i) for i, n in enumerate(load)]
    heapq.heapify(heap)
    for slot in homeless:
        n, shard = heap[0]
        home[slot] = shard
        heapq.heapreplace(heap, (n + sizes.get(slot, 0), shard))
    return home


def save_map(spark: SparkSession, home: dict[int, int], maps: str, version: int) -> DataFrame:
    """Store a map (slot, shard) as a version of the table in ``maps``; versions are never overwritten."""
    path = f"{maps}/version={version}"
    spark.createDataFrame(sorted(home.items()), "virtual_slot int, shard int").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def shard_records(docs: DataFrame, shards: int, maps: str, version: int = 0) -> DataFrame:
    """Put every record into a shard: ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``slot``.

    ``slot`` numbers a shard's records from 0 without gaps.  The map is stored under ``maps``;
    a ``version`` above 0 edits the one before.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + RECORD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(F.col("doc_id")).alias("virtual_slot"))
    rows = materialize(rows, "sharded")
    held = {r["virtual_slot"]: (r["bytes"], r["n"]) for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    before = None
    if version:
        before = {r["virtual_slot"]: r["shard"] for r in spark.read.parquet(f"{maps}/version={version - 1}").collect()}
    home = assign_slots({s: b for s, (b, _) in held.items()}, shards, before)
    placed = save_map(spark, home, maps, version)
    counts = spark.createDataFrame([(s, n) for s, (_, n) in held.items()], "virtual_slot int, n long")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.join(counts, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("place", place).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("place")).alias("slot"))
