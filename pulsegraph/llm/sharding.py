"""Sharding by virtual slots: a versioned map from slots to shards.

Records hash to one of a few thousand slots for good. Only the map says which
shard holds a slot, so rebalancing moves whole slots by editing the map and
never hashes a record anew.
"""

from __future__ import annotations

import heapq
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegraph.functions.state import SnapshotStore, checkpoint_root


def virtual_slot(doc_id: str | Column, slots: int = 4096) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def balance(weights: dict[int, int], shards: int, current: dict[int, int] | None = None,
            tolerance: float = 0.01) -> dict[int, int]:
    """A map slot -> shard whose shards hold nearly equal bytes.

    Without a ``current`` map, slots go to the lightest shard, largest first.
    With one, slots keep their shard, and only as many leave a shard that is
    more than ``tolerance`` above the mean as bring it back to that.
    """
    loads = [0] * shards
    kept: dict[int, int] = {}
    loose = set(weights)
    if current:
        target = sum(weights.values()) / shards * (1 + tolerance)
        for slot in sorted(weights, key=lambda s: (-weights[s], s)):
            shard = current.get(slot, shards)
            if shard < shards and loads[shard] + weights[slot] <= target:
                kept[slot] = shard
                loads[shard] += weights[slot]
                loose.remove(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(loose, key=lambda s: (-weights[s], s)):
        load, shard = heapq.heappop(heap)
        kept[slot] = shard
        heapq.heappush(heap, (load + weights[slot], shard))
    return kept


class SlotMaps:
    """Versions of a slot map in shared storage. Old versions stay readable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.store = spark, SnapshotStore(spark, path)

    def latest(self) -> tuple[int, dict[int, int]] | None:
        versions = self.store.keys()
        if not versions:
            return None
        return int(max(versions)), {r.slot: r.shard for r in self.store.read(max(versions)).collect()}

    def publish(self, slots: dict[int, int]) -> int:
        before = self.latest()
        version = before[0] + 1 if before else 1
        rows = self.spark.createDataFrame(sorted(slots.items()), "slot int, shard int")
        self.store.write(f"{version:09d}", rows)
        return version


def shard_records(docs: DataFrame, shards: int, maps: SlotMaps | None = None, doc_id: str = "doc_id",
                  text: str = "text", slots: int = 4096) -> DataFrame:
    """Place every record in a shard so that shards hold nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text
    has none), ``text_crc32`` (null for a null text), ``virtual_slot``,
    ``shard`` and ``position``, gapless from 0 within the shard. Rows that share
    an id share a shard. The newest map in ``maps`` is edited as little as the
    bytes of today ask for and published as a new version; without ``maps``
    a first map is made. Bytes are summed per slot by Spark; only the table of
    ``slots`` rows reaches the driver.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/sharding/{uuid.uuid4().hex}"
    raw = F.encode(text, "UTF-8")
    docs.select(F.col(doc_id).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                F.crc32(raw).alias("text_crc32"), virtual_slot(doc_id, slots).alias("virtual_slot")) \
        .write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    found = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    maps = maps or SlotMaps(spark, f"{folder}/maps")
    newest = maps.latest()
    chosen = balance({r.virtual_slot: r.bytes for r in found}, shards, newest and newest[1])
    maps.publish(chosen)
    # Positions of a shard's slots follow each other in order of slot.
    used, rows = [0] * shards, []
    for r in sorted(found, key=lambda r: r.virtual_slot):
        shard = chosen[r.virtual_slot]
        rows.append((r.virtual_slot, shard, used[shard]))
        used[shard] += r.n
    table = F.broadcast(spark.createDataFrame(rows, "virtual_slot int, shard int, first long"))
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (records.withColumn("nth", F.row_number().over(own) - 1).join(table, "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("nth")).alias("position")))
