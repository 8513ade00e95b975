"""Sharding through fixed virtual slots and a versioned map from slots to shards."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from runledger.llm.stored import stored

SLOTS = 8192
_MAP = "version int, virtual_slot int, shard int, bytes long"


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """Bytes in each virtual slot; ``slots`` numbers reach the caller, whatever the data's size."""
    sizes = np.zeros(slots, np.int64)
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect():
        sizes[row.virtual_slot] = row.bytes
    return sizes


def rebalanced(sizes: np.ndarray, shard_of: np.ndarray, shards: int) -> np.ndarray:
    """The map edited so that shards hold nearly equal bytes, moving few slots.

    While a slot fits into the gap between the fullest and the emptiest shard, the one nearest
    to half the gap moves. Each move shrinks the spread, so the loop ends.
    """
    shard_of = shard_of.copy()
    loads = np.bincount(shard_of, sizes, minlength=shards).astype(np.int64)
    while True:
        full, empty = int(loads.argmax()), int(loads.argmin())
        gap = loads[full] - loads[empty]
        own = np.flatnonzero((shard_of == full) & (sizes > 0) & (sizes < gap))
        if not len(own):
            return shard_of
        slot = own[np.abs(sizes[own] * 2 - gap).argmin()]
        shard_of[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]


def store_map(spark: SparkSession, version: int, shard_of: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """Store one version of the slot map in the shared folder and return it."""
    rows = [(version, slot, int(shard), int(size)) for slot, (shard, size) in enumerate(zip(shard_of, sizes, strict=True))]
    return stored(spark.createDataFrame(rows, _MAP).coalesce(1), f"slot-map-v{version}")


def assign_shards(
    docs: DataFrame, shards: int, text_col: str = "text", slots: int = SLOTS, slot_map: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    Records are hashed into fixed virtual slots; bytes are summed per slot, and the slot map
    (``slot_map``, the last version, or slots dealt in turn) is edited until shards are even.
    Returns the records and the map's new version. Records have doc_id, size (UTF-8 bytes plus
    one; null texts have none), text_crc32, virtual_slot, shard, and slot: the record's place in
    its shard, without gaps from 0.

    Records without an id are placed by their text. Repeated rows each take a place. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_crc32")), F.lit(slots)).cast("int"))
    records = stored(records, "sized-records")
    sizes = slot_sizes(records, slots)
    version, shard_of = 0, np.arange(slots) % shards
    if slot_map is not None:
        for row in slot_map.collect():
            version, shard_of[row.virtual_slot] = row.version, row.shard
    new_map = store_map(docs.sparkSession, version + 1, rebalanced(sizes, shard_of, shards), sizes)
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    in_shard = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    placed = new_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias("before")
    )
    in_slot = W.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    numbered = records.withColumn("place", F.row_number().over(in_slot))
    return (
        numbered.join(F.broadcast(placed), "virtual_slot")  # one row per virtual slot
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("place") - 1).alias("slot")),
        new_map,
    )
