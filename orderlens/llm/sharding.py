"""Places documents in shards through a lookup table that the shards fill in turns.

The table has a prime number of slots. Each shard prefers the slots in an order of its own, which steps
through the whole table; the shards take turns, and each claims the first free slot of its order. So all
shards own equally many slots, give or take one, and when a shard is added or removed, few slots change
hands. A document's key is hashed to a slot: one look into the table, whatever the number of shards.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import other_columns


def fill_slots(shards: Sequence[str], slots: int) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` must be prime and at least the number of shards."""
    if slots < max(2, len(shards)) or any(slots % i == 0 for i in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: a prime number is needed, at least the number of shards")
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need different names")
    at = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int) -> DataFrame:
    """One row for each slot: slot, shard (name)."""
    owners = F.from_json(F.lit(json.dumps(fill_slots(shards, slots))), "array<int>")
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select("slot", F.get(names, F.col("owner")).alias("shard"))


def place_in_shards(documents: DataFrame, shards: Sequence[str], slots: int = 65_537, key: str = "doc_id") -> DataFrame:
    """Adds slot and shard to every row of ``documents``; input columns of these names are left out.

    The table of ``slots`` rows is broadcast, and no document is shuffled. Equal keys go to one shard. A row
    without key is placed by its text, so that such rows spread over all shards. An empty table stays empty.
    """
    kept = other_columns(documents, "slot", "shard")
    code = F.when(F.col(key).isNull(), F.xxhash64(F.col("text"))).otherwise(F.xxhash64(F.col(key)))
    placed = documents.select(*kept, F.pmod(code, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(slot_table(documents.sparkSession, shards, slots)), "slot").select(*kept, "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Writes one folder of Parquet files for each shard; a large shard is split over several tasks and files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
