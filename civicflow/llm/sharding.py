"""Even, stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose length is prime. The
shards take turns, each claiming its next free slot, until the table is full. A key's hash names a
slot, and the slot its shard. Slots differ by one at most between shards, and when a shard is
added or removed, few keys move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.rowwise import free_name
from civicflow.sources.tables import read_table

#: A prime, and the number of rows of the broadcast table.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot. ``slots`` must be a prime above the number of shards."""
    if not 0 < len(set(shards)) == len(shards) < slots:
        raise ValueError("shard names must be distinct, at least one, and fewer than the slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: not a prime")
    draws = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in draws]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in draws]
    table, left = [-1] * slots, slots
    while left:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            left -= 1
            if not left:
                break
    return table


def assign_shards(df: DataFrame, key_cols: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``shard``, the name of each row's shard; a column of that name is replaced.

    Rows with equal keys share a shard, so repeated rows stay together; a null is a key value like
    any other. The key should tell rows apart, because a shard takes all rows of its keys. All rows
    and their other columns stay.
    """
    slot, number = free_name(df, "slot"), free_name(df, "number")
    table = df.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")).alias(slot, number)
    )
    names = F.split(F.lit("\x1f".join(shards)), "\x1f")
    placed = df.withColumn(slot, F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int")).join(F.broadcast(table), slot)
    return placed.withColumn("shard", F.get(names, F.col(number).cast("int"))).drop(slot, number)


def sharded_documents(spark, tables_dir: str) -> DataFrame:
    """Every document with its shard, of 64."""
    return assign_shards(read_table(spark, tables_dir, "documents"), ["doc_id"], [f"shard-{i:03d}" for i in range(64)])
