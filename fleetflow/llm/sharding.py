"""Place rows on shards so that a change of the shard list moves few of them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, functions as F

TABLE_SIZE = 65_537  # a prime, so that every step visits every slot


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Shard number of each slot: shards take turns, each claiming the first free slot in its own order of preference."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need names of their own, and no more of them than slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    places = [int.from_bytes(d[:8]) % size for d in digests]
    steps = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for shard, step in enumerate(steps[: free if free < len(shards) else None]):
            while table[places[shard]] >= 0:
                places[shard] = (places[shard] + step) % size
            table[places[shard]] = shard
            free -= 1
    return table


def assign_shards(rows: DataFrame, shards: list[str], key_columns: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``shard``, the name of each row's shard, chosen by its key.

    The table of ``size`` slots is the only thing sent to all tasks.  Equal keys share a shard,
    null keys too; an existing column ``shard`` is replaced.  Adding or removing a
    shard moves little more than that shard's own part of the rows.
    """
    slots = [(slot, shards[number]) for slot, number in enumerate(lookup_table(shards, size))]
    table = rows.sparkSession.createDataFrame(slots, "_slot int, shard string")
    kept = rows.drop("shard")
    slot = F.pmod(F.xxhash64(*key_columns), F.lit(size)).cast("int")
    return kept.withColumn("_slot", slot).join(F.broadcast(table), "_slot").select(*[F.col(f"`{c}`") for c in kept.columns], "shard")
