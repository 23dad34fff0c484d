"""Placing rows in shards through a lookup table that the shards fill in turns.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming its most preferred free
slot, until the table is full.  A row's key hashes to a slot, and the slot
names the shard: one lookup per row, near-equal shares, and few rows move when
a shard is added or removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the default table, a prime.
TABLE_SIZE = 65_537
#: Largest table that is broadcast: about 16 MB.
MAX_TABLE_SIZE = 1_000_003


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _numbers(name: str) -> tuple[int, int]:
    digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little")


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The shard number of every slot.

    Shard ``i`` prefers the slots ``offset + skip * j mod size`` for j = 0, 1, ...;
    both numbers come from its name alone, so the other shards' names don't matter.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and distinct")
    if not _is_prime(size) or not len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"the table size must be a prime from the number of shards to {MAX_TABLE_SIZE}")
    numbers = [_numbers(name) for name in shards]
    place = [a % size for a, _ in numbers]
    skip = [b % (size - 1) + 1 for _, b in numbers]
    slots, free = np.full(size, -1, dtype=np.int32), size
    while free:
        for shard in range(len(shards)):
            while slots[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % size
            slots[place[shard]] = shard
            free -= 1
            if not free:
                break
    return slots


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: Sequence[str],
                  size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``; columns of these names are replaced.

    Rows of equal keys share a shard.  Rows whose keys are all null are placed by
    the hash of all their columns instead, so that they spread.  An empty table
    gives an empty table.  The lookup table has at most ``MAX_TABLE_SIZE`` small
    rows and is broadcast.
    """
    slots = lookup_table(shards, size)
    spark = rows.sparkSession
    rows = rows.drop("slot", "shard")
    whole = F.xxhash64(*[F.col(f"`{c}`") if kind != "variant" and "map<" not in kind
                         else F.to_json(F.struct(F.col(f"`{c}`"))) for c, kind in rows.dtypes])
    hashed = F.when(F.coalesce(*[F.col(f"`{k}`").cast("string") for k in keys]).isNull(), whole) \
        .otherwise(F.xxhash64(*[F.col(f"`{k}`") for k in keys]))
    table = spark.createDataFrame(
        [(i, shards[s]) for i, s in enumerate(slots.tolist())], "slot long, shard string")
    return rows.withColumn("slot", F.pmod(hashed, F.lit(size))).join(F.broadcast(table), "slot") \
        .select(*[f"`{c}`" for c in rows.columns], "slot", "shard")
