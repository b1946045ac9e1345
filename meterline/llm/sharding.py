"""Placement of documents on training shards through a permutation-filled table.

Each shard has its own preference order over the slots of a prime-sized
table.  Shards take turns claiming the next free slot they prefer until the
table is full, so every shard owns nearly the same number of slots, and
adding or removing a shard moves few documents.  The table's size is fixed by
a parameter, whatever the input, so it is broadcast and each document is
placed by one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slots of the table: a prime well over a hundred times the number of shards
# keeps the shards' shares within about one per cent of each other.
TABLE_SLOTS = 16_381


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _preferences(name: str, slots: int) -> Iterator[int]:
    """All slots in the order in which the shard of this name prefers them."""
    digest = hashlib.sha256(name.encode()).digest()
    start = int.from_bytes(digest[:8], "big") % slots
    step = int.from_bytes(digest[8:16], "big") % max(slots - 1, 1) + 1
    return ((start + k * step) % slots for k in range(slots))


def slot_owners(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("slots must be a prime number no smaller than the number of shards")
    orders = [_preferences(name, slots) for name in shards]
    owners = [-1] * slots
    free = slots
    while free:
        for shard, order in enumerate(orders):
            if not free:
                break
            owners[next(slot for slot in order if owners[slot] < 0)] = shard
            free -= 1
    return owners


def assign_shards(
    docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = TABLE_SLOTS
) -> DataFrame:
    """Place each row on a shard by its key.

    Returns the key, ``slot`` (int) and ``shard`` (string).  Rows with equal
    keys go to the same shard; a NULL key counts as the empty string.  Rows
    are spread by a hash of the key, so no source or group of copies can fill
    a shard.
    """
    owners = ",".join(map(str, slot_owners(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    slot = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(slots)).cast("int")
    return docs.select(F.col(key), slot.alias("slot")).join(F.broadcast(table), "slot").select(key, "slot", "shard")
