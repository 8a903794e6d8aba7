"""Placing rows on shards so that adding or removing a shard moves few of them.

Each shard has an order in which it prefers the slots of a table, whose size is a prime number. The
shards take turns, each claiming the first free slot in its order, until all slots are taken. Every
shard then has nearly the same number of slots. A row's key gives its slot by hash, and the slot its shard.

Defined results: rows with equal keys share a shard; a row without a key is placed by its other
columns, so that many such rows spread out. A column that already has the name of the new one is replaced.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import unused_name

#: A prime number. The shares of the shards differ by about their number over this.
SLOTS = 65537


def slot_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need different names, and at least one")
    if slots < len(shards) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime and no less than that of the shards")
    orders = []
    for name in sorted(shards):
        digest = hashlib.sha256(name.encode()).digest()
        first, step = (int.from_bytes(digest[i : i + 8], "big") for i in (0, 8))
        orders.append([name, first % slots, step % (slots - 1) + 1])
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for order in orders[:free]:
            name, slot, step = order
            while table[slot] is not None:
                slot = (slot + step) % slots
            table[slot], order[1] = name, slot
            free -= 1
    return table


def placed(docs: DataFrame, shards: list[str], column: str = "shard", key: Column | str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with the name of each row's shard as ``column``. The slot table, of fixed size, goes to every executor."""
    key = F.col(key) if isinstance(key, str) else key
    slot, shard = (unused_name(docs, x) for x in ("slot", "shard_of_slot"))
    table = docs.sparkSession.createDataFrame(list(enumerate(slot_table(shards, slots))), f"{slot} int, {shard} string")
    by = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)))
    joined = docs.join(F.broadcast(table), F.pmod(by, F.lit(slots)).cast("int") == F.col(slot), "left")
    return joined.withColumn(column, F.col(shard)).drop(slot, shard)


def write_shards(docs: DataFrame, path: str, column: str = "shard", files: int = 1) -> None:
    """Writes placed rows as a folder per shard, each with up to ``files`` files."""
    part = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)), F.lit(files))
    docs.repartition(F.col(column), part).write.partitionBy(column).parquet(path)
