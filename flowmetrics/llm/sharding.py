"""Stable placement of documents in shards through a lookup table.

Each shard has its own order of preference over the slots of a table of prime
size.  The shards take turns claiming their next free slot until all slots are
taken, so every shard gets the same number of slots (give or take one), and
adding or removing a shard moves few documents besides those it gains or had.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land

SLOTS = 65_537  # prime, and over 100 slots for each of up to 650 shards


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the shard that owns each slot."""
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that each step visits all slots")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    owner = [-1] * slots
    nexts, steps = [], []
    for name in shards:
        seed = blake2b(name.encode(), digest_size=16).digest()
        nexts.append(int.from_bytes(seed[:8], "little") % slots)
        steps.append(int.from_bytes(seed[8:], "little") % (slots - 1) + 1)
    for turn in range(slots):
        k = turn % len(shards)
        while owner[nexts[k]] >= 0:
            nexts[k] = (nexts[k] + steps[k]) % slots
        owner[nexts[k]] = k
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled lookup table, one row (slot, shard) per slot."""
    owners = ",".join(map(str, claim_slots(shards, slots)))
    names = F.array(*map(F.lit, shards))
    filled = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    return land(filled.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")), "slots")


def place_in_shards(docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id",
                    slots: int = SLOTS) -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name is replaced.

    The place depends on the id alone, so it is the same in every run and for
    rows that repeat an id.  Rows without an id are spread by their other
    columns.  The lookup table is broadcast: it has ``slots`` rows, whatever
    the size of ``docs``, which are not shuffled.
    """
    columns = [c for c in docs.columns if c.lower() != "shard"]
    others = F.when(F.col(id_col).isNull(), F.to_json(F.struct(*columns)))
    keyed = docs.select(F.struct(*columns).alias("row"),
                        F.pmod(F.xxhash64(id_col, others), F.lit(slots)).cast("int").alias("slot"))
    placed = keyed.join(F.broadcast(slot_table(docs.sparkSession, shards, slots)), "slot")
    return placed.select("row.*", "shard")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, placed in 64 shards of even size."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return place_in_shards(docs, [f"shard-{k:03d}" for k in range(64)])
