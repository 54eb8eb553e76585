"""Stable placement of rows on named shards through a fixed lookup table.

Each shard orders the slots of a prime-sized table by its own permutation.
Shards take turns claiming their next free slot until the table is full, so
every shard owns almost the same number of slots, and adding or removing a
shard moves few slots between the shards that stay.  A row's key hashes to one
slot; the table has a fixed size and is broadcast, so placing a row costs one
lookup and no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.llm.columns import read_documents, unused_name

#: Prime, and over 100 slots for each of up to 600 shards.
TABLE_SIZE = 65_537


def _number(text: str, salt: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8, person=salt).digest(), "big")


def claim_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index into ``shards`` that owns each slot.

    ``size`` must be prime, so that every step walks through all slots.
    The order of ``shards`` only breaks ties in who claims first.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    start = [_number(s, b"start") % size for s in shards]
    step = [_number(s, b"step") % (size - 1) + 1 for s in shards]
    owner = [-1] * size
    left = size
    while left:
        for shard in range(len(shards)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % size
            owner[start[shard]] = shard
            left -= 1
            if not left:
                break
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The claimed table as rows ``(slot, shard)``, one per slot."""
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, size)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def place(df: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` added.

    Rows that are equal in ``keys`` share a shard; NULL is a key like any
    other.  A key that holds a large share of all rows therefore loads one
    shard: add a second column, such as the row's own id, to ``keys`` to
    spread it.  Existing columns of these names are replaced.
    """
    if not keys:
        raise ValueError("at least one key column is needed")
    rest = df.drop(*[c for c in df.columns if c.lower() in ("slot", "shard") and c not in keys])
    slot = unused_name(rest, "slot")
    # A NULL does not change the hash, so each value is hashed with whether it is there.
    parts = [p for k in keys for p in (F.col(f"`{k}`").isNull(), F.col(f"`{k}`"))]
    hashed = rest.withColumn(slot, F.pmod(F.xxhash64(*parts), F.lit(size)).cast("int"))
    table = slot_table(df.sparkSession, shards, size).withColumnsRenamed({"slot": "_slot"})
    # The table has `size` rows whatever the input, so it always fits a broadcast.
    return hashed.join(F.broadcast(table), hashed[slot] == table["_slot"]).drop("_slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as Parquet, one ``shard=`` folder for each shard."""
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """The shard of every document, placed by its id."""
    ids = read_documents(spark, folder).select("doc_id")
    return place(ids, ["doc_id"], [f"shard-{i:04d}" for i in range(shards)])
