"""Removal of lines that an earlier document already holds.

A line is known by a 96-bit hash of its key: the line without white space at its
ends, ASCII capitals as small letters.  Spark counts in how many documents each
key occurs.  The repeated keys are dealt into shards, and each shard becomes a
minimal perfect hash (a number from 0 to n-1 for each of its n keys) with three
arrays beside it: the rest of the key's hash, the number of its documents and the
least of them.  No line is stored.  The line hashes of all documents pass by the
arrays of their shard, which tell at once whether a document has to drop a line.

Every copy of a shard meets its share of the documents, so a line that very many
documents hold is no burden.  The arrays of one shard are all that a task keeps in
memory.  Two different lines with one hash would count as equal; among 10**12
distinct lines the chance of any such pair is one in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellgate.llm.columns import read_documents, unused_name
from cellgate.llm.graph import saved
from cellgate.llm.words import mix

#: Lines with keys of fewer characters always stay.
LEAST_CHARACTERS = 10
#: Keys in a shard, on average: about 4 MB of arrays.
SHARD_KEYS = 200_000
#: Tasks that share the documents of one shard.
COPIES = 8

_ENDS = b" \t\n\v\f\r"
_KEYS = "doc_id bigint, hash bigint, mark int"
_ARRAYS = "shard bigint, levels array<bigint>, bits binary, marks binary, documents binary, firsts binary"


def line_key(line: bytes, least: int = LEAST_CHARACTERS) -> bytes | None:
    """What makes two UTF-8 lines equal; None if the line is too short to count."""
    key = line.strip(_ENDS).lower()
    if len(key) < least or (len(key) < 4 * least and not key.isascii() and len(key.decode()) < least):
        return None
    return key


def _hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each key, and 32 further bits of it."""
    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8").reshape(-1, 2)
    return both[:, 0], both[:, 1].astype("int32")


def _document_keys(least: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for text in batch.column("text"):
                own = {line_key(line, least) for line in text.as_buffer().to_pybytes().split(b"\n")} - {None}
                found += own
                sizes.append(len(own))
            hashes, marks = _hashes(found)
            doc = np.repeat(batch.column("doc_id").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(hashes), pa.array(marks)], ["doc_id", "hash", "mark"])

    return keys


class PerfectHash:
    """Numbers 0 to n-1 for n distinct keys, found again without the keys.

    Each level is a row of bits.  A key that has a place of a level to itself sets
    the bit there; the others try the next level.  A key's number is the count of
    bits set before its own.
    """

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.before = np.cumsum(bits, dtype="int64") - bits

    @staticmethod
    def _places(hashes: np.ndarray, marks: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = mix(hashes.astype("uint64") + mix(marks.astype("uint64"), level), level)
        return (mixed % np.uint64(size)).astype("int64")

    @classmethod
    def build(cls, hashes: np.ndarray, marks: np.ndarray) -> PerfectHash:
        levels, rows = [], [np.zeros(0, bool)]
        while len(hashes):
            size = 2 * len(hashes)
            place = cls._places(hashes, marks, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(size)
            rows.append(alone)
            hashes, marks = hashes[~alone[place]], marks[~alone[place]]
        return cls(levels, np.concatenate(rows))

    def find(self, hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Each key's number; any number, or -1, for a key that was not given."""
        found, rest, start = np.full(len(hashes), -1, "int64"), np.arange(len(hashes)), 0
        for level, size in enumerate(self.levels):
            place = start + self._places(hashes[rest], marks[rest], level, size)
            hit = self.bits[place]
            found[rest[hit]] = self.before[place[hit]]
            rest, start = rest[~hit], start + size
        return found


def _build_shard(table: pa.Table) -> pa.Table:
    hashes, marks = table.column("hash").to_numpy(), table.column("mark").to_numpy()
    index = PerfectHash.build(hashes, marks)
    order = np.argsort(index.find(hashes, marks))
    arrays = [table.column(c).to_numpy()[order].tobytes() for c in ("mark", "documents", "first")]
    row = [table.column("shard")[0].as_py(), index.levels, np.packbits(index.bits).tobytes(), *arrays]
    names = [c.split()[0] for c in _ARRAYS.split(", ")]
    types = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
    return pa.table([pa.array([v], t) for v, t in zip(row, types)], names)


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that an earlier document holds.  Each shard's arrays come before the lines to look up in it."""
    index = None
    for batch in batches:
        arrays = np.flatnonzero(batch.column("bits").is_valid().to_numpy(zero_copy_only=False))
        for begin, end in zip([0, *arrays], [*arrays, batch.num_rows]):
            part = batch.slice(begin, end - begin)
            if part.num_rows and part.column("bits")[0].is_valid:
                levels, bits, marks, firsts = (part.column(c)[0].as_py() for c in ("levels", "bits", "marks", "firsts"))
                index = PerfectHash(levels, np.unpackbits(np.frombuffer(bits, "uint8"), count=sum(levels)).astype(bool))
                known, first = np.frombuffer(marks, "int32"), np.frombuffer(firsts, "int64")
                part = part.slice(1)
            if not part.num_rows or index is None:
                continue
            hashes, marks, doc = (part.column(c).to_numpy() for c in ("hash", "mark", "doc_id"))
            number = index.find(hashes, marks)
            drop = (number >= 0) & (known[number] == marks) & (first[number] < doc)
            yield pa.RecordBatch.from_arrays([pa.array(x[drop]) for x in (doc, hashes, marks)], ["doc_id", "hash", "mark"])


def shard_arrays(keys: DataFrame) -> DataFrame:
    """The arrays of every shard, from ``keys(doc_id, hash, mark)``; one row per shard."""
    repeated = saved(keys.groupBy("hash", "mark").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").cast("int").alias("documents"),
    ).where("first < last"), "repeated_lines")
    shards = -(-repeated.count() // SHARD_KEYS) or 1
    dealt = repeated.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("bigint"))
    return saved(dealt.groupBy("shard").applyInArrow(_build_shard, _ARRAYS), "line_shards")


def repeated_lines(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``(doc_id, hash, mark)`` of every line of ``docs(doc_id, text)`` that an earlier document holds."""
    keys = saved(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_document_keys(least), _KEYS).distinct(), "line_keys")
    arrays = shard_arrays(keys)
    shards = arrays.count() or 1
    copies = arrays.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    lines = keys.withColumns({"shard": F.pmod("hash", F.lit(shards)).cast("bigint"),
                              "copy": F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).cast("int")})
    both = copies.unionByName(lines, allowMissingColumns=True).drop("documents")
    met = both.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("bits").isNull())
    return met.mapInArrow(_probe, _KEYS)


def _without_lines(least: int, names: dict[str, str]):
    """Texts without the lines whose hashes come with them, and the numbers of lines before and of those that went."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, drop in zip(batch.column(names["text"]), batch.column(names["drop"])):
                if not drop.is_valid:
                    texts.append(text.as_py())
                    before.append((texts[-1] or "").count("\n") + 1)
                    dropped.append(0)
                    continue
                gone = {(x["hash"], x["mark"]) for x in drop.as_py()}
                lines = text.as_buffer().to_pybytes().split(b"\n")
                keys = [line_key(line, least) for line in lines]
                found = [k for k in set(keys) if k is not None]
                unwanted = {k for k, *h in zip(found, *(x.tolist() for x in _hashes(found))) if tuple(h) in gone}
                rest = [line for line, key in zip(lines, keys) if key not in unwanted]
                texts.append(b"\n".join(rest).decode())
                before.append(len(lines))
                dropped.append(len(lines) - len(rest))
            new = {names["text"]: pa.array(texts, pa.string()), names["n_lines"]: pa.array(before, pa.int64()),
                   names["n_dropped"]: pa.array(dropped, pa.int64())}
            columns = {c: new.pop(c, batch.column(c)) for c in batch.schema.names if c != names["drop"]} | new
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return kept


def drop_repeated_lines(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` holds.

    All lines with such a key go from a document, equal lines within one document
    stay.  Adds ``n_lines`` (before) and ``n_dropped``; existing columns of these
    names are replaced.  NULL and empty texts are one empty line and stay as they
    are, and so do rows without ``doc_id``.  Rows that repeat a ``doc_id`` count as
    one document.
    """
    names = {"text": "text", "n_lines": "n_lines", "n_dropped": "n_dropped", "drop": unused_name(docs, "drop")}
    docs = docs.drop("n_lines", "n_dropped")
    gone = repeated_lines(docs.select("doc_id", "text"), least).groupBy("doc_id").agg(
        F.collect_list(F.struct("hash", "mark")).alias(names["drop"]))
    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return docs.join(gone, "doc_id", "left").select(*docs.columns, names["drop"]).mapInArrow(_without_lines(least, names), schema)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of lines, how many went, and the digest of what stays."""
    docs = drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
