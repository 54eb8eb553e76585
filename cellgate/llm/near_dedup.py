"""Near-duplicate texts by probability MinHash.

A text is its weighted set of five-word shingles, each weighing as often as
it occurs.  Every shingle sends arrivals of a Poisson process whose rate is
its weight to random registers, and a register keeps the shingle that arrives
first.  A shingle stops as soon as its next arrival is later than all that the
registers hold.  Two texts agree in a register with the probability Jaccard
similarity of their sets.  Registers are hashed in bands; texts that share a
band are candidates, and candidates are verified on their exact shingle sets.
Those do not count repeats, so a text that repeats a shingle also has the bands
of its plain set.  Without repeats both are the same, so all plain sets meet.

No step lists all pairs of a group.  Copies of the same text are one text.
Each band's texts are only linked to their least, which gives candidate
groups; those are compared within tasks, in blocks of a bounded size, and only
enough links to connect what belongs together leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.llm.columns import read_documents, share_library, unused_name, whole_text
from cellgate.llm.graph import saved
from cellgate.llm.words import hash_words, mix, sequences, slices
from cellgate.operators.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts with a similarity of 0.8 miss each other in all bands once in 150,000 times.
BANDS, BAND_REGISTERS = 30, 5
#: Texts compared with each other in one task.
BLOCK = 1000


def shingles(texts: list[bytes], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: hash, number of the text, and how often it occurs there."""
    hashes, starts, _, _ = hash_words(texts)
    hashes, owner = sequences(hashes, starts, words)
    _, first, weight = np.unique(hashes ^ mix(owner.astype("uint64"), 99), return_index=True, return_counts=True)
    return hashes[first], owner[first], weight


def first_arrivals(hashes: np.ndarray, owner: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle that arrives first in each register of each text."""
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, "uint64")
    time, latest, turn = np.zeros(len(hashes)), np.full(texts, np.inf), 0
    while len(hashes):
        uniform = ((mix(hashes, 2 * turn + 101) >> np.uint64(11)).astype("float64") + 0.5) / 2**53
        time = time - np.log(uniform) / weight
        alive = time < latest[owner]
        hashes, owner, weight, time = hashes[alive], owner[alive], weight[alive], time[alive]
        register = owner * registers + (mix(hashes, 2 * turn + 102) % np.uint64(registers)).astype("int64")
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = hashes[won]
        open_texts = np.unique(owner)
        latest[open_texts] = earliest.reshape(texts, registers)[open_texts].max(axis=1)
        turn += 1
    return winner.reshape(texts, registers)


def _bands(hashes: np.ndarray, owner: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """A row of BANDS keys for each text; a text without words has keys of zeros."""
    winner = first_arrivals(hashes, owner, weight, texts, BANDS * BAND_REGISTERS).reshape(texts, BANDS, BAND_REGISTERS)
    keys = np.zeros((texts, BANDS), "uint64")
    for k in range(BAND_REGISTERS):
        keys = mix(keys ^ winner[:, :, k], k)
    return mix(keys + np.arange(BANDS, dtype="uint64"), 7).view("int64")


def band_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of BANDS keys, and the number of each row's text: one row, or two for a text that repeats a shingle."""
    hashes, owner, weight = shingles(texts)
    repeating = np.unique(owner[weight > 1])
    own = np.isin(owner, repeating)
    plain = _bands(hashes[own], np.searchsorted(repeating, owner[own]), np.ones(int(own.sum())), len(repeating))
    of = np.concatenate([np.arange(len(texts)), repeating])
    order = np.argsort(of, kind="stable")
    return np.concatenate([_bands(hashes, owner, weight, len(texts)), plain])[order], of[order]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in slices(batch.column(1)):
            keys, of = band_keys(part)
            starts = BANDS * np.searchsorted(of, np.arange(len(part) + 1))
            lists = pa.ListArray.from_arrays(pa.array(starts.astype("int32")), pa.array(keys.ravel()))
            digests = pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in part], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), digests, lists], ["doc_id", "digest", "bands"])
            at += len(part)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in slices(batch.column(0)):
            hashes, owner, _ = shingles(part)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(1, len(part)))
            sets = pa.array([s.tobytes() for s in np.split(hashes[order], cuts)], pa.binary())
            yield pa.RecordBatch.from_arrays([sets, *[c.slice(at, len(part)) for c in batch.columns[1:]]], ["shingles", *batch.schema.names[1:]])
            at += len(part)


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the shingle sets have a Jaccard similarity of at least ``threshold``, as a square matrix."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = seen[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), "float32")
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        held = np.zeros((n, min(2048, int(column[-1]) + 1 - low)), "float32")
        held[row[a:b], column[a:b] - low] = 1
        both += held @ held.T
    return both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-6


def _joined(ids: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects, one for each text but the first of a group."""
    links, left = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if left[root]:
            left[root], reached = False, np.array([root])
            while len(reached):
                reached = np.flatnonzero(near[reached].any(axis=0) & left)
                left[reached] = False
                links += [(int(ids[i]), int(ids[root])) for i in reached]
    return links


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` for every document; the least id of a group names its class.

    Texts belong together if a chain of texts, each with a Jaccard similarity
    of at least ``similarity`` to the next, connects them.  NULL, empty and
    blank texts have no words and form one class.  Rows with the same id count
    as one document.
    """
    share_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    signed = saved(texts.mapInArrow(_signed, "doc_id bigint, digest binary, bands array<bigint>"), "signed")
    # A copy's bands equal its original's, so any of them serves.
    originals = saved(signed.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("o")).select("digest", "o.*"), "originals")

    keys = originals.select(F.explode("bands").alias("band"), "doc_id")
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = saved(components(keys.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))), "candidates")

    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    members = candidates.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "n")
    # The members grow with the corpus: merging sorted sides is the join for any size.
    sets = (texts.hint("merge").join(members, "doc_id").select("text", "doc_id", "component", "n")
            .mapInArrow(_shingle_sets, "shingles binary, doc_id bigint, component bigint, n bigint"))
    links = _verified(sets, similarity)
    classes = components(links)

    merged = (originals.select("digest", "doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
              .select("digest", F.coalesce("component", "doc_id").alias("class_id")))
    # `digest` has one row in `merged`, so many copies of one text only lengthen one side.
    return signed.select("doc_id", "digest").join(merged, "digest").select("doc_id", "class_id")


def _verified(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect the similar texts of each candidate group.

    A group of more than BLOCK texts is cut into blocks, and every two blocks
    meet in one task; small groups share tasks.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (sets.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(4096))).otherwise(F.col("component")))
             .select("task", (F.col("blocks") > 1).alias("large"), F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "component", "doc_id", "shingles"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, own in rows.groupby("component"):
            if len(own) > 1:
                near = similar([np.frombuffer(s, "uint64") for s in own["shingles"]], similarity)
                links += _joined(own["doc_id"].to_numpy(), near)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("task", "large", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document among near duplicates."""
    return near_duplicates(read_documents(spark, folder))


def near_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near duplicates: of each class, the one with the least id."""
    mark = unused_name(docs, "class_id")
    copies = near_duplicates(docs).where("doc_id <> class_id").select(F.col("doc_id").alias(mark))
    return docs.hint("merge").join(copies, docs["doc_id"] == copies[mark], "left_anti")
