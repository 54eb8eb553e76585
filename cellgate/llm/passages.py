"""Repeated passages by a sparse, sorted suffix array.

Only suffixes that start at content-selected positions are kept: of every
window of word sequences, the one with the least hash.  Two copies of a
passage of MIN_WORDS select the same position, whatever surrounds them.
Suffixes whose first words occur in no other document are dropped.  The others
are dealt by their first words, so that those that begin alike meet, and sorted
by what follows and then by what precedes them.  Equal neighbours count as one
from there on, however many documents hold them.  Where two different ones
begin alike, they are compared and the match is extended to the right and to
the left.  Where more do, the best partner may be no neighbour: there, the runs
of MIN_WORDS words around the seed are compared instead, each with its first
holder.  The union of a document's matches is what it repeats; the first
document with a passage never counts as a repeat.

Beginnings that very many documents share are split over several groups, which
afterwards compare what only one document of the group holds.  Suffixes travel
packed, one row for all that go from one task to the same group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgate.llm.columns import read_documents, share_library, unused_name, whole_text
from cellgate.llm.graph import saved
from cellgate.llm.words import hash_words, mix, sequences, slices

#: Passages from this length on are found.
MIN_WORDS = 50
#: Words that a kept suffix is selected by.
SEED = 16
#: Word sequences of which one is selected, so that every MIN_WORDS words hold one.
WINDOW = MIN_WORDS - SEED + 1
#: Words compared on either side of the seed; longer matches continue at the next suffix.
REACH = MIN_WORDS - SEED
#: Words of a suffix with its surroundings.
WIDTH = REACH + SEED + REACH
#: Suffixes compared in one group, about; a beginning that more of them share is split.
GROUP_SUFFIXES = 50_000


def select_suffixes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the selected words, and the hash of the SEED words from there."""
    none = np.zeros(0, "int64"), np.zeros(0, "uint64")
    if len(words) < MIN_WORDS:
        return none
    seeds = np.full(len(words), 2**64 - 1, "uint64")
    count = np.diff(starts)
    owner = np.repeat(np.arange(len(count)), count)
    left = starts[1:][owner] - np.arange(len(words))
    hashes, of = sequences(words, starts, SEED)
    seeds[left >= SEED] = hashes[count[of] >= SEED]
    windows = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW)
    picked = windows.argmin(axis=1) + np.arange(len(windows))
    picked = np.unique(picked[left[:len(windows)] >= MIN_WORDS])
    # Deep inside one word said again and again all surroundings are equal: one suffix every REACH words covers them.
    change = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1], [True]]))
    run = np.searchsorted(change, picked, side="right") - 1
    into = picked - change[run]
    picked = picked[(into < REACH) | (change[run + 1] - 1 - picked <= REACH) | (into % REACH == 0)]
    return picked, seeds[picked]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in slices(batch.column(1)):
            words, starts, _, _ = hash_words(part)
            picked, seeds = select_suffixes(words, starts)
            owner = np.searchsorted(starts, picked, side="right") - 1
            ids = batch.column(0).slice(at, len(part)).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(ids[owner], pa.int64()), pa.array((picked - starts[owner]).astype("int32")),
                                              pa.array(seeds.view("int64"))], ["doc_id", "place", "seed"])
            at += len(part)


def _packed(name: str, group: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each distinct ``group``, with lists of what ``columns`` hold for it; rows of a matrix become bytes."""
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    bounds = np.append(first, len(group))
    out = {name: pa.array(groups, pa.int64())}
    for column, values in columns.items():
        if values.ndim == 2:
            out[column] = pa.array([values[order[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        else:
            out[column] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[order].astype("int64")))
    return pa.table(out)


def _flat(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


_SURROUNDINGS = "cell bigint, around binary, doc_id array<bigint>, place array<bigint>"


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each kept suffix with REACH words before and after its seed: hashes of four bytes each, 0 outside the text."""
    for batch in batches:
        at = 0
        for part in slices(batch.column(0)):
            kept = batch.column(2).slice(at, len(part))
            words, starts, _, _ = hash_words(part)
            short = np.append(np.maximum((words >> np.uint64(32)).astype("uint32"), 1), 0).astype(">u4")
            owner = np.repeat(np.arange(len(part)), kept.value_lengths().to_numpy(zero_copy_only=False))
            place, cell = (kept.flatten().field(i).to_numpy() for i in (0, 1))
            ids = batch.column(1).slice(at, len(part)).to_numpy(zero_copy_only=False)
            for low in range(0, len(place), GROUP_SUFFIXES):
                cut = slice(low, low + GROUP_SUFFIXES)
                own = owner[cut]
                index = (starts[own] + place[cut])[:, None] - REACH + np.arange(WIDTH)
                around = short[np.where((index >= starts[own][:, None]) & (index < starts[own + 1][:, None]), index, len(words))]
                yield from _packed("cell", cell[cut], {"around": around, "doc_id": ids[own], "place": place[cut]}).to_batches()
            at += len(part)


class _Sorted:
    """The suffixes of a group in order, where ``first`` begins each class of equal ones and ``low`` is its first document."""

    def __init__(self, rows: pa.Table):
        around = np.frombuffer(b"".join(rows["around"].to_pylist()), ">u4").reshape(-1, WIDTH)
        # With two texts under one doc_id, a place may lie outside one of them.
        whole = np.flatnonzero((around[:, REACH:REACH + SEED] != 0).all(axis=1))
        around = around[whole]
        key = np.concatenate([around[:, REACH:], around[:, REACH - 1::-1]], axis=1).astype(">u4").view(f"S{4 * WIDTH}").ravel()
        order = np.argsort(key, kind="stable")
        key = key[order]
        self.doc, self.place = (_flat(rows, c)[whole][order] for c in ("doc_id", "place"))
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        self.first, self.of = np.flatnonzero(new), np.cumsum(new) - 1
        self.around = around[order[self.first]]
        self.low = np.minimum.reduceat(self.doc, self.first) if len(key) else self.doc

    def runs(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each run of MIN_WORDS words in the surroundings of ``classes``: its hash, its class, and its start in them."""
        around = self.around[classes]
        total, outside = np.zeros((len(classes), WIDTH + 1), "uint64"), np.zeros((len(classes), WIDTH + 1), "int64")
        np.cumsum(mix(around.astype("uint64")) * _POWERS[:WIDTH], axis=1, out=total[:, 1:])
        np.cumsum(around == 0, axis=1, out=outside[:, 1:])
        row, start = np.nonzero(outside[:, MIN_WORDS:] == outside[:, :-MIN_WORDS])
        # The same words give the same hash wherever they start.
        return mix((total[row, start + MIN_WORDS] - total[row, start]) * _POWERS[WIDTH - start]), classes[row], start

    def holders(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes of each class that its first document holds, and for each the index into ``classes``."""
        own = np.flatnonzero(self.doc == self.low[self.of])
        begin, end = (np.searchsorted(self.of[own], classes, side=s) for s in ("left", "right"))
        which = np.repeat(np.arange(len(classes)), end - begin)
        return own[np.arange(len(which)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[which]], which


_POWERS = np.concatenate([np.ones(1, "uint64"), np.cumprod(np.full(WIDTH, 0x9E3779B97F4A7C15, "uint64"))])


def _least(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each element, the least of the ``values`` with the same key."""
    distinct, at = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), np.iinfo("int64").max)
    np.minimum.at(least, at, values)
    return least[at]


_FOUND = "bucket bigint, doc_id array<bigint>, start_word array<bigint>, end_word array<bigint>, source_doc_id array<bigint>"


def _found(parts: list[tuple[np.ndarray, ...]], buckets: int) -> pa.Table:
    doc, start, end, source = (np.concatenate(c) for c in zip(*parts))
    bucket = mix(doc.astype("int64").view("uint64")) % np.uint64(buckets)
    return _packed("bucket", bucket.astype("int64"), {"doc_id": doc, "start_word": start, "end_word": end, "source_doc_id": source})


def _matches(rows: pa.Table, buckets: int) -> pa.Table:
    """What the documents of one group repeat from earlier ones of the group."""
    s = _Sorted(rows)
    # All but the first holder of equal surroundings repeat the whole of them.
    before, after = ((s.around[:, side] != 0).sum(axis=1) for side in (slice(0, REACH), slice(REACH + SEED, WIDTH)))
    later = np.flatnonzero((s.doc > s.low[s.of]) & (before + after >= REACH)[s.of])
    of = s.of[later]
    parts = [(s.doc[later], s.place[later] - before[of], s.place[later] + SEED + after[of], s.low[of])]

    seeds = s.around[:, REACH:REACH + SEED]
    group = np.cumsum(np.concatenate([np.zeros(min(len(seeds), 1), bool), (seeds[1:] != seeds[:-1]).any(axis=1)]))
    size = np.bincount(group)[group] if len(group) else group
    one = np.flatnonzero(size == 2)[::2]
    same = (s.around[one] == s.around[one + 1]) & (s.around[one] != 0)
    left, right = (np.where(x.all(axis=1), REACH, x.argmin(axis=1)) for x in (same[:, REACH - 1::-1], same[:, REACH + SEED:]))
    hit = (left + right >= REACH) & (s.low[one] != s.low[one + 1])
    one, left, right = one[hit], left[hit], right[hit]
    at, which = s.holders(np.where(s.low[one] > s.low[one + 1], one, one + 1))
    parts.append((s.doc[at], s.place[at] - left[which], s.place[at] + SEED + right[which], np.minimum(s.low[one], s.low[one + 1])[which]))

    run, own, start = s.runs(np.flatnonzero(size > 2))
    source = _least(run, s.low[own])
    hit = source < s.low[own]
    own, start, source = own[hit], start[hit], source[hit]
    # All runs around one seed overlap, so those with the same first holder are one match.
    order = np.lexsort((start, source, own))
    own, start, source = own[order], start[order], source[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(own), 1), bool), (own[1:] != own[:-1]) | (source[1:] != source[:-1])]))
    last = np.append(new, len(own))[1:] - 1
    at, which = s.holders(own[new])
    parts.append((s.doc[at], s.place[at] - REACH + start[new][which], s.place[at] - REACH + start[last][which] + MIN_WORDS, source[new][which]))
    return _found(parts, buckets)


_RUNS = "part bigint, run array<bigint>, doc_id array<bigint>, start_word array<bigint>"


def _first_runs(rows: pa.Table, buckets: int) -> pa.Table:
    """Each run of MIN_WORDS words in one of several groups that share a beginning, with its first document there."""
    s = _Sorted(rows)
    run, own, start = s.runs(np.arange(len(s.first)))
    first = s.low[own] == _least(run, s.low[own])
    run, own, start = run[first], own[first], start[first]
    at, which = s.holders(own)
    part = (run[which] % np.uint64(buckets)).astype("int64")
    return _packed("part", part, {"run": run[which].view("int64"), "doc_id": s.doc[at], "start_word": s.place[at] - REACH + start[which]})


def _across(rows: pa.Table, buckets: int) -> pa.Table:
    """What the first holders of the groups repeat from those of other groups."""
    run, doc, start = (_flat(rows, c) for c in ("run", "doc_id", "start_word"))
    source = _least(run, doc)
    hit = source < doc
    return _found([(doc[hit], start[hit], start[hit] + MIN_WORDS, source[hit])], buckets)


def _union(rows: pa.Table) -> pa.Table:
    """The matches of some documents, where those that touch are one passage."""
    doc, start, end, source = (_flat(rows, c) for c in ("doc_id", "start_word", "end_word", "source_doc_id"))
    order = np.lexsort((end, start, doc))
    doc, start, end, source = doc[order], start[order], end[order], source[order]
    new_doc = np.ones(len(doc), bool)
    new_doc[1:] = doc[1:] != doc[:-1]
    # Ends of later documents count as greater, so one running maximum serves all.
    lift = np.cumsum(new_doc) << 36
    reached = np.maximum.accumulate(end + lift)
    new = new_doc.copy()
    new[1:] |= start[1:] + lift[1:] > reached[:-1]
    first, part = np.flatnonzero(new), np.cumsum(new) - 1
    longest = np.lexsort((source, start - end, part))[first]
    out = {"doc_id": doc[first], "start_word": start[first], "end_word": np.maximum.reduceat(end, first) if len(end) else end}
    out["words"] = out["end_word"] - out["start_word"]
    kinds = {"doc_id": "int64", "start_word": "int32", "end_word": "int32", "words": "int32"}
    return pa.table({c: pa.array(v.astype(kinds[c])) for c, v in out.items()} | {"source_doc_id": pa.array(source[longest])})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of MIN_WORDS or more words that an earlier document holds too.

    One row per passage: ``doc_id``, ``start_word`` and ``end_word`` (words
    counted from 0, end exclusive), ``words``, and ``source_doc_id``, an
    earlier document with its longest part.  Words are separated by white
    space and ASCII capitals count as small.  NULL and short texts repeat
    nothing; a passage repeated only within one document is no repeat.  Rows
    with one ``doc_id`` count as one document, and rows without take no part.
    An empty table gives an empty result.
    """
    share_library(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    suffixes = saved(texts.mapInArrow(_suffixes, "doc_id bigint, place int, seed bigint"), "suffixes")
    # Counted and written first, so that the join can split the suffixes of a very common passage.
    shared = saved(suffixes.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
                   .where("low < high").select("seed", "n"), "seeds")
    groups = (shared.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES + 1
    # The groups of a beginning that is split have numbers below 0.
    split = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / GROUP_SUFFIXES))
    cell = F.when(F.col("n") <= GROUP_SUFFIXES, F.pmod(F.xxhash64("seed"), F.lit(groups))).otherwise(-1 - F.pmod(F.xxhash64("seed", split), F.lit(groups)))
    kept = suffixes.join(shared, "seed").groupBy("doc_id").agg(F.collect_set(F.struct("place", cell.alias("cell"))).alias("kept"))
    around = saved(texts.hint("merge").join(kept, "doc_id").select("text", "doc_id", "kept").mapInArrow(_surroundings, _SURROUNDINGS), "surroundings")

    found = around.groupBy("cell").applyInArrow(lambda rows: _matches(rows, groups), _FOUND)
    if not shared.where(F.col("n") > GROUP_SUFFIXES).isEmpty():
        parts = 8 * groups
        runs = around.where("cell < 0").groupBy("cell").applyInArrow(lambda rows: _first_runs(rows, parts), _RUNS)
        found = found.union(runs.groupBy("part").applyInArrow(lambda rows: _across(rows, groups), _FOUND))
    return found.groupBy("bucket").applyInArrow(_union, "doc_id bigint, start_word int, end_word int, words int, source_doc_id bigint")


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out, at = [], 0
    for part in slices(texts):
        _, starts, first, end = hash_words(part)
        for i, text in enumerate(part):
            cuts = spans[at + i].as_py()
            if not texts[at + i].is_valid or not cuts:
                out.append(texts[at + i].as_py())
                continue
            kept, done = [], 0
            for cut in sorted(cuts, key=lambda c: c["start_word"]):
                kept.append(text[done:first[starts[i] + cut["start_word"]]])
                done = end[starts[i] + cut["end_word"] - 1]
            out.append(b"".join([*kept, text[done:]]).decode())
        at += len(part)
    return pa.array(out, pa.string())


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages taken out of ``text``; documents stay, even if little remains."""
    spans, own = unused_name(docs, "spans"), unused_name(docs, "own_id")
    grouped = passages.groupBy(F.col("doc_id").alias(own)).agg(F.collect_list(F.struct("start_word", "end_word")).alias(spans))
    joined = docs.hint("merge").join(grouped, docs["doc_id"] == grouped[own], "left")
    return joined.withColumn("text", _without("text", spans)).drop(spans, own)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents repeat from earlier ones."""
    return repeated_passages(read_documents(spark, folder))


def passage_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; a changed text gets a new length."""
    cut = cut_passages(docs, repeated_passages(docs))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.select(*docs.columns)
