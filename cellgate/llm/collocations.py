"""Collocations: word sequences that occur far more often than their parts would suggest.

Texts are gathered into shards of a bounded number of words.  Each shard becomes an
FM-index over word numbers: the words in the order of what follows them (a
Burrows-Wheeler transform), from which every sequence is found as an interval of
rows.  Putting one word before all sequences of k words at once gives those of k+1,
and what a row holds beyond its sequence gives those that go on to the right.

Sequences are counted in rounds, and Spark sums each round over all shards: words
before any index is built, then sequences of two words, then longer ones.  A sequence
cannot be more frequent than its parts, so each round leaves out what holds a part
that is too rare.  A bit map of fixed size says which parts are frequent; where it
errs, it lets a rare one pass, and the sums still tell.  In the end one shard that holds
a frequent sequence spells it out and names its parts, whose totals are joined.  No
task needs the vocabulary or the counts of the whole corpus.

Sequences are told apart by 64-bit hashes; among 10**9 distinct ones, the chance that
any two share one is three in a hundred.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgate.llm.columns import read_documents
from cellgate.llm.graph import saved
from cellgate.llm.words import mix

#: Longest sequence, in words.
LONGEST = 4
#: Occurrences that make a sequence a candidate.
LEAST_COUNT = 30
#: Percentage of a sequence's occurrences within one longer candidate that makes it redundant.
COVERED = 80
#: Sequences returned for each language.
TOP = 2000
#: Words in one index, about; it takes up to 4 bytes a word.
SHARD_WORDS = 300_000
#: Bits of the map of frequent parts (4 MB).
MAP_BITS = 2**25
#: Distinct words that a task counts before it passes them on.
_COUNTED = 100_000
#: Language of rows that have none.
NO_LANGUAGE = "und"

# Bytes that no UTF-8 text holds: the end of a piece, and what parts language and word.
_BREAK, _SIDE = b"\xff", b"\xfe"
_PIECES = bytes(0xFF if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

_INDEX = "words binary, vocabulary binary, sizes map<string,bigint>"
_COUNTS = "shard bigint, length int, sequence bigint, n bigint"
_SPELLED = "sequence bigint, lang string, phrase string, parts array<struct<left:bigint,right:bigint>>"


class FrequentParts:
    """A bit map of sequence hashes, the same on every machine."""

    def __init__(self, sequences: DataFrame):
        """``sequences(sequence)`` holds the hashes; at most MAP_BITS bits come to the driver."""
        bit = F.pmod("sequence", F.lit(MAP_BITS))
        groups = sequences.select(F.floor(bit / 32).alias("at"), F.expr(f"shiftleft(1L, cast(pmod(sequence, {MAP_BITS}) % 32 AS int))").alias("bit"))
        found = groups.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        bits = np.zeros(MAP_BITS // 32, "uint32")
        bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        self.bits = sequences.sparkSession.sparkContext.broadcast(bits)

    def hold(self, keys: np.ndarray) -> np.ndarray:
        at = (keys.view("int64") % MAP_BITS).astype("uint32")
        return (self.bits.value[at >> 5] >> (at & np.uint32(31))) & np.uint32(1) == 1

    def holds(self, key: int) -> bool:
        at = key % MAP_BITS
        return int(self.bits.value[at >> 5]) >> (at & 31) & 1 == 1


def _keys(entries: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(e) for e in entries], "uint64")


def _words(text: pa.Scalar) -> list[bytes]:
    """The words of a text, with an end word between pieces and at the end."""
    return [*text.as_buffer().to_pybytes().translate(_PIECES).replace(_BREAK, b" \xff ").split(), _BREAK]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def totals() -> pa.RecordBatch:
        entries = [lang.encode() + _SIDE + w for lang, own in counts.items() for w in own]
        n = [n for own in counts.values() for n in own.values()]
        return pa.RecordBatch.from_arrays([pa.array(_keys(entries).view("int64")), pa.array(n, pa.int64())], ["sequence", "n"])

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            counts[lang].update(_words(text))
            if sum(map(len, counts.values())) > _COUNTED:
                yield totals()
                counts.clear()
    yield totals()


class _Numbers(dict):
    """A number for each frequent word of one language, given when it is first seen; the others count as ends."""

    def __init__(self, lang: str, frequent: FrequentParts, entries: list[bytes]):
        super().__init__({_BREAK: 0})
        self.side, self.frequent, self.entries = lang.encode() + _SIDE, frequent, entries

    def __missing__(self, word: bytes) -> int:
        entry = self.side + word
        self[word] = number = len(self.entries) if self.frequent.holds(xxhash.xxh3_64_intdigest(entry)) else 0
        if number:
            self.entries.append(entry)
        return number


def _transform(words: np.ndarray) -> np.ndarray:
    """Each word before the LONGEST words that follow it, in the order of these; the text is taken as a ring."""
    rank, reach = words.astype("int64"), 1
    while reach < LONGEST:
        pair = rank * (int(rank.max()) + 1) + np.roll(rank, -reach)
        order = np.argsort(pair, kind="stable")
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
        reach *= 2
    return words[order - 1]


def _index_shards(frequent: FrequentParts):
    """Indexes of the texts of a task; each holds about SHARD_WORDS words."""
    def fresh():
        return {}, [b""], [np.zeros(1, "int32")], {}

    def index(numbers, entries, parts, sizes) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        ids = ids[(ids > 0) | (np.roll(ids, 1) > 0)]  # one end word is enough
        words = _transform(ids if len(ids) else np.zeros(1, "int32")).astype(np.min_scalar_type(len(entries)))
        values = [words.tobytes(), _BREAK.join(entries), list(sizes.items())]
        types = [pa.binary(), pa.binary(), pa.map_(pa.string(), pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["words", "vocabulary", "sizes"])

    def indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, entries, parts, sizes = shard = fresh()
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                if lang not in numbers:
                    numbers[lang] = _Numbers(lang, frequent, entries)
                words = _words(text)
                parts.append(np.fromiter(map(numbers[lang].__getitem__, words), "int32", len(words)))
                sizes[lang] = sizes.get(lang, 0) + len(words) - words.count(_BREAK)
                if sum(sizes.values()) >= SHARD_WORDS:
                    yield index(*shard)
                    numbers, entries, parts, sizes = shard = fresh()
        if sizes:
            yield index(*shard)

    return indexes


class _Index:
    """One shard's sequences of up to ``longest`` words as intervals of rows.

    ``interval[k]`` is the number of each row's interval for its first k words,
    ``start[k]`` the first row of each and ``key[k]`` its hash.
    """

    def __init__(self, words: bytes, vocabulary: bytes, longest: int):
        self.entries = vocabulary.split(_BREAK)
        before = np.frombuffer(words, np.min_scalar_type(len(self.entries)))
        self.after = np.argsort(before, kind="stable").astype("int32")  # the row of the same text from its second word on
        self.first = before[self.after]
        keys = _keys(self.entries)
        new = np.diff(self.first.astype("int32"), prepend=-1) != 0
        self.interval, self.start, self.key = [None], [None], [None]
        for k in range(1, longest + 1):
            if k > 1:  # one word before each sequence of k-1 words
                rest = self.interval[-1][self.after]
                new = new | (np.diff(rest, prepend=-1) != 0)
            start = np.flatnonzero(new).astype("int32")
            key = keys[self.first[start]]
            self.key.append(key if k == 1 else mix(key + mix(self.key[-1][rest[start]], k)))
            self.interval.append(np.cumsum(new, dtype="int32") - 1)
            self.start.append(start)

    def parts(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each sequence of k words, the intervals of its first and of its last k-1 words."""
        shorter = self.interval[k - 1]
        return shorter[self.start[k]], shorter[self.after[self.start[k]]]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {c: batch.column(c)[i] for c in batch.schema.names}


def _count_sequences(lengths: tuple[int, ...], pairs: FrequentParts | None = None):
    """How often each shard holds its sequences of some lengths whose pairs of words can all be frequent."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            index = _Index(row["words"].as_py(), row["vocabulary"].as_py(), max(lengths))
            for k in range(1, max(lengths) + 1):
                if k == 1:
                    wanted = index.first[index.start[1]] > 0  # no sequence holds an end word
                else:
                    head, tail = index.parts(k)
                    wanted = wanted[head] & wanted[tail]
                if k == 2 and pairs:
                    wanted &= pairs.hold(index.key[2])
                if k in lengths:
                    n = np.diff(np.append(index.start[k], len(index.first)))[wanted]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(n), row["shard"].as_py())), pa.array(np.full(len(n), k, "int32")),
                        pa.array(index.key[k][wanted].view("int64")), pa.array(n.astype("int64"))], ["shard", "length", "sequence", "n"])

    return counts


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language, text and parts of the sequences that each shard speaks for; parts are given for every cut."""
    for row in _rows(batches):
        index = _Index(row["words"].as_py(), row["vocabulary"].as_py(), LONGEST)
        spoken = row["spoken"].values.to_numpy().view("uint64")
        for k in range(2, LONGEST + 1):
            own = np.flatnonzero(np.isin(index.key[k], spoken))
            at = [index.start[k][own]]
            for _ in range(k - 1):
                at.append(index.after[at[-1]])
            words = [[index.entries[w].split(_SIDE) for w in index.first[rows]] for rows in at]
            parts = [(index.key[c][index.interval[c][at[0]]], index.key[k - c][index.interval[k - c][at[c]]]) for c in range(1, k)]
            both = pa.StructArray.from_arrays([pa.array(np.stack([p[i] for p in parts], 1).ravel().view("int64")) for i in (0, 1)], ["left", "right"])
            yield pa.RecordBatch.from_arrays([
                pa.array(index.key[k][own].view("int64")), pa.array([side.decode() for side, _ in words[0]], pa.string()),
                pa.array([b" ".join(w for _, w in phrase).decode() for phrase in zip(*words)], pa.string()),
                pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype="int32") * (k - 1), both)], ["sequence", "lang", "phrase", "parts"])


def frequent_sequences(index: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(sequence, length, a, shard)`` of all that occur ``a`` >= ``least`` times in all shards; ``shard`` is one that holds it."""
    def totals(*counted) -> DataFrame:
        return saved(index.mapInArrow(_count_sequences(*counted), _COUNTS).groupBy("sequence").agg(
            F.min("length").alias("length"), F.sum("n").alias("a"), F.min("shard").alias("shard")).where(F.col("a") >= least), "sequences")

    short = totals((1, 2))
    return short.union(totals(tuple(range(3, LONGEST + 1)), FrequentParts(short.where("length = 2"))))


def scored_cuts(spelled: DataFrame, totals: DataFrame) -> DataFrame:
    """Every cut of every sequence, with the counts of both parts and the score."""
    def side(name: str, n: str) -> DataFrame:
        return totals.select(F.col("sequence").alias(name), F.col("a").alias(n))

    cuts = spelled.join(totals.select("sequence", "length", "a"), "sequence").select(
        "sequence", "length", "a", F.posexplode("parts").alias("cut", "part")).select("*", "part.left", "part.right").drop("part")
    counted = cuts.join(side("left", "l"), "left").join(side("right", "r"), "right")
    return counted.withColumn("score", F.expr(
        "(2000000 * cast(a AS decimal(20,0))) div (cast(l AS decimal(20,0)) + cast(r AS decimal(20,0)))"))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language of ``docs(text, lang)``.

    Words are parted by spaces and tabs and compared with ASCII capitals as small
    letters; sequences do not go across ``.,;:!?`` or line ends.  A sequence of two
    to four words that occurs ``a`` >= LEAST_COUNT times is cut where its parts,
    with ``l`` and ``r`` occurrences, make it least surprising: its score is the
    share of ``a`` in the mean of both, in millionths.  Sequences that mostly
    occur within one longer sequence are left out.  ``n`` is the number of words of
    the language.  NULL texts are empty and rows without a language count as
    NO_LANGUAGE; repeated rows count as often as they occur.  Of equal scores the
    more frequent sequence comes first, then the first in code-point order.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    words = texts.mapInArrow(_count_words, "sequence bigint, n bigint").groupBy("sequence").agg(F.sum("n").alias("n"))
    frequent = FrequentParts(words.where(F.col("n") >= LEAST_COUNT))
    index = saved(texts.mapInArrow(_index_shards(frequent), _INDEX).withColumn("shard", F.monotonically_increasing_id()), "word_index")
    sizes = index.select(F.explode("sizes").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n"))
    totals = frequent_sequences(index)
    spoken = totals.where("length > 1").groupBy("shard").agg(F.collect_list("sequence").alias("spoken"))
    spelled = saved(index.select("shard", "words", "vocabulary").join(spoken, "shard").mapInArrow(_spell, _SPELLED), "phrases")
    cuts = saved(scored_cuts(spelled, totals), "cuts")
    # The first and the last words of a longer sequence, one word less, may occur mostly within it.
    ends = cuts.where("length > 2")
    covered = ends.where(f"cut = 0 AND 100 * a >= {COVERED} * r").select("right").union(
        ends.where(f"cut = length - 2 AND 100 * a >= {COVERED} * l").select("left")).toDF("sequence")
    lowest = cuts.groupBy("sequence").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    scored = spelled.join(lowest, "sequence").join(covered, "sequence", "left_anti").select(
        "lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(read_documents(spark, folder).select("text", "lang"))
