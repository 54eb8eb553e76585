"""Spelling variants: words that are one letter away from a far more frequent word.

Two words can only differ by one inserted, deleted or replaced letter if the
counts of their letters do not differ by more than a squared distance of two.
These distances come from matrix products.  To compare few pairs, words are dealt
into blocks by their number of letters of each of a few classes.  One edit changes
these numbers in few ways, so a word meets its own block and the blocks that an
edit leads to, among words of its length and of one letter less.  Pairs that are
close enough are compared letter by letter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgate.llm.graph import saved
from cellgate.llm.words import mix

#: Words have at least so many letters and occurrences.
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its right form is.
MARGIN = 10

#: Distinct words that a task counts before it passes them on.
_COUNTED = 150_000
#: Distances, or letters of pairs, that are worked on together.
_TOGETHER = 4_000_000

# Words are kept as Latin-1, where every letter is one byte.  Anything else separates words.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 0xC0 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
# Letters of similar frequency take turns among the classes.
_COMMON = b"etaoinshrdlcumwfgypbvkjxqz"
_RANK = np.array([_COMMON.index(c) if c in _COMMON else c for c in range(256)])
# Counts of the letters a to z, and of the others in six groups.
_COLUMNS = 32
_COLUMN = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])

_BLOCKED = "block bigint, length int, role int, word binary, n bigint"
_NEAR = "word binary, n_near bigint, form binary, form_n bigint"


def _count(least: int):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for texts in batches:
            for text in texts.column(0).drop_null():
                words = text.as_py().encode("latin-1", "replace").translate(_LETTERS).split()
                seen.update([w for w in words if len(w) >= least])
                if len(seen) > _COUNTED:
                    yield batch()
                    seen.clear()
        yield batch()

    return counts


def count_words(docs: DataFrame, column: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """``(word, n)``: words of ``least`` letters (a-z, U+00C0 to U+00FF) or more, as Latin-1, and their occurrences."""
    return docs.select(column).mapInArrow(_count(least), "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _deal(classes: int, least: int):
    """Each word in its own block (role 0) and in those that one edit leads to (1: replaced letter, 2: deleted letter)."""
    weight = mix(np.arange(classes, dtype="uint64"))
    moves = [(i, weight[j:j + 1] - weight[i:i + 1]) for i, j in combinations(range(classes), 2)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column("word"), batch.column("n").to_numpy()
            letters, lengths = _letters(words)
            owner = np.repeat(np.arange(len(n)), lengths)
            counts = np.bincount(owner * classes + _RANK[letters] % classes, minlength=len(n) * classes).reshape(-1, classes)
            own = (counts.astype("uint64") * weight).sum(1, dtype="uint64")
            parts = [(np.arange(len(n)), own, lengths, 0)]
            for i, change in moves:
                some = np.flatnonzero(counts[:, i])
                parts.append((some, own[some] + change, lengths[some], 1))
            for i in range(classes):
                some = np.flatnonzero((counts[:, i] > 0) & (lengths > least))
                parts.append((some, own[some] - weight[i], lengths[some] - 1, 2))
            for rows, block, length, role in parts:
                yield pa.RecordBatch.from_arrays([
                    pa.array(block.view("int64")), pa.array(length.astype("int32")), pa.array(np.full(len(rows), role, "int32")),
                    words.take(pa.array(rows)), pa.array(n[rows])], ["block", "length", "role", "word", "n"])

    return deal


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words in a row, and their lengths."""
    offsets = np.frombuffer(words.buffers()[1], "int32")[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", "uint8")
    return data[offsets[0]:offsets[-1]], np.diff(offsets)


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(1) == 1


def _one_deleted(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The longer words without one letter are the shorter ones."""
    size = shorter.shape[1]
    head, tail = longer[:, :-1] != shorter, longer[:, 1:] != shorter
    equal_head = np.where(head.any(1), head.argmax(1), size)
    equal_tail = np.where(tail.any(1), tail[:, ::-1].argmax(1), size)
    return equal_head + equal_tail >= size


def _close_pairs(counts: np.ndarray, base: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``counts``, each with one of the first ``base`` rows, whose squared distance is at most two.

    It is zero for words of the same letters, and for rare letters of one group.
    """
    norms = np.einsum("ij,ij->i", counts, counts)
    step = max(1, _TOGETHER // base)
    for start in range(0, len(counts), step):
        block = slice(start, start + step)
        distance = norms[block, None] + norms[None, :base] - 2 * (counts[block] @ counts[:base].T)
        i, j = np.nonzero(distance < 2.5)
        later = (i + start >= base) | (i + start > j)  # two words of the base meet once
        yield i[later] + start, j[later]


def _pairs_of_block(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of near words within one block, its rows sorted by role."""
    base, same, _ = np.bincount(table.column("role").to_numpy(), minlength=3)
    letters, lengths = _letters(table.column("word").combine_chunks())
    owner = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(owner * _COLUMNS + _COLUMN[letters], minlength=len(lengths) * _COLUMNS).reshape(-1, _COLUMNS).astype("float32")
    split = (base + same) * length
    equal, longer = letters[:split].reshape(-1, length), letters[split:].reshape(-1, length + 1)
    found = [np.zeros((2, 0), "int64")]
    for i, j in _close_pairs(counts, base):
        step = max(1, _TOGETHER // length)
        for start in range(0, len(i), step):
            a, b = i[start:start + step], j[start:start + step]
            near = np.zeros(len(a), bool)
            short = a < base + same
            near[short] = _one_replaced(equal[a[short]], equal[b[short]])
            near[~short] = _one_deleted(longer[a[~short] - base - same], equal[b[~short]])
            found.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(found, axis=1))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a block, its near words there: how many, and the most frequent ones.

    Rows come sorted by block, length and role.
    """
    def answer(table: pa.Table) -> pa.RecordBatch:
        block, length = table.column("block").to_numpy(), table.column("length").to_numpy()
        role, n = table.column("role").to_numpy(), table.column("n").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(block) != 0) | (np.diff(length) != 0)]))
        ends = np.append(starts[1:], len(block))
        pairs = [np.zeros((2, 0), "int64")]
        for k in np.flatnonzero((role[starts] == 0) & (ends - starts > 1)):  # words that nobody visits are quickly passed
            pairs.append(starts[k] + np.stack(_pairs_of_block(table.slice(starts[k], ends[k] - starts[k]), int(length[starts[k]]))))
        a, b = np.concatenate(pairs, axis=1)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((-n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        size = np.diff(np.append(first, len(a)))
        counted = np.zeros(len(a), "int64")
        counted[first] = size
        best = n[b] == np.repeat(n[b[first]], size)
        words = table.column("word").combine_chunks()
        return pa.RecordBatch.from_arrays([
            words.take(pa.array(a[best])), pa.array(counted[best]), words.take(pa.array(b[best])), pa.array(n[b[best]]),
        ], ["word", "n_near", "form", "form_n"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if len(batch) == 0 or sum(map(len, waiting)) < 50_000:
            continue
        table = pa.Table.from_batches(waiting)
        block, length = table.column("block").to_numpy(), table.column("length").to_numpy()
        last = np.flatnonzero((block != block[-1]) | (length != length[-1]))
        if len(last):  # the last block may go on in the next batch
            yield answer(table.slice(0, last[-1] + 1))
            waiting = table.slice(last[-1] + 1).to_batches()
    if waiting and sum(map(len, waiting)):
        yield answer(pa.Table.from_batches(waiting))


def near_words(words: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``(word, n_near, form, form_n)`` for the words of ``words(word, n)`` that have near words.

    ``n_near`` counts them; ``form`` is the most frequent one, of equally frequent
    ones the first in code-point order.
    """
    # Each further class makes blocks several times smaller, as more words need.
    classes = max(3, round(math.log10(words.count() + 1)))
    dealt = words.mapInArrow(_deal(classes, least), _BLOCKED)
    near = dealt.repartition("block", "length").sortWithinPartitions("block", "length", "role").mapInArrow(_near, _NEAR)
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("k"), "form")).alias("b"))
    return best.select("word", "n_near", F.col("b.form").alias("form"), (-F.col("b.k")).alias("form_n"))


def final_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links of ``forms(word, form, n)`` lead to in the end.

    A form is at least MARGIN times as frequent as the word, so the greatest ``n``
    bounds the length of a chain.  Each round doubles how far a word sees.
    """
    links = saved(forms.select("word", F.col("form").alias("root")), "forms")
    steps = math.log(max(forms.agg(F.max("n")).first()[0] or 1, 1), MARGIN) + 2
    for _ in range(math.ceil(math.log2(steps))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return links


def spelling_variants(docs: DataFrame, column: str = "text") -> DataFrame:
    """The words of all texts, each with its right form if it looks like a slip.

    Words are runs of the letters a-z (capitals count as small) and U+00C0 to
    U+00FF, with at least LEAST_LETTERS letters and LEAST_COUNT occurrences.
    Returns ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent
    word one edit away, if it occurs at least MARGIN times as often, and ``root``
    is reached by following forms (the word itself if it has none).  NULL and empty
    texts hold no words; repeated rows count as often as they occur.
    """
    words = saved(count_words(docs, column).where(F.col("n") >= LEAST_COUNT), "words")
    near = near_words(words)
    slip = F.col("form_n") >= MARGIN * F.col("n")
    judged = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(slip, F.col("form")).alias("form"), F.when(slip, F.col("form_n")).alias("form_n")), "near_words")
    roots = final_forms(judged.where("form IS NOT NULL"))

    def text(name: str) -> Column:
        return F.decode(name, "ISO-8859-1").alias(name)

    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).select(
        text("word"), text("form"), text("root"), "n", "n_near", "form_n")
