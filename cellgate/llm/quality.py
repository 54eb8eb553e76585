"""A text quality classifier made of sparse rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root becomes a rule, a conjunction of thresholds; a logistic model with an L1
penalty keeps the few rules that matter and weighs them.  The weighted rules
are compiled into one Spark column expression over the statistics, so scoring
needs no model object and can be read and reviewed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgate.llm.columns import read_documents, read_table, share_library, unused_name, whole_text

#: Labelled documents that the rules are fitted on, at most.
MAX_TRAINING_ROWS = 20_000
#: Score from which a document counts as good.
GOOD = 0.7
#: Bytes of text whose statistics are computed together.
SLICE = 2_000_000

STATISTICS = (
    "words",             # number of words, as ln(1 + n)
    "word_length",       # mean bytes of a word
    "upper_share",       # capitals among ASCII letters
    "digit_share",       # digits among all bytes
    "symbol_share",      # ASCII symbols other than common punctuation, among all bytes
    "mark_share",        # common punctuation among all bytes
    "line_share",        # line ends among words
    "new_word_share",    # distinct words among all words
    "same_word_share",   # words equal to the word before
    "symbol_word_share", # words that hold a symbol
)

_SPACE, _UPPER, _LOWER, _DIGIT, _SYMBOL, _MARK, _LINE = range(7)


def _byte_classes() -> np.ndarray:
    table = np.zeros((7, 256), dtype=bool)
    for b in range(256):
        c = chr(b)
        table[_SPACE, b] = b in b" \t\n\r\f\v"
        table[_LINE, b] = c == "\n"
        table[_UPPER, b] = "A" <= c <= "Z"
        table[_LOWER, b] = "a" <= c <= "z"
        table[_DIGIT, b] = "0" <= c <= "9"
        table[_MARK, b] = c in ".,;:'\"-()?"
        table[_SYMBOL, b] = 32 < b < 127 and not c.isalnum() and not table[_MARK, b]
    return table


_CLASS = _byte_classes()


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of STATISTICS for each UTF-8 text; an empty text has zeros."""
    out = np.zeros((len(texts), len(STATISTICS)))
    # A space between texts keeps their words apart.
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype="uint8")
    sizes = np.array([len(t) for t in texts], dtype="int64")
    begin = 1 + np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]).astype("int64")

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype="int64")])
        return total[begin + sizes] - total[begin]

    space, symbol = _CLASS[_SPACE][joined], _CLASS[_SYMBOL][joined]
    upper, lower = count(_CLASS[_UPPER][joined]), count(_CLASS[_LOWER][joined])
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    last = np.flatnonzero(~space[:-1] & space[1:]) + 1
    owner = np.searchsorted(begin, first, side="right") - 1
    words = np.bincount(owner, minlength=len(texts))
    some, size = np.maximum(words, 1), np.maximum(sizes, 1)

    # A word's hash: its bytes weighted by powers of an odd number, modulo 2**64.
    place = np.arange(len(joined)) - np.repeat(np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(joined)]])))
    power = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, dtype="uint64"))
    spread = (joined.astype("uint64") + np.uint64(1)) * power[place]
    spread[space] = 0
    total = np.concatenate([np.zeros(1, "uint64"), np.cumsum(spread)])
    word = total[last] - total[first]
    same = np.concatenate([[False], (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])])[:len(word)]
    order = np.lexsort((word, owner))
    new = np.ones(len(word), dtype=bool)
    new[1:] = (word[order][1:] != word[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    symbols = np.concatenate([[0], np.cumsum(symbol, dtype="int64")])

    for k, values in enumerate((
        np.log1p(words), count(~space) / some, upper / np.maximum(upper + lower, 1), count(_CLASS[_DIGIT][joined]) / size,
        count(symbol) / size, count(_CLASS[_MARK][joined]) / size, count(_CLASS[_LINE][joined]) / some,
        np.bincount(owner[order][new], minlength=len(texts)) / some, np.bincount(owner[same], minlength=len(texts)) / some,
        np.bincount(owner[symbols[last] > symbols[first]], minlength=len(texts)) / some,
    )):
        out[:, k] = values
    return out


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(part[-1])
        if size > SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


@F.arrow_udf(T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]))
def _statistics(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(part) for part in _slices(texts)]
    values = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in values.T], list(STATISTICS))


@dataclass(frozen=True)
class Rule:
    """``weight`` counts where every (statistic, is_above, threshold) holds."""

    weight: float
    terms: tuple[tuple[str, bool, float], ...]

    def column(self, statistics: str) -> Column:
        held = F.lit(True)
        for name, above, value in self.terms:
            field = F.col(statistics)[name]
            held = held & (field > value if above else field <= value)
        return held


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistics: str) -> Column:
        """The probability of a good text, over a struct column of STATISTICS."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(statistics), F.lit(rule.weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


_SPLIT = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)$")


def tree_paths(description: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path from a root to a split's branch, from the printed trees."""
    paths, above = set(), {}
    for line in description.splitlines():
        if m := _SPLIT.match(line):
            depth = len(m[1])
            above = {d: t for d, t in above.items() if d < depth} | {depth: (STATISTICS[int(m[3])], m[4] == ">", float(m[5]))}
            paths.add(tuple(sorted(set(above.values()))))
    return paths


def fit_rules(sample: DataFrame, statistics: str, label: str, trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit the rules to ``sample``, whose labels are 0.0 and 1.0.

    Both labels get the same total weight in the fit; the intercept is then
    moved back to their true shares.  With one label or none there is nothing to
    tell apart, and every text gets that label's smoothed share.
    """
    counts = {r[0]: r[1] for r in sample.groupBy(label).count().collect()}
    bad, good = counts.get(0.0, 0), counts.get(1.0, 0)
    shift = float(np.log((good + 1) / (bad + 1)))
    if not bad or not good:
        return RuleModel(shift, ())
    flat = sample.select(F.col(label).alias("label"), *[F.col(statistics)[s].alias(s) for s in STATISTICS],
                         F.when(F.col(label) == 1, (bad + good) / (2 * good)).otherwise((bad + good) / (2 * bad)).alias("weight"))
    # The sample is small but was read from many files: in few partitions, each pass of the fit is short.
    flat = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(flat.repartition(8)).persist()
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", weightCol="weight", numTrees=trees,
                                    maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed).fit(flat)
    paths = sorted(tree_paths(forest.toDebugString))
    if not paths:
        return RuleModel(shift, ())
    rules = [Rule(1.0, p) for p in paths]
    held = flat.select("label", "weight", F.struct(*STATISTICS).alias("s"))
    held = held.select("label", "weight", F.array(*[r.column("s").cast("double") for r in rules]).alias("held"))
    fitted = LogisticRegression(labelCol="label", weightCol="weight", elasticNetParam=1.0, regParam=penalty,
                                standardization=False, maxIter=60).fit(held.withColumn("features", array_to_vector("held")))
    flat.unpersist()
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept) + shift, tuple(Rule(float(w), p) for w, p in zip(weights, paths) if abs(w) > 1e-6))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, whose labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleModel:
    """Rules for ``labels.quality`` from at most ``max_rows`` labelled documents.

    The sample takes the ids with the least hashes, whatever their label.
    """
    ids = (labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
           .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # `max_rows` pairs of numbers: always small enough to broadcast.
    sample = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(ids), "doc_id")
    return fit_rules(sample.select("label", _statistics("text").alias("statistics")), "statistics", "label")


def score_texts(docs: DataFrame, model: RuleModel, output: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text; NULL is scored as an empty text."""
    statistics = unused_name(docs, "statistics")
    return docs.withColumn(statistics, _statistics(whole_text())).withColumn(output, model.score(statistics)).drop(statistics)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether its label was held out."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = score_texts(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score as good."""
    share_library(spark)
    score = unused_name(docs, "score")
    return score_texts(docs, train(docs, read_table(spark, folder, "labels")), score).where(F.col(score) >= GOOD).drop(score)
