"""Document fingerprints from the terms that are neither common nor rare.

A term counts if the share of documents with it lies in a band: very common
terms say nothing, and very rare ones change with every edit.  The distinct
terms left are sorted and hashed once for each of several randomised subsets
of the lexicon.  The subsets keep from one in eight of all terms down to two in a
thousand, so some of them hold a handful of terms of a short text and others
of a long one.  Two texts are as alike as the share of subsets on which their
hashes agree, of those in which either has terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgate.llm.columns import read_documents, whole_text
from cellgate.llm.graph import saved

#: Terms are counted by their hash in a table of 2 ** 20 slots, whatever the vocabulary.
LEXICON_BITS = 20
#: Least and largest share of documents that a term occurs in.  Rare terms that share a slot
#: add up to about 0.0001 of all documents, so the band starts well above that.
BAND = (0.0005, 0.2)
#: A subset keeps one in 2 ** n terms; six random subsets for each n, those of larger n within those of smaller n.
SUBSET_BITS = range(3, 10)
FAMILIES = range(6)
#: Documents whose order is found in one task.
ORDERED_TOGETHER = 1_000_000


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, sorted."""
    words = F.filter(F.split(F.lower(text), "\\s+"), lambda w: w != "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - LEXICON_BITS)


def lexicon(docs: DataFrame, text: Column, documents: int) -> Column:
    """A constant array with a bit for every slot of the term table: set if its terms lie in the band.

    A term must occur in two documents at least, as a single one can match nothing.
    """
    low, high = max(2, BAND[0] * documents), max(2, BAND[1] * documents)
    counted = (docs.select(F.explode(terms(text)).alias("term")).groupBy(_slot(F.col("term")).alias("slot"))
               .agg(F.count("*").alias("n")).where(F.col("n").between(low, high)))
    words = counted.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits"))
    # One row for each 64 slots of the table, whose size is fixed.
    held = {r["at"]: r["bits"] for r in words.collect()}
    numbers = ",".join(str(held.get(i, 0)) for i in range(1 << (LEXICON_BITS - 6)))
    return F.from_json(F.lit(f"[{numbers}]"), "array<bigint>")


def _in_band(bits: Column, term: Column) -> Column:
    slot = _slot(term)
    word = F.get(bits, F.shiftright(slot, 6).cast("int"))
    return F.call_function("shiftrightunsigned", word, slot.bitwiseAND(63).cast("int")).bitwiseAND(1) == 1


def _thinned(terms_: Column, family: int, bits: int) -> Column:
    """The terms whose ``bits`` bits from the family's place on are zero; these bits don't choose a slot."""
    return F.filter(terms_, lambda t: F.shiftrightunsigned(t, 5 * family).bitwiseAND((1 << bits) - 1) == 0)


def add_fingerprint(df: DataFrame, text: str, bits: Column, output: str) -> DataFrame:
    """``df`` with the array ``output``: the hash of all terms in the band, then one for each subset.

    A subset without terms has NULL.  A text without terms in the band uses all
    its terms.  Equal texts have equal fingerprints.
    """
    every, band, kept, first = (f"{output}_{step}" for step in ("every", "band", "kept", "first"))
    found = (df.withColumn(every, terms(F.col(text))).withColumn(band, F.filter(every, lambda t: _in_band(bits, t)))
             .withColumn(kept, F.when(F.size(band) > 0, F.col(band)).otherwise(F.col(every)))
             .withColumn(first, F.array(*[_thinned(F.col(kept), f, SUBSET_BITS[0]) for f in FAMILIES])))
    subsets = [_thinned(F.col(first)[f], f, n) for n in SUBSET_BITS for f in FAMILIES]
    hashes = F.transform(F.array(*subsets), lambda s: F.when(F.size(s) > 0, F.xxhash64(s)))
    return found.withColumn(output, F.concat(F.array(F.xxhash64(kept)), hashes)).drop(every, band, kept, first)


def likeness(one: str, other: str) -> Column:
    """The share of subsets with equal hashes, of those in which either text has terms."""
    equal = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    either = F.filter(F.zip_with(one, other, lambda a, b: F.coalesce(a, b)), lambda h: h.isNotNull())
    return F.size(equal) / F.size(either)


def as_text(hashes: str) -> Column:
    """A fingerprint as the last 8 hexadecimal digits of each hash, and a dash for none."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lower(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8))), F.lit("-"))), "")


def next_ids(ids: DataFrame, documents: int) -> DataFrame:
    """``(doc_id, next_id)`` in ascending order; the last is followed by the first."""
    tasks = -(-documents // ORDERED_TOGETHER) or 1
    ordered = ids.repartitionByRange(tasks, "doc_id") if tasks > 1 else ids
    placed = saved(ordered.withColumn("part", F.spark_partition_id() if tasks > 1 else F.lit(0)), "ordered")
    # One row for each million documents.
    firsts = placed.groupBy("part").agg(F.min("doc_id").alias("first"))
    following = firsts.select("part", F.coalesce(F.lead("first").over(Window.orderBy("part")),
                                                 F.min("first").over(Window.partitionBy())).alias("following"))
    own = Window.partitionBy("part").orderBy("doc_id")
    return placed.withColumn("next_id", F.lead("doc_id").over(own)).join(following, "part").select(
        "doc_id", F.coalesce("next_id", "following").alias("next_id"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit, for every document.

    The edit replaces the last quarter of a text by the first characters of the
    next document.  ``near_edited`` is the likeness to the edited text and
    ``near_next`` that to the next document.  NULL texts are empty; of rows
    with the same id, the greatest text counts.
    """
    texts = docs.groupBy("doc_id").agg(F.max(whole_text()).alias("text"))
    documents = docs.count()
    bits = lexicon(docs, whole_text(), documents)
    following = next_ids(docs.select("doc_id").distinct(), documents)
    lengths = docs.groupBy("doc_id").agg(F.max(F.floor(F.length(whole_text()) / 4).cast("int")).alias("quarter"))
    heads = (texts.join(following.join(lengths, "doc_id").select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id"), "quarter"), "doc_id")
             .select(F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id"), F.expr("substring(text, 1, quarter)").alias("head")))
    both = texts.hint("merge").join(heads, "doc_id").select(
        "doc_id", "next_id", F.length("text").cast("bigint").alias("n_chars"), "text",
        F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 4) AS int))"),
                 F.expr("substring(head, 1, cast(floor(length(text) / 4) AS int))")).alias("edited"))
    marked = add_fingerprint(add_fingerprint(both, "text", bits, "own"), "edited", bits, "changed")
    marked = saved(marked.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "changed"), "fingerprints")
    after = marked.select(F.col("doc_id").alias("next_id"), F.col("own").alias("after"))
    return marked.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "after").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and with the next document."""
    return edited_fingerprints(read_documents(spark, folder).select("doc_id", "text"))
