"""Tokenised documents packed into sequences of a fixed length.

Every document becomes the ids of its whole text and an end id.  Only a
document longer than a sequence is cut, into full pieces after a first piece
that takes the remainder.  Pieces are packed best-fit decreasing: longest
first, each into the open sequence with the least room that still holds it.
A segment tree over the remaining room finds that sequence in logarithmic
time.  Documents are dealt by the hash of their id into groups of a bounded
size that are packed independently; a group wastes about one sequence.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.llm.columns import read_documents, share_library, whole_text

CAPACITY = 2048
END_ID = 0
#: Documents packed together: a few MB of lengths in one task, and many pieces to choose from.
GROUP_DOCUMENTS = 65_536
#: Splits text before the byte pairs are merged; belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{5000}")

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id bigint, offset bigint"


@lru_cache(maxsize=2)
def _encoder(folder: str):
    """A function from text to token ids.

    The rank file holds the same vocabulary as the JSON file and is read by a
    faster library with the same ids, four times as fast.  That library cannot
    take very long runs of white space and knows no special tokens, so texts
    with either use the JSON file.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [token.content for token in exact.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or len(text) > 5000 and _LONG_BLANK.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: the remainder first, then full ones."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the checksum of its ids.

    A NULL or empty text has only the end id.  Repeated rows stay repeated.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_dir)
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py()) + [END_ID], dtype="<u4")
                rows += [(doc, k, start, length, zlib.crc32(ids[start:start + length]))
                         for k, (start, length) in enumerate(cut(len(ids), capacity))]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).mapInArrow(pieces, PIECE_SCHEMA)


class RoomTree:
    """Open sequences by remaining room, in a segment tree of how many there are."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        at = self.width + room
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the tightest one that holds ``length``."""
        at = self.width + length
        while not self.count[at]:
            while at & 1:  # a right child: everything to its right hangs further up
                at >>= 1
            if not at:
                return None
            at += 1
            if at & (at - 1) == 0:  # stepped past the last leaf of this level
                return None
        while at < self.width:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.width
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: list[int], capacity: int = CAPACITY) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece, packed in the order given."""
    tree, sequences, offsets, used = RoomTree(capacity), [], [], 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {capacity}")
        room, sequence = tree.take(length) or (capacity, used)
        used += sequence == used
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            tree.add(room - length, sequence)
    return sequences, offsets


def pack(pieces: DataFrame, documents: int, capacity: int = CAPACITY) -> DataFrame:
    """Pieces with the sequence and offset where each is placed.

    ``documents`` is their number, from which the number of groups follows.
    """
    groups = max(1, -(-documents // GROUP_DOCUMENTS))

    def one_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="pack_group").sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequences, offsets = best_fit(rows["length"].tolist(), capacity)
        return rows.assign(sequence_id=np.array(sequences, "int64") * groups + key[0], offset=np.array(offsets, "int64"))

    # The piece number is hashed too: a document of any length spreads over all groups.
    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    return grouped.groupBy("pack_group").applyInPandas(one_group, PACKED_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs``; ``tokenizer_dir`` defaults to the setting TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(token_pieces(docs, folder, capacity), docs.count(), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, folder))


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents packed into sequences of 2,048 tokens."""
    share_library(spark)
    return pack_documents(docs)
