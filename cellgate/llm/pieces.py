"""SentencePiece encoding and decoding with a streaming best-path search.

For every position of a text the search keeps the last piece of the one valid
encoding that ends there, and a pointer back to where that piece starts.  A
position only depends on those at most one longest piece before it.  As soon
as all pointers of that window lead back through one common position, the
pieces before it are final: they are given out and forgotten, so memory does
not grow with the text.

The model merges byte pairs by rank.  A sequence of pieces is what merging
gives exactly if each two neighbours stay apart when merged on their own, so
validity is a property of neighbours, as a best-path search needs.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.llm.columns import read_documents, whole_text

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Encoded words kept per Python worker; when full, the memory starts anew.
REMEMBERED = 200_000
#: Characters encoded at a time.
SLICE = 2_000_000
#: Texts encoded and decoded before their ids are passed on.
TOGETHER = 1_000


class PieceModel:
    """Pieces of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.score = {self.pieces[i]: model.get_score(i) for i in plain}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.raw = {i: b for b, i in self.bytes.items()}
        self.longest = max(map(len, self.ids))
        self.known = {c for p in self.ids for c in p}
        # The lengths that pieces with the same last three characters have, and two, which needs no third.
        self.lengths: dict[str, list[int]] = {}
        for ending, length in sorted({(p[-3:], len(p)) for p in self.ids if len(p) > 2}):
            self.lengths.setdefault(ending, [2]).append(length)
        self.memory: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` merged by rank: best score first, leftmost among equals."""
        parts, score, never = list(text), self.score, float("-inf")
        scores = [score.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score.get(parts[at - 1] + parts[at], never)
            if at < len(scores):
                scores[at] = score.get(parts[at] + parts[at + 1], never)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives these two pieces; ``left`` may be empty."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            known = self.apart[left, right] = self.merged(left + right) == [p for p in (left, right) if p]
        return known

    def _last_start(self, text: str, end: int, last: list[str]) -> int:
        """Where the last piece of the encoding of ``text[:end]`` starts."""
        apart, ids = self.apart, self.ids
        if end > 1:
            for length in self.lengths.get(text[max(end - 3, 0):end], (2,)):
                if length <= end:
                    piece = text[end - length:end]
                    if piece in ids:
                        fits = apart.get((last[end - length], piece))
                        if fits or fits is None and self.stay_apart(last[end - length], piece):
                            return end - length
        return end - 1

    def stream(self, chars: Iterable[str]) -> Iterator[str]:
        """Pieces of a text given character by character, each as soon as it is final."""
        window = ""  # text since the last final position
        start, last = [0], [""]  # for each position in it: where its last piece starts, and that piece
        for char in chars:
            window += char
            end = len(window)
            if char not in self.known:  # merges with nothing, so everything before it is final
                yield from self._path(start, last, end - 1)
                yield char
                window, start, last = "", [0], [""]
                continue
            begin = self._last_start(window, end, last)
            start.append(begin)
            last.append(window[begin:])
            if end >= 4 * self.longest:
                final = self._common(start, end)
                if final:
                    yield from self._path(start, last, final)
                    window = window[final:]
                    # The piece before the cut stays, as the next one must fit to it.
                    kept = last[final]
                    start = [0] + [s - final for s in start[final + 1:]]
                    last = [kept] + last[final + 1:]
        yield from self._path(start, last, len(window))

    def _common(self, start: list[int], end: int) -> int:
        """The last position through which the paths of all open positions lead."""
        alive = set(range(max(0, end - self.longest + 1), end + 1))
        while len(alive) > 1:
            furthest = max(alive)
            alive.remove(furthest)
            alive.add(start[furthest])
        return alive.pop()

    @staticmethod
    def _path(start: list[int], last: list[str], end: int) -> list[str]:
        path = []
        while end:
            path.append(last[end])
            end = start[end]
        return path[::-1]

    def _remember(self, parts: list[str]) -> None:
        """Search the paths of new parts that fit the window.

        In sorted order, a part takes over the path of what it shares with the
        part before it, so only the characters that differ are searched.
        """
        before, start, last = "", [0], [""]
        for part in parts:
            if not self.known.issuperset(part):
                self.memory[part] = self._packed(self.stream(part))
                continue
            same = 0
            for x, y in zip(before, part):
                if x != y:
                    break
                same += 1
            del start[same + 1:], last[same + 1:]
            for end in range(same + 1, len(part) + 1):
                begin = self._last_start(part, end, last)
                start.append(begin)
                last.append(part[begin:end])
            before = part
            self.memory[part] = self._packed(self._path(start, last, len(part)))

    def _packed(self, pieces: Iterable[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return struct.pack(f"={len(ids)}i", *ids)

    #: No piece continues over the start of a run of spaces or a line end, so paths meet there.
    _PART = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        parts = [self._PART.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        memory = self.memory
        if len(memory) > REMEMBERED:
            memory.clear()
        self._remember(sorted(p for p in set().union(*parts).difference(memory) if len(p) <= 4 * self.longest))

        def joined(own: list[str]) -> bytes:
            try:
                return b"".join(map(memory.__getitem__, own))
            except KeyError:  # a very long part, which is not remembered
                return b"".join([memory[p] if p in memory else self._packed(self.stream(p)) for p in own])

        return [joined(own) for own in parts]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.encoded[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text

    @property
    def encoded(self) -> list[bytes]:
        if not hasattr(self, "_encoded"):
            self._encoded = [bytes([self.raw[i]]) if i in self.raw else p.encode() if p in self.ids else b""
                             for i, p in enumerate(self.pieces)]
        return self._encoded


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def _encoded(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """The ids of each text, found for about SLICE characters at a time."""
    encoded: list[bytes] = []
    slice_: list[str] = []
    size = 0
    for text in texts:
        slice_.append(text.as_py())
        size += len(slice_[-1])
        if size > SLICE:
            encoded += model.encode(slice_)
            slice_, size = [], 0
    encoded += model.encode(slice_)
    offsets = np.cumsum([0] + [len(e) // 4 for e in encoded]).astype("int32")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "int32")))


def encode_text(df: DataFrame, model_file: str, text: str = "text", output: str = "ids") -> DataFrame:
    """``df`` with the piece ids of each whole text; NULL and empty texts have none."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(load_model(model_file), texts)

    # Without this mark, a plan that also decodes the ids would encode every text once more for that.
    return df.withColumn(output, ids.asNondeterministic()(whole_text(text)))


def decode_ids(df: DataFrame, model_file: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``df`` with the text of each array of ids; NULL stays NULL."""
    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        model = load_model(model_file)
        return pa.array([None if not a.is_valid else model.decode(a.values.to_numpy(zero_copy_only=False).tolist()) for a in arrays], pa.string())

    return df.withColumn(output, texts(F.col(ids)))


def encode_and_compare(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, round_trip)``: the ids of each whole text, and whether decoding them gives it again.

    Both happen in one step, so the ids don't go to another Python worker with a
    memory of its own.  NULL and empty texts have no ids, and give the empty text.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in (b.slice(i, TOGETHER) for b in batches for i in range(0, b.num_rows, TOGETHER)):
            ids = _encoded(model, batch.column("text"))
            same = [model.decode(own.values.to_numpy().tolist()) == text.as_py() for own, text in zip(ids, batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(same, pa.bool_())], ["doc_id", "ids", "round_trip"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(compared, "doc_id bigint, ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text again."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    both = encode_and_compare(read_documents(spark, folder), model_file)
    return both.select("doc_id", F.size("ids").alias("n_ids"), "ids", "round_trip")
