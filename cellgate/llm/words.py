"""Hashes of words and word sequences, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; a longer text is hashed on its own.
SLICE = 2_000_000

_ODD = 0x9E3779B97F4A7C15


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers; each ``salt`` gives another function."""
    x = values + np.uint64((salt * _ODD + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    inverse = pow(_ODD, -1, 2**64)
    return tuple(np.concatenate([np.ones(1, "uint64"), np.cumprod(np.full(size, p, "uint64"))]) for p in (_ODD, inverse))


_BLANK = np.isin(np.arange(256), list(b" \t\n\r\f\v\x1c\x1d\x1e\x1f"))
_LETTER = mix(np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype("uint64"))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of UTF-8 texts, which ASCII white space separates; ASCII capitals count as small.

    Returns a 64-bit hash for each word, where each text's words start in that
    array (with the total at the end), and each word's first byte and end in
    its text.
    """
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype="uint8")
    sizes = np.array([len(t) for t in texts], dtype="int64")
    begin = 1 + np.concatenate([[0], np.cumsum(sizes + 1)]).astype("int64")
    blank = _BLANK[joined]
    first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    end = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    power, inverse = _powers(max(SLICE * 2, len(joined)))
    total = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_LETTER[joined] * power[:len(joined)])])
    words = mix((total[end] - total[first]) * inverse[first])
    starts = np.searchsorted(first, begin)
    own = np.repeat(begin[:-1], np.diff(starts))
    return words, starts, first - own, end - own


def sequences(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``length`` words, and the number of its text.

    A text of fewer words has one run of all its words; one without words has none.
    """
    count = np.diff(starts)
    out = np.zeros(len(words), "uint64")
    for k in range(length):
        out[:max(len(words) - k, 0)] += mix(words[k:], k + 1)
    owner = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words)) - starts[:-1][owner]
    whole = place + length <= count[owner]
    short = (place == 0) & (count[owner] < length)
    for i in np.flatnonzero(short):  # rare: texts of a few words
        n = count[owner[i]]
        out[i] = sum(int(mix(words[i + k:i + k + 1], k + 1)[0]) for k in range(n)) % 2**64
    keep = whole | short
    return mix(out[keep]), owner[keep]


def slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in lists of about SLICE bytes; NULL is empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(part[-1])
        if size > SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part
