"""Repeated lines, spelling variants and collocations on made-up rows, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellgate.llm import collocations, lines, spelling

ODD = [None, "", " \n ", "a", "ä🙂 ß", "word " * 3000, "x" * 100_000, "\n" * 500, "\t\x0b\r\n.,;"]


def test_numbers_of_a_perfect_hash():
    pick = np.random.default_rng(1)
    hashes, marks = pick.integers(-2**63, 2**63 - 1, 5000), pick.integers(-2**31, 2**31 - 1, 5000).astype("int32")
    hashes[:50] = hashes[50]  # only the marks tell these apart
    index = lines.PerfectHash.build(hashes, marks)
    assert sorted(index.find(hashes, marks)) == list(range(5000))


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def test_repeated_lines(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 10)
    pick = random.Random(2)
    pool = [f"The line number {n} äöü" for n in range(60)] + ["short", "ÄÖÜ ÄÖÜ Ä", "ÄÖÜ ÄÖÜ ÄÖ", ""]
    texts = ODD + ["\n".join(pick.choice([" ", "", "\t"]) + pick.choice(pool).swapcase() * pick.randint(0, 1) or pick.choice(pool)
                             for _ in range(pick.randint(1, 12))) for _ in range(300)] + ["the hot line of all"] * 200
    first: dict[str, int] = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    docs = spark.createDataFrame([(i, t, 7, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, n_lines int, drop string")
    got = lines.drop_repeated_lines(docs.repartition(5)).orderBy("doc_id").collect()
    for i, (text, row) in enumerate(zip(texts, got, strict=True)):
        before = (text or "").split("\n")
        kept = [x for x in before if len(key(x)) < 10 or first[key(x)] == i]
        assert (row.n_lines, row.n_dropped, row.text or "", row.drop) == (len(before), len(before) - len(kept), "\n".join(kept), "kept")
    assert got[0].text is None


def test_repeated_and_missing_ids_keep_their_lines(spark):
    rows = [(1, "one whole line"), (1, "one whole line"), (None, "one whole line"), (2, "One whole line ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.text) for r in lines.drop_repeated_lines(docs).collect()) == [
        (0, "one whole line"), (1, "one whole line"), (1, "one whole line"), (2, "")]
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spelling_variants(spark):
    pick = random.Random(4)
    base = ["".join(pick.choice("aberüä") for _ in range(pick.randint(7, 9))) for _ in range(40)]
    words = [w for w in base for _ in range(pick.choice([2, 30, 400]))]
    for w in base * 8:
        i = pick.randrange(len(w))
        words += [pick.choice([w[:i] + w[i + 1:], w[:i] + pick.choice("abüz") + w[i + 1:], w[:i] + "r" + w[i:]])] * pick.randint(1, 3)
    words += ["chainedab"] * 2 + ["chainedac"] * 20 + ["chainedcc"] * 200
    pick.shuffle(words)
    texts = ODD + [" ".join(words[i:i + 50]).replace("a", "A", 5) + "!" for i in range(0, len(words), 50)]
    counts = Counter(words) + Counter({"x" * 100_000: 1})
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    want = {}
    for w, n in known.items():
        near = [v for v in known if one_edit(w, v)]
        best = min(near, key=lambda v: (-known[v], v), default=None)
        good = best is not None and known[best] >= 10 * n
        want[w] = (best if good else None, n, len(near), known[best] if good else None)
    rows = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows} == want
    for r in rows:
        root = r.word
        while want[root][0]:
            root = want[root][0]
        assert r.root == root
    assert any(r.root not in (r.word, r.form) for r in rows)
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("shard_words", [100, 1_000_000])
def test_collocations(spark, monkeypatch, shard_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    pick = random.Random(5)
    weights = [2 ** -(i / 2) for i in range(14)]
    vocabulary = ["New", "york", "city", "ä", "of", "the", "a-b", "x\x1cy", "q", "r", "s", "t", "u", "v"]
    texts = [" ".join(pick.choices(vocabulary, weights, k=30)) + pick.choice([". ", "\n", " "]) + "In the End it was" for _ in range(150)]
    rows = [(t, pick.choice(["en", "de", None])) for t in ODD + texts]
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for mark in ".,;:!?\n\x0b\x0c\r":
            small = small.replace(mark, "\n")
        for piece in small.split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored += [] if p in inside else [(-score, -a, " ".join(p), f[p[:k]], f[p[k:]])]
        want += [(lang, i + 1, p, -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:20])]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(map(tuple, collocations.collocations(docs, top=20).collect())) == sorted(want) and len(want) > 30
    assert collocations.collocations(docs.limit(0)).count() == 0
