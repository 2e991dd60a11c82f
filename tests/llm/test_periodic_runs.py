"""Periodic runs against the definition, tried at every place and period."""

import hashlib
import re

import numpy as np
import pytest

from shopstream.llm import periodic_runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if all(a == b for a, b in zip(words, words[q:])))


def expected_runs(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            if end > at and length >= max(6, 4 * q) and smallest_period(words[at : at + length]) == q:
                out.append((at, length, q))
            at = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def expected(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = expected_runs(words)
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    left = " ".join(w for i, w in enumerate(words) if i not in dropped)
    top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    return (doc_id, len(runs), *(top or [None] * 3), 1000 * top[1] // top[2] if top else None, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, left)))


def random_texts(n):
    rng = np.random.default_rng(6)
    for _ in range(n):
        words = []
        while len(words) < rng.integers(5, 120):
            phrase = rng.integers(0, rng.integers(1, 5), rng.integers(1, 8)).tolist()
            words += phrase * int(rng.integers(1, 8)) + phrase[: rng.integers(0, 8)]
        yield " ".join("abcdé"[w] for w in words)


def test_runs_equal_the_definition(spark):
    texts = [*random_texts(600), None, "", " ", "a", "a " * 5, "a a a a a a", "a\tb\na b\r\na  b a b ", "  " * 7, "x " * 30_000 + "y " + "x " * 30_000, "no run here at all", "a a a a a a"]
    rows = [*enumerate(texts), (None, "b " * 9)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    got = {r.doc_id: tuple(r) for r in periodic_runs.summaries(docs).collect()}
    for doc_id, text in rows:
        if text is None or len(text) < 1000:
            assert got[doc_id] == expected(doc_id, text), text
    long = got[texts.index("x " * 30_000 + "y " + "x " * 30_000)]
    assert long[1:6] == (2, 0, 30_000, 1, 30_000_000)
    assert periodic_runs.summaries(docs.limit(0)).collect() == []


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_lyndon_lengths(letters):
    rng = np.random.default_rng(letters)
    for size in [*range(1, 12), 60] * 5:
        word = rng.integers(1, letters + 1, size).tolist()
        lyndon = [next(n for n in range(size - i, 0, -1) if all(word[i : i + n] < word[k : i + n] for k in range(i + 1, i + n))) for i in range(size)]
        assert periodic_runs.lyndon_lengths(np.array([0, *word, 0])).tolist() == [0, *lyndon, 0]
