"""Exact duplicates, with and without frequent texts."""

import hashlib
from collections import defaultdict

import pyarrow as pa

from shopstream.llm import exact_copies


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    out = []
    for text, ids in groups.items():
        best = max((i for i in ids if i is not None), default=None)
        first = True
        for doc_id in sorted(ids, key=lambda i: i == best, reverse=True):
            out.append((doc_id, best, len(ids), first, hashlib.sha256(text).hexdigest()))
            first = False
    return sorted(out, key=str)


ROWS = (
    [(n, "Same text") for n in range(0, 900, 3)]
    + [(n, f"text {n % 400}") for n in range(1, 900, 3)]
    + [(2, None), (5, ""), (8, "ÄB"), (11, "äb"), (14, "Äb"), (17, "x " * 50_000), (17, "x " * 50_000), (None, "alone"), (None, "alone"), (None, "SAME TEXT"), (20, "same text ")]
)


def test_one_row_of_each_group_stays(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    for shares in (1, 3, 1000):  # no frequent text, one, and many
        monkeypatch.setattr(exact_copies, "SHARES", shares)
        monkeypatch.setattr(exact_copies, "SHARES_PER_PARTITION", 0)
        assert sorted(map(tuple, exact_copies.copies(docs).collect()), key=str) == expected(ROWS)


def test_rows_that_stay_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(ROWS)], "doc_id long, text string, row int")
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, lowered(r.text)) for r in left.collect() if r.doc_id is not None) == sorted(
        {(best, lowered(dict(ROWS)[best])) for _, best, *_ in expected(ROWS) if best is not None}
    )
    assert exact_copies.without_copies(docs.limit(0)).count() == 0
    assert exact_copies.copies(docs.limit(0)).count() == 0


def test_counters_never_lose_a_frequent_digest():
    values = [b"hot"] * 300 + [b"%d" % n for n in range(700)] + [b"warm"] * 120
    values = [values[n * 7 % 1120 if n * 7 % 1120 else n] for n in range(1120)]
    batches = [pa.record_batch({"digest": pa.array(values[n : n + 100], pa.binary())}) for n in range(0, 1120, 100)]
    found = {d: n for b in exact_copies.misra_gries(20)(batches) for d, n in zip(*(c.to_pylist() for c in b.columns))}
    for value in (b"hot", b"warm"):
        assert values.count(value) - len(values) / 20 <= found[value] <= values.count(value)
    assert len(found) <= 20
