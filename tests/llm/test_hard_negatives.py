"""Hard negatives against plain inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import hard_negatives


def expected(rows, every, positives=5, negatives=5):
    valid = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            valid[vec_id] = max(valid.get(vec_id, (label, vector)), (label, vector))
    numbers = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in valid.items()}
    out = []
    for anchor in (i for i in numbers if i % every == 0):
        label, own = numbers[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, other)), i) for i, (_, other) in numbers.items() if i != anchor and len(other) == len(own))
        for p_score, positive in [s for s in scored if numbers[s[1]][0] == label][:positives]:
            fits = [(s, i) for s, i in scored if numbers[i][0] != label and 80 * -p_score <= 100 * -s <= 100 * -p_score]
            out += [(anchor, positive, rank, i, -p_score, -s) for rank, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 12))
    rows = [(n, (centres[n % 4] + rng.standard_normal(12) * 0.4).round(1).tolist(), int(n % 4 if n % 7 else (n + 1) % 4)) for n in range(400)]
    rows += [(400 + n, v, 1) for n, v in enumerate([None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], [1000.0] * 12])]
    rows += [(500, [1.0, 2.0], 1), (501, [1.0, 1.9], 2), (502, [0.5] * 12, None), (None, [0.5] * 12, 1), (20, [0.1] * 12, 3), rows[40], rows[40]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, size string")
    got = sorted(map(tuple, hard_negatives.mine(vectors, F.col("vec_id") % 20 == 0).collect()))
    assert got == expected(rows, 20) and len(got) > 100
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 20 == 0).collect() == []


def test_scores_are_exact():
    rng = np.random.default_rng(4)
    for size, most in ((1, 1), (8, 200), (13, 2**20), (64, 2**27)):
        rows, anchors = (rng.integers(-most, most, (n, size)) for n in (30, 9))
        assert (hard_negatives.scores(hard_negatives.bit_planes(rows), hard_negatives.subset_sums(anchors)) == rows @ anchors.T).all()
