"""Significant-digit rounding agrees with exact decimal rounding of the
double's shortest text, over many generated scores and counts."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.functions.scores import boosted_score, decimal_text


def expected(best: float, count: int) -> float:
    x = best * (1 + 0.012 * count)
    if x == 0:
        return 0.0
    d = Decimal(repr(x))
    exponent = d.adjusted() - 2
    r = float(d.quantize(Decimal(1).scaleb(exponent), rounding=ROUND_HALF_UP))
    return min(r, 1.0)


scores = st.integers(min_value=-9999, max_value=19999).map(lambda n: n / 10000)
counts = st.integers(min_value=1, max_value=60)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(scores, counts), min_size=2000, max_size=2000))
def test_rounding_matches_exact_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "best double, n long")
    got = [r.s for r in df.select(boosted_score(F.col("best"), F.col("n")).alias("s")).collect()]
    want = [expected(b, n) for b, n in pairs]
    bad = [(p, g, w) for p, g, w in zip(pairs, got, want) if g != w]
    assert not bad, bad[:5]


def test_rounding_on_a_grid(spark):
    pairs = [(b / 10000, n) for b in range(1, 4000, 7) for n in (1, 2, 3, 5, 8, 13)]
    df = spark.createDataFrame(pairs, "best double, n long")
    got = [r.s for r in df.select(boosted_score(F.col("best"), F.col("n")).alias("s")).collect()]
    bad = [(p, g, expected(*p)) for p, g in zip(pairs, got) if g != expected(*p)]
    assert not bad, bad[:5]


def test_decimal_text_of_very_large_and_small_doubles(spark):
    values = [s * m * 10.0**e for s in (1, -1) for m in (1.0, 1.25, 9.87654321) for e in (-300, -25, -20, -4, 7, 8, 9, 25, 300)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", decimal_text(F.col("x")).alias("text")).collect()
    for r in rows:
        assert float(r.text) == r.x and "E" not in r.text and "." in r.text
