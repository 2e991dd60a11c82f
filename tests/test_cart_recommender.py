"""Running results, similar products, cart recommendations, conversions and member links against plain Python. All rows are made up."""

import collections
import datetime as dt
import itertools
import json
import random

from pyspark.sql import functions as F

from shopstream.operators import cart as cart_ops
from shopstream.operators import history as hist_ops
from shopstream.operators import messages as msg_ops
from shopstream.operators import scoring
from shopstream.operators.conversions import conversions
from shopstream.operators.running import running_largest, running_union
from tests.builders import at, candidate, catalog, messages

CART = "seq long, ts timestamp, visitor_id string, gds_cd string"


def test_running_largest_over_blocks(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(9)}", rng.randrange(300), v) for v in rng.sample(range(10_000), 800)]
    df = spark.createDataFrame(rows, "k string, moment long, v long")
    got = {(r.k, r.moment): r.largest for r in running_largest(df, "k", "moment", F.floor(F.col("moment") / 7), F.col("v"), 3).collect()}
    moments = {(k, m) for k, m, _ in rows}
    assert got == {(k, m): sorted((v for k2, m2, v in rows if k2 == k and m2 <= m), reverse=True)[:3] for k, m in moments}


def test_running_union_over_blocks(spark):
    rng = random.Random(2)
    rows = {(k, m): rng.choice([None, [], [f"{k}{m}"], [f"{k}{m}", f"{k}{m}b"]]) for k in "ab" for m in rng.sample(range(100), 40)}
    rows |= {("a", None): ["seed"], ("only", None): ["x"]}
    df = spark.createDataFrame([(*k, v) for k, v in rows.items()], "k string, moment long, new array<string>")
    got = {(r.k, r.moment): sorted(r.so_far) for r in running_union(df, "k", "moment", F.floor(F.col("moment") / 9), "new").collect()}
    want = {
        (k, m): sorted(x for (k2, m2), v in rows.items() if k2 == k and (m2 is None or m2 <= m) for x in v or [])
        for k, m in rows if m is not None
    }
    assert got == want


def similar(rows):
    """The seven best partners of each product, from (seq, ts, visitor, product)."""
    recent, n, both = collections.defaultdict(list), collections.Counter(), collections.Counter()
    for _, _, visitor, product in sorted(rows):
        recent[visitor] = [*recent[visitor], product][-3:]
        n.update(set(recent[visitor]))
        both.update(itertools.permutations(set(recent[visitor]), 2))
    out = collections.defaultdict(list)
    for (a, b), together in both.items():
        out[a].append((-together / (n[a] + n[b] - together), -together, b))
    return {a: [(b, -t, -score) for score, t, b in sorted(partners)[:7]] for a, partners in out.items()}


def cart_rows():
    rng = random.Random(3)
    seqs = rng.sample(range(1, 400_000), 500)  # over several blocks
    return [(s, at(s % 977), "crawler" if rng.random() < 0.4 else f"v{rng.randrange(60)}", rng.choice(["", "p1", "P1", *map(str, range(14))])) for s in seqs]


def test_similar_products(spark):
    def ranked(rows):
        df = cart_ops.similar_products(cart_ops.cart_lists(spark.createDataFrame(rows, CART)))
        out = collections.defaultdict(list)
        for r in df.orderBy("gds_cd", "rank").collect():
            out[r.gds_cd].append((r.sim_gds_id, r.n_together, r.score))
            assert r.rank == len(out[r.gds_cd])
        return dict(out)

    example = [(n, at(n), "v", p) for n, p in enumerate("abbc")]
    assert ranked(example) == {"a": [("b", 2, 0.5)], "b": [("a", 2, 0.5), ("c", 1, 1 / 3)], "c": [("b", 1, 1 / 3)]}
    assert ranked(cart_rows()) == similar(cart_rows())


def test_cart_recommendations(spark):
    rows = cart_rows()
    known = [(str(p), f"r{p % 3}", f"d{p % 2}", None if p == 5 else f"b{p % 4}", None if p == 6 else f"{p % 5}") for p in range(9)]
    known += [known[1], ("2", "r9", None, "b2", "2"), ("2", "r8", None, "b2", "2")]
    df = spark.createDataFrame(rows, CART)
    parts = cart_ops.product_parts(cart_ops.similar_products(cart_ops.cart_lists(df)), df.select("gds_cd").distinct(), catalog(spark, known))
    groups = scoring.score_groups(scoring.merge_parts(cart_ops.cart_parts(cart_ops.recent_items(df), parts)))
    got = {(r.rec_key, r.catgroup3_id, r.brand_cd): (r.brand_num, r.user_brandcat_score, r.l1_gds_group_cd, r.l4_gds_group_cd) for r in groups.collect()}

    partners, best = similar(rows), {}
    for visitor in {r[2] for r in rows}:
        for product in [r[3] for r in sorted(rows) if r[2] == visitor][-3:]:
            for candidate_, score in [(product, 1.0), *((b, s) for b, _, s in partners.get(product, []))]:
                for gds, l4, l1, brand, category in known:
                    if gds == candidate_:
                        best.setdefault((visitor, category, brand), []).append((score, l1 or "", l4))
    want = {}
    for key, found in best.items():
        score, l1, l4 = max(found)
        want[key] = (len(found), min(1.0, float(f"{score * (1 + 0.012 * len(found)):.2e}")), l1 or None, l4)
    assert got == want


def test_conversions_count_a_recommendation_once(spark):
    second = lambda n: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=n)
    scores = [(second(t), m, c, b) for t in (1, 5) for m in ("m", "n", None) for c, b in (("1", "x"), ("1", None), ("2", "x"), (None, "x"))]
    orders = [(second(3), "m", "g1"), (second(4), "m", "g1"), (second(5), "m", "unknown"), (second(9), "n", "g2"), (second(9), "n", "g2")]
    known = [("g1", "l4", "l1", "x", "1"), ("g1", "l4", "l2", "x", "1"), ("g1", "l4", "l1", None, "1"), ("g2", "l4", "l1", "x", None), ("g2", "l4", "l1", "y", "2")]
    got = conversions(
        spark.createDataFrame(scores, "batch_start timestamp, rec_key string, catgroup3_id string, brand_cd string"),
        spark.createDataFrame(orders, "batch_start timestamp, member_id string, gds_cd string"),
        catalog(spark, known),
    )
    assert {tuple(r) for r in got.collect()} == {("1", 12, 6, 2, 1), ("2", 6, 3, 2, 0), (None, 6, 3, 0, 0)}


def test_late_message_keeps_the_newer_member(spark):
    rows = [
        (1, 50, None, candidate("1", [], cookie="c", member="new", imei="")),
        (2, 10, None, candidate("4", [], cookie="c", member="late", imei="d ")),
        (2, 10, None, candidate("4", [], cookie="c", member="late", imei="d ")),
        (3, 50, None, candidate("0", [], cookie="C", member="", imei="d")),
        (4, 50, None, candidate("0", [], cookie="c", member="newest", imei="d")),
        (5, 60, None, json.dumps(candidate("0", [], cookie="c", member="cut off"))[:-1]),
        (6, 60, None, candidate("0", "no list", cookie="c", member="x")),
    ]
    got = {(r.id_type, r.id): (r.member_id, r.last_seen, r.n_members, r.n_messages) for r in msg_ops.member_links(messages(spark, rows)).collect()}
    assert got == {
        ("cookie", "c"): ("newest", at(50), 3, 3),
        ("device", "d "): ("late", at(10), 1, 1),
        ("device", "d"): ("newest", at(50), 1, 1),
    }
