"""Worked examples of the recommender, history, cart and word-count rules."""

import json

import pytest
from pyspark.sql import functions as F

from shopstream.functions.scores import boosted_score, decimal_text, score_value
from shopstream.operators import cart as cart_ops
from shopstream.operators import enrich as enrich_ops
from shopstream.operators import history as hist_ops
from shopstream.operators import messages as msg_ops
from shopstream.operators import monitoring as mon_ops
from shopstream.operators import purchase_filter as pf
from shopstream.operators import scoring
from shopstream.operators import words as word_ops
from tests.builders import at, candidate, catalog, item, messages, table


# --- scores -------------------------------------------------------------------

@pytest.mark.parametrize(
    "best,count,expected",
    [(0.2370, 1, 0.24), (0.0888, 2, 0.0909), (0.0875, 1, 0.0885), (0.9950, 2, 1.0), (-0.5, 1, -0.506), (0.0, 1, 0.0)],
)
def test_boosted_score(spark, best, count, expected):
    got = spark.range(1).select(boosted_score(F.lit(best), F.lit(count)).alias("s")).first().s
    assert got == expected


def test_bad_scores_are_rejected_and_padding_ignored(spark):
    texts = ["abc", "", "NaN", "Infinity", "-Infinity", "1e999", " 0.1200", "1.7300", "-0.5000", None, "0x10", "1d"]
    got = [r.v for r in spark.createDataFrame([(t,) for t in texts], "t string").select(score_value(F.col("t")).alias("v")).collect()]
    assert got == [None, None, None, None, None, None, 0.12, 1.73, -0.5, None, None, None]


def test_score_text_is_plain_decimal(spark):
    vals = [1.0, 0.246, -0.506, 0.000512, 0.0001, 12345678.0, 0.0]
    got = [r.t for r in spark.createDataFrame([(v,) for v in vals], "v double").select(decimal_text(F.col("v")).alias("t")).collect()]
    assert got == ["1.0", "0.246", "-0.506", "0.000512", "0.0001", "12345678.0", "0.0"]


# --- extraction -----------------------------------------------------------------

def _flatten_rows(df):
    return sorted((r.seq, r.pos, r.rec_key, r.sim_gds_id) for r in df.collect())


def test_user_key_by_type(spark):
    rows = [
        (1, 0, None, candidate("0", [item("g1", "0.1")])),
        (2, 0, None, candidate("2", [item("g1", "0.1")])),
        (3, 0, None, candidate("4", [item("g1", "0.1")])),
        (4, 0, None, candidate(4, [item("g1", "0.1")])),
        (5, 0, None, candidate("1", [item("g1", "0.1")])),
        (6, 0, None, candidate("3", [item("g1", "0.1")])),
        (7, 0, None, candidate("", [item("g1", "0.1")])),
        (8, 0, None, candidate("0", [item("g1", "0.1")], member="")),
    ]
    got = {r.seq: (r.rec_key, r.user_type) for r in msg_ops.flatten_candidates(messages(spark, rows)).collect()}
    assert got == {
        1: ("m1", "0"), 2: ("i1", "2"), 3: ("i1", "4"), 4: ("i1", "4"),
        5: ("c1", "1"), 6: ("c1", "3"), 7: ("c1", ""), 8: ("", "0"),
    }


def test_item_truncation_and_skip(spark):
    no_score = {"l4GdsGroupDd": "R1", "simGdsId": "gx"}
    rows = [
        (1, 0, None, candidate("1", [item("g1", "0.1"), no_score, item("g3", "0.3")])),
        (2, 0, None, candidate("1", [item("g1", "0.1"), 5, item("g3", "0.3")])),
        (3, 0, None, candidate("1", [])),
        (4, 0, None, candidate("1", [item("g1", "NaN"), item("g2", "0.2")])),
        (5, 0, None, candidate("1", [item(None, "0.1"), item("g2", " 0.2 ")])),
    ]
    msgs = messages(spark, rows)
    assert _flatten_rows(msg_ops.flatten_candidates(msgs)) == [(1, 0, "c1", "g1"), (2, 0, "c1", "g1")]
    assert _flatten_rows(msg_ops.flatten_candidates(msgs, msg_ops.SKIP)) == [
        (1, 0, "c1", "g1"), (1, 2, "c1", "g3"), (2, 0, "c1", "g1"), (2, 2, "c1", "g3"), (4, 1, "c1", "g2"), (5, 1, "c1", "g2"),
    ]
    bad = {r.seq: (r.n_items, r.first_bad_pos, r.n_bad, r.n_lost_good) for r in msg_ops.candidate_bad_items(msgs).collect()}
    assert bad == {1: (3, 1, 1, 1), 2: (3, 1, 1, 1), 4: (2, 0, 1, 1), 5: (2, 0, 1, 1)}
    assert msg_ops.candidate_rejects(msgs).count() == 0


def test_rejects_and_reasons(spark):
    cands = messages(spark, [
        (1, 0, None, "{bad"),
        (2, 0, None, {"cookieId": "c", "memberId": "m", "userType": "0", "sublist": []}),
        (3, 0, None, candidate("1", "not a list")),
        (4, 0, None, None),
        (5, 0, None, candidate("1", [], imei=None)),
        (6, 0, None, '["an", "array"]'),
    ])
    orders = messages(spark, [
        (1, 0, "o", {"memInCardNo": "m1", "generalGdsCode": "g1"}),
        (2, 0, "o", {"memInCardNo": "m1"}),
        (3, 0, "o", {"memInCardNo": "", "generalGdsCode": "g1"}),
        (4, 0, "o", {"memInCardNo": "m1", "generalGdsCode": "g9"}),
        (5, 0, "o", {"memInCardNo": "m1", "generalGdsCode": None}),
    ])
    carts = messages(spark, [
        (1, 0, "error", {"visitor_id": "error", "general_cd": "g1"}),
        (2, 0, None, {"visitor_id": None, "general_cd": "g1"}),
        (3, 0, None, {"visitor_id": "v", "general_cd": "", "extra": 1}),
        (4, 0, None, '{"visitor_id": "v",'),
    ])
    products = spark.createDataFrame([("g1", "10")], "gds_cd string, catgroup3_id string")
    got = {(r.topic, r.seq): r.reason for r in msg_ops.message_rejects(cands, orders, carts, products).collect()}
    assert got == {
        ("candidates", 1): "malformed", ("candidates", 2): "missing_field", ("candidates", 3): "bad_type",
        ("candidates", 4): "malformed", ("candidates", 5): "missing_field", ("candidates", 6): "malformed",
        ("orders", 2): "missing_field", ("orders", 3): "empty_field", ("orders", 4): "unknown_product",
        ("orders", 5): "missing_field", ("carts", 2): "missing_field", ("carts", 4): "malformed",
    }
    kept = sorted((r.visitor_id, r.gds_cd) for r in msg_ops.extract_cart(carts).collect())
    assert kept == [("error", "g1"), ("v", "")]


# --- recommender end to end -------------------------------------------------------

CATALOG_ROWS = [
    ("g1", "R1", "A", "b1", "10"),
    ("g2", "R2", "A", "b1", "10"),
    ("g3", "R3", "B", "b2", "20"),
    ("g4", "R4", "A", "b1", "1"),
    ("g5", "R5", "B", "b3", "30"),
]


def _recommend(spark, gated=("1",), match=pf.EXACT):
    items = [
        item("g1", "0.2370", "R1"), item("g2", "0.2258", "R2"), item("g2", "0.1082", "R2"),
        item("g3", "0.1682", "R3"), item("g4", "0.0689", "R4"), item("g5", "0.9950", "R5"), item("g9", "0.5000", "R9"),
    ]
    msgs = messages(spark, [(1, 0, "u1", candidate("1", items, cookie="u1"))])
    cat = catalog(spark, CATALOG_ROWS)
    history = table(spark, "member_history", [("u1", "20,100")])
    rows = enrich_ops.enrich_candidates(msg_ops.flatten_candidates(msgs), cat)
    if match == pf.EXACT:
        kept = pf.exclude_purchased(rows, hist_ops.seed_pairs(history), gated)
    else:
        kept = pf.exclude_purchased_substring(rows, history, gated)
    out = scoring.recommendation_messages(scoring.recommendation_lists(scoring.brand_scores(kept))).collect()
    return [json.loads(r.value) for r in out]


def test_recommendation_message(spark):
    (msg,) = _recommend(spark)
    assert msg == {
        "recKey": "u1",
        "recLists": [
            {"brand_id": "b3", "catgroup3_id": "30", "user_brandcat_score": "1.0", "l1_gds_group_cd": "B", "l4_gds_group_cd": "R5"},
            {"brand_id": "b1", "catgroup3_id": "10", "user_brandcat_score": "0.246", "l1_gds_group_cd": "A", "l4_gds_group_cd": "R1"},
            {"brand_id": "b1", "catgroup3_id": "1", "user_brandcat_score": "0.0697", "l1_gds_group_cd": "A", "l4_gds_group_cd": "R4"},
        ],
    }


def test_recommendation_filter_variants(spark):
    (sub,) = _recommend(spark, match=pf.SUBSTRING)
    assert [e["catgroup3_id"] for e in sub["recLists"]] == ["30"]
    (members,) = _recommend(spark, gated=("0",))
    cats = {e["catgroup3_id"]: e["user_brandcat_score"] for e in members["recLists"]}
    assert cats["20"] == "0.17" and set(cats) == {"30", "10", "20", "1"}


# --- purchase history ---------------------------------------------------------------

def _history_inputs(spark, seed_rows, order_rows):
    products = spark.createDataFrame(
        [(g, c) for g, _, _, _, c in CATALOG_ROWS], "gds_cd string, catgroup3_id string"
    )
    orders = msg_ops.extract_orders(messages(spark, [
        (i + 1, sec, None, {"memInCardNo": m, "generalGdsCode": g}) for i, (m, g, sec) in enumerate(order_rows)
    ]))
    return hist_ops.seed_pairs(table(spark, "member_history", seed_rows)), orders, products


def test_update_history(spark):
    seed, orders, products = _history_inputs(
        spark,
        [("a", "20"), ("c", "100"), ("d", "20"), ("e", ",,"), ("f", None)],
        [("a", "g1", 0), ("a", "g1", 1), ("b", "g1", 2), ("b", "g2", 3), ("c", "g1", 4), ("d", "g9", 5)],
    )
    categorised = hist_ops.categorise_orders(hist_ops.distinct_orders(orders), products)
    got = {r.member_id: r.catentry3_id for r in hist_ops.update_history(seed, categorised).collect()}
    assert got == {"a": "10,20", "b": "10", "c": "10,100", "d": "20"}


@pytest.mark.parametrize("as_of,expected", [(1800, "10,20,30"), (1900, "20")])
def test_history_expiry(spark, as_of, expected):
    seed, orders, products = _history_inputs(spark, [("m", "20")], [("m", "g1", 0), ("m", "g5", 900)])
    valid = hist_ops.categorise_orders(orders, products).select("member_id", "ts", "catgroup3_id")
    got = hist_ops.history_as_of(seed, valid, F.lit(at(as_of)), 1000.0).collect()
    assert [(r.member_id, r.catentry3_id) for r in got] == [("m", expected)]


def test_history_expiry_new_session(spark):
    seed, orders, products = _history_inputs(
        spark, [("m", "20")], [("m", "g1", 0), ("m", "g5", 900), ("m", "g4", 2000)]
    )
    valid = hist_ops.categorise_orders(orders, products).select("member_id", "ts", "catgroup3_id")
    got = hist_ops.history_as_of(seed, valid, F.lit(at(2000)), 1000.0).first()
    assert got.catentry3_id == "1,20"


# --- recent cart items ----------------------------------------------------------------

def test_recent_cart_per_second(spark):
    events = [("a", 1), ("b", 1), ("b", 3), ("c", 4), ("d", 5), ("e", 5), ("f", 5), ("g", 5)]
    cart = msg_ops.extract_cart(messages(spark, [
        (i + 1, sec, "v", {"visitor_id": "v", "general_cd": g}) for i, (g, sec) in enumerate(events)
    ]))
    got = sorted((r.batch_start, r.items) for r in cart_ops.recent_items_per_batch(cart).collect())
    assert [items for _, items in got] == [["b", "a"], ["b", "b", "a"], ["c", "b", "b"], ["g", "f", "e"]]
    (last,) = cart_ops.recent_items(cart).collect()
    assert last.items == ["g", "f", "e"] and last.last_seq == 8


def test_recent_cart_late_row_keeps_arrival_order(spark):
    # the third arrival is late: its own second is the first one
    rows = [(1, 0, "v", {"visitor_id": "v", "general_cd": "a"}), (2, 5, "v", {"visitor_id": "v", "general_cd": "b"}),
            (3, 0, "v", {"visitor_id": "v", "general_cd": "c"})]
    cart = msg_ops.extract_cart(messages(spark, rows))
    got = sorted((r.batch_start, r.items) for r in cart_ops.recent_items_per_batch(cart).collect())
    assert [items for _, items in got] == [["c", "a"], ["c", "b", "a"]]


# --- word counts ------------------------------------------------------------------------

def test_sliding_counts(spark):
    lines = messages(spark, [(1, 0, None, "a b a"), (2, 2, None, "b"), (2, 2, None, "b"), (3, 3, None, "  \tx ")])
    rows = word_ops.words(lines.select("seq", "ts", "value").distinct())
    got = {(int((r.window_start - at(0)).total_seconds()), r.word): r["count"]
           for r in word_ops.sliding_counts(rows, "4 seconds", "2 seconds").collect()}
    assert got == {(-2, "a"): 2, (-2, "b"): 1, (0, "a"): 2, (0, "b"): 2, (2, "b"): 1, (0, "\tx"): 1, (2, "\tx"): 1}


def test_union_interactions(spark):
    orders = spark.createDataFrame([(1, "u", "g"), (5, "u", "g")], "seq long, member_id string, gds_cd string")
    carts = spark.createDataFrame([(1, "u", "g"), (2, "v", "g")], "seq long, visitor_id string, gds_cd string")
    got = {(r.user_id, r.gds_cd): (r.n_events, r.n_orders, r.n_carts, r.seqs) for r in mon_ops.union_interactions(orders, carts).collect()}
    assert got == {("u", "g"): (3, 2, 1, [1, 1, 5]), ("v", "g"): (1, 0, 1, [2])}


# --- properties over the stored tables ----------------------------------------------------

def test_merging_a_batch_twice_changes_nothing(spark, data_dir):
    from shopstream.plans.inputs import Inputs

    inputs = Inputs(spark, f"{data_dir}/odd")
    seed, categorised = inputs.seed(), inputs.categorised_orders()
    once = {tuple(r) for r in hist_ops.merge_history(seed, categorised).collect()}
    twice = {tuple(r) for r in hist_ops.merge_history(seed, categorised.unionByName(categorised)).collect()}
    assert once == twice


def test_history_lists_only_grow(spark, data_dir):
    from shopstream.plans.inputs import Inputs

    inputs = Inputs(spark, f"{data_dir}/odd")
    rows = sorted(hist_ops.merge_history(inputs.seed(), inputs.categorised_orders()).collect())
    last: dict[str, set] = {}
    for r in rows:
        cats = set(r.catentry3_id.split(","))
        assert last.get(r.member_id, set()) <= cats
        last[r.member_id] = cats


def test_no_score_exceeds_one(spark, data_dir):
    from shopstream.plans import recommender

    top = recommender.brand_scores(spark, f"{data_dir}/sf0.01").agg(F.max("user_brandcat_score")).first()[0]
    assert top <= 1.0


def test_arrival_scope_puts_a_late_row_in_its_arrival_batch(spark, tmp_path):
    from shopstream.plans import recommender
    from shopstream.sources import schemas

    # made-up tables: two messages of one shopper; the second arrives later but is stamped 10 s earlier
    folder = str(tmp_path)
    msgs = messages(spark, [
        (1, 20, None, candidate("3", [item("g1", "0.2000", "R1")], cookie="u")),
        (2, 10, None, candidate("3", [item("g4", "0.1000", "R4")], cookie="u")),
    ])
    msgs.write.parquet(f"{folder}/candidate_msgs.parquet")
    cat = catalog(spark, CATALOG_ROWS)
    spark.createDataFrame([(g, "n", l4, b) for g, l4, _, b, _ in CATALOG_ROWS], schemas.GOODS).write.parquet(f"{folder}/goods.parquet")
    spark.createDataFrame([(l4, "n", l1, "d") for _, l4, l1, _, _ in CATALOG_ROWS], schemas.GOODS_GROUPS).write.parquet(f"{folder}/goods_groups.parquet")
    spark.createDataFrame([(f"e{g}", g, "Item") for g, *_ in CATALOG_ROWS], schemas.CATENTRIES).write.parquet(f"{folder}/catentries.parquet")
    spark.createDataFrame([(f"e{g}", "1", "a", "2", "b", c, "name") for g, *_, c in CATALOG_ROWS], schemas.CATENTRY_GROUPS).write.parquet(f"{folder}/catentry_groups.parquet")
    table(spark, "member_history", [("x", "1")]).write.parquet(f"{folder}/member_history.parquet")
    assert cat.count() == 5
    by_arrival = recommender.recommend_per_arrival_batch(spark, folder).collect()
    assert [(r.batch_start, [e["catgroup3_id"] for e in json.loads(r.value)["recLists"]]) for r in by_arrival] == [
        (at(20), ["10", "1"])
    ]
    by_own_second = recommender.recommend_brand_categories(spark, folder).collect()
    assert sorted(r.batch_start for r in by_own_second) == [at(10), at(20)]
