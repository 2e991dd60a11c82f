"""Suggested categories, boosts compared, and orders tried again after a catalog refresh, on made-up rows."""

import collections
import random
import tempfile

from pyspark.sql import functions as F

from shopstream.operators.conversions import compare_boosts
from shopstream.operators.similarity import cross_sell
from shopstream.plans import history_jobs
from shopstream.plans.inputs import Inputs
from tests.builders import at, messages, table


def suggested(spark, members):
    rows = [(m, c) for m, cats in members.items() for c in cats]
    got = cross_sell(spark.createDataFrame(rows, "member_id string, catgroup3_id string")).collect()
    return {(r.member_id, r["rank"]): (r.catgroup3_id, round(r.score, 12), r.because_catgroup3_id) for r in got}


def test_members_get_what_goes_with_their_categories(spark):
    got = suggested(spark, {"a": "12", "b": "12", "c": "13"})
    third = round(1 / 3, 12)
    assert got == {("a", 1): ("3", third, "1"), ("b", 1): ("3", third, "1"), ("c", 1): ("2", round(2 / 3, 12), "1")}


def test_suggestions_match_plain_python(spark):
    rng = random.Random(3)
    cats = [f"{n}" for n in range(40)] + [" 1", "a", "A"]
    members = {f"m{n}": set(rng.sample(cats, rng.choice([1, 2, 3, 12, 30]))) for n in range(60)} | {"all": set(cats), "alone": {"only"}}
    n_with = collections.Counter(c for held in members.values() for c in held)
    both = collections.Counter((b, c) for held in members.values() for b in held for c in held if b != c)
    score = {(b, c): n / (n_with[b] + n_with[c] - n) for (b, c), n in both.items()}
    want = {}
    for m, held in members.items():
        best = {}
        for c in set(cats) - held:
            found = [(-score[b, c], b) for b in held if (b, c) in score]
            if found:
                best[c] = min(found)
        for rank, (far, c, b) in enumerate(sorted((far, c, b) for c, (far, b) in best.items())[:7], 1):
            want[m, rank] = (c, round(-far, 12), b)
    assert suggested(spark, members) == want


def test_boost_can_move_a_hit_to_the_top(spark):
    groups = [
        (at(1), "m", "1", "x", 1, 0.50), (at(1), "m", "2", "x", 30, 0.40), (at(1), "m", None, None, 1, 0.1),
        (at(5), "m", "2", "x", 1, 0.5),  # nothing later: not judged
        (at(1), "other", "2", "x", 1, 0.5),
    ]
    orders = [(at(4), "m", "2"), (at(2), "m", "9"), (at(5), "m", "1"), (at(1), "other", "2")]
    got = compare_boosts(
        spark.createDataFrame(groups, "batch_start timestamp, rec_key string, catgroup3_id string, brand_cd string, brand_num long, best_score double"),
        spark.createDataFrame(orders, "batch_start timestamp, member_id string, catgroup3_id string").where("catgroup3_id <> '1'"),
        [0.0, 0.012],
    )
    assert [tuple(r) for r in got.collect()] == [(0.0, 3, 0, 1, 1, 0.5), (0.012, 3, 1, 1, 1, 1.0)]
    assert [tuple(r) for r in compare_boosts(spark.createDataFrame([], got_schema()), spark.createDataFrame([], "batch_start timestamp, member_id string, catgroup3_id string"), [0.0]).collect()] == [
        (0.0, 0, 0, 0, 0, None)
    ]


def got_schema():
    return "batch_start timestamp, rec_key string, catgroup3_id string, brand_cd string, brand_num long, best_score double"


def test_orders_of_unknown_products_are_tried_again(spark):
    folder = tempfile.mkdtemp(prefix="redrive-")
    order = lambda member, product: {"memInCardNo": member, "generalGdsCode": product}
    orders = [
        (1, 1, None, order("m", "known")), (2, 1, None, order("m", "late")), (2, 1, None, order("m", "late")), (3, 2, None, order("m", "late")),
        (4, 2, None, order("n", "late")), (5, 3, None, order("n", "never")), (6, 3, None, "no object"), (7, 4, None, order("new", "same")),
        (8, 4, None, order("m", "same")),
    ]
    category = {"known": "1", "late": "2", "same": "1"}
    tables = {
        "goods": [{"gds_cd": p, "l4_gds_group_cd": "R", "brand_cd": "b"} for p in category],
        "goods_groups": [{"l4_gds_group_cd": "R", "l1_gds_group_cd": "L"}],
        "catentries": [{"catentry_id": p, "gds_id": p} for p in category],
        "catentry_groups": [{"catentry_id": p, "catgroup3_id": c, "catgroup3_name": "x"} for p, c in category.items()],
        "member_history": [{"member_id": "n", "catentry3_id": "2,5"}],
    }
    messages(spark, orders).write.parquet(f"{folder}/order_msgs.parquet")
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    inputs = Inputs(spark, folder)
    history_jobs.store_history(Inputs(spark, folder, {"goods": inputs.table("goods").where("gds_cd = 'known'")}))
    rejects = lambda: {(r.seq, r.reason) for r in spark.table(history_jobs.table_name(spark, "order_rejects", folder)).collect()}
    history = lambda: {(r.member_id, r.catentry3_id) for r in spark.table(history_jobs.table_name(spark, "purchase_history", folder)).collect()}
    assert {seq for seq, _ in rejects()} == {2, 3, 4, 5, 6, 7, 8}

    got = {r.seq: (r.member_id, r.gds_cd, r.catgroup3_id, r.is_new) for r in history_jobs.redrive_unknown_orders(inputs).collect()}
    assert got == {
        2: ("m", "late", "2", True), 3: ("m", "late", "2", True), 4: ("n", "late", "2", False), 5: ("n", "never", None, False),
        7: ("new", "same", "1", True), 8: ("m", "same", "1", False),
    }
    for _ in range(2):  # trying again changes nothing
        assert rejects() == {(5, "unknown_product"), (6, "malformed")}
        assert history() == {("m", "1,2"), ("n", "2,5"), ("new", "1")}
        history_jobs.redrive_unknown_orders(inputs).count()
    assert history_jobs.update_purchase_history(spark, folder).where(F.col("member_id") == "m").first().catentry3_id == "1,2"
