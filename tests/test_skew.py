"""Jobs stay exact when one key carries a third of a topic's rows."""

import json
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstream.plans import candidate_jobs, cart_jobs, history_jobs, recommender
from tests.compare import assert_same, duck

WAREHOUSE = ("goods", "goods_groups", "catentries", "catentry_groups", "member_history")

# Made-up hot keys for the test: a shared device, a crawler visitor, a reseller card.
HOT_DEVICE = "860000000000000"
HOT_VISITOR = "vcrawler00000000"
HOT_MEMBER = "6000000001"


def _rewrite(value, change):
    try:
        msg = json.loads(value)
    except (TypeError, ValueError):
        return value
    if not isinstance(msg, dict):
        return value
    change(msg)
    return json.dumps(msg, separators=(",", ":"))


def _skew(src, dst, table, change):
    t = pq.read_table(f"{src}/{table}.parquet")
    values = t.column("value").to_pylist()
    seqs = t.column("seq").to_pylist()
    new = [_rewrite(v, change) if s % 3 == 0 else v for v, s in zip(values, seqs)]
    t = t.set_column(t.schema.get_field_index("value"), "value", pa.array(new, pa.string()))
    pq.write_table(t, f"{dst}/{table}.parquet")


def _device(msg):
    msg.update(userType="4", imei=HOT_DEVICE)


def _visitor(msg):
    msg["visitor_id"] = HOT_VISITOR


def _member(msg):
    msg["memInCardNo"] = HOT_MEMBER


@pytest.fixture(scope="module")
def skewed(data_dir):
    src = f"{data_dir}/odd"
    dst = tempfile.mkdtemp(prefix="skewed-")
    for t in WAREHOUSE + ("text_lines",):
        shutil.copy(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    _skew(src, dst, "candidate_msgs", _device)
    _skew(src, dst, "cart_msgs", _visitor)
    _skew(src, dst, "order_msgs", _member)
    return dst


CASES = {
    "top_candidate_keys": (candidate_jobs.top_candidate_keys, candidate_jobs.TOP_CANDIDATE_KEYS_SQL),
    "brand_scores": (recommender.brand_scores, recommender.BRAND_SCORES_SQL),
    "recommend_brand_categories": (recommender.recommend_brand_categories, recommender.RECOMMEND_BRAND_CATEGORIES_SQL),
    "exclude_purchased_substring": (recommender.exclude_purchased_substring, recommender.EXCLUDE_PURCHASED_SUBSTRING_SQL),
    "recent_cart_items": (cart_jobs.recent_cart_items, cart_jobs.RECENT_CART_ITEMS_SQL),
    "cart_recent_per_batch": (cart_jobs.cart_recent_per_batch, cart_jobs.CART_RECENT_PER_BATCH_SQL),
    "update_purchase_history": (history_jobs.update_purchase_history, history_jobs.UPDATE_PURCHASE_HISTORY_SQL),
    "history_merge": (history_jobs.history_merge, history_jobs.HISTORY_MERGE_SQL),
    "history_expiry": (history_jobs.history_expiry, history_jobs.HISTORY_EXPIRY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_a_hot_key(spark, skewed, name):
    job, sql = CASES[name]
    assert_same(job(spark, skewed), duck(skewed), sql)


def test_hot_key_is_present(spark, skewed):
    top = candidate_jobs.top_candidate_keys(spark, skewed).first()
    assert top.rec_key == HOT_DEVICE and top.share > 0.3
