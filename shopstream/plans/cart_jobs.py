"""Cart jobs: accepted cart events, recent items per visitor, recommendations from them, republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import cart as cart_ops
from shopstream.operators import messages as msg_ops
from shopstream.operators import scoring
from shopstream.plans import catalog_jobs
from shopstream.plans.inputs import Inputs, kept
from shopstream.plans.outputs import stored
from shopstream.plans.sql_parts import CART, CATALOG, MESSAGE_LIST, ROUND3, with_parts


def cart_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted cart delivery: visitor and product."""
    return Inputs(spark, folder).cart()


def recent_cart_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's last three cart products, newest first, over all cart input.

    Stores them as a snapshot, and the unusable cart messages with their reason.
    """
    inputs = Inputs(spark, folder)
    with kept(inputs.parsed("cart_msgs")):
        stored(inputs.cart_rejects(), "cart_rejects", folder)
        return stored(cart_ops.recent_items(inputs.cart()), "recent_cart_items", folder)


def cart_recent_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """For every second with cart events, each active visitor's last three products up to that second."""
    return cart_ops.recent_items_per_batch(Inputs(spark, folder).cart())


def cart_recent_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog category of each visitor's last three cart products, in item order."""
    inputs = Inputs(spark, folder)
    return cart_ops.item_categories(cart_ops.recent_items(inputs.cart()), inputs.product_categories())


def similar_cart_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product the seven that most often share a visitor's last-three cart list with it."""
    return cart_ops.similar_products(cart_ops.cart_lists(Inputs(spark, folder).cart()))


def recent_cart_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Brand-category recommendations for every visitor, from the last three cart products and those similar to them.

    Stores the catalog, the unusable cart messages with their reason, and the messages (key, value) that it returns.
    """
    inputs = Inputs(spark, folder)
    catalog = catalog_jobs.build_catalog(spark, folder)
    with kept(inputs.parsed("cart_msgs")):
        stored(inputs.cart_rejects(), "cart_rejects", folder)
        cart = inputs.cart()
        similar = cart_ops.similar_products(cart_ops.cart_lists(cart))
        parts = cart_ops.product_parts(similar, cart.select("gds_cd").distinct(), catalog)
        groups = scoring.merge_parts(cart_ops.cart_parts(cart_ops.recent_items(cart), parts))
        lists = scoring.recommendation_lists(scoring.score_groups(groups))
        return stored(scoring.recommendation_messages(lists).select("key", "value"), "cart_recommendations", folder)


def republish_cart_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted cart events as clean keyed JSON messages, to re-drive the cart job from stored data."""
    return stored(msg_ops.encode_cart_events(Inputs(spark, folder).cart()), "cart_events", folder)


# Reference SQL (DuckDB) stating what the queries above return.
CART_EXTRACT_SQL = with_parts(CART) + "\nSELECT * FROM cart"

RECENT_CART_ITEMS_SQL = with_parts(CART) + """
SELECT visitor_id, list(gds_cd ORDER BY seq DESC) AS items, max(seq) AS last_seq
FROM (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY seq DESC) AS rn FROM cart)
WHERE rn <= 3 GROUP BY visitor_id"""

REPUBLISH_CART_EVENTS_SQL = with_parts(CART) + """
SELECT seq, visitor_id AS key, json_object('visitor_id', visitor_id, 'general_cd', gds_cd)::VARCHAR AS value FROM cart"""

CART_RECENT_PER_BATCH_SQL = with_parts(CART) + """,
active AS (SELECT DISTINCT date_trunc('second', ts) AS batch_start, visitor_id FROM cart),
ranked AS (
  SELECT a.batch_start, a.visitor_id, c.seq, c.gds_cd,
         row_number() OVER (PARTITION BY a.batch_start, a.visitor_id ORDER BY c.seq DESC) AS rn
  FROM active a JOIN cart c ON a.visitor_id = c.visitor_id AND date_trunc('second', c.ts) <= a.batch_start
)
SELECT batch_start, visitor_id, list(gds_cd ORDER BY seq DESC) AS items FROM ranked WHERE rn <= 3 GROUP BY ALL"""

CART_RECENT_CATEGORIES_SQL = with_parts(CART, CATALOG) + """,
recent AS (
  SELECT visitor_id, seq, gds_cd, row_number() OVER (PARTITION BY visitor_id ORDER BY seq DESC) AS rn FROM cart
)
SELECT r.visitor_id, list(r.gds_cd ORDER BY r.rn) AS items, list(p.catgroup3_id ORDER BY r.rn) AS categories,
       CAST(count(p.catgroup3_id) AS INTEGER) AS n_known
FROM recent r LEFT JOIN product_cat p ON r.gds_cd = p.gds_cd
WHERE r.rn <= 3 GROUP BY r.visitor_id"""

_SIMILAR = """,
lists AS (
  SELECT c.seq, list(DISTINCT p.gds_cd) AS items
  FROM (SELECT seq, visitor_id, lag(seq, 2) OVER (PARTITION BY visitor_id ORDER BY seq) AS first_seq FROM cart) c
  JOIN cart p ON p.visitor_id = c.visitor_id AND p.seq BETWEEN coalesce(c.first_seq, p.seq) AND c.seq
  GROUP BY c.seq
),
listed AS (SELECT seq, unnest(items) AS gds_cd FROM lists),
held AS (SELECT gds_cd, count(*) AS n FROM listed GROUP BY gds_cd),
together AS (
  SELECT a.gds_cd, b.gds_cd AS sim_gds_id, count(*) AS n_together
  FROM listed a JOIN listed b ON a.seq = b.seq AND a.gds_cd <> b.gds_cd GROUP BY ALL
),
similar_scored AS (
  SELECT t.*, n_together::DOUBLE / (a.n + b.n - n_together) AS score
  FROM together t JOIN held a ON t.gds_cd = a.gds_cd JOIN held b ON t.sim_gds_id = b.gds_cd
),
similar_products AS (
  SELECT gds_cd,
         CAST(row_number() OVER (PARTITION BY gds_cd ORDER BY score DESC, n_together DESC, sim_gds_id) AS INTEGER) AS rank,
         sim_gds_id, n_together, score
  FROM similar_scored QUALIFY rank <= 7
)"""

SIMILAR_CART_PRODUCTS_SQL = with_parts(CART) + _SIMILAR + "\nSELECT * FROM similar_products"

RECENT_CART_RECOMMENDATIONS_SQL = with_parts(CART, CATALOG) + _SIMILAR + f""",
recent AS (SELECT visitor_id, seq, gds_cd FROM cart QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY seq DESC) <= 3),
seeded AS (
  SELECT visitor_id, gds_cd, 1.0::DOUBLE AS score FROM recent
  UNION ALL
  SELECT r.visitor_id, s.sim_gds_id, s.score FROM recent r JOIN similar_products s ON r.gds_cd = s.gds_cd
),
ranked AS (
  SELECT s.visitor_id AS rec_key, k.*, s.score,
         count(*) OVER (PARTITION BY visitor_id, catgroup3_id, brand_cd) AS brand_num,
         row_number() OVER (PARTITION BY visitor_id, catgroup3_id, brand_cd
           ORDER BY score DESC, l1_gds_group_cd DESC NULLS LAST, l4_gds_group_cd DESC NULLS LAST) AS rn
  FROM seeded s JOIN catalog k ON s.gds_cd = k.gds_cd
),
best AS (SELECT *, score * (1 + 0.012::DOUBLE * brand_num) AS x FROM ranked WHERE rn = 1),
scores AS (SELECT *, least({ROUND3}, 1.0::DOUBLE) AS user_brandcat_score FROM best)
SELECT rec_key AS key, {MESSAGE_LIST} AS value FROM scores GROUP BY rec_key"""
