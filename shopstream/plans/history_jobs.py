"""Purchase-history jobs: orders, categories, merge, expiry and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import history as hist_ops
from shopstream.operators import history_log
from shopstream.operators import messages as msg_ops
from shopstream.operators.similarity import cross_sell
from shopstream.plans.inputs import Inputs, kept
from shopstream.plans.outputs import input_key, stored, table_name
from shopstream.plans.sql_parts import CATALOG, ORDERS, SEED, with_parts
from shopstream.session import job_dir
from shopstream.sources.batch_log import BatchLog
from shopstream.sources.sinks import replace_table

# Quiet gap after which a member's live order history expires.
DEFAULT_TTL_SECONDS = 1000.0


def orders_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted order delivery: member card, product and second."""
    return Inputs(spark, folder).orders()


def orders_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (second, member, product) order pairs with the first seq and the order count."""
    return hist_ops.distinct_orders(Inputs(spark, folder).orders())


def orders_categorise(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ordered products per second with their one catalog category; unknown products drop out."""
    return Inputs(spark, folder).categorised_orders().select(
        "batch_start", "member_id", "gds_cd", "catgroup3_id", "first_seq"
    )


def orders_unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered products without a catalog category, with the orders they affect."""
    inputs = Inputs(spark, folder)
    orders = inputs.orders()
    known = inputs.product_categories().where(F.col("catgroup3_id").isNotNull()).select(
        F.col("gds_cd").alias("k_gds_cd")
    )
    unknown = orders.join(known, orders["gds_cd"] == known["k_gds_cd"], "left_anti")
    return unknown.groupBy("gds_cd").agg(
        F.count("*").alias("n_orders"), F.countDistinct("member_id").alias("n_members")
    )


def member_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct categories each member bought in each second."""
    return hist_ops.member_categories(Inputs(spark, folder).categorised_orders())


def member_category_goods(spark: SparkSession, folder: str) -> DataFrame:
    """The products each member bought per category over all orders, with the order count."""
    return hist_ops.member_category_goods(Inputs(spark, folder).categorised_orders())


def history_seed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse purchase history as distinct (member, category) rows."""
    return Inputs(spark, folder).seed()


def history_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """One clean, sorted category list per warehouse member, merging repeated member rows."""
    return hist_ops.resolve_history(Inputs(spark, folder).table("member_history"))


def history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """History log rows per (batch_start, member) that ordered, as stored in the history log.

    A batch's rows take the place of what an earlier run wrote for it; other batches stay.
    """
    inputs = Inputs(spark, folder)
    log = history_log.merged_log(spark, job_dir(spark, "history_log", input_key(spark, folder)))
    return commit_seconds(log, hist_ops.merge_history(inputs.seed(), inputs.categorised_orders()))


def commit_seconds(log: BatchLog, rows: DataFrame) -> DataFrame:
    """Write ``rows`` for the seconds from their first to their last ``batch_start``; returns what the log then holds for them."""
    with kept(rows):
        second = F.unix_seconds("batch_start")
        low, high = rows.agg(F.min(second), F.max(second)).first()
        if low is not None:
            log.add(rows, low, high)
    return log.read(near=[] if low is None else [(low, high)])


def history_expiry(spark: SparkSession, folder: str, ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """History as of the latest order time, live entries expiring after ``ttl``."""
    inputs = Inputs(spark, folder)
    as_of = inputs.messages("order_msgs").agg(F.max("ts")).scalar()
    orders = inputs.orders()
    cats = inputs.product_categories().where(F.col("catgroup3_id").isNotNull()).select(
        F.col("gds_cd").alias("p_gds_cd"), "catgroup3_id"
    )
    valid = orders.join(cats, orders["gds_cd"] == cats["p_gds_cd"], "inner").select("member_id", "ts", "catgroup3_id")
    return hist_ops.history_as_of(inputs.seed(), valid, as_of, ttl_seconds)


def update_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's history: seed plus the categories of all valid orders.

    Stores the history table and the unusable orders with their reason.
    """
    return store_history(Inputs(spark, folder))


def store_history(inputs: Inputs, history: str = "purchase_history", rejects: str = "order_rejects") -> DataFrame:
    """``update_purchase_history`` of ``inputs``, stored as the results ``history`` and ``rejects``."""
    with kept(inputs.parsed("order_msgs"), inputs.product_categories()):
        stored(inputs.order_rejects(), rejects, inputs.folder)
        return stored(hist_ops.update_history(inputs.seed(), inputs.categorised_orders()), history, inputs.folder)


def redrive_unknown_orders(inputs: Inputs, history: str = "purchase_history", rejects: str = "order_rejects") -> DataFrame:
    """Try the stored orders of unknown products again, with the catalog of ``inputs``.

    Returns seq, member_id, gds_cd, catgroup3_id, is_new for each of them; ``is_new`` tells that the member's stored history
    lacked the category. What they bought is added to the stored history, and only orders whose product is still unknown
    stay among the rejects, next to those with other reasons. The history is written first, so a run that breaks off can be repeated.
    """
    spark, folder = inputs.spark, inputs.folder
    quarantine = spark.table(table_name(spark, rejects, folder))
    bought = spark.table(table_name(spark, history, folder)).select(
        "member_id", F.explode(hist_ops.split_categories(F.col("catentry3_id"))).alias("catgroup3_id")
    )
    orders = msg_ops.parse_order_messages(quarantine.where(F.col("reason") == msg_ops.UNKNOWN_PRODUCT))
    tried = orders.join(inputs.product_categories(), "gds_cd", "left").join(
        bought.withColumn("bought", F.lit(True)), ["member_id", "catgroup3_id"], "left"
    )
    is_new = F.col("catgroup3_id").isNotNull() & F.col("bought").isNull()
    tried = stored(tried.select("seq", "member_id", "gds_cd", "catgroup3_id", is_new.alias("is_new")), f"{rejects}_tried_again", folder)
    recovered = tried.where(F.col("catgroup3_id").isNotNull())
    stored(hist_ops.update_history(bought, recovered), history, folder)
    stored(quarantine.join(recovered, "seq", "left_anti"), rejects, folder)
    return tried


def cross_sell_categories(spark: SparkSession, folder: str) -> DataFrame:
    """For every member the seven categories not bought yet that most often go together with one the member has.

    What members bought is worked out once and kept in the checkpoint folder, as several steps read it.
    """
    inputs = Inputs(spark, folder)
    return cross_sell(hist_ops.bought_pairs(inputs.seed(), inputs.categorised_orders()).checkpoint())


def compact_history(seed: DataFrame, log: DataFrame) -> DataFrame:
    """Fold a history log (member_id, catentry3_id lists per batch) and the seed
    pairs into one new seed: one row per member with all its categories."""
    log_pairs = log.select(
        "member_id", F.explode(hist_ops.split_categories(F.col("catentry3_id"))).alias("catgroup3_id")
    )
    return hist_ops.update_history(seed, log_pairs)


def publish_purchase_history(spark: SparkSession, folder: str, table_name: str, location: str) -> DataFrame:
    """Write every member's history as a new version of ``table_name`` and
    switch readers to it in one step (member_id, catentry3_id, n_categories).

    The table has the warehouse history's shape, so it can serve as the seed
    of later runs and be read by the recommender.
    """
    return replace_table(
        spark, update_purchase_history(spark, folder), table_name, location, sort_within=["member_id"]
    )


def commit_orders(inputs: Inputs) -> BatchLog:
    """Commit all orders to the order log of this input, by second, and store the unusable ones with their reason."""
    log = history_log.order_log(inputs.spark, job_dir(inputs.spark, "order_log", input_key(inputs.spark, inputs.folder)))
    with kept(inputs.parsed("order_msgs"), inputs.product_categories()):
        stored(inputs.order_rejects(), "order_rejects", inputs.folder)
        commit_seconds(log, inputs.categorised_orders())
    return log


def history_log_readback(spark: SparkSession, folder: str) -> DataFrame:
    """The history as read from a compacted seed and the order batches after it.

    The first half of the time that orders span is compacted with the warehouse history. ``n_later`` tells how
    many of a member's categories only the later batches add.
    """
    inputs = Inputs(spark, folder)
    log = commit_orders(inputs)
    low, high = log.read().agg(F.min(F.unix_seconds("batch_start")), F.max(F.unix_seconds("batch_start"))).first()
    cut = 0 if low is None else low + (high - low) // 2
    later = log.read().where(F.unix_seconds("batch_start") > cut)
    log.add(later, cut + 1, max(cut + 1, high or 0))
    history_log.compact_orders(log, inputs.seed(), cut)
    return history_log.read_back(log, cut)


def compact_history_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compaction over the log the batch merge writes: equals the full update."""
    inputs = Inputs(spark, folder)
    log = hist_ops.merge_history(inputs.seed(), inputs.categorised_orders())
    return compact_history(inputs.seed(), log)


# Reference SQL (DuckDB) stating what the queries above return.
_CATEGORISED = """,
ord_distinct AS (
  SELECT batch_start, member_id, gds_cd, min(seq) AS first_seq, count(*) AS n_orders FROM orders GROUP BY ALL
),
categorised AS (
  SELECT o.*, p.catgroup3_id FROM ord_distinct o JOIN product_cat p ON o.gds_cd = p.gds_cd
  WHERE p.catgroup3_id IS NOT NULL
)"""

ORDERS_EXTRACT_SQL = with_parts(ORDERS) + "\nSELECT * FROM orders"

ORDERS_DISTINCT_SQL = with_parts(ORDERS) + """
SELECT batch_start, member_id, gds_cd, min(seq) AS first_seq, count(*) AS n_orders FROM orders GROUP BY ALL"""

ORDERS_CATEGORISE_SQL = with_parts(ORDERS, CATALOG) + _CATEGORISED + """
SELECT batch_start, member_id, gds_cd, catgroup3_id, first_seq FROM categorised"""

ORDERS_UNKNOWN_PRODUCTS_SQL = with_parts(ORDERS, CATALOG) + """
SELECT gds_cd, count(*) AS n_orders, count(DISTINCT member_id) AS n_members FROM orders
WHERE gds_cd NOT IN (SELECT gds_cd FROM product_cat WHERE catgroup3_id IS NOT NULL) GROUP BY gds_cd"""

MEMBER_CATEGORY_GOODS_SQL = with_parts(ORDERS, CATALOG) + _CATEGORISED + """
SELECT member_id, catgroup3_id, list(DISTINCT gds_cd ORDER BY gds_cd) AS goods, sum(n_orders) AS n_orders
FROM categorised GROUP BY member_id, catgroup3_id"""

HISTORY_SEED_ROWS_SQL = with_parts(SEED) + "\nSELECT * FROM seed"

HISTORY_RESOLVE_SQL = with_parts(SEED) + """
SELECT m.member_id, coalesce(s.cats, '') AS catentry3_id, m.n_rows
FROM (SELECT member_id, count(*) AS n_rows FROM member_history GROUP BY member_id) m
LEFT JOIN (SELECT member_id, string_agg(catgroup3_id, ',' ORDER BY catgroup3_id) AS cats FROM seed GROUP BY member_id) s
  ON m.member_id = s.member_id"""

HISTORY_MERGE_SQL = with_parts(ORDERS, CATALOG, SEED) + _CATEGORISED + """,
batches AS (SELECT DISTINCT batch_start, member_id FROM categorised),
pairs AS (
  SELECT b.batch_start, b.member_id, s.catgroup3_id FROM batches b JOIN seed s ON b.member_id = s.member_id
  UNION
  SELECT b.batch_start, b.member_id, c.catgroup3_id FROM batches b JOIN categorised c
    ON b.member_id = c.member_id AND c.batch_start <= b.batch_start
)
SELECT batch_start, member_id, string_agg(catgroup3_id, ',' ORDER BY catgroup3_id) AS catentry3_id
FROM pairs GROUP BY batch_start, member_id"""

_PAIRS = """,
pairs AS (
  SELECT member_id, catgroup3_id FROM seed
  UNION
  SELECT o.member_id, p.catgroup3_id FROM orders o JOIN product_cat p ON o.gds_cd = p.gds_cd
  WHERE p.catgroup3_id IS NOT NULL
)"""

UPDATE_PURCHASE_HISTORY_SQL = with_parts(ORDERS, CATALOG, SEED) + _PAIRS + """
SELECT member_id, string_agg(catgroup3_id, ',' ORDER BY catgroup3_id) AS catentry3_id,
       CAST(count(*) AS INTEGER) AS n_categories
FROM pairs GROUP BY member_id"""

CROSS_SELL_CATEGORIES_SQL = with_parts(ORDERS, CATALOG, SEED) + _PAIRS + """,
held AS (SELECT catgroup3_id, count(*) AS n FROM pairs GROUP BY catgroup3_id),
together AS (
  SELECT a.catgroup3_id AS b, c.catgroup3_id AS c, count(*) AS n
  FROM pairs a JOIN pairs c ON a.member_id = c.member_id AND a.catgroup3_id <> c.catgroup3_id GROUP BY ALL
),
similar_cats AS (
  SELECT t.b, t.c, t.n::DOUBLE / (x.n + y.n - t.n) AS score
  FROM together t JOIN held x ON t.b = x.catgroup3_id JOIN held y ON t.c = y.catgroup3_id
),
best AS (
  SELECT p.member_id, s.c, s.score, s.b
  FROM pairs p JOIN similar_cats s ON p.catgroup3_id = s.b
  WHERE NOT EXISTS (SELECT 1 FROM pairs o WHERE o.member_id = p.member_id AND o.catgroup3_id = s.c)
  QUALIFY row_number() OVER (PARTITION BY p.member_id, s.c ORDER BY s.score DESC, s.b) = 1
)
SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY score DESC, c) AS INTEGER) AS rank,
       c AS catgroup3_id, score, b AS because_catgroup3_id
FROM best QUALIFY rank <= 7"""

COMPACT_HISTORY_LOG_SQL = UPDATE_PURCHASE_HISTORY_SQL

MEMBER_CATEGORIES_SQL = with_parts(ORDERS, CATALOG) + _CATEGORISED + """
SELECT batch_start, member_id, list(DISTINCT catgroup3_id ORDER BY catgroup3_id) AS categories
FROM categorised GROUP BY batch_start, member_id"""

HISTORY_EXPIRY_SQL = with_parts(ORDERS, CATALOG, SEED) + """,
valid AS (
  SELECT o.member_id, o.ts, p.catgroup3_id FROM orders o JOIN product_cat p ON o.gds_cd = p.gds_cd
  WHERE p.catgroup3_id IS NOT NULL AND o.ts <= (SELECT max(ts) FROM order_msgs)
),
gaps AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY member_id ORDER BY ts)) AS gap FROM valid
),
sessions AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 1000000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY member_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM gaps
),
last_session AS (
  SELECT member_id, max(sid) AS sid, max(ts) AS last_ts FROM sessions GROUP BY member_id
),
live AS (
  SELECT s.member_id, s.catgroup3_id FROM sessions s JOIN last_session l ON s.member_id = l.member_id AND s.sid = l.sid
  WHERE epoch_us((SELECT max(ts) FROM order_msgs)) - epoch_us(l.last_ts) < 1000000000
),
pairs AS (SELECT member_id, catgroup3_id FROM seed UNION SELECT member_id, catgroup3_id FROM live)
SELECT member_id, string_agg(catgroup3_id, ',' ORDER BY catgroup3_id) AS catentry3_id FROM pairs GROUP BY member_id"""

HISTORY_LOG_READBACK_SQL = with_parts(ORDERS, CATALOG, SEED) + _CATEGORISED + """,
cut AS (
  SELECT make_timestamp(CAST(1000000 * floor((min(epoch(batch_start)) + max(epoch(batch_start))) / 2) AS BIGINT)) AS last_second FROM categorised
),
pairs AS (
  SELECT member_id, catgroup3_id, min(later) AS later
  FROM (SELECT member_id, catgroup3_id, 0 AS later FROM seed
        UNION ALL
        SELECT member_id, catgroup3_id, CAST(batch_start::TIMESTAMP > (SELECT last_second FROM cut) AS INTEGER) FROM categorised)
  GROUP BY member_id, catgroup3_id
)
SELECT member_id, string_agg(catgroup3_id, ',' ORDER BY catgroup3_id) AS catentry3_id,
       CAST(count(*) AS INTEGER) AS n_categories, CAST(sum(later) AS INTEGER) AS n_later
FROM pairs GROUP BY member_id"""
