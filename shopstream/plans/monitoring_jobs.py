"""Feed monitoring and quarantine jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import messages as msg_ops
from shopstream.operators import monitoring as mon_ops
from shopstream.operators.funnel import hourly_counts
from shopstream.plans.inputs import Inputs
from shopstream.plans.outputs import stored
from shopstream.plans.sql_parts import CANDIDATE_ITEMS, CART, CATALOG, ORDERS, with_parts
from shopstream.sources.schemas import TOPIC_OF_TABLE


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every unusable delivery of the candidate, order and cart topics with its first reason."""
    return stored(Inputs(spark, folder).rejects(), "message_rejects", folder)


def batch_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, deliveries and rejects per topic and second, one read per topic."""
    inputs = Inputs(spark, folder)
    parts = [
        mon_ops.batch_counts("candidates", inputs.parsed("candidate_msgs")),
        mon_ops.batch_counts("orders", msg_ops.order_reasons(inputs.parsed("order_msgs"), inputs.product_categories())),
        mon_ops.batch_counts("carts", inputs.parsed("cart_msgs")),
        mon_ops.batch_counts("lines", inputs.messages("text_lines")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, how many deliveries arrive after later-stamped ones and by how much."""
    inputs = Inputs(spark, folder)
    out = None
    for table, topic in TOPIC_OF_TABLE.items():
        part = mon_ops.lateness(topic, inputs.messages(table))
        out = part if out is None else out.unionByName(part)
    return out


def union_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and cart events as one interaction list, grouped by shopper and product."""
    inputs = Inputs(spark, folder)
    return mon_ops.union_interactions(inputs.orders(), inputs.cart())


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How often each product was offered, put into a cart and ordered, by hour, with its category."""
    inputs = Inputs(spark, folder)
    offered = inputs.candidates().select("ts", F.col("sim_gds_id").alias("gds_cd"))
    return hourly_counts(offered, inputs.cart(), inputs.orders()).join(inputs.product_categories(), "gds_cd", "left").select(
        "hour_start", "gds_cd", "n_offered", "n_carted", "n_ordered", "catgroup3_id"
    )


# Reference SQL (DuckDB) stating what the queries above return.
_REJECTS = """,
all_rejects AS (
  SELECT 'candidates' AS topic, seq, ts, value,
    CASE WHEN coalesce(json_type(j) <> 'OBJECT', true) THEN 'malformed'
         WHEN coalesce(json_type(j, '$.cookieId'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.memberId'), 'NULL') = 'NULL'
           OR coalesce(json_type(j, '$.imei'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.userType'), 'NULL') = 'NULL'
           OR coalesce(json_type(j, '$.sublist'), 'NULL') = 'NULL' THEN 'missing_field'
         WHEN json_type(j, '$.sublist') <> 'ARRAY' THEN 'bad_type' END AS reason
  FROM (SELECT seq, ts, value, CASE WHEN json_valid(value) THEN value END AS j
        FROM (SELECT DISTINCT seq, ts, value FROM candidate_msgs))
  UNION ALL
  SELECT 'orders', seq, ts, value,
    CASE WHEN coalesce(json_type(j) <> 'OBJECT', true) THEN 'malformed'
         WHEN coalesce(json_type(j, '$.memInCardNo'), 'NULL') = 'NULL'
           OR coalesce(json_type(j, '$.generalGdsCode'), 'NULL') = 'NULL' THEN 'missing_field'
         WHEN json_extract_string(j, '$.memInCardNo') = '' OR json_extract_string(j, '$.generalGdsCode') = ''
           THEN 'empty_field'
         WHEN json_extract_string(j, '$.generalGdsCode') NOT IN
           (SELECT gds_cd FROM product_cat WHERE catgroup3_id IS NOT NULL) THEN 'unknown_product' END
  FROM (SELECT seq, ts, value, CASE WHEN json_valid(value) THEN value END AS j
        FROM (SELECT DISTINCT seq, ts, value FROM order_msgs))
  UNION ALL
  SELECT 'carts', seq, ts, value,
    CASE WHEN coalesce(json_type(j) <> 'OBJECT', true) THEN 'malformed'
         WHEN coalesce(json_type(j, '$.visitor_id'), 'NULL') = 'NULL'
           OR coalesce(json_type(j, '$.general_cd'), 'NULL') = 'NULL' THEN 'missing_field' END
  FROM (SELECT seq, ts, value, CASE WHEN json_valid(value) THEN value END AS j
        FROM (SELECT DISTINCT seq, ts, value FROM cart_msgs))
),
rejects AS (SELECT topic, seq, ts, reason, value FROM all_rejects WHERE reason IS NOT NULL)"""

MESSAGE_REJECTS_SQL = with_parts(CATALOG) + _REJECTS + "\nSELECT * FROM rejects"

BATCH_MESSAGE_COUNTS_SQL = with_parts(CATALOG) + _REJECTS + """,
all_msgs AS (
  SELECT 'candidates' AS topic, seq, ts FROM candidate_msgs UNION ALL SELECT 'orders', seq, ts FROM order_msgs
  UNION ALL SELECT 'carts', seq, ts FROM cart_msgs UNION ALL SELECT 'lines', seq, ts FROM text_lines
)
SELECT m.topic, m.batch_start, m.n_rows, m.n_deliveries, coalesce(r.n_rejected, 0) AS n_rejected
FROM (SELECT topic, date_trunc('second', ts) AS batch_start, count(*) AS n_rows, count(DISTINCT seq) AS n_deliveries
      FROM all_msgs GROUP BY ALL) m
LEFT JOIN (SELECT topic, date_trunc('second', ts) AS batch_start, count(*) AS n_rejected FROM rejects GROUP BY ALL) r
  ON m.topic = r.topic AND m.batch_start = r.batch_start"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT 'candidates' AS topic, seq, ts FROM (SELECT DISTINCT seq, ts FROM candidate_msgs)
  UNION ALL SELECT 'orders', seq, ts FROM (SELECT DISTINCT seq, ts FROM order_msgs)
  UNION ALL SELECT 'carts', seq, ts FROM (SELECT DISTINCT seq, ts FROM cart_msgs)
  UNION ALL SELECT 'lines', seq, ts FROM (SELECT DISTINCT seq, ts FROM text_lines)
),
p AS (
  SELECT topic, seq, ts,
         max(ts) OVER (PARTITION BY topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM d
),
l AS (SELECT topic, CASE WHEN prev > ts THEN (epoch_us(prev) - epoch_us(ts)) / 1000000.0 END AS late_s FROM p)
SELECT topic, count(*) AS n_deliveries, count(late_s) AS n_late, count(*) FILTER (WHERE late_s > 10) AS n_late_over_10s,
       coalesce(max(late_s), 0.0)::DOUBLE AS max_lateness_s
FROM l GROUP BY topic"""

UNION_INTERACTIONS_SQL = with_parts(ORDERS, CART) + """,
ev AS (
  SELECT member_id AS user_id, gds_cd, seq, 1 AS is_order FROM orders
  UNION ALL SELECT visitor_id, gds_cd, seq, 0 FROM cart
)
SELECT user_id, gds_cd, count(*) AS n_events, sum(is_order)::BIGINT AS n_orders, sum(1 - is_order)::BIGINT AS n_carts,
       list(seq ORDER BY seq) AS seqs
FROM ev GROUP BY user_id, gds_cd"""

PRODUCT_FUNNEL_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, ORDERS, CART) + """,
steps AS (
  SELECT ts, sim_gds_id AS gds_cd, 1 AS step FROM candidates
  UNION ALL SELECT ts, gds_cd, 2 FROM cart
  UNION ALL SELECT ts, gds_cd, 3 FROM orders
)
SELECT date_trunc('hour', ts) AS hour_start, s.gds_cd, count_if(step = 1) AS n_offered, count_if(step = 2) AS n_carted,
       count_if(step = 3) AS n_ordered, any_value(p.catgroup3_id) AS catgroup3_id
FROM steps s LEFT JOIN product_cat p ON s.gds_cd = p.gds_cd GROUP BY ALL"""
