"""Candidate-message jobs: flattening, audits and catalog enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import enrich as enrich_ops
from shopstream.operators import messages as msg_ops
from shopstream.plans.inputs import Inputs
from shopstream.plans.sql_parts import CANDIDATE_ITEMS, CATALOG, with_parts


def candidates_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable item; a bad item ends its message's list."""
    return Inputs(spark, folder).candidates(msg_ops.TRUNCATE)


def candidates_flatten_skip(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable item; a bad item drops only itself."""
    return Inputs(spark, folder).candidates(msg_ops.SKIP)


def candidate_bad_items(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted deliveries whose item list holds a bad item: where, how many,
    and how many good items truncation loses."""
    return msg_ops.candidate_bad_items(Inputs(spark, folder).messages("candidate_msgs"))


def first_valid_item(spark: SparkSession, folder: str) -> DataFrame:
    """The head item of every accepted delivery that keeps at least one item."""
    return msg_ops.first_valid_item(Inputs(spark, folder).messages("candidate_msgs"))


def candidate_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic mix by user type: deliveries, distinct shopper keys and kept items."""
    return msg_ops.candidate_type_counts(Inputs(spark, folder).messages("candidate_msgs"))


def top_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 shopper keys carrying the most candidate items, exposing skew such as a shared device."""
    return msg_ops.top_candidate_keys(Inputs(spark, folder).candidates(), 20)


def candidates_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate items with category, brand and division from each catalog row of their product."""
    inputs = Inputs(spark, folder)
    return enrich_ops.enrich_candidates(inputs.candidates(), inputs.catalog())


def enrich_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate enrichment where a null product id matches a null catalog id."""
    inputs = Inputs(spark, folder)
    return enrich_ops.enrich_candidates(inputs.candidates(), inputs.catalog(), null_safe=True)


def enrich_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """One category per candidate item, reached through its level-4 merchandise group."""
    inputs = Inputs(spark, folder)
    return enrich_ops.enrich_by_group(inputs.candidates(), inputs.catalog())


def candidates_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate products missing from the catalog, with the items, deliveries and shoppers they lose."""
    inputs = Inputs(spark, folder)
    return enrich_ops.unmatched_products(inputs.candidates(), inputs.catalog())


def shopper_member_links(spark: SparkSession, folder: str) -> DataFrame:
    """The member card last seen with each web cookie and device, so that history serves shoppers who are not logged in."""
    return msg_ops.member_links(Inputs(spark, folder).messages("candidate_msgs"))


# Reference SQL (DuckDB) stating what the queries above return.

CANDIDATES_FLATTEN_SQL = with_parts(CANDIDATE_ITEMS) + "\nSELECT * FROM candidates"

CANDIDATES_FLATTEN_SKIP_SQL = with_parts(CANDIDATE_ITEMS) + """
SELECT seq, pos, ts, rec_key, user_type, sim_gds_id, l4_gds_group_cd, score FROM cand_items WHERE good"""

CANDIDATE_TYPE_COUNTS_SQL = with_parts(CANDIDATE_ITEMS) + """
SELECT m.user_type, m.n_messages, m.n_keys, coalesce(i.n_items, 0) AS n_items
FROM (SELECT user_type, count(DISTINCT seq) AS n_messages, count(DISTINCT rec_key) AS n_keys
      FROM cand_acc GROUP BY user_type) m
LEFT JOIN (SELECT user_type, count(*) AS n_items FROM candidates GROUP BY user_type) i
  ON m.user_type IS NOT DISTINCT FROM i.user_type"""

CANDIDATES_ENRICH_SQL = with_parts(CANDIDATE_ITEMS, CATALOG) + """
SELECT c.*, k.catgroup3_id, k.brand_cd, k.l1_gds_group_cd
FROM candidates c JOIN catalog k ON c.sim_gds_id = k.gds_cd"""

CANDIDATES_UNMATCHED_SQL = with_parts(CANDIDATE_ITEMS, CATALOG) + """
SELECT sim_gds_id, count(*) AS n_items, count(DISTINCT seq) AS n_messages, count(DISTINCT rec_key) AS n_keys
FROM candidates WHERE sim_gds_id NOT IN (SELECT gds_cd FROM catalog) GROUP BY sim_gds_id"""

TOP_CANDIDATE_KEYS_SQL = with_parts(CANDIDATE_ITEMS) + """
SELECT CAST(row_number() OVER (ORDER BY n_items DESC, rec_key) AS INTEGER) AS rank, rec_key, n_items, n_messages,
       n_items / (SELECT count(*) FROM candidates) AS share
FROM (SELECT rec_key, count(*) AS n_items, count(DISTINCT seq) AS n_messages FROM candidates GROUP BY rec_key)
ORDER BY n_items DESC, rec_key LIMIT 20"""

ENRICH_NULL_SAFE_SQL = with_parts(CANDIDATE_ITEMS, CATALOG) + """
SELECT c.*, k.catgroup3_id, k.brand_cd, k.l1_gds_group_cd
FROM candidates c JOIN catalog k ON c.sim_gds_id IS NOT DISTINCT FROM k.gds_cd"""

CANDIDATE_BAD_ITEMS_SQL = with_parts(CANDIDATE_ITEMS) + """
SELECT a.seq, a.rec_key, CAST(count(i.pos) AS INTEGER) AS n_items, CAST(f.first_bad AS INTEGER) AS first_bad_pos,
       CAST(count(*) FILTER (WHERE NOT i.good) AS INTEGER) AS n_bad,
       CAST(count(*) FILTER (WHERE i.good AND i.pos > f.first_bad) AS INTEGER) AS n_lost_good
FROM cand_acc a JOIN cand_items i ON a.seq = i.seq JOIN cand_first_bad f ON a.seq = f.seq
WHERE f.first_bad IS NOT NULL
GROUP BY a.seq, a.rec_key, f.first_bad"""

FIRST_VALID_ITEM_SQL = with_parts(CANDIDATE_ITEMS) + """
SELECT seq, rec_key, sim_gds_id, score FROM candidates WHERE pos = 0"""

ENRICH_BY_GROUP_CHECK_SQL = with_parts(CANDIDATE_ITEMS, CATALOG) + """
SELECT c.seq, c.pos, c.rec_key, c.sim_gds_id, c.score, c.l4_gds_group_cd, list(DISTINCT k.catgroup3_id) AS allowed
FROM candidates c JOIN catalog k ON c.l4_gds_group_cd = k.l4_gds_group_cd
GROUP BY ALL"""

SHOPPER_MEMBER_LINKS_SQL = with_parts(CANDIDATE_ITEMS) + """,
links AS (
  SELECT seq, ts, json_extract_string(value, '$.memberId') AS member_id,
         unnest([{'id_type': 'cookie', 'id': json_extract_string(value, '$.cookieId')},
                 {'id_type': 'device', 'id': json_extract_string(value, '$.imei')}]) AS link
  FROM cand_acc WHERE json_extract_string(value, '$.memberId') <> ''
)
SELECT link.id_type, link.id, arg_max(member_id, (ts, seq)) AS member_id, max(ts) AS last_seen,
       count(DISTINCT member_id) AS n_members, count(*) AS n_messages
FROM links WHERE link.id <> '' GROUP BY link.id_type, link.id"""
