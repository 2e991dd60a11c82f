"""The brand-category recommender and its stages.

Per shopper and one-second scope: flatten candidate messages, enrich them from
the catalog, drop categories already bought, count and pick the best row per
(category, brand), score, collect one ordered list and publish it as JSON.
Every stage is one DataFrame plan; no rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.scores import DEFAULT_BOOST
from shopstream.operators import enrich as enrich_ops
from shopstream.operators import history as hist_ops
from shopstream.operators import purchase_filter as pf
from shopstream.operators import scoring
from shopstream.operators.conversions import compare_boosts, conversions
from shopstream.operators.monitoring import arrival_clock
from shopstream.plans.history_jobs import commit_orders
from shopstream.plans.inputs import Inputs, kept
from shopstream.plans.outputs import stored
from shopstream.plans.sql_parts import CANDIDATE_ITEMS, CATALOG, MESSAGE_LIST, ORDERS, ROUND3, SEED, with_parts

# The recommender's boost, compared with none and with one ten times as large.
BACKTEST_BOOSTS = (0.0, DEFAULT_BOOST, 10 * DEFAULT_BOOST)


def enriched(inputs: Inputs) -> DataFrame:
    """Flattened candidate items joined to the catalog."""
    return enrich_ops.enrich_candidates(inputs.candidates(), inputs.catalog())


def filtered(
    inputs: Inputs,
    gated_types: Sequence[str] = pf.DEFAULT_GATED_TYPES,
    match: str = pf.EXACT,
    how: str = "left_anti",
) -> DataFrame:
    """Enriched candidate rows without the categories already bought."""
    rows = enriched(inputs)
    if match == pf.EXACT:
        return pf.exclude_purchased(rows, inputs.seed(), gated_types, how)
    if match == pf.SUBSTRING:
        return pf.exclude_purchased_substring(rows, inputs.table("member_history"), gated_types, how)
    raise ValueError(f"match must be {pf.EXACT!r} or {pf.SUBSTRING!r}")


def recommend(
    spark: SparkSession,
    folder: str,
    gated_types: Sequence[str] = pf.DEFAULT_GATED_TYPES,
    match: str = pf.EXACT,
    name: str = "recommendations",
    boost: float = DEFAULT_BOOST,
) -> DataFrame:
    """Recommendation messages (batch_start, key, value) over the stored topics."""
    inputs = Inputs(spark, folder)
    return publish(inputs, filtered(inputs, gated_types, match), name, boost)


def publish(inputs: Inputs, rows: DataFrame, name: str, boost: float = DEFAULT_BOOST) -> DataFrame:
    """Score ``rows`` and store the messages keyed by shopper as result ``name``, and the unusable
    candidate messages with their reason; returns the stored recommendation messages."""
    with kept(inputs.parsed("candidate_msgs")):
        stored(inputs.candidate_rejects(), "candidate_rejects", inputs.folder)
        lists = scoring.recommendation_lists(scoring.brand_scores(rows, boost))
        return stored(scoring.recommendation_messages(lists), name, inputs.folder)


def exclude_purchased(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows minus type "1" rows in a category the shopper bought (exact match)."""
    return filtered(Inputs(spark, folder), ("1",), pf.EXACT)


def exclude_purchased_members(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows minus type "0" (member) rows in a category the member bought."""
    return filtered(Inputs(spark, folder), ("0",), pf.EXACT)


def exclude_purchased_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows minus type "1" rows whose category occurs as text in the raw history list."""
    return filtered(Inputs(spark, folder), ("1",), pf.SUBSTRING)


def exclusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, shopper keys and deliveries removed by each purchase-filter variant."""
    inputs = Inputs(spark, folder)
    flagged = pf.exclusion_flags(enriched(inputs), inputs.seed(), inputs.table("member_history"))
    return pf.exclusion_counts(
        flagged,
        {"exact_1": (("1",), pf.EXACT), "exact_0": (("0",), pf.EXACT), "substring_1": (("1",), pf.SUBSTRING)},
    )


def brand_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving rows per shopper, second, category and brand: the frequency that boosts a score."""
    return scoring.brand_counts(filtered(Inputs(spark, folder)))


def brand_best_item(spark: SparkSession, folder: str) -> DataFrame:
    """The best-scoring surviving row per shopper, second, category and brand."""
    return scoring.brand_best_item(filtered(Inputs(spark, folder)))


def brand_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted, rounded and capped score per shopper, second, category and brand."""
    return scoring.brand_scores(filtered(Inputs(spark, folder)))


def recommendation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's scored pairs per second as one ordered list."""
    return scoring.recommendation_lists(scoring.brand_scores(filtered(Inputs(spark, folder))))


def recommend_brand_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Whole recommender: gated type "1", exact match, boost 0.012, one-second scope."""
    return recommend(spark, folder, ("1",), pf.EXACT)


def recommend_brand_categories_members(spark: SparkSession, folder: str) -> DataFrame:
    """Whole recommender with the purchase filter on members (user type "0")."""
    return recommend(spark, folder, ("0",), pf.EXACT, "recommendations_members")


def recommend_brand_categories_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Whole recommender with the literal text-containment purchase filter."""
    return recommend(spark, folder, ("1",), pf.SUBSTRING, "recommendations_substring")


def recommend_per_arrival_batch(
    spark: SparkSession, folder: str, interval_seconds: int = 1, gated_types: Sequence[str] = ("1",)
) -> DataFrame:
    """Recommender scoped by arrival-time micro-batches instead of each row's ts.

    A stored topic has no arrival clock, so arrival batches are rebuilt from
    arrival order: a delivery belongs to the batch of the latest producer time
    seen up to its arrival (the running maximum of ts in seq order), cut to
    ``interval_seconds``. A late row thus joins the batch it arrived in, as in
    a processing-time stream, rather than the second of its own ts.
    """
    inputs = Inputs(spark, folder)
    arrival = arrival_clock(inputs.messages("candidate_msgs"))
    rows = enriched(inputs).join(arrival, "seq", "inner")
    rows = rows.withColumn(
        "batch_start",
        F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / interval_seconds) * interval_seconds),
    ).drop("arrival_ts")
    kept = pf.exclude_purchased(rows, inputs.seed(), gated_types)
    return scoring.recommendation_messages(scoring.recommendation_lists(scoring.brand_scores(kept)))


def recommend_with_live_history(spark: SparkSession, folder: str) -> DataFrame:
    """Recommender that also leaves out categories of orders from earlier seconds.

    A pair bought by an order in second ``b`` removes candidate rows of
    seconds after ``b``; orders of the same second do not count yet. Orders are
    committed to the order log by second, and the history is read from there.
    """
    inputs = Inputs(spark, folder)
    log = commit_orders(inputs)
    history = hist_ops.first_order_batches(inputs.seed(), log.read())
    rows = scoring.with_batch(enriched(inputs))
    return publish(inputs, pf.exclude_purchased(rows, history, ("1",)), "recommendations_live_history")


def recommendation_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """By category, how many recommended brand-category pairs the same member ordered afterwards."""
    inputs = Inputs(spark, folder)
    return conversions(scoring.brand_scores(filtered(inputs)), inputs.orders(), inputs.catalog())


def boost_backtest(spark: SparkSession, folder: str, boosts: Sequence[float] = BACKTEST_BOOSTS) -> DataFrame:
    """For each frequency boost, how high the recommendation lists rank the categories that members order afterwards."""
    inputs = Inputs(spark, folder)
    return compare_boosts(scoring.brand_groups(filtered(inputs)), inputs.categorised_orders(), boosts)


def current_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's newest recommendation list, without the categories that the shopper has ordered."""
    inputs = Inputs(spark, folder)
    newest = scoring.newest_parts(scoring.brand_parts(filtered(inputs)))
    return scoring.current_lists(newest, inputs.categorised_orders())


# Reference SQL (DuckDB) stating what the queries above return.
_ENRICHED = """,
enriched AS (
  SELECT c.*, k.catgroup3_id, k.brand_cd, k.l1_gds_group_cd
  FROM candidates c JOIN catalog k ON c.sim_gds_id = k.gds_cd
),
kept AS (
  SELECT * FROM enriched e
  WHERE NOT (e.user_type = '1' AND EXISTS (
    SELECT 1 FROM seed s WHERE s.member_id = e.rec_key AND s.catgroup3_id = e.catgroup3_id))
)"""

EXCLUDE_PURCHASED_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + "\nSELECT * FROM kept"

EXCLUDE_PURCHASED_SUBSTRING_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + """
SELECT * FROM enriched e
WHERE NOT (e.user_type = '1' AND EXISTS (
  SELECT 1 FROM member_history h
  WHERE h.member_id = e.rec_key AND h.catentry3_id IS NOT NULL AND contains(h.catentry3_id, e.catgroup3_id)))"""

BRAND_COUNTS_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + """
SELECT date_trunc('second', ts) AS batch_start, rec_key, catgroup3_id, brand_cd, count(*) AS brand_num
FROM kept GROUP BY ALL"""

_BEST = """,
scoped AS (SELECT *, date_trunc('second', ts) AS batch_start FROM kept),""" + """
ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY batch_start, rec_key, catgroup3_id, brand_cd) AS brand_num,
         row_number() OVER (PARTITION BY batch_start, rec_key, catgroup3_id, brand_cd
                            ORDER BY score DESC, seq DESC, pos DESC, l1_gds_group_cd DESC NULLS LAST) AS rn
  FROM scoped
),
best AS (
  SELECT batch_start, rec_key, catgroup3_id, brand_cd, brand_num, score AS best_score, sim_gds_id,
         l1_gds_group_cd, l4_gds_group_cd, score * (1 + 0.012::DOUBLE * brand_num) AS x
  FROM ranked WHERE rn = 1
)"""

BRAND_BEST_ITEM_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + _BEST + """
SELECT batch_start, rec_key, catgroup3_id, brand_cd, best_score, sim_gds_id, l1_gds_group_cd, l4_gds_group_cd
FROM best"""

BRAND_SCORES_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + _BEST + f"""
SELECT batch_start, rec_key, catgroup3_id, brand_cd, brand_num,
       least({ROUND3}, 1.0::DOUBLE) AS user_brandcat_score, l1_gds_group_cd, l4_gds_group_cd
FROM best"""

EXCLUDE_PURCHASED_MEMBERS_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + """
SELECT * FROM enriched e
WHERE NOT (e.user_type = '0' AND EXISTS (
  SELECT 1 FROM seed s WHERE s.member_id = e.rec_key AND s.catgroup3_id = e.catgroup3_id))"""

EXCLUSION_COUNTS_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + """,
removed AS (
  SELECT 'exact_1' AS variant, * FROM enriched e WHERE e.user_type = '1' AND EXISTS (
    SELECT 1 FROM seed s WHERE s.member_id = e.rec_key AND s.catgroup3_id = e.catgroup3_id)
  UNION ALL
  SELECT 'exact_0', * FROM enriched e WHERE e.user_type = '0' AND EXISTS (
    SELECT 1 FROM seed s WHERE s.member_id = e.rec_key AND s.catgroup3_id = e.catgroup3_id)
  UNION ALL
  SELECT 'substring_1', * FROM enriched e WHERE e.user_type = '1' AND EXISTS (
    SELECT 1 FROM member_history h WHERE h.member_id = e.rec_key AND contains(h.catentry3_id, e.catgroup3_id))
)
SELECT v.variant, count(r.seq) AS n_removed, count(DISTINCT r.rec_key) AS n_keys, count(DISTINCT r.seq) AS n_messages
FROM (VALUES ('exact_1'), ('exact_0'), ('substring_1')) v(variant) LEFT JOIN removed r ON r.variant = v.variant
GROUP BY v.variant"""

_SCORES = """,
scores AS (
  SELECT batch_start, rec_key, catgroup3_id, brand_cd, brand_num,
         least(""" + ROUND3 + """, 1.0::DOUBLE) AS user_brandcat_score, l1_gds_group_cd, l4_gds_group_cd
  FROM best
)"""

RECOMMENDATION_LISTS_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + _BEST + _SCORES + """
SELECT batch_start, rec_key,
       list({'brand_id': brand_cd, 'catgroup3_id': catgroup3_id, 'user_brandcat_score': user_brandcat_score,
             'l1_gds_group_cd': l1_gds_group_cd, 'l4_gds_group_cd': l4_gds_group_cd}
            ORDER BY user_brandcat_score DESC, catgroup3_id ASC NULLS FIRST, brand_cd ASC NULLS FIRST) AS rec_list,
       CAST(count(*) AS INTEGER) AS n_pairs
FROM scores GROUP BY batch_start, rec_key"""

_MESSAGES = f"""
SELECT batch_start, rec_key AS key, {MESSAGE_LIST} AS value
FROM scores GROUP BY batch_start, rec_key"""

RECOMMEND_BRAND_CATEGORIES_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + _BEST + _SCORES + _MESSAGES

_MEMBERS_KEPT = """,
kept_members AS (
  SELECT * FROM enriched e
  WHERE NOT (e.user_type = '0' AND EXISTS (
    SELECT 1 FROM seed s WHERE s.member_id = e.rec_key AND s.catgroup3_id = e.catgroup3_id))
)"""

RECOMMEND_BRAND_CATEGORIES_MEMBERS_SQL = (
    with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + _MEMBERS_KEPT
    + _BEST.replace("FROM kept)", "FROM kept_members)") + _SCORES + _MESSAGES
)

_SUBSTRING_KEPT = """,
kept_text AS (
  SELECT * FROM enriched e
  WHERE NOT (e.user_type = '1' AND EXISTS (
    SELECT 1 FROM member_history h
    WHERE h.member_id = e.rec_key AND h.catentry3_id IS NOT NULL AND contains(h.catentry3_id, e.catgroup3_id)))
)"""

RECOMMEND_BRAND_CATEGORIES_SUBSTRING_SQL = (
    with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + _SUBSTRING_KEPT
    + _BEST.replace("FROM kept)", "FROM kept_text)") + _SCORES + _MESSAGES
)

_LIVE_KEPT = """,
ord_distinct AS (SELECT DISTINCT batch_start, member_id, gds_cd FROM orders),
ordered_pairs AS (
  SELECT o.member_id, p.catgroup3_id, min(o.batch_start) AS first_batch
  FROM ord_distinct o JOIN product_cat p ON o.gds_cd = p.gds_cd WHERE p.catgroup3_id IS NOT NULL GROUP BY ALL
),
kept_live AS (
  SELECT * FROM enriched e
  WHERE NOT (e.user_type = '1' AND (
    EXISTS (SELECT 1 FROM seed s WHERE s.member_id = e.rec_key AND s.catgroup3_id = e.catgroup3_id)
    OR EXISTS (SELECT 1 FROM ordered_pairs o WHERE o.member_id = e.rec_key AND o.catgroup3_id = e.catgroup3_id
               AND o.first_batch < date_trunc('second', e.ts))))
)"""

RECOMMEND_WITH_LIVE_HISTORY_SQL = (
    with_parts(CANDIDATE_ITEMS, CATALOG, SEED, ORDERS) + _ENRICHED + _LIVE_KEPT
    + _BEST.replace("FROM kept)", "FROM kept_live)") + _SCORES + _MESSAGES
)

_ARRIVAL = """,
deliveries AS (SELECT DISTINCT seq, ts FROM candidate_msgs),
arrival AS (
  SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arrival_ts FROM deliveries
)"""

RECOMMEND_PER_ARRIVAL_BATCH_SQL = (
    with_parts(CANDIDATE_ITEMS, CATALOG, SEED) + _ENRICHED + _ARRIVAL
    + _BEST.replace(
        "scoped AS (SELECT *, date_trunc('second', ts) AS batch_start FROM kept),",
        "scoped AS (SELECT k.*, date_trunc('second', a.arrival_ts) AS batch_start FROM kept k JOIN arrival a ON k.seq = a.seq),",
    )
    + _SCORES + _MESSAGES
)

RECOMMENDATION_CONVERSIONS_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED, ORDERS) + _ENRICHED + _BEST + """
SELECT b.catgroup3_id, count(*) AS n_recommended,
       count_if(EXISTS (SELECT 1 FROM orders o WHERE o.member_id = b.rec_key AND o.batch_start > b.batch_start)) AS n_to_buyers,
       count_if(EXISTS (SELECT 1 FROM orders o JOIN catalog k ON o.gds_cd = k.gds_cd WHERE o.member_id = b.rec_key
                        AND o.batch_start > b.batch_start AND k.catgroup3_id = b.catgroup3_id)) AS n_category_ordered,
       count_if(EXISTS (SELECT 1 FROM orders o JOIN catalog k ON o.gds_cd = k.gds_cd WHERE o.member_id = b.rec_key
                        AND o.batch_start > b.batch_start AND k.catgroup3_id = b.catgroup3_id
                        AND k.brand_cd = b.brand_cd)) AS n_pair_ordered
FROM best b GROUP BY b.catgroup3_id"""


_ORDERED_CATEGORIES = """,
ordered_cats AS (
  SELECT DISTINCT o.batch_start, o.member_id, p.catgroup3_id FROM orders o JOIN product_cat p ON o.gds_cd = p.gds_cd
  WHERE p.catgroup3_id IS NOT NULL
)"""

BOOST_BACKTEST_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED, ORDERS) + _ENRICHED + _BEST + _ORDERED_CATEGORIES + f""",
boosted AS (
  SELECT boost, batch_start, rec_key, catgroup3_id, brand_cd, best_score * (1 + boost * brand_num) AS x
  FROM best, (VALUES (0.0::DOUBLE), (0.012::DOUBLE), (0.12::DOUBLE)) b(boost)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY boost, batch_start, rec_key
                               ORDER BY least({ROUND3}, 1.0::DOUBLE) DESC, catgroup3_id NULLS FIRST, brand_cd NULLS FIRST) AS place,
         EXISTS (SELECT 1 FROM ordered_cats o WHERE o.member_id = rec_key AND o.batch_start > boosted.batch_start
                 AND o.catgroup3_id = boosted.catgroup3_id) AS hit
  FROM boosted
),
lists AS (
  SELECT boost, batch_start, rec_key, list([catgroup3_id, brand_cd] ORDER BY place) AS entries, min(place) FILTER (WHERE hit) AS first_hit,
         EXISTS (SELECT 1 FROM ordered_cats o WHERE o.member_id = rec_key AND o.batch_start > placed.batch_start) AS judged
  FROM placed GROUP BY boost, batch_start, rec_key
)
SELECT l.boost, count(*) AS n_lists, count_if(l.entries IS DISTINCT FROM z.entries) AS n_reordered, count_if(l.judged) AS n_judged,
       count_if(l.judged AND l.first_hit IS NOT NULL) AS n_hits,
       avg(coalesce(1 / l.first_hit, 0)) FILTER (WHERE l.judged) AS mean_reciprocal_rank
FROM lists l JOIN lists z ON z.boost = 0 AND l.batch_start = z.batch_start AND l.rec_key = z.rec_key GROUP BY l.boost"""

CURRENT_RECOMMENDATIONS_SQL = with_parts(CANDIDATE_ITEMS, CATALOG, SEED, ORDERS) + _ENRICHED + _BEST + _SCORES + _ORDERED_CATEGORIES + """,
newest AS (SELECT * FROM scores s QUALIFY batch_start = max(batch_start) OVER (PARTITION BY rec_key)),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM ordered_cats o WHERE o.member_id = rec_key AND o.catgroup3_id = newest.catgroup3_id) AS ordered
  FROM newest
)
SELECT rec_key, batch_start,
       coalesce(list({'brand_id': brand_cd, 'catgroup3_id': catgroup3_id, 'user_brandcat_score': user_brandcat_score,
                      'l1_gds_group_cd': l1_gds_group_cd, 'l4_gds_group_cd': l4_gds_group_cd}
            ORDER BY user_brandcat_score DESC, catgroup3_id ASC NULLS FIRST, brand_cd ASC NULLS FIRST) FILTER (WHERE NOT ordered), []) AS rec_list,
       CAST(count_if(ordered) AS INTEGER) AS n_removed
FROM marked GROUP BY rec_key, batch_start"""
