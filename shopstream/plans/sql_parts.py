"""Shared pieces of the reference SQL (DuckDB dialect) that tests compare the
jobs against. Each piece is a WITH-clause fragment over the stored tables,
which are registered as views under their own names."""

# Accepted candidate deliveries and their items with a validity flag.
CANDIDATE_ITEMS = r"""
cand_msgs AS (
  SELECT seq, ts, CASE WHEN json_valid(value) THEN value END AS value
  FROM (SELECT DISTINCT seq, ts, value FROM candidate_msgs)
),
cand_acc AS (
  SELECT seq, ts, value,
         json_extract_string(value, '$.userType') AS user_type,
         CASE WHEN json_extract_string(value, '$.userType') = '0' THEN json_extract_string(value, '$.memberId')
              WHEN json_extract_string(value, '$.userType') IN ('2', '4') THEN json_extract_string(value, '$.imei')
              ELSE json_extract_string(value, '$.cookieId') END AS rec_key
  FROM cand_msgs
  WHERE coalesce(json_type(value) = 'OBJECT', false)
    AND coalesce(json_type(value, '$.cookieId'), 'NULL') <> 'NULL'
    AND coalesce(json_type(value, '$.memberId'), 'NULL') <> 'NULL'
    AND coalesce(json_type(value, '$.imei'), 'NULL') <> 'NULL'
    AND coalesce(json_type(value, '$.userType'), 'NULL') <> 'NULL'
    AND json_type(value, '$.sublist') = 'ARRAY'
),
cand_raw AS (
  SELECT seq, ts, rec_key, user_type,
         unnest(range(CAST(json_array_length(value, '$.sublist') AS BIGINT))) AS pos,
         unnest(json_extract(value, '$.sublist[*]')) AS item
  FROM cand_acc
),
cand_items AS (
  SELECT seq, ts, rec_key, user_type, CAST(pos AS INTEGER) AS pos,
         json_extract_string(item, '$.simGdsId') AS sim_gds_id,
         json_extract_string(item, '$.l4GdsGroupDd') AS l4_gds_group_cd,
         TRY_CAST(regexp_replace(json_extract_string(item, '$.score'), '^\s+|\s+$', '', 'g') AS DOUBLE) AS score,
         coalesce(
           json_type(item) = 'OBJECT'
           AND coalesce(json_type(item, '$.simGdsId'), 'NULL') <> 'NULL'
           AND coalesce(json_type(item, '$.l4GdsGroupDd'), 'NULL') <> 'NULL'
           AND regexp_full_match(regexp_replace(json_extract_string(item, '$.score'), '^\s+|\s+$', '', 'g'),
                                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(regexp_replace(json_extract_string(item, '$.score'), '^\s+|\s+$', '', 'g') AS DOUBLE)),
           false) AS good
  FROM cand_raw
),
cand_first_bad AS (
  SELECT a.seq, min(i.pos) FILTER (WHERE NOT i.good) AS first_bad
  FROM cand_acc a LEFT JOIN cand_items i ON a.seq = i.seq GROUP BY a.seq
),
candidates AS (
  SELECT i.seq, i.pos, i.ts, i.rec_key, i.user_type, i.sim_gds_id, i.l4_gds_group_cd, i.score
  FROM cand_items i JOIN cand_first_bad f ON i.seq = f.seq
  WHERE i.good AND (f.first_bad IS NULL OR i.pos < f.first_bad)
)"""

CATALOG = r"""
entry_cat AS (
  SELECT catentry_id, max(catgroup3_id) AS catgroup3_id
  FROM catentry_groups WHERE catgroup3_name IS NOT NULL GROUP BY catentry_id
),
catalog AS (
  SELECT g.gds_cd, g.l4_gds_group_cd, gg.l1_gds_group_cd, g.brand_cd, ec.catgroup3_id
  FROM goods g
  JOIN goods_groups gg ON g.l4_gds_group_cd = gg.l4_gds_group_cd
  JOIN catentries ce ON ce.gds_id = g.gds_cd AND ce.gds_id <> '-'
  JOIN entry_cat ec ON ec.catentry_id = ce.catentry_id
),
product_cat AS (SELECT gds_cd, max(catgroup3_id) AS catgroup3_id FROM catalog GROUP BY gds_cd)"""

ORDERS = r"""
ord_msgs AS (
  SELECT seq, ts, CASE WHEN json_valid(value) THEN value END AS value
  FROM (SELECT DISTINCT seq, ts, value FROM order_msgs)
),
orders AS (
  SELECT seq, ts, date_trunc('second', ts) AS batch_start,
         json_extract_string(value, '$.memInCardNo') AS member_id,
         json_extract_string(value, '$.generalGdsCode') AS gds_cd
  FROM ord_msgs
  WHERE coalesce(json_type(value) = 'OBJECT', false)
    AND coalesce(json_type(value, '$.memInCardNo'), 'NULL') <> 'NULL'
    AND coalesce(json_type(value, '$.generalGdsCode'), 'NULL') <> 'NULL'
    AND json_extract_string(value, '$.memInCardNo') <> ''
    AND json_extract_string(value, '$.generalGdsCode') <> ''
)"""

CART = r"""
cart_rows AS (
  SELECT seq, ts, CASE WHEN json_valid(value) THEN value END AS value
  FROM (SELECT DISTINCT seq, ts, value FROM cart_msgs)
),
cart AS (
  SELECT seq, ts, json_extract_string(value, '$.visitor_id') AS visitor_id,
         json_extract_string(value, '$.general_cd') AS gds_cd
  FROM cart_rows
  WHERE coalesce(json_type(value) = 'OBJECT', false)
    AND coalesce(json_type(value, '$.visitor_id'), 'NULL') <> 'NULL'
    AND coalesce(json_type(value, '$.general_cd'), 'NULL') <> 'NULL'
)"""

SEED = r"""
seed AS (
  SELECT DISTINCT member_id, c AS catgroup3_id
  FROM (SELECT member_id, unnest(string_split(catentry3_id, ',')) AS c FROM member_history)
  WHERE c <> ''
)"""

WORDS = r"""
line_rows AS (SELECT DISTINCT seq, ts, value FROM text_lines),
words AS (
  SELECT seq, ts, w AS word FROM (SELECT seq, ts, unnest(string_split(value, ' ')) AS w FROM line_rows)
  WHERE w <> ''
)"""

# Half-up rounding to three significant digits of the double's shortest text.
ROUND3 = r"""(CASE
  WHEN abs(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24))) >= 1 THEN round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24)), 2)::DOUBLE
  WHEN abs(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24))) >= 0.1 THEN round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24)), 3)::DOUBLE
  WHEN abs(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24))) >= 0.01 THEN round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24)), 4)::DOUBLE
  WHEN abs(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24))) >= 0.001 THEN round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24)), 5)::DOUBLE
  ELSE round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,24)), 6)::DOUBLE END)"""


# A shopper's recommendation message, from the rows of one shopper in ``scores``.
MESSAGE_LIST = """json_object('recKey', rec_key, 'recLists',
         to_json(list(json_object('brand_id', brand_cd, 'catgroup3_id', catgroup3_id,
                                  'user_brandcat_score', CAST(user_brandcat_score AS VARCHAR),
                                  'l1_gds_group_cd', l1_gds_group_cd, 'l4_gds_group_cd', l4_gds_group_cd)
            ORDER BY user_brandcat_score DESC, catgroup3_id ASC NULLS FIRST, brand_cd ASC NULLS FIRST)))::VARCHAR"""


def with_parts(*parts: str) -> str:
    """A WITH clause made of the given fragments."""
    return "WITH " + ",".join(p.strip("\n") for p in parts)
