"""Declared schemas of the inputs; nothing is inferred from the data."""

from pyspark.sql import types as T

S = T.StringType()

# Envelope shared by the four message topics landed as tables.
MESSAGE_ENVELOPE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", S),
        T.StructField("value", S),
    ]
)

GOODS = T.StructType(
    [T.StructField(c, S) for c in ("gds_cd", "gds_nm", "l4_gds_group_cd", "brand_cd")]
)
GOODS_GROUPS = T.StructType(
    [T.StructField(c, S) for c in ("l4_gds_group_cd", "l4_gds_group_nm", "l1_gds_group_cd", "l1_gds_group_nm")]
)
CATENTRIES = T.StructType([T.StructField(c, S) for c in ("catentry_id", "gds_id", "catentry_type")])
CATENTRY_GROUPS = T.StructType(
    [
        T.StructField(c, S)
        for c in (
            "catentry_id",
            "catgroup1_id",
            "catgroup1_name",
            "catgroup2_id",
            "catgroup2_name",
            "catgroup3_id",
            "catgroup3_name",
        )
    ]
)
MEMBER_HISTORY = T.StructType([T.StructField(c, S) for c in ("member_id", "catentry3_id")])

WAREHOUSE_TABLES = {
    "goods": GOODS,
    "goods_groups": GOODS_GROUPS,
    "catentries": CATENTRIES,
    "catentry_groups": CATENTRY_GROUPS,
    "member_history": MEMBER_HISTORY,
}

MESSAGE_TABLES = ("candidate_msgs", "order_msgs", "cart_msgs", "text_lines")

# Topic names used in quarantine and monitoring outputs, per message table.
TOPIC_OF_TABLE = {
    "candidate_msgs": "candidates",
    "order_msgs": "orders",
    "cart_msgs": "carts",
    "text_lines": "lines",
}

# JSON payloads. Every leaf is read as text: a JSON number becomes its text.
CANDIDATE_ITEM = T.StructType([T.StructField(f, S) for f in ("simGdsId", "l4GdsGroupDd", "score")])
CANDIDATE_MESSAGE = T.StructType(
    [T.StructField(c, S) for c in ("cookieId", "memberId", "imei", "userType")]
    + [T.StructField("sublist", T.ArrayType(CANDIDATE_ITEM))]
)
# The item list alone, with the JSON types of its parts.
CANDIDATE_SUBLIST = T.StructType([T.StructField("sublist", T.VariantType())])
ORDER_MESSAGE = T.StructType(
    [
        T.StructField("memInCardNo", S),
        T.StructField("generalGdsCode", S),
    ]
)
CART_MESSAGE = T.StructType(
    [
        T.StructField("visitor_id", S),
        T.StructField("general_cd", S),
    ]
)
