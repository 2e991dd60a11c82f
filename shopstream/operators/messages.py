"""Parsing the message topics, choosing the shopper key, and quarantine.

Every topic may redeliver a message: rows with equal ``seq`` are exact
copies. Parsing is a narrow per-row step, so copies are removed after it, on
the few projected columns, where the partial aggregation of ``distinct``
drops copies before the shuffle. A producer resend has a new ``seq`` and
counts again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.json_text import fits, has_type, only_object, parse_text
from shopstream.functions.scores import finite, parse_decimal, strip_blanks
from shopstream.functions.timeparts import second_of
from shopstream.sources import schemas

CANDIDATE_FIELDS = ("cookieId", "memberId", "imei", "userType", "sublist")
ORDER_FIELDS = ("memInCardNo", "generalGdsCode")
CART_FIELDS = ("visitor_id", "general_cd")

# Reject reasons, in the order they are tested.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
EMPTY_FIELD = "empty_field"
UNKNOWN_PRODUCT = "unknown_product"

TRUNCATE = "truncate"
SKIP = "skip"


def _any_null(parsed: Column, fields: Iterable[str]) -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | parsed[f].isNull()
    return cond


def only_where(condition: Column, *columns: str | Column) -> Column:
    """For a select: ``columns`` of the rows that meet ``condition``, no row for others.

    A filter on parsed fields would be moved below the parse and parse each message again for every field it tests.
    """
    return F.inline(F.when(condition, F.array(F.struct(*columns))))


def user_key(user_type: Column, cookie_id: Column, member_id: Column, imei: Column) -> Column:
    """Shopper key: member id for type "0", device id for "2" and "4", else cookie id."""
    return (
        F.when(user_type == "0", member_id)
        .when(user_type.isin("2", "4"), imei)
        .otherwise(cookie_id)
    )


def parse_candidate_messages(msgs: DataFrame) -> DataFrame:
    """Parse candidate messages; one row per input row.

    Columns: seq, ts, value, reason (null when accepted), rec_key, user_type,
    cookie_id, member_id, device_id and items, an array of structs (pos, good, sim_gds_id, l4_gds_group_cd,
    score) in message order. An item is good when it is an object with
    simGdsId, l4GdsGroupDd and a finite decimal score.
    """
    # One parse with the item list typed as objects fits nearly every message.
    # Only where it does not (an item that is no object, or no list at all) is
    # the list parsed again, keeping the JSON type of each part.
    msgs = msgs.select("seq", "ts", "value", parse_text(F.col("value"), schemas.CANDIDATE_MESSAGE).alias("typed"))
    typed = F.col("typed")
    msg = only_object(typed, F.col("value"))
    sub = only_object(parse_text(F.col("value"), schemas.CANDIDATE_SUBLIST), F.col("value"))["sublist"]
    items = F.transform(
        F.try_variant_get(sub, "$", "array<variant>"),
        lambda v: F.when(has_type(v, "OBJECT"), F.try_variant_get(v, "$", schemas.CANDIDATE_ITEM.simpleString())),
    )

    def fields(has_sublist: Column, is_array: Column, raw_items: Column) -> Column:
        return F.struct(
            *[msg[f].alias(f) for f in CANDIDATE_FIELDS[:4]],
            msg.isNotNull().alias("is_object"),
            has_sublist.alias("has_sublist"),
            is_array.alias("is_array"),
            raw_items.alias("raw_items"),
        )

    j = F.when(fits(typed), fields(msg["sublist"].isNotNull(), F.lit(True), msg["sublist"])).otherwise(
        fields(sub.isNotNull() & ~has_type(sub, "VOID"), has_type(sub, "ARRAY"), items)
    )
    parsed = msgs.select("seq", "ts", "value", j.alias("j"))
    reason = (
        F.when(~F.col("j.is_object"), F.lit(MALFORMED))
        .when(_any_null(F.col("j"), CANDIDATE_FIELDS[:4]) | ~F.col("j.has_sublist"), F.lit(MISSING_FIELD))
        .when(~F.col("j.is_array"), F.lit(BAD_TYPE))
    )
    raw_items = F.col("j.raw_items")
    # Staged so that each step runs once per item (lambdas get no common
    # subexpression elimination): strip, then parse, then the finite check.
    stripped = F.transform(
        raw_items, lambda x, i: F.struct(i.cast("int").alias("pos"), x.alias("it"), strip_blanks(x["score"]).alias("s"))
    )
    parsed_scores = F.transform(
        stripped, lambda y: F.struct(y["pos"].alias("pos"), y["it"].alias("it"), parse_decimal(y["s"]).alias("v"))
    )
    with_score = F.transform(
        parsed_scores, lambda y: F.struct(y["pos"].alias("pos"), y["it"].alias("it"), finite(y["v"]).alias("score"))
    )

    def item(y: Column) -> Column:
        good = y["it"].isNotNull() & y["it"]["simGdsId"].isNotNull() & y["it"]["l4GdsGroupDd"].isNotNull() & y["score"].isNotNull()
        return F.struct(
            y["pos"].alias("pos"),
            F.coalesce(good, F.lit(False)).alias("good"),
            y["it"]["simGdsId"].alias("sim_gds_id"),
            y["it"]["l4GdsGroupDd"].alias("l4_gds_group_cd"),
            y["score"].alias("score"),
        )

    return parsed.select(
        "seq",
        "ts",
        "value",
        reason.alias("reason"),
        user_key(F.col("j.userType"), F.col("j.cookieId"), F.col("j.memberId"), F.col("j.imei")).alias("rec_key"),
        F.col("j.userType").alias("user_type"),
        F.col("j.cookieId").alias("cookie_id"),
        F.col("j.memberId").alias("member_id"),
        F.col("j.imei").alias("device_id"),
        F.when(reason.isNull(), F.transform(with_score, item)).alias("items"),
    )


def _kept_items(items: Column, on_bad_item: str) -> Column:
    if on_bad_item == SKIP:
        return F.filter(items, lambda x: x["good"])
    if on_bad_item != TRUNCATE:
        raise ValueError(f"on_bad_item must be {TRUNCATE!r} or {SKIP!r}")
    first_bad = F.array_position(F.transform(items, lambda x: ~x["good"]), True)
    return F.when(first_bad == 0, items).otherwise(F.slice(items, 1, first_bad - 1))


CANDIDATE_COLUMNS = ("seq", "pos", "ts", "rec_key", "user_type", "sim_gds_id", "l4_gds_group_cd", "score")


def flatten_candidates(msgs: DataFrame, on_bad_item: str = TRUNCATE, dedupe: bool = True) -> DataFrame:
    """One row per usable item of each accepted candidate delivery.

    ``on_bad_item="truncate"`` ends the list at the first bad item;
    ``"skip"`` drops only the bad items and keeps the original positions.
    ``dedupe=False`` leaves copies of a delivery in place, for streams that
    remove them by ``seq`` before parsing.
    """
    # Rejected messages carry no item list, so they explode to nothing; no
    # filter is needed (a pushed-down filter would re-parse the JSON).
    return usable_items(parse_candidate_messages(msgs), on_bad_item, dedupe)


def usable_items(parsed: DataFrame, on_bad_item: str = TRUNCATE, dedupe: bool = True) -> DataFrame:
    """``flatten_candidates`` from parsed messages."""
    parsed = parsed.select("seq", "ts", "rec_key", "user_type", "items")
    if dedupe:
        # One row per delivery before exploding: the shuffle moves messages,
        # not items, and copies are exact so any one of them may stay.
        parsed = parsed.dropDuplicates(["seq"])
    return parsed.select(
        "seq", "ts", "rec_key", "user_type", F.inline(_kept_items(F.col("items"), on_bad_item))
    ).select(*CANDIDATE_COLUMNS)


def candidate_bad_items(msgs: DataFrame) -> DataFrame:
    """Accepted deliveries with at least one bad item, and what truncation loses."""
    items = F.col("items")  # null in rejected messages
    first_bad = F.array_position(F.transform(items, lambda x: ~x["good"]), True)
    found = parse_candidate_messages(msgs).select(
        "seq",
        "rec_key",
        F.size(items).alias("n_items"),
        (first_bad - 1).cast("int").alias("first_bad_pos"),
        F.size(F.filter(items, lambda x: ~x["good"])).alias("n_bad"),
    )
    # All items before the first bad one are good.
    lost = (F.col("n_items") - F.col("n_bad") - F.col("first_bad_pos")).alias("n_lost_good")
    return found.select(only_where(F.col("first_bad_pos") >= 0, *found.columns, lost)).distinct()


def first_valid_item(msgs: DataFrame) -> DataFrame:
    """The head item of each accepted delivery that keeps at least one item."""
    head = _kept_items(F.slice("items", 1, 1), TRUNCATE)
    heads = parse_candidate_messages(msgs).select("seq", "rec_key", F.inline(head))
    return heads.select("seq", "rec_key", "sim_gds_id", "score").distinct()


def candidate_type_counts(msgs: DataFrame) -> DataFrame:
    """Messages, distinct shopper keys and kept items per user type."""
    n_kept = F.size(_kept_items(F.col("items"), TRUNCATE)).cast("long").alias("n_kept")
    parsed = parse_candidate_messages(msgs).select("reason", "seq", "user_type", "rec_key", n_kept)
    per_delivery = parsed.select(only_where(F.col("reason").isNull(), "seq", "user_type", "rec_key", "n_kept")).distinct()
    return per_delivery.groupBy("user_type").agg(
        F.count("*").alias("n_messages"),
        F.countDistinct("rec_key").alias("n_keys"),
        F.sum("n_kept").alias("n_items"),
    )


def member_links(msgs: DataFrame) -> DataFrame:
    """The member card last seen with each web cookie and device, whatever the user type.

    id_type ("cookie" or "device"), id, member_id, last_seen, n_members, n_messages. Of sightings at the same
    time the one that arrived last counts. Sightings are first added up by member, so one
    device with a large share of the traffic is not gathered in one task.
    """
    parsed = parse_candidate_messages(msgs)
    ids = F.array(
        F.struct(F.lit("cookie").alias("id_type"), F.col("cookie_id").alias("id")),
        F.struct(F.lit("device").alias("id_type"), F.col("device_id").alias("id")),
    )
    usable = parsed["reason"].isNull() & (parsed["member_id"] != "")
    links = parsed.select("seq", "ts", "member_id", F.inline(F.when(usable, F.filter(ids, lambda x: x["id"] != "")))).distinct()
    members = links.groupBy("id_type", "id", "member_id").agg(F.max(F.struct("ts", "seq")).alias("last"), F.count("*").alias("n"))
    return (
        members.groupBy("id_type", "id")
        .agg(F.max(F.struct("last", "member_id")).alias("link"), F.count("*").alias("n_members"), F.sum("n").alias("n_messages"))
        .select("id_type", "id", "link.member_id", F.col("link.last.ts").alias("last_seen"), "n_members", "n_messages")
    )


def top_candidate_keys(candidates: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` shopper keys carrying the most candidate items, with their share.

    The per-key counts are combined before the shuffle, so a key holding a
    large share of the traffic is never gathered in one task; only the small
    per-key table is ranked.
    """
    per_key = candidates.groupBy("rec_key").agg(
        F.count("*").alias("n_items"), F.countDistinct("seq").alias("n_messages")
    )
    total = candidates.agg(F.count("*")).scalar()
    top = per_key.orderBy(F.desc("n_items"), F.asc("rec_key")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_items"), F.asc("rec_key")))
    return top.select(
        rank.cast("int").alias("rank"),
        "rec_key",
        "n_items",
        "n_messages",
        (F.col("n_items") / total).alias("share"),
    )


# --- orders and carts -------------------------------------------------------


def parse_order_messages(msgs: DataFrame) -> DataFrame:
    """Parse order messages: seq, ts, value, reason, member_id, gds_cd.

    ``reason`` is malformed, missing_field or empty_field, or null when the
    line is usable. Unknown products are judged against the catalog later.
    """
    parsed = msgs.select("seq", "ts", "value", parse_text(F.col("value"), schemas.ORDER_MESSAGE).alias("parsed"))
    parsed = parsed.select("seq", "ts", "value", only_object(F.col("parsed"), F.col("value")).alias("j"))
    reason = (
        F.when(F.col("j").isNull(), F.lit(MALFORMED))
        .when(_any_null(F.col("j"), ORDER_FIELDS), F.lit(MISSING_FIELD))
        .when((F.col("j.memInCardNo") == "") | (F.col("j.generalGdsCode") == ""), F.lit(EMPTY_FIELD))
    )
    return parsed.select(
        "seq",
        "ts",
        "value",
        reason.alias("reason"),
        F.col("j.memInCardNo").alias("member_id"),
        F.col("j.generalGdsCode").alias("gds_cd"),
    )


def extract_orders(msgs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per accepted order delivery: seq, ts, batch_start, member_id, gds_cd."""
    return usable_orders(parse_order_messages(msgs), dedupe)


def usable_orders(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """``extract_orders`` from parsed messages."""
    rows = (
        parsed.where(F.col("reason").isNull())
        .select("seq", "ts", second_of(F.col("ts")).alias("batch_start"), "member_id", "gds_cd")
    )
    return rows.distinct() if dedupe else rows


def parse_cart_messages(msgs: DataFrame) -> DataFrame:
    """Parse cart messages: seq, ts, value, reason, visitor_id, gds_cd.

    A visitor called "error" is an ordinary visitor; empty text is accepted.
    """
    parsed = msgs.select("seq", "ts", "value", parse_text(F.col("value"), schemas.CART_MESSAGE).alias("parsed"))
    parsed = parsed.select("seq", "ts", "value", only_object(F.col("parsed"), F.col("value")).alias("j"))
    reason = F.when(F.col("j").isNull(), F.lit(MALFORMED)).when(
        _any_null(F.col("j"), CART_FIELDS), F.lit(MISSING_FIELD)
    )
    return parsed.select(
        "seq",
        "ts",
        "value",
        reason.alias("reason"),
        F.col("j.visitor_id").alias("visitor_id"),
        F.col("j.general_cd").alias("gds_cd"),
    )


def extract_cart(msgs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per accepted cart delivery: seq, ts, visitor_id, gds_cd."""
    return usable_cart(parse_cart_messages(msgs), dedupe)


def usable_cart(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """``extract_cart`` from parsed messages."""
    rows = parsed.where(F.col("reason").isNull()).select("seq", "ts", "visitor_id", "gds_cd")
    return rows.distinct() if dedupe else rows


def encode_cart_events(cart: DataFrame) -> DataFrame:
    """Clean keyed messages for accepted cart events: seq, key, value (JSON)."""
    return cart.select(
        "seq",
        F.col("visitor_id").alias("key"),
        F.to_json(F.struct(F.col("visitor_id"), F.col("gds_cd").alias("general_cd"))).alias("value"),
    )


# --- quarantine -------------------------------------------------------------

REJECT_COLUMNS = ("topic", "seq", "ts", "reason", "value")


def rejects(parsed: DataFrame, topic: str) -> DataFrame:
    """Parsed deliveries of ``topic`` that cannot be used, with their reason."""
    return parsed.select(only_where(F.col("reason").isNotNull(), F.lit(topic).alias("topic"), "seq", "ts", "reason", "value"))


def candidate_rejects(msgs: DataFrame) -> DataFrame:
    """Candidate deliveries that cannot be used, with their reason."""
    return rejects(parse_candidate_messages(msgs), "candidates")


def order_reasons(parsed: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Every parsed order row with its reject reason (null when usable), including
    lines whose product has no catalog category.

    ``product_categories`` is one row per product (gds_cd, catgroup3_id), so
    the lookup never multiplies rows.
    """
    known = product_categories.where(F.col("catgroup3_id").isNotNull()).select(
        F.col("gds_cd").alias("known_gds_cd"), F.lit(True).alias("known")
    )
    looked_up = parsed.join(known, parsed["gds_cd"] == known["known_gds_cd"], "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("known").isNull(), F.lit(UNKNOWN_PRODUCT)))
    return looked_up.select("seq", "ts", "value", reason.alias("reason"), "member_id", "gds_cd")


def order_rejects(msgs: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Order rejects, including lines whose product has no catalog category."""
    return rejects(order_reasons(parse_order_messages(msgs), product_categories), "orders")


def cart_rejects(msgs: DataFrame) -> DataFrame:
    """Cart deliveries that cannot be used, with their reason."""
    return rejects(parse_cart_messages(msgs), "carts")


def message_rejects(
    candidate_msgs: DataFrame,
    order_msgs: DataFrame,
    cart_msgs: DataFrame,
    product_categories: DataFrame,
    dedupe: bool = True,
) -> DataFrame:
    """Every unusable delivery of the three topics with its first reason."""
    rows = (
        candidate_rejects(candidate_msgs)
        .unionByName(order_rejects(order_msgs, product_categories))
        .unionByName(cart_rejects(cart_msgs))
    )
    return rows.distinct() if dedupe else rows
