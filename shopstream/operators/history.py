"""Member purchase history: warehouse seed, order categories, merge and expiry.

History is a set of (member_id, catgroup3_id) pairs. The warehouse seed lists
each member's categories as comma-separated text; orders add the category of
each ordered product. Lists are exported sorted ascending as text and joined
with commas. Aggregations collect at most a member's distinct categories, so
a member with very many orders never gathers its order rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.running import running_union


def split_categories(text: Column) -> Column:
    """Comma-separated category ids without empty items, kept byte for byte."""
    return F.filter(F.split(text, ",", -1), lambda c: c != F.lit(""))


def seed_pairs(member_history: DataFrame) -> DataFrame:
    """One row per distinct (member_id, catgroup3_id) of the warehouse history."""
    return member_history.select(
        "member_id", F.explode(split_categories(F.col("catentry3_id"))).alias("catgroup3_id")
    ).distinct()


def join_sorted(values: Column) -> Column:
    """Values sorted ascending as text and joined with commas."""
    return F.array_join(F.array_sort(values), ",")


def resolve_history(member_history: DataFrame) -> DataFrame:
    """One clean list per warehouse member, merging repeated member rows."""
    cats = F.array_distinct(F.flatten(F.collect_list(split_categories(F.col("catentry3_id")))))
    return member_history.groupBy("member_id").agg(
        join_sorted(cats).alias("catentry3_id"), F.count("*").alias("n_rows")
    )


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Distinct (batch_start, member_id, gds_cd) with first seq and order count."""
    return orders.groupBy("batch_start", "member_id", "gds_cd").agg(
        F.min("seq").alias("first_seq"), F.count("*").alias("n_orders")
    )


def categorise_orders(order_pairs: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Attach each product's one category; products without one drop out.

    ``product_categories`` has one row per product, so the join never
    multiplies orders; it is small and broadcast when its measured size allows.
    """
    known = product_categories.where(F.col("catgroup3_id").isNotNull()).select(
        F.col("gds_cd").alias("p_gds_cd"), "catgroup3_id"
    )
    return order_pairs.join(known, order_pairs["gds_cd"] == known["p_gds_cd"], "inner").drop("p_gds_cd")


def member_categories(categorised: DataFrame) -> DataFrame:
    """Distinct categories per (batch_start, member_id), sorted as text."""
    return categorised.groupBy("batch_start", "member_id").agg(
        F.array_sort(F.collect_set("catgroup3_id")).alias("categories")
    )


def member_category_goods(categorised: DataFrame) -> DataFrame:
    """Products per (member_id, catgroup3_id) over all batches, with order count."""
    return categorised.groupBy("member_id", "catgroup3_id").agg(
        F.array_sort(F.collect_set("gds_cd")).alias("goods"), F.sum("n_orders").alias("n_orders")
    )


def first_order_batches(seed: DataFrame, categorised: DataFrame) -> DataFrame:
    """(member_id, catgroup3_id, first_batch): when a pair enters the history.

    ``first_batch`` is null for seed pairs (always present), else the first
    second in which an order added the pair. Rows of ``categorised`` without a
    second count as seed pairs.
    """
    known = seed.select(F.lit(None).cast("timestamp").alias("batch_start"), "member_id", "catgroup3_id")
    pairs = known.unionByName(categorised.select("batch_start", "member_id", "catgroup3_id"))
    return first_purchases(pairs).withColumnRenamed("batch_start", "first_batch")


def first_purchases(pairs: DataFrame) -> DataFrame:
    """One row per pair of ``pairs`` (batch_start, member_id, catgroup3_id), with its first second; null comes before all."""
    first = F.min(F.struct(F.col("batch_start").isNotNull(), "batch_start"))
    return pairs.groupBy("member_id", "catgroup3_id").agg(first["batch_start"].alias("batch_start"))


def merge_history(seed: DataFrame, categorised: DataFrame) -> DataFrame:
    """History log rows: per (batch_start, member_id) that ordered, the merged list.

    The list is the seed plus every category ordered in a batch up to and
    including this one, so rows only grow and re-merging a batch changes
    nothing. A category is carried from the batch that first adds it, hour by
    hour, so a member with very many orders spreads over tasks.
    """
    new = (
        first_order_batches(seed, categorised)
        .groupBy("member_id", F.col("first_batch").alias("batch_start"))
        .agg(F.collect_list("catgroup3_id").alias("new"))
    )
    ordered = categorised.select("member_id", "batch_start").distinct().join(new, ["member_id", "batch_start"], "left")
    rows = ordered.unionByName(new.where(F.col("batch_start").isNull()))
    hour = F.floor(F.unix_seconds("batch_start") / 3600)
    return running_union(rows, "member_id", "batch_start", hour, "new").select(
        "batch_start", "member_id", join_sorted(F.col("so_far")).alias("catentry3_id")
    )


def bought_pairs(seed: DataFrame, categorised_pairs: DataFrame) -> DataFrame:
    """Distinct (member_id, catgroup3_id) of the seed and the ordered categories."""
    return seed.select("member_id", "catgroup3_id").unionByName(
        categorised_pairs.select("member_id", "catgroup3_id")
    ).distinct()


def update_history(seed: DataFrame, categorised_pairs: DataFrame) -> DataFrame:
    """Members' full history: seed pairs plus ordered categories, one row each.

    Independent of batch boundaries, redeliveries and repeated orders.
    """
    pairs = bought_pairs(seed, categorised_pairs)
    return pairs.groupBy("member_id").agg(
        join_sorted(F.collect_list("catgroup3_id")).alias("catentry3_id"),
        F.count("*").cast("int").alias("n_categories"),
    )


def order_buckets(categorised_orders: DataFrame, ttl_seconds: float) -> DataFrame:
    """Orders (member_id, ts, catgroup3_id) folded into time buckets as wide as ``ttl``: member_id, bucket, t_min, t_max, cats.

    Two orders of a bucket are less than ttl apart, so a session break can only fall between buckets.
    """
    t = F.unix_micros("ts")
    return categorised_orders.groupBy("member_id", F.floor(t / F.lit(_micros(ttl_seconds))).alias("bucket")).agg(
        F.min(t).alias("t_min"), F.max(t).alias("t_max"), F.collect_set("catgroup3_id").alias("cats")
    )


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """One row for each member and bucket, from those of several batches."""
    return buckets.groupBy("member_id", "bucket").agg(
        F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max"), F.array_distinct(F.flatten(F.collect_list("cats"))).alias("cats")
    )


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def history_as_of(
    seed: DataFrame,
    categorised_orders: DataFrame,
    as_of: Column,
    ttl_seconds: float,
) -> DataFrame:
    """History as of ``as_of`` when live order history expires after a quiet gap.

    ``categorised_orders`` holds (member_id, ts, catgroup3_id) per valid order.
    A session is a maximal run of a member's orders less than ``ttl`` apart;
    its categories are live while ``as_of`` is less than ``ttl`` after its last
    order. The per-member ordering works on time buckets, not on orders.
    """
    orders = categorised_orders.where(F.col("ts") <= as_of)
    return history_from_buckets(seed, order_buckets(orders, ttl_seconds), as_of, ttl_seconds)


def history_from_buckets(seed: DataFrame, buckets: DataFrame, as_of: Column, ttl_seconds: float) -> DataFrame:
    """History as of ``as_of`` from the buckets of all orders up to then."""
    ttl_us = _micros(ttl_seconds)
    w = Window.partitionBy("member_id").orderBy("bucket")
    gap = F.col("t_min") - F.lag("t_max").over(w)
    marked = buckets.withColumn("starts", gap.isNull() | (gap >= F.lit(ttl_us)))
    w_all = Window.partitionBy("member_id")
    last_start = F.max(F.when(F.col("starts"), F.col("bucket"))).over(w_all)
    last_t = F.max("t_max").over(w_all)
    live = (
        marked.withColumn("last_start", last_start)
        .withColumn("last_t", last_t)
        .where((F.col("bucket") >= F.col("last_start")) & (F.unix_micros(as_of) - F.col("last_t") < F.lit(ttl_us)))
        .select("member_id", F.explode("cats").alias("catgroup3_id"))
    )
    pairs = seed.select("member_id", "catgroup3_id").unionByName(live).distinct()
    return pairs.groupBy("member_id").agg(join_sorted(F.collect_list("catgroup3_id")).alias("catentry3_id"))
