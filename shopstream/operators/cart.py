"""Recent cart items per visitor, their catalog categories, and the products that go with them.

"Recent" is arrival order (``seq``), newest first, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeparts import second_of
from shopstream.operators.running import running_largest
from shopstream.operators.scoring import best_row
from shopstream.operators.similarity import shared_lists

RECENT_ITEMS = 3
SIMILAR_PRODUCTS = 7


def recent_items(cart: DataFrame, n: int = RECENT_ITEMS) -> DataFrame:
    """visitor_id, items (newest first), last_seq from accepted cart rows.

    ``row_number() <= n`` is planned with a partial window-group limit before
    the shuffle, so each map task sends at most ``n`` rows per visitor and a
    crawler visitor with a large share of the traffic stays cheap.
    """
    w = Window.partitionBy("visitor_id").orderBy(F.desc("seq"))
    top = cart.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    grouped = top.groupBy("visitor_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "gds_cd")), asc=False).alias("recent"),
        F.max("seq").alias("last_seq"),
    )
    return grouped.select("visitor_id", F.transform("recent", lambda r: r["gds_cd"]).alias("items"), "last_seq")


def recent_items_per_batch(cart: DataFrame, n: int = RECENT_ITEMS) -> DataFrame:
    """Per (batch_start, visitor) with events: the last ``n`` items up to that second.

    Each (visitor, second) is first cut to its own newest ``n`` rows, all that a later
    second can need from it. An hour of one visitor is the most that a task holds at once.
    """
    w = Window.partitionBy("visitor_id", "batch_start").orderBy(F.desc("seq"))
    cart = cart.withColumn("batch_start", second_of(F.col("ts")))
    tops = cart.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    hour = F.floor(F.unix_seconds("batch_start") / 3600)
    recent = running_largest(tops, "visitor_id", "batch_start", hour, F.struct("seq", "gds_cd"), n)
    return recent.select("batch_start", "visitor_id", F.col("largest.gds_cd").alias("items"))


def cart_lists(cart: DataFrame, n: int = RECENT_ITEMS) -> DataFrame:
    """visitor_id, seq, items: at every cart event, the visitor's last ``n`` products in order of arrival."""
    block = F.shiftright("seq", 16)
    lists = running_largest(cart, "visitor_id", "seq", block, F.struct("seq", "gds_cd"), n)
    return lists.select("visitor_id", "seq", F.col("largest.gds_cd").alias("items"))


def similar_products(lists: DataFrame, n: int = SIMILAR_PRODUCTS) -> DataFrame:
    """The ``n`` products that share most lists with each product, by the share of the lists that hold either.

    gds_cd, rank, sim_gds_id, n_together, score. Ties in the score go to more shared lists, then the smaller id.
    Lists are counted by product pair before anything is shuffled, so neither a busy visitor nor a popular
    product gathers its lists in one task.
    """
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.desc("n_together"), "other")
    ranked = shared_lists(lists).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(F.col("item").alias("gds_cd"), "rank", F.col("other").alias("sim_gds_id"), "n_together", "score")


def product_parts(similar: DataFrame, products: DataFrame, catalog: DataFrame) -> DataFrame:
    """What one of ``products`` (gds_cd) in a cart adds to each brand-category pair: gds_cd, catgroup3_id, brand_cd, n, part_best.

    The product itself counts with a score of 1 and its similar products with theirs, once for every catalog row.
    """
    candidates = products.select("gds_cd", F.col("gds_cd").alias("sim_gds_id"), F.lit(1.0).alias("score")).unionByName(
        similar.select("gds_cd", "sim_gds_id", "score")
    )
    rows = catalog.withColumnRenamed("gds_cd", "cat_gds_cd")
    # Ties between catalog rows go to the merchandise groups.
    best = best_row(F.lit(0), F.lit(0), F.lit(""))
    return (
        candidates.join(rows, F.col("sim_gds_id") == F.col("cat_gds_cd"))
        .groupBy("gds_cd", "catgroup3_id", "brand_cd")
        .agg(F.count("*").alias("n"), F.max(best).alias("part_best"))
    )


def cart_parts(recent: DataFrame, parts: DataFrame) -> DataFrame:
    """Counts and best rows that each visitor's recent items add to brand-category pairs, for ``scoring.merge_parts``."""
    items = recent.select(F.col("visitor_id").alias("rec_key"), F.explode("items").alias("gds_cd"))
    return items.join(parts, "gds_cd").withColumn("batch_start", F.lit(None).cast("timestamp"))


def item_categories(recent: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Each recent item's one catalog category, in item order; null when unknown."""
    exploded = recent.select("visitor_id", F.posexplode("items").alias("pos", "gds_cd"))
    cats = product_categories.select(F.col("gds_cd").alias("p_gds_cd"), "catgroup3_id")
    joined = exploded.join(cats, exploded["gds_cd"] == cats["p_gds_cd"], "left")
    grouped = joined.groupBy("visitor_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "gds_cd", "catgroup3_id"))).alias("entries")
    )
    return grouped.select(
        "visitor_id",
        F.transform("entries", lambda e: e["gds_cd"]).alias("items"),
        F.transform("entries", lambda e: e["catgroup3_id"]).alias("categories"),
        F.size(F.filter("entries", lambda e: e["catgroup3_id"].isNotNull())).alias("n_known"),
    )
