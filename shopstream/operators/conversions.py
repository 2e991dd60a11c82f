"""Whether shoppers order what was recommended to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.scores import boosted_score


def conversions(scores: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recommended brand-category pairs by category, and how many their shopper ordered in a later second.

    catgroup3_id, n_recommended, n_to_buyers (any later order), n_category_ordered, n_pair_ordered. ``scores`` are
    recommendations (batch_start, rec_key, catgroup3_id, brand_cd), ``orders`` order lines (batch_start, member_id, gds_cd).

    "Any later order" needs no range join: it is so when the latest order is later. Latest orders are kept by
    member, by category and by pair, one row each, so no recommendation is counted twice.
    """
    latest = F.max("ordered").alias("ordered")
    products = orders.groupBy("member_id", "gds_cd").agg(F.max("batch_start").alias("ordered"))
    known = catalog.select("gds_cd", "catgroup3_id", "brand_cd").distinct()
    pairs = products.join(known, "gds_cd").groupBy("member_id", "catgroup3_id", "brand_cd").agg(latest)
    levels = {
        "n_to_buyers": (products.groupBy("member_id").agg(latest), []),
        "n_category_ordered": (pairs.groupBy("member_id", "catgroup3_id").agg(latest), ["catgroup3_id"]),
        "n_pair_ordered": (pairs, ["catgroup3_id", "brand_cd"]),
    }
    rows = scores.select("batch_start", F.col("rec_key").alias("member_id"), "catgroup3_id", "brand_cd")
    for name, (last, keys) in levels.items():
        last = last.select("member_id", *keys, F.col("ordered").alias(name))
        rows = rows.join(last, ["member_id", *keys], "left")
    return rows.groupBy("catgroup3_id").agg(
        F.count("*").alias("n_recommended"), *[F.count_if(F.col(name) > F.col("batch_start")).alias(name) for name in levels]
    )


def compare_boosts(groups: DataFrame, orders: DataFrame, boosts: Sequence[float]) -> DataFrame:
    """How high recommendation lists rank the categories ordered later, one row for each frequency boost.

    boost, n_lists, n_reordered (lists in another order than with the first boost), n_judged (lists with a later order),
    n_hits (those that hold a category ordered later), mean_reciprocal_rank (of the first such entry; null if none is judged).
    ``groups`` come from ``scoring.brand_groups``, ``orders`` are categorised ones (batch_start, member_id, catgroup3_id).

    The lists are collected once and sorted for each boost. An order is later when the latest one is.
    """
    latest = orders.groupBy("member_id", "catgroup3_id").agg(F.max("batch_start").alias("ordered"))
    buyers = latest.groupBy("member_id").agg(F.max("ordered").alias("last_order"))
    scores = F.array(*[boosted_score(F.col("best_score"), F.col("brand_num"), boost) for boost in boosts])
    rows = groups.withColumn("scores", scores).withColumnRenamed("rec_key", "member_id").join(latest, ["member_id", "catgroup3_id"], "left")
    hit = F.coalesce(F.col("ordered") > F.col("batch_start"), F.lit(False))
    lists = (
        rows.groupBy("member_id", "batch_start")
        .agg(F.collect_list(F.struct("scores", "catgroup3_id", "brand_cd", hit.alias("hit"))).alias("entries"))
        .join(buyers, "member_id", "left")
        .withColumn("judged", F.coalesce(F.col("last_order") > F.col("batch_start"), F.lit(False)))
    )

    def in_order(n: int) -> Column:
        keyed = lambda e: F.struct((-e["scores"][n]).alias("score"), e["catgroup3_id"].alias("category"), e["brand_cd"].alias("brand"), e["hit"].alias("hit"))
        return F.sort_array(F.transform("entries", keyed))

    def pairs(n: int) -> Column:
        return F.transform(F.col(f"order{n}"), lambda e: F.struct(e["category"], e["brand"]))

    lists = lists.select("judged", *[in_order(n).alias(f"order{n}") for n in range(len(boosts))])
    figures = []
    for n, boost in enumerate(boosts):
        place = F.array_position(F.col(f"order{n}.hit"), True)
        figures.append(F.struct(
            F.lit(float(boost)).alias("boost"),
            F.count("*").alias("n_lists"),
            F.count_if(~pairs(n).eqNullSafe(pairs(0))).alias("n_reordered"),
            F.count_if("judged").alias("n_judged"),
            F.count_if(F.col("judged") & (place > 0)).alias("n_hits"),
            F.avg(F.when(F.col("judged"), F.when(place > 0, 1 / place).otherwise(0.0))).alias("mean_reciprocal_rank"),
        ))
    return lists.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
