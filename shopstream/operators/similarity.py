"""Items that often stand in the same lists, and suggestions from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUGGESTIONS = 7


def shared_lists(lists: DataFrame) -> DataFrame:
    """item, other, n_together, score for any two different items that share a list of ``lists`` (items), in both directions.

    The score is the share of the lists holding either item that hold both. Pairs are made one item at a time and counted
    before the shuffle, so neither a long list nor a popular item gathers in one task.
    """
    lists = lists.select(F.array_sort(F.array_distinct("items")).alias("items"))
    firsts = lists.select("items", F.posexplode("items").alias("i", "a"))
    counts = firsts.select("a", F.explode(F.expr("slice(items, i + 1, size(items))")).alias("b")).groupBy("a", "b").agg(F.count("*").alias("n"))
    single = counts.where(F.col("a") == F.col("b"))
    together = (
        counts.where(F.col("a") != F.col("b"))
        .join(single.select("a", F.col("n").alias("n_a")), "a")
        .join(single.select("b", F.col("n").alias("n_b")), "b")
        .withColumn("score", F.col("n") / (F.col("n_a") + F.col("n_b") - F.col("n")))
    )
    both = F.array(*[F.struct(F.col(x).alias("item"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    return together.select(F.inline(both), F.col("n").alias("n_together"), "score")


def cross_sell(bought: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """The ``n`` categories that each member lacks and that are closest to one it has.

    ``bought`` holds distinct (member_id, catgroup3_id). Returns member_id, rank, catgroup3_id, score, because_catgroup3_id.
    Ties go to the smaller category as text.

    Of the categories closest to one that a member has, it can have as many as it has others. So with k categories, the first
    k - 1 + n hold its n best new ones, and no member is joined with all categories.
    """
    members = bought.groupBy("member_id").agg(F.collect_list("catgroup3_id").alias("items"))
    distance = F.struct((-F.col("score")).alias("distance"), "other")
    closest = shared_lists(members).groupBy("item").agg(F.array_sort(F.collect_list(distance)).alias("closest"))
    held = members.select("member_id", F.size("items").alias("k"), F.explode("items").alias("item"))
    # What the member has goes along without a distance, to be left out.
    itself = F.array(F.struct(F.lit(None).cast("double").alias("distance"), F.col("item").alias("other")))
    near = held.join(closest, "item").select(
        "member_id", "item", F.inline(F.concat(itself, F.slice("closest", F.lit(1), F.col("k") + F.lit(n - 1))))
    )
    best = near.groupBy("member_id", "other").agg(
        F.min(F.when(F.col("distance").isNotNull(), F.struct("distance", "item"))).alias("best"),
        F.count_if(F.col("distance").isNull()).alias("n_held"),
    )
    order = Window.partitionBy("member_id").orderBy("best.distance", "other")
    ranked = best.where(F.col("n_held") == 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        "member_id", "rank", F.col("other").alias("catgroup3_id"), (-F.col("best.distance")).alias("score"), F.col("best.item").alias("because_catgroup3_id")
    )
