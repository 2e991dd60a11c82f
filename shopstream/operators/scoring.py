"""Counting, picking and scoring brand-category pairs, and recommendation lists.

Within a scope (by default the one-second batch of each row's own ``ts``)
the rows of one shopper are grouped by (category, brand): ``brand_num`` counts
them and the best-scoring row supplies the score and merchandise groups. Both
come from one aggregation, combined before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.scores import DEFAULT_BOOST, boosted_score, decimal_text
from shopstream.functions.timeparts import second_of

GROUP_COLUMNS = ("batch_start", "rec_key", "catgroup3_id", "brand_cd")

REC_ITEM = T.StructType(
    [
        T.StructField("brand_id", T.StringType()),
        T.StructField("catgroup3_id", T.StringType()),
        T.StructField("user_brandcat_score", T.DoubleType()),
        T.StructField("l1_gds_group_cd", T.StringType()),
        T.StructField("l4_gds_group_cd", T.StringType()),
    ]
)


def with_batch(rows: DataFrame) -> DataFrame:
    """Add ``batch_start``, the second of each row's ts, unless present."""
    if "batch_start" in rows.columns:
        return rows
    return rows.withColumn("batch_start", second_of(F.col("ts")))


def best_row(seq: Column, pos: Column, product: Column) -> Column:
    """A row as a struct whose maximum is the best row.

    The best row has the highest score; ties go to the larger seq, then pos,
    then l1 group (null lowest). ``max`` compares field by field.
    """
    return F.struct(
        F.col("score").alias("best_score"), seq.alias("seq"), pos.alias("pos"), "l1_gds_group_cd",
        product.alias("sim_gds_id"), "l4_gds_group_cd",
    )


def _ranked_row() -> Column:
    return best_row(F.col("seq"), F.col("pos"), F.col("sim_gds_id"))


def brand_parts(rows: DataFrame) -> DataFrame:
    """Count and best row per (batch_start, rec_key, catgroup3_id, brand_cd) and user type.

    Parts of several batches can be merged, and as the user type is kept, bought
    categories can still be left out of them.
    """
    return (
        with_batch(rows)
        .groupBy(*GROUP_COLUMNS, "user_type")
        .agg(F.count("*").alias("n"), F.max(_ranked_row()).alias("part_best"))
    )


def fold_parts(parts: DataFrame) -> DataFrame:
    """One row for each group and user type, from the parts of several batches."""
    return parts.groupBy(*GROUP_COLUMNS, "user_type").agg(F.sum("n").alias("n"), F.max("part_best").alias("part_best"))


def newest_parts(parts: DataFrame) -> DataFrame:
    """The parts of each shopper's newest second, one row for each group and user type."""
    newest = parts.groupBy("rec_key").agg(F.max("batch_start").alias("batch_start"))
    return fold_parts(parts.join(newest, ["rec_key", "batch_start"], "left_semi"))


def merge_parts(parts: DataFrame) -> DataFrame:
    """Count and best row per (batch_start, rec_key, catgroup3_id, brand_cd) over all ``parts``."""
    return (
        parts.groupBy(*GROUP_COLUMNS)
        .agg(F.sum("n").alias("brand_num"), F.max("part_best").alias("best"))
        .select(
            *GROUP_COLUMNS,
            "brand_num",
            "best.best_score",
            "best.sim_gds_id",
            "best.l1_gds_group_cd",
            "best.l4_gds_group_cd",
        )
    )


def brand_groups(rows: DataFrame) -> DataFrame:
    """Count and best row of ``rows`` per (batch_start, rec_key, catgroup3_id, brand_cd)."""
    return merge_parts(with_batch(rows).select(*GROUP_COLUMNS, F.lit(1).alias("n"), _ranked_row().alias("part_best")))


def brand_counts(rows: DataFrame) -> DataFrame:
    """Rows per (batch_start, rec_key, catgroup3_id, brand_cd); null keys form their own groups."""
    return with_batch(rows).groupBy(*GROUP_COLUMNS).agg(F.count("*").alias("brand_num"))


def brand_best_item(rows: DataFrame) -> DataFrame:
    """The best row of each (batch_start, rec_key, catgroup3_id, brand_cd) group."""
    return brand_groups(rows).drop("brand_num")


def brand_scores(rows: DataFrame, boost: float = DEFAULT_BOOST) -> DataFrame:
    """min(1, round3(best_score * (1 + boost * brand_num))) per group."""
    return score_groups(brand_groups(rows), boost)


def score_groups(g: DataFrame, boost: float = DEFAULT_BOOST) -> DataFrame:
    """Scores from per-group counts and best rows (the output of ``brand_groups``)."""
    return g.select(
        *GROUP_COLUMNS,
        "brand_num",
        boosted_score(F.col("best_score"), F.col("brand_num"), boost).alias("user_brandcat_score"),
        "l1_gds_group_cd",
        "l4_gds_group_cd",
    )


def recommendation_lists(scores: DataFrame) -> DataFrame:
    """One ordered list per (batch_start, rec_key).

    Order: score descending, then category, then brand ascending as text with
    nulls first. The list length is bounded by the shopper's distinct
    (category, brand) pairs within one second.
    """
    entry = F.struct(
        (-F.col("user_brandcat_score")).alias("k_score"),
        F.col("catgroup3_id").alias("k_cat"),
        F.col("brand_cd").alias("k_brand"),
        F.struct(
            F.col("brand_cd").alias("brand_id"),
            "catgroup3_id",
            "user_brandcat_score",
            "l1_gds_group_cd",
            "l4_gds_group_cd",
        ).alias("item"),
    )
    grouped = scores.groupBy("batch_start", "rec_key").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    rec_list = F.transform(F.col("entries"), lambda e: e["item"])
    return grouped.select(
        "batch_start",
        "rec_key",
        rec_list.cast(T.ArrayType(REC_ITEM)).alias("rec_list"),
        F.size("entries").alias("n_pairs"),
    )


def current_lists(parts: DataFrame, ordered: DataFrame, boost: float = DEFAULT_BOOST) -> DataFrame:
    """rec_key, batch_start, rec_list, n_removed: the lists made of ``parts``, without categories that the shopper has ordered.

    ``ordered`` holds (member_id, catgroup3_id). Entries without a category stay, and so does a list that loses all its entries.
    """
    lists = recommendation_lists(score_groups(merge_parts(parts), boost))
    bought = ordered.groupBy(F.col("member_id").alias("rec_key")).agg(F.collect_set("catgroup3_id").alias("bought"))
    left = F.filter("rec_list", lambda e: ~F.coalesce(F.array_contains("bought", e["catgroup3_id"]), F.lit(False)))
    kept = lists.join(bought, "rec_key", "left").withColumn("left", left)
    return kept.select("rec_key", "batch_start", F.col("left").alias("rec_list"), (F.col("n_pairs") - F.size("left")).alias("n_removed"))


def recommendation_messages(lists: DataFrame) -> DataFrame:
    """One JSON message per list: key = rec_key, value = {recKey, recLists}.

    Every value is a JSON string or null; the score is written as its
    shortest plain decimal text.
    """
    items = F.transform(
        F.col("rec_list"),
        lambda r: F.struct(
            r["brand_id"].alias("brand_id"),
            r["catgroup3_id"].alias("catgroup3_id"),
            decimal_text(r["user_brandcat_score"]).alias("user_brandcat_score"),
            r["l1_gds_group_cd"].alias("l1_gds_group_cd"),
            r["l4_gds_group_cd"].alias("l4_gds_group_cd"),
        ),
    )
    value = F.to_json(
        F.struct(F.col("rec_key").alias("recKey"), items.alias("recLists")),
        {"ignoreNullFields": "false"},
    )
    return lists.select("batch_start", F.col("rec_key").alias("key"), value.alias("value"))
