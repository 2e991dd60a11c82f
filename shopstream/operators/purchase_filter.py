"""Leaving out candidate rows in a category the shopper already bought.

Only rows of the gated user types are tested; other rows, rows with a null
category and shoppers without history pass unchanged. The exact rule is one
join on (shopper, category) with the gate in its condition, so rows are
enriched once and a shopper key with a large share of the traffic is spread
over its categories. The text rule can join on the shopper alone; there, rows
of other user types go straight to the output, so that a shared device doesn't
gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT = "exact"
SUBSTRING = "substring"

# User type whose rows the recommender tests against purchase history.
DEFAULT_GATED_TYPES = ("1",)


def exclude_purchased(
    enriched: DataFrame,
    history_pairs: DataFrame,
    gated_types: Sequence[str] = DEFAULT_GATED_TYPES,
    how: str = "left_anti",
) -> DataFrame:
    """Drop gated rows whose (rec_key, catgroup3_id) is a bought pair.

    ``how="left_semi"`` returns the removed rows instead of the kept ones.

    ``history_pairs`` holds (member_id, catgroup3_id); it may also carry
    ``first_batch``, the second from which the pair counts (null: always), in
    which case a pair only removes rows of a later ``batch_start``.
    """
    cols = ["member_id", "catgroup3_id"] + (["first_batch"] if "first_batch" in history_pairs.columns else [])
    h = history_pairs.select(*cols).withColumnRenamed("catgroup3_id", "h_cat")
    cond = (enriched["rec_key"] == h["member_id"]) & (enriched["catgroup3_id"] == h["h_cat"])
    if "first_batch" in cols:
        cond = cond & (h["first_batch"].isNull() | (h["first_batch"] < enriched["batch_start"]))
    return enriched.join(h, cond & enriched["user_type"].isin(*gated_types), how)


def _gated_join(enriched: DataFrame, history: DataFrame, cond, gated_types: Sequence[str], how: str) -> DataFrame:
    """Join only the gated rows; ungated rows pass (anti) or drop out (semi)."""
    gated = F.coalesce(F.col("user_type").isin(*gated_types), F.lit(False))
    tested = enriched.where(gated).join(history, cond, how)
    if how == "left_semi":
        return tested
    return enriched.where(~gated).unionByName(tested)


def exclude_purchased_substring(
    enriched: DataFrame,
    member_history: DataFrame,
    gated_types: Sequence[str] = DEFAULT_GATED_TYPES,
    how: str = "left_anti",
) -> DataFrame:
    """The literal rule: the category occurs as text in the raw history list.

    History "100" removes category "10", and an empty category matches any
    non-null list. The join is on the shopper key alone, with the text test as
    its condition; ungated rows never match.
    """
    h = member_history.where(F.col("catentry3_id").isNotNull()).select(
        "member_id", F.col("catentry3_id").alias("h_list")
    )
    cond = (enriched["rec_key"] == h["member_id"]) & F.col("h_list").contains(enriched["catgroup3_id"])
    return _gated_join(enriched, h, cond, gated_types, how)


def exclusion_flags(enriched: DataFrame, seed_pairs: DataFrame, member_history: DataFrame) -> DataFrame:
    """Enriched rows with two flags: ``bought`` (an exact seed pair) and
    ``bought_text`` (the category occurs in one of the member's raw lists).

    Both lookups are left joins on tables with one row per key, so no row is
    multiplied; the per-member raw lists are a member's few warehouse rows.
    """
    pairs = seed_pairs.select(F.col("member_id").alias("p_member"), F.col("catgroup3_id").alias("p_cat"), F.lit(True).alias("bought"))
    lists = (
        member_history.where(F.col("catentry3_id").isNotNull())
        .groupBy(F.col("member_id").alias("h_member"))
        .agg(F.collect_list("catentry3_id").alias("h_lists"))
    )
    flagged = enriched.join(
        pairs, (enriched["rec_key"] == pairs["p_member"]) & (enriched["catgroup3_id"] == pairs["p_cat"]), "left"
    ).join(lists, F.col("rec_key") == F.col("h_member"), "left")
    text_hit = F.exists(F.col("h_lists"), lambda raw: raw.contains(F.col("catgroup3_id")))
    return flagged.select(
        *enriched.columns,
        F.coalesce(F.col("bought"), F.lit(False)).alias("bought"),
        F.coalesce(text_hit, F.lit(False)).alias("bought_text"),
    )


def exclusion_counts(flagged: DataFrame, variants: dict[str, tuple[tuple[str, ...], str]]) -> DataFrame:
    """Rows, keys and deliveries each variant removes, from one pass over
    ``exclusion_flags`` rows. ``variants`` maps a name to (gated types, match)."""
    hits = [
        F.when(F.col("user_type").isin(*types) & F.col("bought" if match == EXACT else "bought_text"), F.lit(name))
        for name, (types, match) in variants.items()
    ]
    removed = flagged.where("bought OR bought_text").select("rec_key", "seq", F.explode(F.array_compact(F.array(*hits))).alias("variant"))
    counts = removed.groupBy("variant").agg(
        F.count("*").alias("n_removed"), F.countDistinct("rec_key").alias("n_keys"), F.countDistinct("seq").alias("n_messages")
    )
    names = flagged.sparkSession.createDataFrame([(name,) for name in variants], "variant string")
    return names.join(counts, "variant", "left").na.fill(0)
