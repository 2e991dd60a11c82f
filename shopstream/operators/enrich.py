"""Attaching catalog attributes to candidate items.

The catalog side is small next to the candidate traffic but grows with the
product count, so no broadcast is forced: adaptive execution broadcasts it when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides on the product id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.messages import CANDIDATE_COLUMNS

ENRICHED_COLUMNS = CANDIDATE_COLUMNS + ("catgroup3_id", "brand_cd", "l1_gds_group_cd")


def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("gds_cd").alias("cat_gds_cd"), "catgroup3_id", "brand_cd", "l1_gds_group_cd"
    )


def enrich_candidates(candidates: DataFrame, catalog: DataFrame, null_safe: bool = False) -> DataFrame:
    """Inner join on sim_gds_id = gds_cd; each catalog row of a product gives a row.

    The level-4 group stays the message's own. ``null_safe`` matches a null
    product id to a null catalog id.
    """
    cat = _catalog_side(catalog)
    if null_safe:
        cond = candidates["sim_gds_id"].eqNullSafe(cat["cat_gds_cd"])
    else:
        cond = candidates["sim_gds_id"] == cat["cat_gds_cd"]
    return candidates.join(cat, cond, "inner").select(*ENRICHED_COLUMNS)


def enrich_by_group(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """One category per item, reached through its level-4 group.

    The catalog is first reduced to one category per group (the largest), so
    the join cannot multiply items.
    """
    per_group = (
        catalog.where(F.col("l4_gds_group_cd").isNotNull())
        .groupBy(F.col("l4_gds_group_cd").alias("grp_l4"))
        .agg(F.max("catgroup3_id").alias("catgroup3_id"))
    )
    return candidates.join(per_group, candidates["l4_gds_group_cd"] == per_group["grp_l4"], "inner").select(
        "seq", "pos", "rec_key", "sim_gds_id", "score", "l4_gds_group_cd", "catgroup3_id"
    )


def unmatched_products(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate products missing from the catalog and the traffic they lose."""
    known = catalog.select(F.col("gds_cd").alias("cat_gds_cd")).distinct()
    lost = candidates.join(known, candidates["sim_gds_id"] == known["cat_gds_cd"], "left_anti")
    return lost.groupBy("sim_gds_id").agg(
        F.count("*").alias("n_items"),
        F.countDistinct("seq").alias("n_messages"),
        F.countDistinct("rec_key").alias("n_keys"),
    )
