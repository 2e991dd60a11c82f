"""The product catalog: product -> merchandise groups, brand and category.

The catalog joins goods to their level-4 group (for the level-1 division), to
the storefront entries that sell each product, and to one category per entry.
It is a bag: repeated or conflicting source rows multiply, as a join does.
All keys compare as exact text (case, white space and leading zeros matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("gds_cd", "l4_gds_group_cd", "l1_gds_group_cd", "brand_cd", "catgroup3_id")

# catentries.gds_id of a placeholder entry that sells no product.
PLACEHOLDER_PRODUCT = "-"


def entry_categories(catentry_groups: DataFrame) -> DataFrame:
    """One category per storefront entry: the largest named catgroup3_id as text.

    Rows with a null category name do not count; null ids are ignored, so an
    entry whose named rows all have null ids gets a null category. Aggregated
    before the join, with partial aggregation before the shuffle.
    """
    return (
        catentry_groups.where(F.col("catgroup3_name").isNotNull())
        .groupBy("catentry_id")
        .agg(F.max("catgroup3_id").alias("catgroup3_id"))
    )


def build_catalog(
    goods: DataFrame,
    goods_groups: DataFrame,
    catentries: DataFrame,
    catentry_groups: DataFrame,
) -> DataFrame:
    """gds_cd, l4_gds_group_cd, l1_gds_group_cd, brand_cd, catgroup3_id."""
    g = goods.select("gds_cd", "l4_gds_group_cd", "brand_cd")
    groups = goods_groups.select(
        F.col("l4_gds_group_cd").alias("grp_l4"), "l1_gds_group_cd"
    )
    entries = catentries.where(F.col("gds_id") != PLACEHOLDER_PRODUCT).select("catentry_id", "gds_id")
    cats = entry_categories(catentry_groups).withColumnRenamed("catentry_id", "cat_entry")
    return (
        g.join(groups, g["l4_gds_group_cd"] == groups["grp_l4"], "inner")
        .join(entries, F.col("gds_cd") == F.col("gds_id"), "inner")
        .join(cats, F.col("catentry_id") == F.col("cat_entry"), "inner")
        .select(*CATALOG_COLUMNS)
    )


def product_categories(catalog: DataFrame) -> DataFrame:
    """One category per catalog product: the largest catgroup3_id as text.

    Used by order and cart lookups, where a repeated catalog row must not
    multiply an order.
    """
    return catalog.groupBy("gds_cd").agg(F.max("catgroup3_id").alias("catgroup3_id"))


def catalog_multi_rows(catalog: DataFrame) -> DataFrame:
    """Products held more than once, with how far their rows disagree."""
    return (
        catalog.groupBy("gds_cd")
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("catgroup3_id").alias("n_categories"),
            F.countDistinct("brand_cd").alias("n_brands"),
            F.countDistinct("l1_gds_group_cd").alias("n_divisions"),
        )
        .where(F.col("n_rows") > 1)
    )


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """One row: n_rows, n_products, n_categories, n_brands."""
    return catalog.agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("gds_cd").alias("n_products"),
        F.countDistinct("catgroup3_id").alias("n_categories"),
        F.countDistinct("brand_cd").alias("n_brands"),
    )


def dropped_goods(
    goods: DataFrame,
    goods_groups: DataFrame,
    catentries: DataFrame,
    catentry_groups: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Products of goods that never reach the catalog, with the first missing link.

    "no_group" when none of the product's goods rows has a known level-4
    group, "no_entry" when no storefront entry sells it, else "no_category".
    Every lookup is an equi-join on a key aggregated to one row first.
    """
    groups = goods_groups.select(F.col("l4_gds_group_cd").alias("grp_l4")).distinct()
    per_row = goods.join(groups, goods["l4_gds_group_cd"] == groups["grp_l4"], "left").select(
        "gds_cd", F.col("grp_l4").isNotNull().alias("has_group")
    )
    per_product = per_row.groupBy("gds_cd").agg(
        F.count("*").alias("n_goods_rows"), F.max(F.col("has_group").cast("int")).alias("has_group")
    )
    sold = catentries.select(F.col("gds_id").alias("sold_gds")).distinct()
    in_catalog = catalog.select(F.col("gds_cd").alias("cat_gds")).distinct()
    missing = per_product.join(in_catalog, per_product["gds_cd"] == in_catalog["cat_gds"], "left_anti")
    with_entry = missing.join(sold, missing["gds_cd"] == sold["sold_gds"], "left")
    reason = (
        F.when(F.col("has_group") == 0, F.lit("no_group"))
        .when(F.col("sold_gds").isNull(), F.lit("no_entry"))
        .otherwise(F.lit("no_category"))
    )
    return with_entry.select("gds_cd", reason.alias("reason"), "n_goods_rows")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count, keys, repeated keys, exact duplicate rows and null cells.

    The key is the first column. Two aggregations, each combined before its
    shuffle: one per key and one per distinct row.
    """
    key = df.columns[0]
    others = df.columns[1:]
    nulls = sum((F.col(c).isNull().cast("long") for c in others), F.lit(0).cast("long"))
    per_key = df.groupBy(key).agg(F.count("*").alias("n"), F.sum(nulls).alias("nulls"))
    key_stats = per_key.agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_keys_all"),
        F.count(F.col(key)).alias("n_keys"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1).otherwise(0)).alias("n_repeated_keys"),
        F.sum("nulls").alias("n_null_cells"),
    )
    n_distinct = df.distinct().agg(F.count("*")).scalar()
    return key_stats.select(
        F.lit(name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_keys").cast("long"),
        F.coalesce("n_repeated_keys", F.lit(0)).cast("long").alias("n_repeated_keys"),
        (F.coalesce("n_rows", F.lit(0)) - n_distinct).cast("long").alias("n_duplicate_rows"),
        F.coalesce("n_null_cells", F.lit(0)).cast("long").alias("n_null_cells"),
    )
