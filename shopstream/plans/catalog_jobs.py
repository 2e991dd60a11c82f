"""Catalog jobs: build, store, look up and audit the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import catalog as cat_ops
from shopstream.plans.inputs import Inputs
from shopstream.plans.outputs import table_name
from shopstream.plans.sql_parts import CATALOG, with_parts
from shopstream.session import job_dir
from shopstream.sources.sinks import replace_table
from shopstream.sources.schemas import WAREHOUSE_TABLES


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows (gds_cd, l4 group, l1 division, brand, category) from four tables, as stored."""
    return publish_catalog(spark, folder, table_name(spark, "catalog", folder), job_dir(spark, "tables"))


def publish_catalog(spark: SparkSession, folder: str, table_name: str, location: str) -> DataFrame:
    """Build the catalog and replace the stored catalog table in one step."""
    return replace_table(spark, Inputs(spark, folder).catalog(), table_name, location, sort_within=["gds_cd"])


def catalog_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the catalog as a table, read it back and report its size."""
    return cat_ops.catalog_summary(build_catalog(spark, folder))


def product_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One category per catalog product (the largest as text), for order and cart lookups."""
    return Inputs(spark, folder).product_categories()


def catalog_multi_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Products the catalog holds more than once, with how far their rows disagree."""
    return cat_ops.catalog_multi_rows(Inputs(spark, folder).catalog())


def validate_catalog_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the five warehouse tables before a build."""
    inputs = Inputs(spark, folder)
    out = None
    for name in WAREHOUSE_TABLES:
        prof = cat_ops.profile_table(name, inputs.table(name))
        out = prof if out is None else out.unionByName(prof)
    return out


def catalog_dropped_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Products of goods that never reach the catalog, with the first missing link."""
    inputs = Inputs(spark, folder)
    return cat_ops.dropped_goods(
        inputs.table("goods"),
        inputs.table("goods_groups"),
        inputs.table("catentries"),
        inputs.table("catentry_groups"),
        inputs.catalog(),
    )


def catalog_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read the stored catalog table by name."""
    return spark.table(table_name).select(*cat_ops.CATALOG_COLUMNS)


# Reference SQL (DuckDB) stating what the queries above return.
BUILD_CATALOG_SQL = with_parts(CATALOG) + "\nSELECT * FROM catalog"

PRODUCT_CATEGORY_LOOKUP_SQL = with_parts(CATALOG) + "\nSELECT * FROM product_cat"

CATALOG_MULTI_ROWS_SQL = with_parts(CATALOG) + """
SELECT gds_cd, count(*) AS n_rows, count(DISTINCT catgroup3_id) AS n_categories,
       count(DISTINCT brand_cd) AS n_brands, count(DISTINCT l1_gds_group_cd) AS n_divisions
FROM catalog GROUP BY gds_cd HAVING count(*) > 1"""

CATALOG_ROUND_TRIP_SQL = with_parts(CATALOG) + """
SELECT count(*) AS n_rows, count(DISTINCT gds_cd) AS n_products, count(DISTINCT catgroup3_id) AS n_categories,
       count(DISTINCT brand_cd) AS n_brands FROM catalog"""

CATALOG_DROPPED_GOODS_SQL = with_parts(CATALOG) + """
SELECT g.gds_cd,
       CASE WHEN NOT bool_or(coalesce(g.l4_gds_group_cd IN (SELECT l4_gds_group_cd FROM goods_groups), false))
            THEN 'no_group'
            WHEN g.gds_cd NOT IN (SELECT gds_id FROM catentries WHERE gds_id IS NOT NULL) THEN 'no_entry'
            ELSE 'no_category' END AS reason,
       count(*) AS n_goods_rows
FROM goods g WHERE g.gds_cd NOT IN (SELECT gds_cd FROM catalog)
GROUP BY g.gds_cd"""

VALIDATE_CATALOG_SOURCES_SQL = " UNION ALL ".join(
    f"""(SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT {cols[0]}) AS n_keys,
   (SELECT count(*) FROM (SELECT {cols[0]} FROM {name} WHERE {cols[0]} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
     AS n_repeated_keys,
   count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_duplicate_rows,
   CAST(coalesce(sum({' + '.join(f'CAST({c} IS NULL AS BIGINT)' for c in cols[1:])}), 0) AS BIGINT) AS n_null_cells
  FROM {name})"""
    for name, cols in (
        ("goods", ("gds_cd", "gds_nm", "l4_gds_group_cd", "brand_cd")),
        ("goods_groups", ("l4_gds_group_cd", "l4_gds_group_nm", "l1_gds_group_cd", "l1_gds_group_nm")),
        ("catentries", ("catentry_id", "gds_id", "catentry_type")),
        (
            "catentry_groups",
            ("catentry_id", "catgroup1_id", "catgroup1_name", "catgroup2_id", "catgroup2_name", "catgroup3_id", "catgroup3_name"),
        ),
        ("member_history", ("member_id", "catentry3_id")),
    )
)
