"""Readers and writers: SQL views, replaceable tables, per-batch log folders."""

import collections
import os
import tempfile
from shopstream.plans import catalog_jobs, history_jobs
from shopstream.sources.tables import register_tables
from tests.compare import norm


def bag(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_register_tables_as_views(spark, data_dir):
    folder = f"{data_dir}/odd"
    names = register_tables(spark, folder, ["goods", "cart_msgs"], cache=True)
    assert names == ["goods", "cart_msgs"]
    assert spark.sql("SELECT count(*) FROM goods").first()[0] == spark.read.parquet(f"{folder}/goods.parquet").count()
    assert spark.sql("SELECT count(*) FROM cart_msgs").first()[0] == spark.read.parquet(f"{folder}/cart_msgs.parquet").count()


def test_catalog_table_is_replaced_in_one_step(spark, data_dir):
    location = tempfile.mkdtemp(prefix="tables-")
    first = catalog_jobs.publish_catalog(spark, f"{data_dir}/odd", "catalog_replace_test", location)
    assert bag(first) == bag(catalog_jobs.build_catalog(spark, f"{data_dir}/odd"))
    catalog_jobs.publish_catalog(spark, f"{data_dir}/sf0.001", "catalog_replace_test", location)
    assert bag(catalog_jobs.catalog_table(spark, "catalog_replace_test")) == bag(
        catalog_jobs.build_catalog(spark, f"{data_dir}/sf0.001")
    )
    assert len(os.listdir(f"{location}/catalog_replace_test")) == 2


def test_history_table_round_trip(spark, data_dir):
    location = tempfile.mkdtemp(prefix="tables-")
    stored = history_jobs.publish_purchase_history(spark, f"{data_dir}/odd", "history_test", location)
    assert bag(stored) == bag(history_jobs.update_purchase_history(spark, f"{data_dir}/odd"))
