"""Writers: replaceable tables and message topics."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def replace_table(
    spark: SparkSession, df: DataFrame, table_name: str, location: str, sort_within: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as a new version of a Parquet table and switch to it in one step.

    Each version goes to its own new folder; readers of ``table_name`` see the
    old version until the catalog entry is pointed at the new folder, a single
    metadata change. Old versions stay for readers still using them.
    ``sort_within`` sorts each file by a lookup key, so Parquet min/max
    statistics let readers skip row groups.
    """
    version = f"{location.rstrip('/')}/{table_name}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table_name):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table_name)
    else:
        spark.catalog.createTable(table_name, path=version, source="parquet")
    return spark.table(table_name)


def publish_messages(df: DataFrame, path: str, kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Publish ``key, value`` rows to a Kafka topic, or to a JSON folder when no
    brokers are given (each row keeps its key)."""
    if kafka_servers:
        (
            df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
    else:
        df.write.mode("overwrite").json(path)
