"""Reading the text tables, and writing intermediate tables that outlive an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import shared_dir
from shopstream.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with the columns it was written with."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps then start from the files: nothing is computed twice and a lost
    executor costs only its running tasks.
    """
    path = f"{shared_dir(df.sparkSession)}/llm-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions the session is set to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
