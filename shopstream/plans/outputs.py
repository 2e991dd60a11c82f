"""Where whole jobs leave their results."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import job_dir
from shopstream.sources.sinks import replace_table
from shopstream.sources.tables import qualified_path


def input_key(spark: SparkSession, folder: str) -> str:
    """A short key of an input folder, whatever the working directory."""
    return hashlib.sha1(qualified_path(spark, folder).encode()).hexdigest()[:12]


def table_name(spark: SparkSession, name: str, folder: str) -> str:
    """The table that holds result ``name`` of the jobs over ``folder``."""
    return f"shopstream_{name}_{input_key(spark, folder)}"


def stored(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Write ``rows`` as result ``name`` of the input ``folder`` and return what was stored.

    The table is replaced in one step, so a second run leaves no duplicates and
    a failed one leaves the table as it was.
    """
    spark = rows.sparkSession
    return replace_table(spark, rows, table_name(spark, name, folder), job_dir(spark, "tables"))
