"""Session settings and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (second boundaries are
# Unix-epoch aligned) and adaptive execution for skewed keys and small sides.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "shopstream", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs.

    Uses the environment's ``spark.checkpoint.dir`` and sets a local one only
    where none is configured.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", os.environ.get("SHOPSTREAM_DRIVER_MEMORY", "8g"))
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(os.path.join("/tmp", f"shopstream-checkpoints-{uuid.uuid4().hex[:8]}"))
    return configure(spark)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, written tables and lineage cuts go below it, so they
    survive the loss of any executor.
    """
    value = _configured_checkpoint_dir(spark)
    if not value:
        rdd_dir = spark.sparkContext.getCheckpointDir()
        if not rdd_dir:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        value = rdd_dir.rstrip("/").rsplit("/", 1)[0]
    return value.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared folder, e.g. one query's checkpoint."""
    return "/".join([shared_dir(spark), "shopstream", *parts])
