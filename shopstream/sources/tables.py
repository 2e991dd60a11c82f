"""Readers for the warehouse tables and the stored message topics.

Tables are read with declared schemas so that column pruning and filters reach
the Parquet scan. A table is addressed by the folder that holds it and its
name: ``<folder>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(schemas.WAREHOUSE_TABLES[name]).parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored message topic (envelope ``seq, ts, key, value``)."""
    return spark.read.schema(schemas.MESSAGE_ENVELOPE).parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names=None, cache: bool = False) -> list[str]:
    """Expose tables of ``folder`` to SQL as temporary views under their names.

    ``cache`` keeps small dimension tables in memory for repeated lookups.
    """
    names = list(names) if names is not None else list(schemas.WAREHOUSE_TABLES) + list(schemas.MESSAGE_TABLES)
    for name in names:
        df = read_table(spark, folder, name) if name in schemas.WAREHOUSE_TABLES else read_messages(spark, folder, name)
        if cache:
            df = df.cache()
        df.createOrReplaceTempView(name)
    return names


def read_message_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored message topic as a stream of files.

    The file source needs a folder, so a topic stored as a single file is
    picked out of its parent folder by name; a topic stored as a folder of
    part files is read as it is. ``max_files_per_trigger`` caps each
    micro-batch, the file-source form of an input rate cap.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schemas.MESSAGE_ENVELOPE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        parent, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, as the file system names it."""
    p, fs = hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system Spark can read."""
    p, fs = hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Read comma-separated Kafka topics into the message envelope.

    ``seq`` identifies a delivery: the place of its topic in ``topics``, the
    partition and the offset, from high bits to low, so one key (which stays in
    one partition) keeps its arrival order. A running job must therefore keep
    the order of its topics; new ones go to the end. ``ts`` is the record timestamp. The rate cap is messages per
    trigger (rate times batch interval). Needs the Kafka connector on the
    classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    raw = reader.load()
    place = F.array_position(F.array(*[F.lit(t.strip()) for t in topics.split(",")]), F.col("topic")) - 1
    return raw.select(
        (F.shiftleft(place, 56) + F.shiftleft(F.col("partition").cast("long"), 42) + F.col("offset")).alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
