"""Exact duplicates: of each group of equal texts one row stays, however large the group.

Texts are equal when they are identical after lower-casing A to Z; everything works on
their SHA-256 digests. A digest that holds more than an even share of the rows would
fill one task of a shuffle, so such digests are treated apart. Misra-Gries counters, kept
for each partition and then added up, name all that can be so frequent. One exact count
verifies them and picks the row that stays, and these few winners are broadcast: copies of
a frequent text are settled where they are read. The other digests are shuffled as usual.

The broadcast is bounded by the number of shares, which follows from the shuffle
partitions of the session and not from the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import free_name, partitions, read, stored

# A digest is frequent when it holds more than one of this many even shares of all rows.
SHARES = 1000
SHARES_PER_PARTITION = 4


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, row, digest) of ``docs`` (doc_id, row, text); a null text counts as an empty one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
            # bytes.lower changes A to Z only
            shas = [hashlib.sha256(text.as_py().lower()).digest() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(shas, pa.binary())], names=["doc_id", "row", "digest"])

    return docs.select("doc_id", "row", "text").mapInArrow(run, "doc_id long, row long, digest binary")


def misra_gries(counters: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of frequent digests within one partition, each too low by at most 2 / ``counters`` of its rows.

    Digests are left out when that may be all they have.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, known = 0, None
        for batch in batches:
            rows += batch.num_rows
            new = pa.table({"digest": batch.column("digest"), "n": np.ones(batch.num_rows, np.int64)})
            merged = (pa.concat_tables([known, new]) if known else new).group_by("digest").aggregate([("n", "sum")])
            n = merged.column("n_sum").to_numpy()
            if len(n) > counters:  # take the largest count without a counter from all
                n = n - np.partition(n, -counters - 1)[-counters - 1]
            known = pa.table({"digest": merged.column("digest"), "n": n}).filter(pa.array(n > 0))
        if known:
            yield from known.filter(pc.greater(known.column("n"), rows / counters)).combine_chunks().to_batches()

    return run


def frequent(rows: DataFrame, shares: int) -> DataFrame:
    """(digest, group_size, winner) of every digest with more than 1 / ``shares`` of ``rows``; fewer than ``shares`` rows.

    The counters miss at most 2 / (4 * ``shares``) of all rows, so each such digest keeps half of its
    least count, and fewer than twice ``shares`` digests can have that.
    """
    total = rows.agg(F.count("*")).scalar()
    candidates = (
        rows.select("digest")
        .mapInArrow(misra_gries(4 * shares), "digest binary, n long")
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") * (2 * shares) >= total)
        .select("digest")
    )
    return _groups(rows.join(F.broadcast(candidates), "digest")).where(F.col("group_size") * shares > total)


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("winner"))


def _judged(numbered: DataFrame) -> DataFrame:
    """(doc_id, row, digest, group_size, winner) of every row of ``numbered`` (doc_id, row, text)."""
    spark = numbered.sparkSession
    rows = stored(digests(numbered))
    common = stored(frequent(rows, max(SHARES, SHARES_PER_PARTITION * partitions(spark))))
    group = Window.partitionBy("digest")
    settled = rows.join(F.broadcast(common), "digest")
    rest = rows.join(F.broadcast(common.select("digest")), "digest", "left_anti").withColumns(
        {"group_size": F.count("*").over(group), "winner": F.max(F.struct("doc_id", "row")).over(group)}
    )
    return settled.unionByName(rest)


def copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs`` (doc_id, text).

    ``keep_id`` is the largest id of the rows with an equal text. Exactly one row of a group is kept, also
    where ids repeat; rows without an id stay only if no row of their group has one.
    """
    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string").alias("text"))
    return _judged(numbered).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    judged = _judged(numbered.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(row).alias("row"), F.col("text").cast("string").alias("text")))
    dropped = judged.where(F.col("row") != F.col("winner.row")).select(F.col("row").alias(row))
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)


def documents_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return copies(read(spark, folder, "documents"))
