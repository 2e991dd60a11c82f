"""Joining texts whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

Each text has a MinHash signature of ``BANDS`` bands of ``ROWS`` rows. At a similarity of 0.8 two
texts share a band with probability 1 - (1 - 0.8^6)^20 = 0.998. Texts that share one, directly or
through others, form a cluster; within it every pair is compared on its full sets, so
a link is also found if the two didn't share a band themselves.

Texts with equal sets are joined first and then stand for one. Sets are shuffled only for texts in clusters.
Large clusters are cut into chunks, and pairs of chunks go to different tasks, which give
the number of links of each text and one edge to the component it belongs to, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import components, smallest_reachable
from shopstream.llm.storage import partitions, read, stored
from shopstream.llm.word_hashes import Words, mix, text_slices

WORDS = 5
SIMILARITY = (4, 5)  # as a fraction, so that the comparison is exact
BANDS, ROWS = 20, 6
CHUNK = 512  # texts of a cluster that are compared with as many others in one step


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of five words; a shorter text is one run, one without words has none."""
    words = Words(texts)
    first, hashes = words.windows(WORDS)
    counts = np.diff(words.word_at)
    at = np.searchsorted(first, words.word_at)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    for n in range(1, WORDS):
        first, hashes = words.windows(n)
        for text in np.flatnonzero(counts == n):
            sets[text] = hashes[np.searchsorted(first, words.word_at[text])][None] + np.uint64(n)
    return sets


def set_key(hashes: np.ndarray) -> int:
    """One number for a set."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))])).view(np.int64)[0])


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` hashes for each set; no set may be empty."""
    small = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    orders = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).tolist()
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for n, order in enumerate(orders):
        ranked = (small ^ np.uint32(order >> 32)) * np.uint32(order & 0xFFFFFFFF | 1)
        bands[:, n // ROWS] = mix(bands[:, n // ROWS] + np.minimum.reduceat(ranked, starts) + np.uint64(n + 1))
    return bands.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, set_key, bands) of each row of ``docs``; both null where a text has no words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            some = np.array([len(s) > 0 for s in sets], bool)
            keys = np.array([set_key(s) if len(s) else 0 for s in sets], np.int64)
            flat = band_hashes([s for s in sets if len(s)]).ravel() if some.any() else np.zeros(0, np.int64)
            at = np.concatenate([[0], np.cumsum(some * BANDS)])
            bands = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(keys, mask=~some), bands], names=["doc_id", "set_key", "bands"])

    return docs.mapInArrow(run, "doc_id long, set_key long, bands array<long>")


def links_within(ids: np.ndarray, copies: np.ndarray, sides: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each text and the smallest id that they reach. Only texts of sides 0 and 1 or both of side 2 are compared."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.cumsum(np.concatenate([[0], np.diff(column[order]) > 0]))[: len(order)]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, (begin, begin + 2048))
        block = np.zeros((len(sets), column[b - 1] + 1 - begin), np.float32)
        block[row[a:b], column[a:b] - begin] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = SIMILARITY[1] * common >= SIMILARITY[0] * (sizes[:, None] + sizes - common)
    linked &= (sides[:, None] + sides == 1) | (sides == 2)
    np.fill_diagonal(linked, False)
    order = np.argsort(ids)
    reached = np.empty(len(ids), np.int64)
    reached[order] = ids[order][smallest_reachable(linked[np.ix_(order, order)])]
    return linked @ copies, reached


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) of each document in ``docs`` (doc_id, text).

    ``n_links`` counts the other documents with a similarity of 0.8 or more, ``class_id`` is the smallest id
    that links lead to. Texts without a word link with nothing, nor do rows without an id, whose class is null.
    Rows that repeat both id and words are one document.
    """
    docs = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
    signed = stored(signatures(docs).dropDuplicates(["doc_id", "set_key"]))
    groups = stored(signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))

    banded = signed.join(groups, "set_key").where("doc_id = first").select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("band", "a")
    clusters = stored(components(banded.join(buckets, "band").select("a", F.col("doc_id").alias("b"))))

    chunks = clusters.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    members = (
        clusters.join(chunks, "component")
        .join(groups.withColumnRenamed("first", "node"), "node")
        .select(F.col("node").alias("doc_id"), "component", "chunks", "copies", F.col("set_key").alias("expected"))
    )

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = shingle_sets(part.column("text"))
            own = np.array([set_key(s) for s in found], np.int64) == part.column("expected").to_numpy()
            columns = [part.column(c) for c in ("doc_id", "component", "chunks", "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([s.tobytes() for s in found], pa.binary())], names=["doc_id", "component", "chunks", "copies", "hashes"]).filter(pa.array(own))

    chunk, other = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"), F.col("other")
    pairs = (
        docs.join(members, "doc_id")
        .mapInArrow(sets, "doc_id long, component long, chunks int, copies long, hashes binary")
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("component", F.least("chunk", other).alias("low"), F.greatest("chunk", other).alias("high"), F.when(other == F.col("chunk"), 2).when(other > F.col("chunk"), 0).otherwise(1).alias("side"), "doc_id", "copies", "hashes")
        .repartition(partitions(docs.sparkSession), "component", "low", "high")
        .sortWithinPartitions("component", "low", "high", "doc_id")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(rows: list[tuple]) -> pa.RecordBatch:
            rows = [r for n, r in enumerate(rows) if not n or r[1] != rows[n - 1][1]]  # repeated rows
            sides, ids, copies = (np.array([r[n] for r in rows], np.int64) for n in range(3))
            links, reached = links_within(ids, copies, sides, [np.frombuffer(r[3], np.uint64) for r in rows])
            some = links > 0
            return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(reached[some]), pa.array(links[some])], names=["doc_id", "reached", "links"])

        group, rows = None, []
        for batch in batches:
            for component, low, high, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (component, low, high) != group:
                    if rows:
                        yield done(rows)
                    group, rows = (component, low, high), []
                rows.append(row)
        if rows:
            yield done(rows)

    linked = stored(pairs.mapInArrow(compare, "doc_id long, reached long, links long"))
    classes = components(linked.select(F.col("doc_id").alias("a"), F.col("reached").alias("b"))).select(F.col("node").alias("first"), "component")
    counts = linked.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links"))
    groups = groups.join(classes, "first", "left").join(counts, "first", "left")
    return signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key")).join(groups, "set_key", "left").select(
        "doc_id", F.coalesce("component", "first", "doc_id").alias("class_id"), F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links")
    )


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its class; rows without an id stay."""
    others = near_duplicates(docs).where("class_id <> doc_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(others, docs["doc_id"] == others["_later"], "left_anti")


def documents_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return near_duplicates(read(spark, folder, "documents"))
