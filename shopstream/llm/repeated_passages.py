"""Removing passages of 20 or more words that stand earlier in the same collection of texts.

Every run of 20 words is hashed. Runs go to buckets by the smallest hash of the six-word
runs inside, which neighbouring runs mostly share, so that they travel packed together. A
bucket finds for each hash the smallest document id, and reports the runs of later documents.
Repeats that a task sees among its own texts are settled there, so that a passage which very many
documents share is sent once for each slice of input, not once for each document.

Each word inside a reported run is removed. Runs are judged on the texts as given, not on what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.storage import free_name, partitions, read
from shopstream.llm.word_hashes import Words, text_slices

WORDS = 20
INNER = 6  # words of the runs that choose a bucket
BUCKETS_PER_PARTITION = 4
NO_ID = 2**63 - 1  # texts without an id come last

PACKED = "bucket int, hashes binary, ids binary, keys binary, starts binary, sizes binary"


def repeats(hashes: np.ndarray, ids: np.ndarray, texts: np.ndarray | None = None) -> np.ndarray:
    """Whether each hash occurs with a smaller id, or earlier in the same text. ``ids`` needn't be in order."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    some = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    order = order[some]
    order = order[np.lexsort((order, ids[order], hashes[order]))]
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = ids[order] > ids[order][first]
    if texts is not None:
        later[1:] |= ~new[1:] & (texts[order][1:] == texts[order][:-1])
    out = np.zeros(len(hashes), bool)
    out[order[later]] = True
    return out


def _runs(starts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring starts in one text begin, and their sizes."""
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(texts) != 0)])[: len(starts)])
    return begins, np.diff(np.append(begins, len(starts)))


def _inner_minima(words: Words) -> np.ndarray:
    """For each word, the smallest hash of the six-word runs within the 20 words from it on."""
    least = np.full(len(words.hashes), 2**64 - 1, np.uint64)
    first, hashes = words.windows(INNER)
    least[first] = hashes
    width, whole = 1, WORDS - INNER + 1
    while width < whole:
        step = min(width, whole - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _hashed_runs(part: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, hash and bucket of each run of 20 words in ``part``.

    Hashing takes some seventy times the memory of the text, so it goes by small slices, of which only this is kept.
    """
    found, before = [], 0
    for texts in text_slices([part], "text"):
        words = Words(texts.column("text"))
        first, hashes = words.windows(WORDS)
        text = words.text_of_word()[first]
        bucket = (_inner_minima(words)[first] % np.uint64(buckets)).astype(np.int32)
        found.append((text + before, first - words.word_at[text], hashes, bucket))
        before += texts.num_rows
    text, start, hashes, bucket = (np.concatenate(x) for x in zip(*found))
    return text, start, hashes, bucket


def spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans) of the documents that hold repeated runs, from ``docs`` (doc_id, text_key, text).

    A span (start, size) stands for ``size`` runs of 20 words, the first one from word ``start`` on.
    """
    n_partitions = partitions(docs.sparkSession)
    buckets = n_partitions * BUCKETS_PER_PARTITION

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4 << 20):
            part = part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(), kind="stable")))
            ids, keys = part.column("doc_id").to_numpy(), part.column("text_key").to_numpy()
            text, start, hashes, bucket = _hashed_runs(part, buckets)
            bucket[repeats(hashes, ids[text], text)] = buckets  # settled
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 2))
            rows = []
            for b in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[b] : bounds[b + 1]]
                begins, sizes = _runs(start[own], text[own])
                at = own[begins]
                packed = (ids[text[at]], keys[text[at]], start[at].astype(np.int64), sizes.astype(np.int64))
                rows.append((int(b) if b < buckets else int(ids[0] % buckets), None if b == buckets else hashes[own].tobytes(), *(x.tobytes() for x in packed)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["bucket", "hashes", "ids", "keys", "starts", "sizes"])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(ids, keys, starts, sizes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, keys, starts, sizes)], names=["doc_id", "text_key", "start", "size"])

        def judged(rows: list[dict]) -> pa.RecordBatch:
            hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
            ids, keys, starts, sizes = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows]) for c in ("ids", "keys", "starts", "sizes"))
            run = np.repeat(np.arange(len(ids)), sizes)
            later = np.flatnonzero(repeats(hashes, ids[run]))
            run, start = run[later], (starts[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[later]
            begins, sizes = _runs(start, run)
            return found(ids[run[begins]], keys[run[begins]], start[begins], sizes)

        bucket, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["hashes"] is None:
                    yield found(*(np.frombuffer(row[c], np.int64) for c in ("ids", "keys", "starts", "sizes")))
                    continue
                if row["bucket"] != bucket and rows:
                    yield judged(rows)
                    rows = []
                bucket = row["bucket"]
                rows.append(row)
        if rows:
            yield judged(rows)

    return (
        docs.mapInArrow(pack, PACKED)
        .repartition(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(judge, "doc_id long, text_key long, start long, size long")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    )


def _with_removed(docs: DataFrame, change: Callable[[pa.RecordBatch, Words, np.ndarray], pa.RecordBatch], schema) -> DataFrame:
    """``change`` applied to slices of ``docs`` with their words and whether each is to be removed."""
    id_, key, listed = (free_name(docs, name) for name in ("id", "key", "spans"))
    keyed = docs.withColumns({id_: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), key: F.xxhash64("text")})
    found = spans(keyed.select(F.col(id_).alias("doc_id"), F.col(key).alias("text_key"), F.col("text").cast("string").alias("text")))
    found = found.withColumnsRenamed({"doc_id": id_, "text_key": key, "spans": listed})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part.column("text"))
            lists = part.column(listed)
            flat = lists.flatten()
            text = np.repeat(np.arange(len(lists)), np.diff(np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in lists])])).astype(int))
            start, size = (flat.field(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in (0, 1))
            start = start + words.word_at[text]
            change_at = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change_at, start, 1)
            np.add.at(change_at, start + size + WORDS - 1, -1)
            yield change(part, words, np.cumsum(change_at[:-1]) > 0)

    return keyed.join(found, [id_, key], "left").select(*docs.columns, listed).mapInArrow(run, schema)


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every row of ``docs`` (doc_id, text).

    The digest is of the kept words joined by single spaces. A null text has no words; rows with the
    same id don't count as earlier than each other, and rows without an id come after all others.
    """

    def change(part: pa.RecordBatch, words: Words, removed: np.ndarray) -> pa.RecordBatch:
        data, kept = words.data.tobytes(), np.flatnonzero(~removed)
        tokens = [data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]
        at = np.searchsorted(kept, words.word_at).tolist()
        shas = [hashlib.sha256(b" ".join(tokens[a:b])).hexdigest() for a, b in zip(at[:-1], at[1:])]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.word_at)), pa.array(words.per_text(removed)), pa.array(shas, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
    return _with_removed(docs, change, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars``, if there, counted anew.

    White space stays as it is in front of the words that are kept. A document of which nothing is left keeps an empty text.
    """
    schema = docs.schema
    counted = "n_chars" in schema.names and isinstance(schema["n_chars"].dataType, T.IntegralType)

    def change(part: pa.RecordBatch, words: Words, removed: np.ndarray) -> pa.RecordBatch:
        texts = part.column("text").to_pylist()
        data = words.data.tobytes()
        for n in np.flatnonzero(words.per_text(removed)).tolist():
            a, b = words.word_at[n], words.word_at[n + 1]
            bounds = np.append(words.text_at[n], words.ends[a:b]).tolist()
            left = b"".join(data[bounds[w] : bounds[w + 1]] for w in np.flatnonzero(~removed[a:b]).tolist()).decode()
            texts[n] = left.lstrip() if removed[a] else left
        columns = {name: part.column(name) for name in schema.names}
        columns["text"] = pa.array(texts, columns["text"].type)
        if counted:
            columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], columns["n_chars"].type)
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return _with_removed(docs, change, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand earlier."""
    return digests(read(spark, folder, "documents"))
