"""Packing tokenized documents into training sequences of bounded length.

Every document becomes its byte-level BPE ids and one closing id. A task keeps a fixed
number of open sequences. The part of a document that doesn't fill sequences by itself
goes to the open one where it fits best; if it fits none, its start fills up the
fullest, which is emitted. What is still open at the end of a task is packed once more,
several tasks' leftovers together, and the last of it is cut at powers of two. So no
sequence needs padding.

A task holds only its open sequences. Only the leftovers, at most ``OPEN`` sequences a
task, are shuffled.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.storage import read, stored
from shopstream.llm.word_hashes import text_slices

LENGTH = 1024
OPEN = 64
CLOSING_ID = 0
TASKS_PER_MERGE = 4
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # one id where a text holds it

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


class Tokenizer:
    """Byte-level BPE over the content of a file of ranks: a token in base64 and its id on each line."""

    def __init__(self, ranks: bytes):
        from tiktoken import Encoding

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.model = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=SPECIAL_TOKENS)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
        return [self.model.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() for text in texts.to_pylist()]


class Piece(NamedTuple):
    """Ids of one document from position ``start`` on."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])

    @property
    def size(self) -> int:
        return len(self.ids) // 4


class Packer:
    """A fixed number of open sequences."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.room: list[int] = []
        self.pieces: list[list[Piece]] = []

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put a piece, whole or cut; yields the sequences that it fills."""
        while piece.size:
            if piece.size >= self.length:
                full, piece = piece.cut(self.length)
                yield [full]
                continue
            fits = [i for i, room in enumerate(self.room) if room >= piece.size]
            if not fits and len(self.room) < self.most:
                self.room.append(self.length)
                self.pieces.append([])
                fits = [len(self.room) - 1]
            best = min(fits or range(len(self.room)), key=self.room.__getitem__)
            put, piece = piece.cut(min(piece.size, self.room[best]))
            self.pieces[best].append(put)
            self.room[best] -= put.size
            if not self.room[best]:
                self.room.pop(best)
                yield self.pieces.pop(best)

    def left(self) -> list[Piece]:
        """The pieces in sequences that are still open."""
        return [piece for pieces in self.pieces for piece in pieces]


def closed(pieces: list[Piece], length: int) -> Iterator[list[Piece]]:
    """Sequences of ``length`` ids, then of falling powers of two, that hold all the pieces."""
    total = sum(p.size for p in pieces)
    short = total % length
    lengths = [length] * (total // length) + [1 << b for b in reversed(range(short.bit_length())) if short >> b & 1]
    pieces = pieces[::-1]
    for room in lengths:
        sequence = []
        while room:
            put, rest = pieces.pop().cut(room)
            sequence.append(put)
            room -= put.size
            if rest.size:
                pieces.append(rest)
        yield sequence


def _placed(sequences: Iterable[list[Piece]], first_id: int) -> Iterator[tuple]:
    for n, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            yield piece.doc_id, piece.start, piece.size, zlib.crc32(piece.ids), piece.doc_tokens, n, offset, piece.ids
            offset += piece.size


def _batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)


def pack(docs: DataFrame, ranks: bytes, length: int = LENGTH, most: int = OPEN) -> DataFrame:
    """The pieces of every row of ``docs`` (doc_id, text) and their places, see ``PIECE``.

    ``ranks`` is the content of the tokenizer's file. A null or empty text is the closing id
    alone, repeated rows are packed once each, and a null id stays null. ``sequence_id``
    is unique but not dense. ``ids`` are the piece's ids as little-endian unsigned 32-bit numbers and ``ids_crc32``
    is of them; ``doc_tokens`` counts all ids of the document, the closing one included.
    """

    def first_ids(stage: int) -> int:
        return (stage << 62) + (TaskContext.get().partitionId() << 36)

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, next_id = Tokenizer(ranks), Packer(length, most), first_ids(0)
        closing = np.array([CLOSING_ID], "<u4").tobytes()
        for part in text_slices(batches, "text", 2 << 20):
            sequences = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text"))):
                sequences += packer.place(Piece(doc_id, 0, ids + closing, len(ids) // 4 + 1))
            yield _batch(_placed(sequences, next_id))
            next_id += len(sequences)
        yield _batch((p.doc_id, p.start, p.size, None, p.doc_tokens, None, None, p.ids) for p in packer.left())

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_id = Packer(length, most), first_ids(1)
        for batch in batches:
            sequences = [s for r in batch.to_pylist() for s in packer.place(Piece(r["doc_id"], r["start"], r["ids"], r["doc_tokens"]))]
            yield _batch(_placed(sequences, next_id))
            next_id += len(sequences)
        yield _batch(_placed(closed(packer.left(), length), next_id))

    docs = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
    pieces = stored(docs.mapInArrow(first, PIECE).withColumn("task", F.spark_partition_id()))
    left = pieces.where("sequence_id IS NULL").repartition(F.floor(F.col("task") / TASKS_PER_MERGE))
    merged = left.drop("task").mapInArrow(merge, PIECE)
    return pieces.where("sequence_id IS NOT NULL").drop("task").unionByName(merged)


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens: where each piece lies, and a digest of its ids."""
    return pack(read(spark, folder, "documents"), tokenizer_ranks()).drop("ids")


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()
