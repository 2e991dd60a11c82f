"""SentencePiece encoding with merge-dropout that a seed fixes, and decoding.

A word is encoded by an agenda of merges: of all neighbours that form a piece, the
best-scored pair is joined first, as in the library. With dropout, each merge whose turn
comes is skipped at the given rate. Which ones follows from a hash of (seed, document,
place of the word), so every occurrence of a word is cut anew, and the same seed gives the
same pieces on every run and machine.

What follows from a word and its skipped merges doesn't depend on the hash and is kept in a
tree: from a node, the number of merges until the next skip leads to another node. New
nodes are worked out side by side in numpy; the tree is bounded. Long runs without a space
go through a heap instead, in n log n steps.

Decoding joins the pieces and gives the text back, whatever was skipped. This needs a
model that keeps text as it is and spells unknown characters in bytes.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shopstream.llm.storage import read
from shopstream.llm.word_hashes import BASE, mix, text_slices
from shopstream.llm.word_ids import WordIds

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 17
CACHED_WORDS = 500_000
CACHED_NUMBERS = 16_000_000  # of four bytes, in the tree
CACHED_CHARACTERS = 16_000_000
SLICE = 1 << 20  # bytes of text encoded at once
SPACE = "▁"  # stands for a space in pieces
SWAPPED = str.maketrans(" ▁", "▁ ")  # the sign itself is in no piece, nor is a space
SHORT = 40  # characters of a word that is encoded side by side with others
FARTHEST = 3 * SHORT + 1  # more merges than come up in a short word
STEP = np.uint64(0xD1342543DE82EF95)
NEVER = np.int32(2**31 - 1)


class PieceModel:
    """The pieces of a byte-fallback BPE model, from the content of its file."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        size = model.get_piece_size()
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if any(re.search(rf"[^{SPACE}\n][{SPACE}\n]", piece) for piece in self.ids) or len(self.byte_ids) < 256:
            raise ValueError("the model must spell unknown characters in bytes and have spaces and newlines only at the start of pieces")
        self.bytes = np.full(size, b"", object)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        # A piece's rank is its turn on the agenda.
        ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.id_of_rank = np.array(ranked, np.int32)
        self.rank = {model.id_to_piece(i): r for r, i in enumerate(ranked)}
        self.char_ids = np.full(0x110000, -1, np.int32)
        pairs = {}
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            for at in range(1, len(piece)):
                left, right = self.ids.get(piece[:at]), self.ids.get(piece[at:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = self.rank[piece]
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two neighbours form, or ``NEVER``."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NEVER)

    def side_by_side(self, words: list[str], size: int, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words of at most ``size`` known characters, how many each has, and how many merges came up.

        One merge of each word at a time. ``skips`` tells for each word and turn whether the merge is skipped.
        Flat arrays with a row of ``size`` places a word: ``ids`` has the piece that begins at a
        place, else -1; ``agenda`` the rank of its merge with the piece after it.
        """
        end = len(words) * size  # one place more, for what lies outside
        chars = np.array(words, f"<U{size}").view(np.uint32)
        ids = np.append(np.where(chars > 0, self.char_ids[chars], -1), -1)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[size - 1 :: size] = before[::size] = end
        after[end] = end
        agenda = np.append(self.ranks(ids[:-1], ids[after[:-1]]), NEVER)
        table = agenda[:-1].reshape(len(words), size)
        rows, merges, turn = np.arange(len(words)), np.zeros(len(words), np.int64), 0
        while len(rows):
            left = rows * size + table[rows].argmin(1)
            rank = agenda[left]
            live = rank != NEVER
            rows, left, rank = rows[live], left[live], rank[live]
            if not len(rows):
                break
            merges[rows] += 1
            agenda[left] = NEVER
            joined = ~skips[rows, turn]
            left, rank, turn = left[joined], rank[joined], turn + 1
            right = after[left]
            third, first = after[right], before[left]
            ids[left], ids[right], agenda[right] = self.id_of_rank[rank], -1, NEVER
            after[left], before[third] = third, left
            agenda[left] = self.ranks(ids[left], ids[third])
            agenda[first] = self.ranks(ids[first], ids[left])
        ids = ids[:-1].reshape(len(words), size)
        return ids[ids >= 0], (ids >= 0).sum(1), merges

    def one(self, word: str, skipped: np.ndarray) -> tuple[np.ndarray, int]:
        """Ids of a word of any length, with the agenda in a heap, and how many merges came up; ``skipped`` are turns."""
        ranks, skips, turn = self.rank, set(skipped.tolist()), -1
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = [(ranks[pair], i, pair) for i in range(len(parts) - 1) if (pair := word[i : i + 2]) in ranks]
        heapify(agenda)
        while agenda:
            rank, i, pair = heappop(agenda)
            j = after[i]
            if parts[i] is None or j >= len(parts) or len(parts[i]) + len(parts[j]) != len(pair):
                continue  # one of the two was joined to another part since
            turn += 1
            if turn in skips:
                continue
            parts[i], parts[j] = pair, None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (joined := pair + parts[k]) in ranks:
                    heappush(agenda, (ranks[joined], i, joined))
            if (h := before[i]) >= 0 and (joined := parts[h] + pair) in ranks:
                heappush(agenda, (ranks[joined], h, joined))
        ids = [n for part in parts if part is not None for n in ((self.ids[part],) if part in self.ids else [self.byte_ids[b] for b in part.translate(SWAPPED).encode()])]
        return np.array(ids, np.int32), turn + 1


class Numbers:
    """An array of 32-bit numbers, or rows of them, that grows at its end."""

    def __init__(self, *width: int):
        self.size, self.all = 0, np.zeros((1024, *width), np.int32)

    def add(self, values: np.ndarray) -> int:
        """Where the new values begin."""
        start, self.size = self.size, self.size + len(values)
        if self.size > len(self.all):
            grown = np.zeros((2 * self.size, *self.all.shape[1:]), np.int32)
            grown[:start] = self.all[:start]
            self.all = grown
        self.all[start : self.size] = values
        return start


class Skips:
    """Draws the merges to skip: each is skipped at the rate ``dropout``, whatever happens to the others."""

    def __init__(self, seed: int, dropout: float):
        self.seed = mix(np.array([seed * BASE % 2**64], np.uint64))
        keep = int((1 - dropout) * 2**63)
        lasting = [keep]  # the chance that so many merges and one more go by without a skip
        while len(lasting) < FARTHEST:
            lasting.append(lasting[-1] * keep >> 63)
        self.lasting = np.array(lasting[::-1], np.uint64)

    def keys(self, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """A key for each word, given by its document and place there."""
        return mix(docs.astype(np.uint64) + self.seed) + places.astype(np.uint64) * np.uint64(BASE)

    def until_next(self, keys: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Merges that go by before the next skip, after ``turns`` earlier draws; ``FARTHEST`` if that many do."""
        drawn = mix(keys + turns.astype(np.uint64) * STEP) >> np.uint64(1)
        return FARTHEST - np.searchsorted(self.lasting, drawn, side="right")

    def of_word(self, key: np.uint64, length: int) -> np.ndarray:
        """All merges to skip in a word of ``length`` characters, by their turn."""
        most = 3 * length
        gone = self.until_next(np.full(most, key), np.arange(most))
        ends = np.cumsum(gone + (gone < FARTHEST))
        return ends[gone < FARTHEST] - 1


class Segmentations:
    """A tree of the ways to cut words into pieces; a node is a word and the merges skipped in it, its root skips none.

    The columns of ``nodes`` are the word, the parent, the turn of the last skipped merge, the number of merges
    that come up after it, where their nodes begin in ``next``, and where the pieces begin in ``ids`` and how many they are.
    """

    WORD, PARENT, SKIPPED, LEFT, NEXT, IDS, SIZE = range(7)

    def __init__(self, model: PieceModel):
        self.model, self.characters = model, {c for c in model.ids if len(c) == 1}
        self.words: list[str] = []
        self.characters_held = 0
        self.widths = Numbers()  # places that a word takes side by side; 0: it is encoded alone; -1: and not kept
        self.nodes, self.next, self.ids = Numbers(7), Numbers(), Numbers()

    def full(self) -> bool:
        return len(self.words) > CACHED_WORDS or self.characters_held > CACHED_CHARACTERS or 7 * self.nodes.size + self.next.size + self.ids.size > CACHED_NUMBERS

    def roots(self, words: list[str]) -> np.ndarray:
        """Nodes of new words, their white space in front."""
        words = [word.translate(SWAPPED) if SPACE in word else word.replace(" ", SPACE) for word in words]
        widths = [-1 if len(word) > SHORT else (len(word) + 3) // 4 * 4 if self.characters.issuperset(word) else 0 for word in words]
        first = self.widths.add(np.array(widths, np.int32))
        self.words += words
        self.characters_held += sum(map(len, words))
        none = np.full(len(words), -1)
        return self.add(np.arange(first, first + len(words)), none, none)

    def add(self, words: np.ndarray, parents: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        """New nodes, each with one more merge skipped than its parent; for roots, both are -1."""
        new = np.zeros((len(words), 7), np.int64)
        new[:, self.WORD], new[:, self.PARENT], new[:, self.SKIPPED] = words, parents, skipped
        widths = self.widths.all[words]
        for width in np.unique(widths).tolist():
            group = np.flatnonzero(widths == width)
            for at in range(0, len(group) if width >= 0 else 0, 10_000):
                part = group[at : at + 10_000]
                texts = [self.words[n] for n in words[part].tolist()]
                ids, sizes, merges = self.model.side_by_side(texts, width, self.skips(new[part], 3 * width)) if width else self.alone(texts, self.skips(new[part], FARTHEST))
                new[part, self.IDS] = self.ids.add(ids) + np.cumsum(sizes) - sizes
                new[part, self.SIZE], new[part, self.LEFT] = sizes, merges - skipped[part] - 1
        left = new[:, self.LEFT]
        new[:, self.NEXT] = self.next.add(np.full(left.sum(), -1)) + np.cumsum(left) - left
        return np.arange(len(new)) + self.nodes.add(new)

    def skips(self, nodes: np.ndarray, turns: int) -> np.ndarray:
        """Whether each node skips the merge of each turn."""
        out = np.zeros((len(nodes), turns), bool)
        rows = np.arange(len(nodes))
        while len(rows := rows[(live := nodes[:, self.SKIPPED] >= 0)]):
            nodes = nodes[live]
            out[rows, nodes[:, self.SKIPPED]] = True
            nodes = self.nodes.all[nodes[:, self.PARENT]]
        return out

    def alone(self, words: list[str], skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [self.model.one(word, np.flatnonzero(row)) for word, row in zip(words, skips)]
        return np.concatenate([ids for ids, _ in found]), np.array([len(ids) for ids, _ in found]), np.array([merges for _, merges in found])

    def cut(self, nodes: np.ndarray, keys: np.ndarray, skips: Skips) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, given by their roots and keys, one after the other, and how many each has."""
        nodes = nodes.astype(np.int64)
        live, turn = np.arange(len(nodes)), 0
        while len(live):
            gone = skips.until_next(keys[live], np.array([turn]))
            at = self.nodes.all[nodes[live]]
            more = gone < at[:, self.LEFT]
            live, at, gone, turn = live[more], at[more], gone[more], turn + 1
            following = at[:, self.NEXT] + gone
            unknown = np.flatnonzero(self.next.all[following] < 0)
            if len(unknown):
                new, first = np.unique(following[unknown], return_index=True)
                first = unknown[first]
                self.next.all[new] = self.add(at[first, self.WORD].astype(np.int64), nodes[live[first]], at[first, self.SKIPPED] + 1 + gone[first])
            nodes[live] = self.next.all[following]
        at = self.nodes.all[nodes]
        begins, sizes = at[:, self.IDS].astype(np.int64), at[:, self.SIZE].astype(np.int64)
        for n in np.flatnonzero(self.widths.all[at[:, self.WORD]] < 0).tolist():
            word = self.words[at[n, self.WORD]]
            ids, _ = self.model.one(word, skips.of_word(keys[n], len(word)))
            begins[n], sizes[n] = self.ids.add(ids), len(ids)
        ends = np.cumsum(sizes)
        return self.ids.all[np.arange(sizes.sum()) + np.repeat(begins - ends + sizes, sizes)], sizes


def split_numbers(values: np.ndarray) -> list[bytes]:
    """Each number in four bytes."""
    joined = values.astype("<u4").tobytes()
    return [joined[at : at + 4] for at in range(0, len(joined), 4)]


class Codec:
    """Encodes and decodes texts."""

    def __init__(self, model: PieceModel, seed: int = SEED, dropout: float = DROPOUT):
        self.model, self.skips = model, Skips(seed, dropout)
        self.start()

    def start(self) -> None:
        self.known = Segmentations(self.model)
        self.words = WordIds(lambda words: split_numbers(self.known.roots(words)), sys.maxsize, (10, 32))

    def encode(self, texts: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each begins and the last ends. Null and empty texts have none.

        ``docs`` are the texts' numbers, which choose the merges to skip together with the seed.
        """
        if self.known.full():
            self.start()
        texts = pc.fill_null(texts, "")
        roots, at = self.words.encode(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
        counts = np.diff(at)
        keys = self.skips.keys(np.repeat(docs, counts), np.arange(len(roots)) - np.repeat(at[:-1], counts))
        ids, sizes = self.known.cut(roots, keys, self.skips)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[at]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a whole encoding; the space that encoding puts in front is taken off."""
        return b"".join(self.model.bytes[ids].tolist())[1:].decode("utf-8", "replace")


def encoded_batches(codec: Codec, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_pieces and ids, with the text, of batches of doc_id and text."""
    for batch in batches:
        for part in text_slices([batch], "text", SLICE):
            ids, at = codec.encode(part.column("text"), pc.fill_null(part.column("doc_id"), 0).to_numpy())
            missing = part.column("text").is_null().to_numpy(zero_copy_only=False)
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32(), mask=np.append(missing, False)), pa.array(ids))
            columns = [part.column("doc_id"), pa.array(np.diff(at), pa.int64(), mask=missing), lists, part.column("text")]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_pieces", "ids", "text"])


def decoded_texts(codec: Codec, lists: pa.ListArray) -> pa.Array:
    return pa.array([codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists], pa.string())


ENCODED = "doc_id long, n_pieces long, ids array<int>"


def encode(docs: DataFrame, model: bytes, seed: int = SEED, dropout: float = DROPOUT, check: bool = False) -> DataFrame:
    """(doc_id, n_pieces, ids) of every row of ``docs`` (doc_id, text).

    ``model`` is the content of the model's file. A null text has null ids, an empty one none. With ``check`` the ids are
    decoded again, and ``unchanged`` tells whether that gave the text back.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(PieceModel(model), seed, dropout)
        for part in encoded_batches(codec, batches):
            columns = part.columns[:3]
            if check:
                same = pc.equal(decoded_texts(codec, part.column("ids")), part.column("text"))
                columns.append(pc.fill_null(same, True))  # both are null
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_pieces", "ids", "unchanged"][: len(columns)])

    docs = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
    return docs.mapInArrow(run, ENCODED + ", unchanged boolean" * check)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Every row of ``encoded`` with the ``text`` that its ``ids`` stand for, the opposite of ``encode``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(PieceModel(model))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded_texts(codec, part.column("ids"))], names=[*part.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document, with a tenth of the merges skipped, and whether decoding them gave the text back unchanged."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()
    return encode(read(spark, folder, "documents"), model, check=True)
