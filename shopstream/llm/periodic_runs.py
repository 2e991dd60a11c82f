"""Stretches of text that repeat with a period, such as a phrase said over and over.

A run is a stretch of words with smallest period q that no neighbour extends. It is wanted here
when it has at least six words and four periods.

Every run holds a Lyndon word of its period, under the order of words or under the reverse. So for both
orders the longest Lyndon word from each place is found, which the first phase of Baier's suffix sorter yields
without sorting the suffixes: it groups them by such words, from the highest group down, each group lengthening the words
that end where its own begin. Each word found is then extended to both sides by longest common extensions, which
gives the run. Extensions compare ranks of blocks of 1, 2, 4 ... words, so they are exact.

In a wanted run every three words in a row occur there three times or more. Places where that fails are cut out
first, over and over, and only what is left goes through the steps above; no run is lost.

Texts are treated alone, so there is no shuffle. Memory is in proportion to the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.word_hashes import Words, mix, text_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
OFTEN = 3  # occurrences of any three words in a row within a wanted run

RUNS = "array<struct<start: long, length: long, period: long>>"


def _often(keys: np.ndarray, times: int) -> np.ndarray:
    """Whether each key occurs at least ``times`` times."""
    ordered = np.sort(keys)
    common = ordered[times - 1 :][ordered[times - 1 :] == ordered[: len(ordered) - times + 1]]
    if not len(common):
        return np.zeros(len(keys), bool)
    return common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys


def stretches(hashes: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in wanted runs, and the stretch each belongs to.

    ``part`` numbers the texts, in rising order. Stretches may share up to two words, which are then listed twice.
    """
    at = np.arange(len(hashes))
    while len(at) >= LEAST_WORDS:
        first = np.flatnonzero(part[2:] == part[:-2])
        own = hashes[at]
        keys = mix(mix(own[first]) + own[first + 1])
        keys = mix(mix(keys + own[first + 2]) + part[first].astype(np.uint64))
        first = first[_often(keys, OFTEN)]
        begins = np.flatnonzero(np.diff(first, prepend=-9) != 1)
        sizes = np.diff(np.append(begins, len(first))) + 2
        begins, sizes = first[begins[sizes >= LEAST_WORDS]], sizes[sizes >= LEAST_WORDS]
        kept = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        done = len(kept) == len(at) and (np.diff(part) != 0).sum() + 1 == len(sizes)
        at, part = at[kept], np.repeat(np.arange(len(sizes)), sizes)
        if done:
            return at, part
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place of ``symbols``.

    Symbol 0 stands in front of, between and behind strings and is lower than all others; its own lengths are 0.
    """
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    head = np.searchsorted(ordered, ordered)
    group = np.empty(len(symbols), np.int64)
    group[order] = head
    suffixes, place, group = order.tolist(), np.argsort(order).tolist(), group.tolist()
    sizes = np.bincount(head, minlength=len(symbols)).tolist()
    lengths = [1] * len(symbols)  # of the word that the suffixes of a group begin with
    before = [0] * len(symbols)  # nearest earlier place of a lower group
    out = [0] * len(symbols)
    end = len(symbols)
    while group[suffixes[end - 1]]:
        start = group[suffixes[end - 1]]
        size = lengths[start]
        followed: dict[int, int] = {}
        for i in sorted(suffixes[start:end]):
            out[i] = size
            j = i - 1
            while group[j] >= start:
                j = before[j]
            before[i] = j
            if group[j]:
                followed[j] = followed.get(j, 0) + 1
        # A word followed by this group's word k times grows by it k times, and ranks higher the larger k is.
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in followed.items():
            moves.setdefault((times, group[j]), []).append(j)
        for (times, old), moved in sorted(moves.items(), reverse=True):
            new = old + sizes[old] - len(moved)
            if new > old:
                for to, j in enumerate(moved, new):
                    other = suffixes[to]
                    suffixes[place[j]], place[other] = other, place[j]
                    suffixes[to], place[j] = j, to
                    group[j] = new
                sizes[old], sizes[new] = sizes[old] - len(moved), len(moved)
            lengths[new] = lengths[old] + times * size
        end = start
    return np.array(out, np.int64)


class Extensions:
    """Longest common extensions between places of one sequence of numbers."""

    def __init__(self, symbols: np.ndarray):
        self.ranks = [symbols]
        while (size := 1 << len(self.ranks)) <= len(symbols):
            last = self.ranks[-1]
            pairs = last[: len(symbols) - size + 1].astype(np.int64) * (int(last.max()) + 1) + last[size // 2 :]
            different, rank = np.unique(pairs, return_inverse=True)
            if len(different) == len(pairs):  # no block of this size occurs twice
                break
            self.ranks.append(rank.astype(np.int32))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal numbers from ``a`` and ``b`` (larger) on."""
        size = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            ranks = self.ranks[level]
            x, y = a + size, b + size
            size += ((y < len(ranks)) & (ranks[np.minimum(x, len(ranks) - 1)] == ranks[np.minimum(y, len(ranks) - 1)])) << level
        return size

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal numbers just before ``a`` and ``b`` (larger)."""
        size = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            ranks = self.ranks[level]
            x, y = a - size - (1 << level), b - size - (1 << level)
            size += ((x >= 0) & (ranks[np.maximum(x, 0)] == ranks[np.maximum(y, 0)])) << level
        return size


def runs(symbols: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Wanted runs in strings laid end to end, as lines of start, length and period.

    ``symbols`` are numbers from 1 on; ``part`` numbers the strings.
    """
    if not len(symbols):
        return np.zeros((0, 3), np.int64)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    laid = np.insert(symbols, cuts, 0)
    top = int(symbols.max()) + 1
    borders = laid == 0
    apart = laid.astype(np.int64)
    apart[borders] = top + np.arange(borders.sum())
    extensions = Extensions(apart)
    found = []
    for order in (laid, np.where(borders, 0, top - laid)):
        period = lyndon_lengths(order)
        at = np.flatnonzero(~borders)
        at = at[apart[at] == apart[at + period[at]]]
        q = period[at]
        start = at - extensions.backward(at, at + q)
        length = at + q + extensions.forward(at, at + q) - start
        wanted = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        start = start[wanted]
        found.append(np.stack([start - np.cumsum(borders)[start], length[wanted], q[wanted]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def runs_of_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All wanted runs as lines of start (among all words), length and period, ordered by start and period; and their texts."""
    text = words.text_of_word()
    at, part = stretches(words.hashes, text)
    data = words.data.tobytes()
    spelled = pa.array([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())], pa.binary())
    found = runs(spelled.dictionary_encode().indices.to_numpy().astype(np.int64) + 1, part)
    found[:, 0] = at[found[:, 0]]
    found = np.unique(found, axis=0)
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return found, text[found[:, 0]]


def _collapsed(words: Words, dropped: np.ndarray) -> pa.Array:
    """The words that are not dropped, joined by single spaces."""
    data = np.append(words.data, np.uint8(32))
    kept = np.flatnonzero(~dropped)
    text = words.text_of_word()[kept]
    inner = kept[:-1][text[1:] == text[:-1]]  # a space follows
    data[words.ends[inner]] = 32
    change = np.zeros(len(data) + 1, np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept]] -= 1
    chosen = np.cumsum(change[:-1], dtype=np.int8) > 0
    chosen[words.ends[inner]] = True
    offsets = np.concatenate([[0], np.cumsum(chosen)])[words.text_at]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[chosen])]).cast(pa.string())


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs`` (doc_id, text).

    ``runs`` lists start (from word 0), length and period of each run, by start, then period. ``collapsed`` is the text
    with one period left of each run, its words joined by single spaces. A null or empty text has no runs and an empty ``collapsed``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ in text_slices(batches, "text"):
            words = Words(slice_.column("text"))
            found, text = runs_of_texts(words)
            start, length, period = found.T
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            fields = [pa.array(c) for c in (start - words.word_at[text], length, period)]
            offsets = np.searchsorted(text, np.arange(slice_.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([slice_.column("doc_id"), lists, _collapsed(words, np.cumsum(change[:-1]) > 0)], names=["doc_id", "runs", "collapsed"])

    docs = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
    return docs.mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def summaries(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` its number of runs, the one with most periods, and digests of all runs and of what is left.

    The run with the greatest length / period is given as start, length, period and exponent_milli (thousandths, rounded
    down), ties going to the smallest start, then period; they are null where a text has no run. ``runs_sha256``
    is of a line ``start,length,period`` for each run.
    """
    top = F.aggregate(
        "runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find(docs).withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
