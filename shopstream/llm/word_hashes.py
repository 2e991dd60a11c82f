"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Hashes of bytes are polynomials modulo two primes below 2**31, so
the hash of any run of bytes follows from prefix sums; those of several words mix the hashes
of halves. Equal hashes are taken as equal text; a false match needs a collision of 62 random bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = (9, 10, 11, 12, 13, 32)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
FIELDS = ((2**31 - 1, 1_186_437_221), (2**31 - 19, 1_732_050_807))  # primes and bases


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[tuple[int, int], np.ndarray] = {}
KEPT_POWERS = 1 << 20


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo ``prime``."""
    out = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    if len(out) <= KEPT_POWERS:
        _powers[base, prime] = out
    return out[:n]


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs, from those of their parts."""
    return mix(mix(left) + right)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.concatenate([[True], twice[1:] != twice[:-1]])]
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


class Words:
    """The words of a list of texts; null texts have none.

    ``text_at[i] : text_at[i + 1]`` are the bytes of text i in ``data``,
    ``word_at[i] : word_at[i + 1]`` its words; word j is ``data[starts[j] : ends[j]]``.
    """

    def __init__(self, texts: pa.Array, spaces: tuple[int, ...] = SPACE_BYTES):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        self.text_at = offsets - offsets[0]
        space = np.zeros(256, bool)
        space[list(spaces)] = True
        self.in_word = ~space[self.data]
        cut = np.zeros(len(self.data) + 1, bool)  # a text begins here
        cut[self.text_at] = True
        self.starts = np.flatnonzero(self.in_word & (np.concatenate([[False], ~self.in_word[:-1]]) | cut[:-1])) if len(self.data) else np.zeros(0, np.int64)
        self.ends = np.flatnonzero(self.in_word & (np.concatenate([~self.in_word[1:], [False]]) | cut[1:])) + 1 if len(self.data) else np.zeros(0, np.int64)
        self.word_at = np.searchsorted(self.starts, self.text_at)
        self._sums = []
        letters = self.data.astype(np.uint64) + np.uint64(1)
        for prime, base in FIELDS:
            terms = letters * powers(base, prime, len(letters))
            # Terms are below 2**39, so the sums of long texts must be of remainders.
            self._sums.append(prefix_sums(terms if len(terms) < 1 << 24 else terms % np.uint64(prime)))
        self.hashes = self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span."""
        out = np.zeros(len(starts), np.uint64)
        for (prime, base), sums in zip(FIELDS, self._sums):
            shift = powers(pow(base, -1, prime), prime, len(self.data) + 1)[starts]
            out = (out << np.uint64(31)) | (sums[ends] - sums[starts]) % np.uint64(prime) * shift % np.uint64(prime)
        return mix(out)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``n`` words within one text."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes, taken = np.zeros(count, np.uint64), 0
        part, size = self.hashes, 1  # of runs of ``size`` words
        while taken < n:
            if n & size:
                hashes = joined(hashes, part[taken : taken + count])
                taken += size
            if taken < n:
                part, size = joined(part[:-size], part[size:]), 2 * size
        text_end = np.repeat(self.word_at[1:], np.diff(self.word_at))[:count]
        first = np.flatnonzero(np.arange(n, n + count) <= text_end)
        return first, hashes[first]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.text_at) - 1), np.diff(self.word_at))

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        """Sum of a number or flag of each word, by text."""
        return np.diff(prefix_sums(of_words.astype(np.int64))[self.word_at])

    def bytes_per_text(self, of_bytes: np.ndarray) -> np.ndarray:
        """Number of flagged bytes, by text."""
        return np.diff(prefix_sums(of_bytes.astype(np.int64))[self.text_at])

    def covered(self, first: np.ndarray, n: int) -> np.ndarray:
        """Whether each word lies in one of the ``n``-word runs that begin at ``first``."""
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + n, -1)
        return np.cumsum(change[:-1]) > 0
