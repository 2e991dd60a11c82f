"""Quality rules on repetition: how much of a text lies in repeated phrases and lines.

For several phrase lengths, rolling hashes find the word runs that a text holds
twice or more; the share of its characters inside them, and inside repeated
lines, decides. Two base rules come first: a text needs 50 words, and at most half
of its words may lie in three-word runs that occur again.

Texts are judged alone, so there is no shuffle. A null or empty text has no words
and fails; a very long text is handled whole, with memory in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.storage import read
from shopstream.llm.word_hashes import Words, mix, repeated, text_slices

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Words in a phrase -> largest share of a text's characters in phrases of that length that occur again.
MAX_PHRASE_SHARE = {5: 0.30, 8: 0.30, 12: 0.30}
MAX_LINE_SHARE = 0.30
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, phrase_share double, line_share double"
)


def _repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """By text: lines with a word that equal an earlier line; characters of words in them."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.text_at[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, words.text_at[1:]]))
    first_word, last_word = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    has_word = last_word > first_word
    starts, ends, first_word, last_word = starts[has_word], ends[has_word], first_word[has_word], last_word[has_word]
    text = words.text_of_word()[first_word]
    keys = words.span_hashes(starts, ends) + mix(text.astype(np.uint64))
    again = np.flatnonzero(repeated(keys))
    again = np.delete(again, np.unique(keys[again], return_index=True)[1])
    chars = np.concatenate([[0], np.cumsum(word_chars(words))])
    n_texts = len(words.text_at) - 1
    return (
        np.bincount(text[again], minlength=n_texts),
        np.bincount(text[again], (chars[last_word] - chars[first_word])[again], minlength=n_texts),
    )


def word_chars(words: Words) -> np.ndarray:
    """Code points of each word."""
    begins = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    return begins[words.ends] - begins[words.starts]


def measure(texts: pa.Array, max_phrase_share: Mapping[int, float] = MAX_PHRASE_SHARE, max_line_share: float = MAX_LINE_SHARE) -> dict[str, np.ndarray]:
    """Counts, shares and verdicts, one of each per text."""
    words = Words(texts)
    n_words = np.diff(words.word_at)
    chars = word_chars(words)
    total = words.per_text(chars)
    text_key = mix(words.text_of_word().astype(np.uint64))

    def in_repeats(n: int) -> np.ndarray:
        first, hashes = words.windows(n)
        return words.covered(first[repeated(hashes + text_key[first])], n)

    n_repeat = words.per_text(in_repeats(3))
    n_lines, line_chars = _repeated_lines(words)
    line_share = line_chars / np.maximum(total, 1)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & (line_share <= max_line_share)
    worst = np.zeros(len(texts))
    for n, most in max_phrase_share.items():
        share = words.per_text(chars * in_repeats(n)) / np.maximum(total, 1)
        worst = np.maximum(worst, share)
        kept &= share <= most
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    return {
        "n_words": n_words,
        "word_chars": total,
        "n_symbols": words.bytes_per_text(symbol[words.data]),
        "n_dup_lines": n_lines,
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": kept,
        "phrase_share": worst,
        "line_share": line_share,
    }


def score(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text), see ``SCHEMA``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | {k: pa.array(v) for k, v in measure(part.column("text")).items()})

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(run, SCHEMA)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield part.filter(pa.array(measure(part.column("text"))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return score(read(spark, folder, "documents"))
