"""Term counts over text lines: totals, per second, and sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeparts import second_of
from shopstream.functions.tokens import tokens


def words(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: seq, ts, word (lines already one per delivery)."""
    return lines.select("seq", "ts", F.explode(tokens(F.col("value"))).alias("word"))


def tumbling_counts(word_rows: DataFrame) -> DataFrame:
    """Occurrences per (second of ts, word)."""
    return word_rows.groupBy(second_of(F.col("ts")).alias("batch_start"), "word").agg(
        F.count("*").alias("count")
    )


def total_counts(word_rows: DataFrame) -> DataFrame:
    """Occurrences per word and the number of distinct lines holding it."""
    return word_rows.groupBy("word").agg(F.count("*").alias("count"), F.countDistinct("seq").alias("n_lines"))


def window_seconds(text: str) -> int:
    """Seconds in a duration such as \"10 minutes\" or \"2 seconds\"."""
    value, unit = text.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(value) * scale


def pane_counts(word_rows: DataFrame, slide: str = "2 seconds") -> DataFrame:
    """Occurrences ``n`` per (pane ``p``, word); a pane is one slide wide and numbered from the epoch."""
    pane = F.floor(F.unix_micros("ts") / F.lit(window_seconds(slide) * 1_000_000))
    return word_rows.groupBy(pane.alias("p"), "word").agg(F.count("*").alias("n"))


def merge_panes(panes: DataFrame) -> DataFrame:
    """One row per (p, word), from the pane counts of several batches; other counts are added up like ``n``."""
    return panes.groupBy("p", "word").agg(*[F.sum(c).alias(c) for c in panes.columns if c not in ("p", "word")])


def sliding_counts(word_rows: DataFrame, length: str = "10 minutes", slide: str = "2 seconds") -> DataFrame:
    """Counts per (window, word) over epoch-aligned windows ``[start, start+length)``."""
    return window_counts(pane_counts(word_rows, slide), length, slide)


def window_counts(
    panes: DataFrame,
    length: str = "10 minutes",
    slide: str = "2 seconds",
    block_windows: int = 1800,
    changed: str | None = None,
) -> DataFrame:
    """Counts per (window, word) from the counts of slide-wide panes, one row per (p, word).

    With ``changed``, another column of counts, only windows in which it is positive are given.

    A pane ``p`` with ``n`` rows
    belongs to the ``length/slide`` windows starting at ``p-W+1 .. p``, so it
    adds ``+n`` at the first of them and ``-n`` after the last; a running sum
    of these changes, in window order, is each window's count. Windows are cut
    into blocks of ``block_windows``: a pane's changes go to the one or two
    blocks it touches, and the running sum is taken per (word, block), so a
    word present in every pane still spreads over many tasks. Only windows
    with a positive count are generated, each once.
    """
    length_s, slide_s = window_seconds(length), window_seconds(slide)
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    per_window = length_s // slide_s
    if block_windows < per_window:
        raise ValueError("block_windows must be at least length/slide")
    slide_us = slide_s * 1_000_000
    B = F.lit(block_windows)
    new = F.col(changed or "n")
    first = F.col("p") - F.lit(per_window - 1)
    blocks = panes.select(
        "p", "word", "n", new.alias("new"), F.explode(F.sequence(F.floor(first / B), F.floor(F.col("p") / B))).alias("b")
    )
    start = F.greatest(first, F.col("b") * B)
    end = F.least(F.col("p"), F.col("b") * B + B - F.lit(1))
    changes = blocks.select(
        "word",
        "b",
        F.inline(F.array(
            F.struct(start.alias("k"), F.col("n").alias("d"), F.col("new").alias("d_new")),
            F.struct((end + 1).alias("k"), (-F.col("n")).alias("d"), (-F.col("new")).alias("d_new")),
        )),
    )
    per_position = changes.repartition("word", "b").groupBy("word", "b", "k").agg(F.sum("d").alias("d"), F.sum("d_new").alias("d_new"))
    w = Window.partitionBy("word", "b").orderBy("k")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = per_position.select(
        "word",
        "k",
        F.sum("d").over(so_far).alias("count"),
        F.sum("d_new").over(so_far).alias("new"),
        F.lead("k").over(w).alias("next_k"),
    ).where((F.col("count") > 0) & (F.col("new") > 0) & F.col("next_k").isNotNull())
    windows = segments.select(
        "word", "count", F.explode(F.sequence(F.col("k"), F.col("next_k") - 1)).alias("k")
    )
    start_ts = F.timestamp_micros(F.col("k") * F.lit(slide_us))
    return windows.select(
        start_ts.alias("window_start"),
        (start_ts + F.expr(f"INTERVAL {length_s} SECONDS")).alias("window_end"),
        "word",
        F.col("count").cast("long").alias("count"),
    )
