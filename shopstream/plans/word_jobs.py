"""Term-count jobs over the text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import words as word_ops
from shopstream.plans.inputs import Inputs
from shopstream.plans.outputs import stored
from shopstream.plans.sql_parts import WORDS, with_parts


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered line (copies of a delivery removed)."""
    return Inputs(spark, folder).messages("text_lines").select("seq", "ts", "value").distinct()


def sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 10-minute windows sliding every 2 seconds, on the lines' own timestamps."""
    return stored(word_ops.sliding_counts(word_ops.words(lines(spark, folder)), "10 minutes", "2 seconds"), "sliding_word_counts", folder)


def word_counts_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per one-second batch."""
    return word_ops.tumbling_counts(word_ops.words(lines(spark, folder)))


def word_counts_total(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over all lines, with the number of lines holding each word."""
    return word_ops.total_counts(word_ops.words(lines(spark, folder)))


# Reference SQL (DuckDB) stating what the queries above return.
WORD_COUNTS_TUMBLING_SQL = with_parts(WORDS) + """
SELECT date_trunc('second', ts) AS batch_start, word, count(*) AS count FROM words GROUP BY ALL"""

WORD_COUNTS_TOTAL_SQL = with_parts(WORDS) + """
SELECT word, count(*) AS count, count(DISTINCT seq) AS n_lines FROM words GROUP BY word"""

SLIDING_WORD_COUNTS_SQL = with_parts(WORDS) + """,
starts AS (
  SELECT word, unnest(range(CAST(floor(epoch_us(ts) / 2000000) AS BIGINT) - 299,
                            CAST(floor(epoch_us(ts) / 2000000) AS BIGINT) + 1)) AS k
  FROM words
)
SELECT make_timestamptz(k * 2000000) AS window_start, make_timestamptz(k * 2000000 + 600000000) AS window_end,
       word, count(*) AS count
FROM starts GROUP BY k, word"""
