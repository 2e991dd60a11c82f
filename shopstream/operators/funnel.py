"""From offer to order: how often products are offered, put into carts and ordered, by hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("n_offered", "n_carted", "n_ordered")


def hourly_counts(offered: DataFrame, carted: DataFrame, ordered: DataFrame) -> DataFrame:
    """hour_start, gds_cd, n_offered, n_carted, n_ordered from rows (ts, gds_cd) of each kind."""

    def marked(rows: DataFrame, kind: str) -> DataFrame:
        counts = [F.lit(int(name == kind)).cast("long").alias(name) for name in COUNTS]
        return rows.select(F.date_trunc("hour", "ts").alias("hour_start"), "gds_cd", *counts)

    return merge_counts(reduce(DataFrame.unionByName, map(marked, (offered, carted, ordered), COUNTS)))


def merge_counts(counts: DataFrame) -> DataFrame:
    """One row for each hour and product, from the counts of several batches."""
    return counts.groupBy("hour_start", "gds_cd").agg(*[F.sum(name).alias(name) for name in COUNTS])
