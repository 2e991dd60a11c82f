"""Connected components of a graph given by its edges, without gathering any component.

Each round points every node's larger neighbours to its smallest one, then does the same
seen from the larger side, until only stars around the smallest ids are left. The number of
rounds grows with the logarithm of the size. Rounds are written to the shared folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``edges`` (a, b), two longs; a component is named by its smallest node."""
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    while not _only_stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.distinct())
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node of ``edges`` (u, v) is either a centre or points to one centre alone."""
    ends = edges.selectExpr("u AS node", "1 AS centres", "0 AS points").union(edges.selectExpr("v", "0", "1"))
    nodes = ends.groupBy("node").agg(F.sum("centres").alias("centres"), F.max("points").alias("points"))
    return nodes.where("centres > 1 OR (centres = 1 AND points = 1)").count() == 0


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric true-or-false matrix, the first row that its links reach."""
    labels = np.arange(len(linked))
    while True:
        new = np.minimum(labels, np.where(linked, labels, len(labels)).min(1, initial=len(labels)))
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
