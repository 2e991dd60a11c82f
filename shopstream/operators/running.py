"""Running results over the whole past of a key, worked out block by block.

A window over all rows of one key is one task, which a key with a large share of the rows fills alone. Here
each key's time is cut into blocks that are worked on apart. A block passes on only a small summary, and a
second window over a key's summaries carries them to the blocks that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running_largest(rows: DataFrame, partition: list[str], order: list[str], value: str, n: int) -> DataFrame:
    """``rows`` with a column ``_tops``: the ``n`` largest values up to each row, in falling order.

    The largest is a running maximum. A value that it pushes down, new or old, is a candidate for the next place.
    """
    before = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_rest", F.col(value))
    for k in range(n):
        new, top = F.col("_rest"), F.col(f"_before{k}")
        rows = rows.withColumn(f"_before{k}", F.max("_rest").over(before)).withColumns(
            {f"_top{k}": F.greatest(new, top), "_rest": F.when(new.isNotNull() & top.isNotNull(), F.least(new, top))}
        )
    return rows.withColumn("_tops", F.array_compact(F.array(*[f"_top{k}" for k in range(n)]))).drop(
        "_rest", *[f"_{name}{k}" for name in ("top", "before") for k in range(n)]
    )


def running_largest(rows: DataFrame, key: str, moment: str, block: Column, value: Column, n: int) -> DataFrame:
    """(key, moment, largest): for every moment of every key, the ``n`` largest values up to and including it.

    ``largest`` is in falling order. ``block`` must never fall as ``moment`` rises; a task holds the rows of one key
    and block, and a key's blocks meet with ``n`` values each.
    """
    rows = rows.select(key, F.col(moment).alias("_moment"), block.alias("_block"), value.alias("_value"))
    in_block = Window.partitionBy(key, "_block").orderBy("_moment", "_value")
    own = _running_largest(rows, [key, "_block"], ["_moment", "_value"], "_value", n)
    following = F.lead("_moment").over(in_block)
    own = own.withColumn("_next", following).where(F.col("_next").isNull() | (F.col("_next") != F.col("_moment")))

    largest = Window.partitionBy(key, "_block").orderBy(F.desc("_value"))
    summary = rows.withColumn("_rank", F.row_number().over(largest)).where(F.col("_rank") <= n)
    blocks = Window.partitionBy(key).orderBy("_block", "_value")
    summary = _running_largest(summary, [key], ["_block", "_value"], "_value", n)
    # What a block's last row knows is what the next block starts from.
    carried = (
        summary.withColumn("_after", F.lead("_block").over(blocks))
        .where(F.col("_after") != F.col("_block"))
        .select(F.col(key).alias("_key"), "_after", F.col("_tops").alias("_carried"))
    )
    joined = own.join(carried, (own[key] == carried["_key"]) & (own["_block"] == carried["_after"]), "left")
    both = F.concat("_tops", F.coalesce("_carried", F.array().cast(summary.schema["_tops"].dataType)))
    return joined.select(key, F.col("_moment").alias(moment), F.slice(F.sort_array(both, asc=False), 1, n).alias("largest"))


def running_union(rows: DataFrame, key: str, moment: str, block: Column, values: str) -> DataFrame:
    """(key, moment, so_far): for every moment of every key, the elements of ``values`` up to and including it.

    ``rows`` has one row for each key and moment, with an array or null in ``values``. A row without a moment comes before
    all others and is not returned. ``block`` must never fall as ``moment`` rises.
    """
    rows = rows.select(key, moment, block.alias("_block"), values)
    before = Window.partitionBy(key).orderBy(F.asc_nulls_first("_block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(key, "_block")
        .agg(F.flatten(F.collect_list(values)).alias("_new"))
        .withColumn("_carried", F.flatten(F.collect_list("_new").over(before)))
    )
    until = Window.partitionBy(key, "_block").orderBy(moment).rowsBetween(Window.unboundedPreceding, 0)
    own = rows.where(F.col(moment).isNotNull()).withColumn("_own", F.flatten(F.collect_list(values).over(until)))
    return own.join(carried, [key, "_block"]).select(key, moment, F.concat("_carried", "_own").alias("so_far"))
