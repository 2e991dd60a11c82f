"""Feed monitoring: per-second volumes, arrival lateness, interaction union."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timeparts import second_of

# Number of seq ranges the lateness scan is cut into.
LATENESS_BLOCKS = 4096


def batch_counts(topic: str, rows: DataFrame) -> DataFrame:
    """Rows, deliveries and rejected deliveries per one-second batch of one topic.

    ``rows`` are the topic's rows with a ``reason`` column (null when usable,
    absent for topics that reject nothing), so each topic is read once.
    """
    rejected = F.when(F.col("reason").isNotNull(), F.col("seq")) if "reason" in rows.columns else F.lit(None)
    out = rows.groupBy(second_of(F.col("ts")).alias("batch_start")).agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("seq").alias("n_deliveries"),
        F.countDistinct(rejected).alias("n_rejected"),
    )
    return out.select(F.lit(topic).alias("topic"), "batch_start", "n_rows", "n_deliveries", "n_rejected")


def _with_earlier_max(msgs: DataFrame, blocks: int) -> DataFrame:
    """Deliveries (seq, ts, t) with ``prev_t``: the largest ts, in microseconds,
    among deliveries with a smaller seq (null for the first).

    The running maximum in seq order is computed without a global sort in one
    task: seq is cut into ``blocks`` equal ranges; within a range a window
    gives the running maximum, and the maxima of earlier ranges come from a
    table with one row per range, whose size is bounded by ``blocks``.
    """
    d = msgs.select("seq", "ts").distinct()
    lo = d.agg(F.min("seq")).scalar()
    hi = d.agg(F.max("seq")).scalar()
    width = F.floor((hi - lo) / F.lit(blocks)) + F.lit(1)
    d = d.withColumn("block", F.floor((F.col("seq") - lo) / width)).withColumn("t", F.unix_micros("ts"))
    within = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("prev_in_block", F.max("t").over(within))
    per_block = d.groupBy(F.col("block").alias("b")).agg(F.max("t").alias("block_max"))
    before = per_block.select(
        "b", F.max("block_max").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    )
    joined = d.join(F.broadcast(before), d["block"] == before["b"], "left")
    return joined.select("seq", "ts", "t", F.greatest(F.col("prev_in_block"), F.col("before")).alias("prev_t"))


def lateness(topic: str, msgs: DataFrame, blocks: int = LATENESS_BLOCKS) -> DataFrame:
    """How late deliveries arrive: a delivery is late when an earlier one
    (smaller seq) has a larger ts; its lateness is that ts minus its own."""
    d = _with_earlier_max(msgs, blocks)
    late_s = F.when(F.col("prev_t") > F.col("t"), (F.col("prev_t") - F.col("t")) / F.lit(1_000_000.0))
    stats = d.select(late_s.alias("late_s")).agg(
        F.count("*").alias("n_deliveries"),
        F.count("late_s").alias("n_late"),
        F.count(F.when(F.col("late_s") > 10.0, 1)).alias("n_late_over_10s"),
        F.coalesce(F.max("late_s"), F.lit(0.0)).alias("max_lateness_s"),
    )
    return stats.select(F.lit(topic).alias("topic"), "n_deliveries", "n_late", "n_late_over_10s", "max_lateness_s")


def arrival_clock(msgs: DataFrame, blocks: int = LATENESS_BLOCKS) -> DataFrame:
    """(seq, arrival_ts): the latest producer time seen up to each delivery's
    arrival, the clock a processing-time stream would have cut batches by."""
    d = _with_earlier_max(msgs, blocks)
    return d.select("seq", F.timestamp_micros(F.greatest("t", "prev_t")).alias("arrival_ts"))


def union_interactions(orders: DataFrame, cart: DataFrame) -> DataFrame:
    """Orders and cart events as one interaction list, grouped by shopper and product."""
    events = orders.select(
        F.col("member_id").alias("user_id"), "gds_cd", "seq", F.lit(1).alias("is_order")
    ).unionByName(cart.select(F.col("visitor_id").alias("user_id"), "gds_cd", "seq", F.lit(0).alias("is_order")))
    return events.groupBy("user_id", "gds_cd").agg(
        F.count("*").alias("n_events"),
        F.sum("is_order").cast("long").alias("n_orders"),
        F.sum(1 - F.col("is_order")).cast("long").alias("n_carts"),
        F.sort_array(F.collect_list("seq")).alias("seqs"),
    )
