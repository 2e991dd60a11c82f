"""Shared building blocks of the jobs: inputs read from one folder of tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import catalog as cat_ops
from shopstream.operators import history as hist_ops
from shopstream.operators import messages as msg_ops
from shopstream.sources.tables import read_messages, read_table


PARSERS = {
    "candidate_msgs": msg_ops.parse_candidate_messages,
    "order_msgs": msg_ops.parse_order_messages,
    "cart_msgs": msg_ops.parse_cart_messages,
}


@contextmanager
def kept(*frames: DataFrame) -> Iterator[None]:
    """Keep ``frames`` once computed, while several results are written from them."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


class Inputs:
    """Lazily built DataFrames over the tables in ``folder``.

    Nothing is computed here; each accessor returns a plan that Catalyst
    prunes and pushes filters into when the job runs. ``tables`` take the
    place of the warehouse tables of the same names.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._tables = tables or {}
        self._parsed: dict[str, DataFrame] = {}
        self._categories: DataFrame | None = None

    # raw tables
    def messages(self, name: str) -> DataFrame:
        return read_messages(self.spark, self.folder, name)

    def parsed(self, name: str) -> DataFrame:
        """The messages of a topic, parsed.

        Of candidates, which may be long, only unusable ones keep their text.
        """
        if name not in self._parsed:
            rows = PARSERS[name](self.messages(name))
            if name == "candidate_msgs":
                rows = rows.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
            self._parsed[name] = rows
        return self._parsed[name]

    def table(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else read_table(self.spark, self.folder, name)

    # catalog
    def catalog(self) -> DataFrame:
        return cat_ops.build_catalog(
            self.table("goods"), self.table("goods_groups"), self.table("catentries"), self.table("catentry_groups")
        )

    def product_categories(self) -> DataFrame:
        if self._categories is None:
            self._categories = cat_ops.product_categories(self.catalog())
        return self._categories

    # candidates
    def candidates(self, on_bad_item: str = msg_ops.TRUNCATE) -> DataFrame:
        return msg_ops.usable_items(self.parsed("candidate_msgs"), on_bad_item)

    # orders, carts, history
    def orders(self) -> DataFrame:
        return msg_ops.usable_orders(self.parsed("order_msgs"))

    def categorised_orders(self) -> DataFrame:
        return hist_ops.categorise_orders(hist_ops.distinct_orders(self.orders()), self.product_categories())

    def cart(self) -> DataFrame:
        return msg_ops.usable_cart(self.parsed("cart_msgs"))

    def seed(self) -> DataFrame:
        return hist_ops.seed_pairs(self.table("member_history"))

    # unusable messages
    def cart_rejects(self) -> DataFrame:
        return msg_ops.rejects(self.parsed("cart_msgs"), "carts").distinct()

    def candidate_rejects(self) -> DataFrame:
        return msg_ops.rejects(self.parsed("candidate_msgs"), "candidates").distinct()

    def order_rejects(self) -> DataFrame:
        reasons = msg_ops.order_reasons(self.parsed("order_msgs"), self.product_categories())
        return msg_ops.rejects(reasons, "orders").distinct()

    def rejects(self) -> DataFrame:
        return msg_ops.message_rejects(
            self.messages("candidate_msgs"),
            self.messages("order_msgs"),
            self.messages("cart_msgs"),
            self.product_categories(),
        )
