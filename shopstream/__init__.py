"""shopstream: e-commerce personalisation jobs on Spark DataFrames.

Four message topics (similar-product candidates, orders, cart additions and
free text) and five warehouse tables feed a product catalog, brand-category
recommendations that leave out what a shopper already bought, per-member
purchase history, per-visitor recent cart items and sliding term counts.

Every job is a function from DataFrames to a DataFrame, so one definition
serves a batch backfill over stored topics and a checkpointed Structured
Streaming job (see ``shopstream.streaming``).
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
