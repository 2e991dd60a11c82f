"""Time scopes: the one-second micro-batch a row belongs to."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def second_of(ts: Column) -> Column:
    """``ts`` truncated to the whole second (Unix-epoch aligned, session UTC)."""
    return F.date_trunc("second", ts)
