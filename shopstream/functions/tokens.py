"""Tokenising text lines for term counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Split on the single space character and drop empty tokens.

    Nothing else is trimmed (a tab stays inside its token) and case is kept.
    """
    return F.filter(F.split(line, " ", -1), lambda t: t != F.lit(""))
