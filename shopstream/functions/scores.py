"""Score validation, boosting, significant-digit rounding and score text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent. Words, "NaN", "Infinity" and empty text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Frequency boost of the recommender: score * (1 + BOOST * brand_num).
DEFAULT_BOOST = 0.012


def strip_blanks(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_decimal(stripped: Column) -> Column:
    """Double of text already stripped of blanks, or null unless it is a decimal number."""
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when it is finite, else null (a decimal too large for a double)."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def score_value(text: Column) -> Column:
    """The score as a double, or null unless it is a finite decimal number.

    Surrounding white space is ignored; a value too large for a double is
    rejected as not finite.
    """
    return finite(parse_decimal(strip_blanks(text)))


def round_significant(x: Column, digits: int = 3) -> Column:
    """Round half-up to ``digits`` significant digits.

    ``%.Ne`` formats the double's shortest decimal form and rounds it half-up,
    so 0.08854999999999999 gives 0.0885; ``round(x, scale)`` cannot express a
    scale that depends on the magnitude.
    """
    return F.format_string(f"%.{digits - 1}e", x).cast("double")


def boosted_score(best: Column, count: Column, boost: float = DEFAULT_BOOST) -> Column:
    """min(1, round3(best * (1 + boost * count))), in double arithmetic."""
    x = best * (F.lit(1.0) + F.lit(float(boost)) * count.cast("double"))
    return F.least(round_significant(x, 3), F.lit(1.0))


def decimal_text(x: Column) -> Column:
    """Shortest plain decimal text that reads back as the double.

    Spark prints doubles below 1e-3 or from 1e7 in scientific form; the point
    is then moved within the digits, keeping at least one fractional digit.
    """
    shortest = x.cast("string")
    form = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, exponent = F.regexp_extract(shortest, form, 1), F.coalesce(F.regexp_extract(shortest, form, 4).try_cast("int"), F.lit(0))
    digits = F.concat(F.regexp_extract(shortest, form, 2), F.regexp_replace(F.regexp_extract(shortest, form, 3), "0+$", ""))
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0")
    fraction = F.substring(whole, exponent + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(shortest.contains("E"), F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(shortest)
