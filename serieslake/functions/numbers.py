"""Numeric parsing and arithmetic that return null instead of failing, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, try_divide, when, zip_with

# Accepted number formats. A plain cast would also accept inf, nan, 30d, 1.5f and 0x1p3.
_NUMBER_PATTERN = r"\A[\x00-\x20]*+[+-]?(?:[0-9.eE+-]++|Infinity|NaN)[\x00-\x20]*+\z"


def parse_number(text: Column) -> Column:
    """Trim and parse a decimal, NaN or Infinity as a double; return null for anything else."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_finite(number: Column | str = "value") -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so a range check works."""
    number = col(number) if isinstance(number, str) else number
    return (number > float("-inf")) & (number < float("inf"))


def pct_change(current: Column, base: Column, scale: int = 2) -> Column:
    """Return the percent change from ``base``, rounded half away from zero.

    The result is null for a null or zero base. The base keeps its sign, so -0.25 to 0.25 is -200.
    """
    return F.round(try_divide(current - base, base) * 100, scale)


def lower_median(column: str) -> Column:
    """Aggregate to the exact median, taking the lower middle value when the count is even."""
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(column) < F.max(column)


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    return total(zip_with(left, right, lambda a, b: a * b))


def total(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
