"""Exact arithmetic on counts and monetary amounts, with safe handling of empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

from tillroll.model import MONEY


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio of two counts, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def differs(left: str, right: str) -> Column:
    """Check that two columns are both non-null and unequal. Never returns null."""
    return coalesce(col(left) != col(right), lit(False))


def divide_to_cents(total: Column, count: Column) -> Column:
    """Divide an amount by a count and round to cents, half away from zero.

    Return null unless the count is positive.

    Spark's decimal division first rounds to its own scale, so for very large counts a value just
    under half a cent can be rounded up. Integer division on cents avoids this double rounding.
    """
    divisor = when(count > 0, count * 2)
    cents = call_function("div", F.abs(total) * 200 + count, divisor)
    signed_cents = when(total < 0, -cents).otherwise(cents)
    return (signed_cents.cast("decimal(19,0)") / 100).cast(MONEY)


def mean_to_cents(column: str) -> Column:
    """Return the mean of a money column's non-null values, rounded to cents."""
    return divide_to_cents(F.sum(column), F.count(column))
