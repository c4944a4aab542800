"""Arithmetic shared by the alert rules and the market statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, least, lit, try_divide, when


def relative_change(before: Column, after: Column) -> Column:
    """Return ``(after - before) / before``, or null if ``before`` is zero.

    Floating-point rounding matters at a threshold: from 100 to 105 this gives exactly 0.05,
    whereas ``after / before - 1`` gives slightly more.
    """
    return try_divide(after - before, before)


def percent_change(before: Column, after: Column, scale: int = 2) -> Column:
    """Return the percentage change, rounded half up to ``scale`` decimal places."""
    return F.round(relative_change(before, after) * 100, scale)


def price_range() -> Column:
    """Return a bar's high-low range as a fraction of its low price."""
    return relative_change(col("low_price"), col("high_price"))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    lower = get(values, ((size - 1) / 2).cast("int")).cast("double")
    upper = get(values, (size / 2).cast("int")).cast("double")
    return (lower + upper) / 2


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp ``value`` to ``[min_value, max_value]``, preserving nulls."""
    return when(
        value.isNotNull(), least(greatest(value, lit(min_value)), lit(max_value))
    )
