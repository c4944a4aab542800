"""Mergeable bar aggregates for updating a table incrementally without rereading old ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide


def aggregate_tick_totals(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ticks by ``keys`` into the columns of :data:`tickwright.schemas.TOTALS`."""
    return ticks.groupBy(*keys).agg(
        count("*").alias("tick_count"),
        F.sum("price").alias("price_sum"),
        count("price").alias("price_count"),
        F.sum("volume").alias("total_volume"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
    )


def add_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row of totals per group."""
    sum_columns = ("tick_count", "price_sum", "price_count", "total_volume")
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
    )


def with_mean_price(totals: DataFrame) -> DataFrame:
    """Replace ``price_sum`` and ``price_count`` with ``avg_price``."""
    avg_price = try_divide("price_sum", "price_count")
    return totals.withColumn("avg_price", avg_price).drop("price_sum", "price_count")
