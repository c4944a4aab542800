"""Shared forecasting helpers: features without look-ahead bias, and lightweight scoring."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p, try_divide, when

from tickwright.operators.joins import null_safe_join


def log_volume() -> Column:
    """Return ``ln(1 + total_volume)``, or null if the volume is null or negative."""
    return when(col("total_volume") >= 0, log1p("total_volume"))


def is_training(cutoff: datetime) -> Column:
    """Return whether a bar falls in the training period."""
    return col("window_start") < cutoff


def with_leave_one_out_mean(
    bars: DataFrame,
    keys: Sequence[str],
    input_col: str,
    cutoff: datetime,
    output_col: str,
) -> DataFrame:
    """Add the mean of ``input_col`` over training bars with the same keys, or null if none exist.

    Each training bar is excluded from its own mean to prevent leakage and overfitting.
    """
    train_value = when(is_training(cutoff), col(input_col))
    # Mask instead of filtering so that both sides of the join reuse one shuffle of the bars.
    totals = bars.groupBy(*keys).agg(
        F.sum(train_value).alias("_sum"), count(train_value).alias("_count")
    )
    others_sum = col("_sum") - coalesce(train_value, lit(0.0))
    others_count = col("_count") - train_value.isNotNull().cast("long")
    return (
        null_safe_join(bars, totals, keys, "left")
        .withColumn(output_col, try_divide(others_sum, others_count))
        .drop("_sum", "_count")
    )


def assemble_features(
    df: DataFrame, features: Iterable[str], label: Column
) -> DataFrame:
    """Add the ``features`` and ``label`` columns that Spark's estimators expect."""
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled.withColumn("label", label.cast("double"))


def linear_score(
    features: Iterable[str], weights: Sequence[float], intercept: float
) -> Column:
    """Express a fitted linear model as column arithmetic, which uses codegen and avoids vectors."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(intercept))
