"""Multivariate anomaly scoring of bars by range, return and volume."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    cbrt,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickwright.functions.measures import clamp, price_range, relative_change
from tickwright.models.features import linear_score
from tickwright.operators.alerts import (
    DEFAULT_RULES,
    AlertRules,
    is_high_volume,
    is_price_jump,
)
from tickwright.operators.bars import BAR_KEY
from tickwright.operators.joins import join_lookup
from tickwright.operators.market import lag_one_minute
from tickwright.operators.ordered import trailing_frame, with_bounded_window
from tickwright.sources.scratch import materialize

_MEASURES = ("range", "return", "volume")
_Z_SCORES = tuple(f"{measure}_z" for measure in _MEASURES)
# The median, and the quantiles one standard deviation either side of it in a normal distribution.
_QUANTILES = (0.1587, 0.5, 0.8413)
_QUANTILE_ACCURACY = 200
# Z-scores are clipped to this magnitude to limit each bar's influence on the covariance.
_Z_SCORE_CLIP = 3.0
# Added to each variance to keep the covariance invertible even if measures are collinear.
_RIDGE = 0.05


def score_anomalies(
    bars: DataFrame,
    min_score: float = 5.0,
    min_bars: int = 30,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Score every distinct bar by its Mahalanobis distance from its symbol's baseline.

    Baselines use quantiles so they are robust to anomalies. A symbol with fewer than ``min_bars``
    values of a measure falls back to the market baseline. The covariance of the three measures is
    estimated market-wide. The result includes each measure's z-score, the most extreme measure as
    ``main_cause``, and an ``alerted`` flag for bars that triggered a fixed rule.

    A mid-minute jump is split between that bar's mean price and the next bar's. So when the
    previous bar raised a jump alert or had an unusually wide range (``follows_jump``), the return
    counts only the move beyond the previous bar's price range.
    """
    measures_df = materialize(_compute_measures(bars, rules), "measures")
    prev_range = col("earlier_range")
    was_wide = _z_score("range", cbrt(prev_range)) > _Z_SCORE_CLIP
    follows_jump = was_wide | (prev_range > rules.jump_threshold)
    standardized = (
        join_lookup(
            measures_df, _compute_baseline_quantiles(measures_df, min_bars), ["symbol"]
        )
        .withColumn("follows_jump", follows_jump.eqNullSafe(True))
        .withColumn(
            "return", when(follows_jump, col("new_return")).otherwise(col("return"))
        )
        .withColumns(
            {f"{measure}_z": _z_score(measure, col(measure)) for measure in _MEASURES}
        )
    )
    whitened = [
        linear_score(_Z_SCORES, row, 0.0)
        for row in _compute_whitening_matrix(standardized)
    ]
    causes = [
        struct(F.abs(f"{measure}_z").alias("size"), lit(measure).alias("name"))
        for measure in _MEASURES
    ]
    return standardized.select(
        *BAR_KEY,
        *_Z_SCORES,
        sqrt(sum(component * component for component in whitened)).alias(
            "anomaly_score"
        ),
        greatest(*causes)["name"].alias("main_cause"),
        "alerted",
        "follows_jump",
    ).withColumn("is_anomaly", col("anomaly_score") > min_score)


def _compute_measures(bars: DataFrame, rules: AlertRules) -> DataFrame:
    """Compute the three measures, transformed to be roughly normal and defined for any sign."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier_price": lag_one_minute("avg_price", window),
            "earlier_high": lag_one_minute("high_price", window),
            "earlier_low": lag_one_minute("low_price", window),
            "baseline_volume": avg("total_volume").over(
                trailing_frame(window, rules.baseline_span)
            ),
        }

    alerted = is_price_jump(rules.jump_threshold) | is_high_volume(rules.volume_factor)
    windowed = with_bounded_window(
        bars,
        ["symbol"],
        "window_start",
        build_window_columns,
        behind=rules.baseline_span,
    )
    clamped_price = least(greatest("avg_price", "earlier_low"), "earlier_high")
    return windowed.select(
        *BAR_KEY,
        cbrt(price_range()).alias("range"),
        (try_divide("avg_price", "earlier_price") - 1).alias("return"),
        relative_change(clamped_price, col("avg_price")).alias("new_return"),
        relative_change(col("earlier_low"), col("earlier_high")).alias("earlier_range"),
        asinh("total_volume").alias("volume"),
        coalesce(alerted, lit(False)).alias("alerted"),
    )


def _compute_baseline_quantiles(measures_df: DataFrame, min_bars: int) -> DataFrame:
    """Compute per-symbol quantiles, using market-wide ones for sparse or zero-spread measures."""
    quantile_exprs = {
        measure: percentile_approx(measure, list(_QUANTILES), _QUANTILE_ACCURACY)
        for measure in _MEASURES
    }
    market_quantiles = measures_df.agg(*quantile_exprs.values()).first()
    baselines = [
        when((count(measure) >= min_bars) & (quantiles[2] > quantiles[0]), quantiles)
        .otherwise(lit(fallback))
        .alias(f"{measure}_norm")
        for (measure, quantiles), fallback in zip(
            quantile_exprs.items(), market_quantiles, strict=True
        )
    ]
    return measures_df.groupBy("symbol").agg(*baselines)


def _z_score(measure: str, value: Column) -> Column:
    """Return the robust z-score, or zero if the value is null or the baseline has no spread."""
    baseline = col(f"{measure}_norm")
    return coalesce(
        try_divide(value - baseline[1], (baseline[2] - baseline[0]) / 2), lit(0.0)
    )


def _compute_whitening_matrix(standardized: DataFrame) -> np.ndarray:
    """Compute the matrix that decorrelates the z-scores and scales them to unit variance."""
    clipped = [clamp(col(name), -_Z_SCORE_CLIP, _Z_SCORE_CLIP) for name in _Z_SCORES]
    index_pairs = list(combinations_with_replacement(range(len(clipped)), 2))
    moments = standardized.agg(
        *(avg(clipped[i] * clipped[j]) for i, j in index_pairs)
    ).first()
    covariance = np.zeros((len(clipped), len(clipped)))
    for (i, j), moment in zip(index_pairs, moments, strict=True):
        covariance[i, j] = covariance[j, i] = moment or 0.0
    return np.linalg.inv(np.linalg.cholesky(covariance + _RIDGE * np.eye(len(clipped))))
