"""Forecast bar volume from each symbol's history."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expm1, lag, log1p

from tickwright.functions.clock import MINUTE, floor_div, utc_minute_of_day
from tickwright.functions.measures import clamp
from tickwright.models.features import (
    assemble_features,
    is_training,
    linear_score,
    log_volume,
    with_leave_one_out_mean,
)
from tickwright.operators.bars import BAR_KEY
from tickwright.operators.baselines import BASELINE_SPAN
from tickwright.operators.ordered import (
    long_trailing_mean,
    trailing_frame,
    with_bounded_window,
)
from tickwright.sources.scratch import materialize

_FEATURES = ("last_level", "recent_level", "longer_level", "usual_level")
_LONG_LOOKBACK = 30 * MINUTE
_SLOT_MINUTES = 30
# Natural log of the largest volume a bar can store.
_MAX_LOG_VOLUME = 43.0


@dataclass(frozen=True)
class VolumeForecast:
    """Predictions for the held-out period, and mean absolute errors in ``ln(1 + volume)``."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def forecast_volumes(volumes: DataFrame, cutoff: datetime) -> VolumeForecast:
    """Train on bars before ``cutoff`` and predict the remaining bars that have a baseline.

    The model is a linear regression on log volumes, so a single block trade does not skew the
    forecast as it does the arithmetic mean. Features are the log volume of the symbol's previous
    bar, its 5- and 30-minute trailing means, and its mean for that half-hour of the day.
    """
    examples = materialize(_build_examples(volumes, cutoff), "examples")
    predicted = expm1(
        clamp(_fit(examples.filter(is_training(cutoff))), 0.0, _MAX_LOG_VOLUME)
    )
    predictions = examples.filter(~is_training(cutoff)).select(
        *BAR_KEY, "total_volume", "baseline_volume", predicted.alias("predicted_volume")
    )
    mae_exprs = [
        avg(F.abs(log1p(estimate_col) - log_volume()))
        for estimate_col in ("predicted_volume", "baseline_volume")
    ]
    return VolumeForecast(predictions, *predictions.agg(*mae_exprs).first())


def _build_examples(volumes: DataFrame, cutoff: datetime) -> DataFrame:
    bars = volumes.filter(col("total_volume") >= 0).withColumns(
        {
            "level": log_volume(),
            "slot": floor_div(utc_minute_of_day("window_start"), _SLOT_MINUTES),
        }
    )

    def build_features(window: WindowSpec) -> dict[str, Column]:
        baseline_window = trailing_frame(window, BASELINE_SPAN)
        return {
            "baseline_volume": avg("total_volume").over(baseline_window),
            "last_level": lag("level").over(window),
            "recent_level": avg("level").over(baseline_window),
            "longer_level": long_trailing_mean(col("level"), window, _LONG_LOOKBACK),
        }

    with_slot_mean = with_leave_one_out_mean(
        bars, ["symbol", "slot"], "level", cutoff, "usual_level"
    )
    return (
        with_bounded_window(
            with_slot_mean,
            ["symbol"],
            "window_start",
            build_features,
            behind=_LONG_LOOKBACK,
        )
        .filter(col("baseline_volume").isNotNull())
        .withColumn("usual_level", coalesce("usual_level", "longer_level"))
        .select(*BAR_KEY, "total_volume", "baseline_volume", *_FEATURES)
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return predicted log volume, or the 30-minute mean if there is no data."""
    if train_df.isEmpty():
        return col("longer_level")
    regression = LinearRegression(solver="normal", regParam=1e-3)
    model = regression.fit(assemble_features(train_df, _FEATURES, log_volume()))
    return linear_score(_FEATURES, model.coefficients.toArray(), model.intercept)
