"""Early-warning model for the probability of a price-jump alert in a symbol's next minute."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, lag, lit, rint

from tickwright.functions.clock import MINUTE
from tickwright.functions.measures import clamp, price_range
from tickwright.models.features import (
    assemble_features,
    is_training,
    linear_score,
    log_volume,
    with_leave_one_out_mean,
)
from tickwright.operators.alerts import JUMP_THRESHOLD, VOLUME_FACTOR, is_price_jump
from tickwright.operators.bars import BAR_KEY
from tickwright.operators.baselines import BASELINE_SPAN
from tickwright.operators.market import lag_one_minute
from tickwright.operators.ordered import (
    long_trailing_mean,
    trailing_frame,
    with_bounded_window,
)
from tickwright.sources.scratch import materialize

# Maps each feature to its quantization step.
_FEATURES = {
    "last_surge": 0.25,
    "peak_surge": 0.25,
    "recent_surges": 1.0,
    "recent_jumps": 1.0,
    "longer_range": 0.01,
}
_LONG_LOOKBACK = 30 * MINUTE
# Volumes are clipped to within a factor of e**3 (about 20) of the baseline.
_MAX_SURGE = 3.0


@dataclass(frozen=True)
class JumpRiskResult:
    """Predicted probabilities for the holdout period, and their area under the ROC curve.

    ``area_under_roc`` is ``None`` unless that period contains both classes.
    """

    predictions: DataFrame
    area_under_roc: float | None


def forecast_jumps(
    bars: DataFrame, cutoff: datetime, threshold: float = JUMP_THRESHOLD
) -> JumpRiskResult:
    """Train on distinct bars before ``cutoff``, and score later bars that directly follow another.

    The model is a logistic regression on features known before the minute starts: the symbol's
    volume relative to its baseline, its jump frequency, and its price range. Classes are not
    rebalanced, so the probabilities reflect the true base rate of jumps.

    Features are quantized and identical examples are aggregated into counts. Fitting and
    evaluation, which take many passes, then run on a table whose size is independent of bar count.
    """
    examples = materialize(_build_examples(bars, cutoff, threshold), "examples")
    example_counts = examples.groupBy(
        is_training(cutoff).alias("trains"), "jumped", *_FEATURES
    ).count()
    weighted_examples = materialize(example_counts, "cells")
    class_totals = weighted_examples.groupBy("trains", "jumped").sum("count").collect()
    counts = {(is_train, jumped): count for is_train, jumped, count in class_totals}
    n_positive = counts.get((True, True), 0)
    n_negative = counts.get((True, False), 0)
    if n_positive and n_negative:
        probability = _fit(weighted_examples.filter("trains"))
    else:
        probability = lit((n_positive + 1) / (n_positive + n_negative + 2))
    predictions = examples.filter(~is_training(cutoff)).select(
        *BAR_KEY, "jumped", probability.alias("jump_probability")
    )
    if (False, True) in counts and (False, False) in counts:
        return JumpRiskResult(
            predictions,
            _area_under_roc(weighted_examples.filter("NOT trains"), probability),
        )
    return JumpRiskResult(predictions, None)


def _build_examples(bars: DataFrame, cutoff: datetime, threshold: float) -> DataFrame:
    measures_df = bars.select(
        *BAR_KEY,
        log_volume().alias("level"),
        clamp(price_range() / threshold, 0.0, 1.0).alias("range"),
        coalesce(is_price_jump(threshold), lit(False)).alias("jumped"),
    )
    surge_df = with_leave_one_out_mean(
        measures_df, ["symbol"], "level", cutoff, "usual_level"
    ).withColumn(
        "surge", clamp(col("level") - col("usual_level"), -_MAX_SURGE, _MAX_SURGE)
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        recent = trailing_frame(window, BASELINE_SPAN)
        return {
            "follows_a_bar": lag_one_minute("jumped", window).isNotNull(),
            "last_surge": lag("surge").over(window),
            "peak_surge": F.max("surge").over(recent),
            "recent_surges": count_if(col("surge") > math.log(VOLUME_FACTOR)).over(
                recent
            ),
            "recent_jumps": count_if("jumped").over(recent),
            "longer_range": long_trailing_mean(col("range"), window, _LONG_LOOKBACK),
        }

    quantized = [
        (rint(col(name) / step) * step).alias(name) for name, step in _FEATURES.items()
    ]
    return (
        with_bounded_window(
            surge_df,
            ["symbol"],
            "window_start",
            build_window_columns,
            behind=_LONG_LOOKBACK,
        )
        .filter("follows_a_bar")
        .select(*BAR_KEY, "jumped", *quantized)
        .fillna(0.0, list(_FEATURES))
    )


def _fit(train_df: DataFrame) -> Column:
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=50, tol=1e-5
    )
    model = regression.fit(assemble_features(train_df, _FEATURES, col("jumped")))
    return 1 / (
        1 + exp(-linear_score(_FEATURES, model.coefficients.toArray(), model.intercept))
    )


def _area_under_roc(holdout_df: DataFrame, probability: Column) -> float:
    scored = holdout_df.withColumns(
        {"score": probability, "label": col("jumped").cast("double")}
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count"
    )
    return evaluator.evaluate(scored)
