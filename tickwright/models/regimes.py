"""Detect calm and turbulent volatility regimes for each symbol.

Each symbol follows a Markov switching model (Hamilton, 1989) with two persistent hidden states and
log-normal bar ranges in each. In either state, a bar may also be an isolated outlier. A symbol
whose wide-range bars do not cluster in time has no turbulent state.

One model is fitted per symbol over its full history, using a pairwise likelihood on counts of
binned log ranges at a fixed lag. Spark computes the counts, so each task holds only a small table
regardless of history length. Bars are then labelled one day at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    inline,
    lag,
    lead,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickwright.functions.clock import DAY, period_index
from tickwright.functions.measures import price_range
from tickwright.operators.alerts import JUMP_THRESHOLD
from tickwright.operators.joins import null_safe_join
from tickwright.sources.scratch import materialize

_MODEL_PARAMS = ("calm", "turbulent", "spread", "share", "memory")
_BINS_PER_UNIT = 8
_LAG = 4
# Fraction of a state's excess probability remaining after one bar; regimes average 10+ bars.
_PERSISTENCE_BOUNDS = (0.9, 0.999)
# Log-range density of outlier bars that fit neither state, such as jumps or single-trade bars.
_OUTLIER_DENSITY = 0.003
# Cap on a single bar's likelihood ratio, so that a regime change requires several bars.
_MAX_EVIDENCE = 8.0
_MIN_SPREAD = 0.1
_TOLERANCE = 1e-5
_DAYS_PER_BATCH = 1000


def label_regimes(
    bars: DataFrame, min_range_ratio: float = 2.0, threshold_multiple: float = 5.0
) -> DataFrame:
    """Label each deduplicated bar ``"calm"`` or ``"turbulent"`` and set its jump threshold.

    ``regime`` and ``turbulence`` (the probability of the turbulent state) are inferred from earlier
    bars on the same day and the symbol's previous day. ``jump_threshold`` is ``threshold_multiple``
    times that regime's typical range, and ``is_jump`` flags bars whose range exceeds it.
    ``hindsight_regime`` is the smoothed estimate, which also uses the current and later bars.

    ``calm_range`` and ``turbulent_range`` differ by a factor of at least ``min_range_ratio``, and
    ``phase_bars`` is the mean duration of a turbulent regime. The last two are null for
    single-regime symbols. Symbols with too few bars to fit a model use the fixed threshold.
    """
    bar = struct(
        "window_start", when(col("low_price") > 0, price_range()).alias("range")
    )
    by_day = bars.groupBy("symbol", period_index("window_start", DAY).alias("day"))
    daily = materialize(
        by_day.agg(sort_array(collect_list(bar)).alias("bars")), "ranges"
    )
    daily = daily.withColumn("widths", transform("bars.range", lambda x: log(x)))

    def fit_symbol(pairs: pa.Table) -> pa.Table:
        return _fit(pairs, min_range_ratio)

    model_schema = ", ".join(
        ["symbol string", *(f"{name} double" for name in _MODEL_PARAMS)]
    )
    models = (
        _count_bin_pairs(daily).groupBy("symbol").applyInArrow(fit_symbol, model_schema)
    )
    window = Window.partitionBy("symbol").orderBy("day")
    prev_day, next_day = (
        coalesce(fn("widths").over(window), array()) for fn in (lag, lead)
    )
    context = {
        "lead_in": size(prev_day),
        "widths": concat(prev_day, "widths", next_day),
    }
    sequences = null_safe_join(
        daily.withColumns(context), models, ["symbol"], "left"
    ).withColumns(
        dict.fromkeys(["foreseen", "hindsight"], lit(None).cast("array<double>"))
    )
    current_day_probs = (
        F.slice(name, col("lead_in") + 1, size("bars")).alias(name)
        for name in ("foreseen", "hindsight")
    )
    inferred = sequences.mapInArrow(
        _infer_regime_probabilities, sequences.schema
    ).select("symbol", *_MODEL_PARAMS, inline(arrays_zip("bars", *current_day_probs)))

    def to_regime_label(prob_col: str) -> Column:
        return when(col(prob_col) > 0.5, "turbulent").otherwise("calm")

    typical_range = exp(
        when(col("foreseen") > 0.5, col("turbulent")).otherwise(col("calm"))
    )
    threshold = coalesce(typical_range * threshold_multiple, lit(JUMP_THRESHOLD))
    return inferred.select(
        "symbol",
        "bars.window_start",
        col("bars.range").alias("price_range"),
        to_regime_label("foreseen").alias("regime"),
        col("foreseen").alias("turbulence"),
        threshold.alias("jump_threshold"),
        coalesce(col("bars.range") > threshold, lit(False)).alias("is_jump"),
        to_regime_label("hindsight").alias("hindsight_regime"),
        exp("calm").alias("calm_range"),
        exp("turbulent").alias("turbulent_range"),
        (1 / ((1 - col("share")) * (1 - col("memory")))).alias("phase_bars"),
    )


def _count_bin_pairs(daily: DataFrame) -> DataFrame:
    """Count each symbol's (``first``, ``second``) pairs of log-range bins ``_LAG`` bars apart."""
    bins = transform(
        "widths", lambda log_range: F.round(log_range * _BINS_PER_UNIT).cast("int")
    )
    pairs = arrays_zip(
        bins.alias("first"), F.slice(bins, _LAG + 1, size(bins)).alias("second")
    )
    valid_pairs = daily.select("symbol", inline(pairs)).dropna(
        subset=["first", "second"]
    )
    return valid_pairs.groupBy("symbol", "first", "second").count()


def _emission_density(
    log_ranges: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    normal_pdf = np.exp(-0.5 * ((log_ranges - mean) / std) ** 2) / (
        std * np.sqrt(2 * np.pi)
    )
    return normal_pdf + _OUTLIER_DENSITY


def _fit(pairs: pa.Table, min_range_ratio: float) -> pa.Table:
    """Fit one symbol's model by expectation maximization, iterating until convergence."""
    pairs = pairs.sort_by([("first", "ascending"), ("second", "ascending")])
    counts = pairs["count"].to_numpy()
    # Axes: (position in pair, state, bin pair).
    log_ranges = np.stack([pairs["first"], pairs["second"]])[:, None] / _BINS_PER_UNIT
    quantile_idx = np.searchsorted(
        counts.cumsum(), counts.sum() * np.array([0.2, 0.5, 0.95])
    )
    (low, median, high), min_gap = log_ranges[0, 0, quantile_idx], np.log(
        min_range_ratio
    )

    params = np.array([low, max(high, low + min_gap), 0.5, 0.2, 0.97])
    delta = 1.0
    while delta > _TOLERANCE:
        means, (std, prior, persistence) = params[:2], params[2:]
        priors = np.array([1 - prior, prior])
        lag_corr = persistence**_LAG
        pair_priors = lag_corr * np.diag(priors) + (1 - lag_corr) * np.outer(
            priors, priors
        )
        density = _emission_density(log_ranges, means[:, None], std)
        joint = pair_priors[:, :, None] * density[0][:, None] * density[1][None]
        likelihood = joint.sum(axis=(0, 1))
        joint *= counts / likelihood

        state_counts = np.stack([joint.sum(axis=1), joint.sum(axis=0)])
        inlier_counts = state_counts * (1 - _OUTLIER_DENSITY / density)
        weights = inlier_counts.sum(axis=(0, 2)) + 1
        means = ((inlier_counts * log_ranges).sum(axis=(0, 2)) + means) / weights
        gap_shortfall = max(0, min_gap - (means[1] - means[0]))
        means += gap_shortfall * np.array([-weights[1], weights[0]]) / weights.sum()
        std = np.sqrt(
            (inlier_counts * (log_ranges - means[:, None]) ** 2).sum() / weights.sum()
        )
        transitions = joint.sum(axis=2) + np.eye(2)
        switch_rate = (transitions[0, 1] + transitions[1, 0]) / transitions.sum()
        prior = transitions[1, 1] / transitions.sum() + switch_rate / 2
        persistence = max(0, 1 - switch_rate / (2 * prior * (1 - prior))) ** (1 / _LAG)
        std = max(std, _MIN_SPREAD)
        persistence = np.clip(persistence, *_PERSISTENCE_BOUNDS)
        new_params = np.array([*means, std, prior, persistence])
        params, delta = new_params, np.abs(new_params - params).max()

    # Keep two regimes only if they fit clearly better than treating the bars as independent.
    log_lik_ratio = counts @ np.log(likelihood / (priors @ density).prod(axis=0))
    model = (
        params
        if log_lik_ratio > 2 * np.log(2 + counts.sum())
        else [median, None, None, None, None]
    )
    columns = [pa.array([value], pa.float64()) for value in model]
    return pa.table([pairs["symbol"][:1], *columns], names=["symbol", *_MODEL_PARAMS])


def _infer_regime_probabilities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each bar's predicted and smoothed turbulence probabilities (forward-backward).

    A two-state Markov chain is reversible, so the backward pass reuses the forward pass.
    """
    chunks = (
        b[i : i + _DAYS_PER_BATCH]
        for b in batches
        for i in range(0, len(b), _DAYS_PER_BATCH)
    )
    for chunk in chunks:
        lengths = chunk["widths"].value_lengths().to_numpy()
        log_ranges = chunk["widths"].flatten().to_numpy(zero_copy_only=False)
        calm_mean, turbulent_mean, std, prior, persistence = (
            np.repeat(chunk[name].to_numpy(zero_copy_only=False), lengths)
            for name in _MODEL_PARAMS
        )
        lik_ratio = _emission_density(
            log_ranges, turbulent_mean, std
        ) / _emission_density(log_ranges, calm_mean, std)
        lik_ratio = np.nan_to_num(lik_ratio, nan=1).clip(
            1 / _MAX_EVIDENCE, _MAX_EVIDENCE
        )
        forward_odds = _run_forward_pass(lengths, lik_ratio, prior, persistence)
        backward_odds = _run_forward_pass(
            lengths[::-1], lik_ratio[::-1], prior[::-1], persistence[::-1]
        )[::-1]
        smoothed_odds = forward_odds * lik_ratio * backward_odds * (1 - prior) / prior

        columns = dict(zip(chunk.schema.names, chunk.columns, strict=True))
        offsets = pa.array(np.r_[0, lengths.cumsum()], pa.int32())
        for name, odds in {
            "foreseen": forward_odds,
            "hindsight": smoothed_odds,
        }.items():
            columns[name] = pa.ListArray.from_arrays(
                offsets, np.nan_to_num(odds / (1 + odds))
            )
        yield pa.record_batch(columns)


def _run_forward_pass(
    lengths: np.ndarray,
    lik_ratio: np.ndarray,
    prior: np.ndarray,
    persistence: np.ndarray,
) -> np.ndarray:
    """Return each bar's odds of turbulence given earlier bars, vectorized across sequences."""
    probs = prior.copy()
    offsets = lengths.cumsum() - lengths
    for step in range(1, lengths.max()):
        idx = offsets[lengths > step] + step
        unnormalized = probs[idx - 1] * lik_ratio[idx - 1]
        posterior = unnormalized / (unnormalized + 1 - probs[idx - 1])
        probs[idx] += persistence[idx] * (posterior - prior[idx])
    return probs / (1 - probs)
