"""Tests for models using brute-force references, held-out data and series with injected events."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import at, bar, make_df, make_tick
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tickwright import schemas
from tickwright.functions.clock import DAY, HOUR, shift_timestamp
from tickwright.models.anomalies import score_anomalies
from tickwright.models.clipping import compute_sigma_clipped_baseline
from tickwright.models.jump_risk import forecast_jumps
from tickwright.models.profiles import cluster_profiles, build_volume_profiles
from tickwright.models.regimes import label_regimes
from tickwright.models.seasonality import estimate_expected_volumes
from tickwright.models.smoothing import compute_ewma_baseline
from tickwright.models.volume_forecast import forecast_volumes
from tickwright.operators.bars import (
    BAR_KEY,
    build_bars,
    get_bars_with_symbol,
    volume_series,
)
from tickwright.plans import modelling
from tickwright.plans.modelling import TRAINING_CUTOFF
from tickwright.plans.shared_sql import (
    BARS_WITH_SYMBOL,
    PRICE_RANGE,
    VOLUME_SERIES,
    with_baseline_sql,
)
from tickwright.sources.dataset import read_table

HOLDOUT_PREDICATE = f"bar.window_start >= TIMESTAMPTZ '{TRAINING_CUTOFF}'"


def make_volumes_df(spark, series: dict[str, list[int]], minutes_apart: int = 1):
    rows = [
        (symbol, at(i * minutes_apart), volume)
        for symbol, volumes in series.items()
        for i, volume in enumerate(volumes)
    ]
    return make_df(
        spark, "symbol string, window_start timestamp, total_volume long", rows
    )


@pytest.mark.parametrize(
    ("weight", "minutes_apart"), [(1 / 3, 1), (0.01, 7), (0.99, 1)]
)
def test_ewma_baseline_matches_recurrence(spark, weight, minutes_apart):
    volumes = np.random.default_rng(5).integers(1, 2**62, 3000).tolist()
    levels = pd.Series(volumes).ewm(alpha=weight, adjust=False).mean().tolist()
    smoothed_df = compute_ewma_baseline(
        make_volumes_df(spark, {"A": volumes}, minutes_apart), weight
    )
    expected = [
        (at(n * minutes_apart), level) for n, level in enumerate([None, *levels[:-1]])
    ]
    assert_rows(smoothed_df.select("window_start", "baseline_volume"), expected)


def test_sigma_clipping_is_exact_across_multiple_passes(spark):
    series = {
        "HEAVY": (np.random.default_rng(6).standard_cauchy(200) * 1000)
        .astype(int)
        .tolist(),
        "ON_THE_BOUND": [0] * 9 + [10],
        "TIED": [1, 2] * 150 + [500] * 20,
        "HUGE": [2**62 + 2**40 * i for i in range(20)] + [0],
        "SINGLE": [7],
    }
    expected = []
    for symbol, volumes in series.items():
        inliers = np.array(volumes, float)
        while (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any():
            inliers = inliers[~is_outlier]
        expected.append(
            (symbol, len(volumes), len(inliers), inliers.mean(), inliers.std())
        )
    assert_rows(
        compute_sigma_clipped_baseline(make_volumes_df(spark, series), extremes=8),
        expected,
    )


def test_seasonal_fit_matches_ordinary_least_squares(spark, awkward_data):
    result_df = modelling.seasonal_volume_fit(spark, awkward_data)
    expected_sql = f"FROM {VOLUME_SERIES} WHERE total_volume > 0"
    assert_matches_sql(result_df.drop("expected_volume"), expected_sql, awkward_data)
    bars_pdf = result_df.toArrow().to_pandas()
    dummies_pdf = pd.get_dummies(
        bars_pdf.assign(minute=bars_pdf.window_start.dt.time)[["symbol", "minute"]]
    )
    design_matrix = dummies_pdf.to_numpy(float)
    fitted = (
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(bars_pdf.total_volume))[0]
    )
    np.testing.assert_allclose(bars_pdf.expected_volume, np.exp(fitted), rtol=1e-8)


def test_seasonal_fit_handles_symbols_with_disjoint_minutes(spark):
    bars = [
        bar("A", 0, 10),
        bar("A", 1440, 1000),
        bar("B", 5, 7),
        bar("B", 6, 9),
        bar("C", 9, 3),
    ]
    fitted_df = estimate_expected_volumes(
        volume_series(make_df(spark, schemas.BAR, bars))
    )
    expected = [(10, 100.0), (1000, 100.0), (7, 7.0), (9, 9.0), (3, 3.0)]
    assert_rows(fitted_df.select("total_volume", "expected_volume"), expected)


def test_volume_forecast_outperforms_trailing_mean_on_holdout(
    spark, large_market_data, capsys
):
    result_df = modelling.volume_forecast(spark, large_market_data)
    expected_sql = f"""
        WITH bars AS (FROM {VOLUME_SERIES} WHERE total_volume >= 0)
        FROM {with_baseline_sql("bars", "bars")} AS bar
        WHERE {HOLDOUT_PREDICATE} AND baseline_volume IS NOT NULL"""
    assert_matches_sql(
        result_df.drop("predicted_volume"), expected_sql, large_market_data
    )
    log_volumes_pdf = np.log1p(result_df.drop(*BAR_KEY).toPandas())
    mae = (
        log_volumes_pdf.sub(log_volumes_pdf.total_volume, axis=0)
        .abs()
        .mean(skipna=False)
    )
    assert mae.predicted_volume < 0.97 * mae.baseline_volume
    assert f"model {mae.predicted_volume:.4f}" in capsys.readouterr().out


def test_jump_risk_meets_holdout_auc_and_preserves_base_rate(
    spark, large_market_data, capsys
):
    result_df = modelling.price_jump_risk(spark, large_market_data)
    expected_sql = f"""
        WITH bars AS {BARS_WITH_SYMBOL}
        SELECT symbol, window_start, coalesce({PRICE_RANGE} > 0.05, false) AS jumped
        FROM bars AS bar SEMI JOIN bars AS earlier ON earlier.symbol = bar.symbol
            AND earlier.window_start = bar.window_start - INTERVAL 1 MINUTE
        WHERE {HOLDOUT_PREDICATE}"""
    assert_matches_sql(
        result_df.drop("jump_probability"), expected_sql, large_market_data
    )
    scores_pdf = result_df.drop(*BAR_KEY).toPandas()
    n_positive = scores_pdf.jumped.sum()
    n_negative = (~scores_pdf.jumped).sum()
    auc = (
        scores_pdf.jump_probability.rank()[scores_pdf.jumped].mean()
        - (n_positive + 1) / 2
    ) / n_negative
    assert auc > 0.65
    assert 0.5 < scores_pdf.jump_probability.mean() / scores_pdf.jumped.mean() < 2
    assert float(capsys.readouterr().out.split()[-1]) == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(
    ("forecast", "prediction"),
    [(forecast_volumes, "predicted_volume"), (forecast_jumps, "jump_probability")],
)
def test_forecasts_have_no_lookahead_bias(spark, awkward_data, forecast, prediction):
    window_start = col("window_start")
    perturbation_start = TRAINING_CUTOFF + 3 * DAY + 2 * HOUR
    bars_df = get_bars_with_symbol(read_table(spark, awkward_data, "stock_summary"))
    scale = when(window_start >= perturbation_start, 50).otherwise(1)
    scaled_columns = {
        name: scale * bars_df[name] for name in ("total_volume", "high_price")
    }
    original_df, perturbed_df = (
        forecast(df, TRAINING_CUTOFF).predictions.where(
            window_start <= perturbation_start
        )
        for df in (bars_df, bars_df.withColumns(scaled_columns))
    )
    expected = collect_sorted_rows(original_df, *BAR_KEY, prediction)
    assert any(minute == perturbation_start for _, minute, _ in expected)
    assert_rows(perturbed_df.select(*BAR_KEY, prediction), expected)


def test_profiles_are_normalized_by_session_volume(spark):
    bars = [bar("A", minute, 1) for minute in range(30)] + [
        bar("A", 240, 10),
        bar("A", 359, 60),
    ]
    bars += [bar("A", 150, 999), bar("A", 31, -5), bar("FEW", 0)]
    profiles_df = build_volume_profiles(
        volume_series(make_df(spark, schemas.BAR, bars))
    )
    assert_rows(profiles_df, [("A", [0.3, 0.0, 0.0, 0.0, 0.0, 0.1, 0.0, 0.0, 0.6])])


def test_profiles_are_assigned_to_nearest_centroid(spark, large_market_data):
    clustered_pdf = modelling.volume_profile_clusters(
        spark, large_market_data
    ).toPandas()
    profiles = np.stack(clustered_pdf.profile)
    cluster_ids = clustered_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clustered_pdf.distance, np.choose(cluster_ids, distances.T), atol=1e-12
    )
    assert (clustered_pdf.distance <= distances.min(axis=1) + 0.01).all()


def test_few_distinct_profiles_get_one_cluster_each(spark):
    rows = [("A", [1.0, 0.0]), ("B", [1.0, 0.0]), ("C", [0.5, 0.5])]
    clustered_df = cluster_profiles(
        make_df(spark, "symbol string, profile array<double>", rows)
    )
    cluster_ids = dict(collect_sorted_rows(clustered_df, "symbol", "cluster_id"))
    assert cluster_ids["A"] == cluster_ids["B"] == 1 - cluster_ids["C"]


def test_anomaly_scores_detect_injected_outliers_missed_by_alert_rules(spark):
    rng = np.random.default_rng(7)
    volumes = rng.lognormal(9, 0.2, 600)
    price_ranges = rng.uniform(0.002, 0.004, 600)
    log_returns = rng.normal(0, 0.001, 600)
    volumes[100], price_ranges[200], log_returns[300] = 3, 0.04, 0.03
    lows = 100 * np.exp(log_returns.cumsum())
    bars = [
        bar("A", n, int(volumes[n]), low, low * (1 + price_ranges[n]))
        for n, low in enumerate(lows)
    ]
    bars += [
        bar("UNKNOWN", 0, None, None),
        bar("ZERO", 0, 8000, 0.0),
        bar("ZERO", 1, 8000, 0.0),
    ]
    scores_df = score_anomalies(make_df(spark, schemas.BAR, bars))
    assert scores_df.where(
        "anomaly_score >= 0 AND NOT isnan(anomaly_score)"
    ).count() == len(bars)
    assert_rows(
        scores_df.where("is_anomaly").select("window_start", "main_cause", "alerted"),
        [
            (at(100), "volume", False),
            (at(200), "range", False),
            (at(300), "return", False),
        ],
    )


def test_intrabar_jump_is_not_flagged_again_in_next_bar(spark):
    rng = np.random.default_rng(9)
    log_returns = rng.normal(0, 0.0005, (400, 10))
    (
        log_returns[100, 5],
        log_returns[200, 5],
        log_returns[300, 5],
        log_returns[301, 0],
    ) = (0.07, 0.04, 0.07, 0.03)
    prices = (100 * np.exp(log_returns.cumsum())).reshape(log_returns.shape)
    ticks = [
        make_tick("A", at(n), price, 100)
        for n, minute_prices in enumerate(prices)
        for price in minute_prices
    ]
    anomalies_df = score_anomalies(
        build_bars(make_df(spark, schemas.TICK, ticks))
    ).where("is_anomaly")
    assert_rows(
        anomalies_df.select("window_start", "alerted", "follows_jump"),
        [
            (at(100), True, False),
            (at(200), False, False),
            (at(300), True, False),
            (at(301), False, True),
        ],
    )


def test_few_unalerted_anomalies_are_post_jump_returns(spark, large_market_data):
    scores_pdf = modelling.bar_anomaly_scores(spark, large_market_data).toPandas()
    unalerted_pdf = scores_pdf.query("is_anomaly and not alerted")
    assert 100 < len(unalerted_pdf) < 0.01 * len(scores_pdf)
    assert len(
        unalerted_pdf.query("follows_jump and main_cause == 'return'")
    ) < 0.1 * len(unalerted_pdf)


def make_synthetic_phases(
    day_offset: int = 0,
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return bars for 40 short trading days, plus masks for turbulent phases and isolated spikes."""
    rng = np.random.default_rng(8)
    indices = np.arange(1600)
    is_turbulent = indices // 200 % 3 == 1
    is_spike = indices % 100 == 50
    price_ranges = {
        "PHASES": np.where(is_turbulent, 0.01, 0.002),
        "WILD": np.where(is_turbulent, 0.15, 0.05),
        "SPIKES": np.where(is_spike, 0.08, 0.004),
        "STEADY": np.full(len(indices), 0.01),
    }
    bars = [
        bar(
            symbol,
            (n // 40 + day_offset) * 1440 + n % 40,
            high=100 + 100 * price_range * noise,
        )
        for symbol, series in price_ranges.items()
        for n, (price_range, noise) in enumerate(
            zip(series, rng.lognormal(0, 0.3, len(series)))
        )
    ]
    return bars, is_turbulent, is_spike


def test_regimes_recover_synthetic_phases_without_false_positives(spark):
    bars, is_turbulent, is_spike = make_synthetic_phases()
    bars += [bar("ODD", 0, low=None), bar("ODD", 1, low=0.0), bar("ODD", 2, low=-1.0)]
    bars += [bar("ONE", 0), *(bar("FLAT", minute, high=101.0) for minute in range(50))]
    labelled_pdf = (
        label_regimes(make_df(spark, schemas.BAR, bars))
        .orderBy("window_start")
        .toPandas()
    )
    assert len(labelled_pdf) == len(bars) and (labelled_pdf.jump_threshold > 0).all()
    calm_pdf = labelled_pdf.query("symbol not in ('PHASES', 'WILD')")
    assert {*calm_pdf.regime, *calm_pdf.hindsight_regime} == {"calm"}
    assert (calm_pdf.query("symbol == 'SPIKES'").is_jump == is_spike).all()

    for symbol, expected_ratio in {"PHASES": 5, "WILD": 3}.items():
        symbol_pdf = labelled_pdf[labelled_pdf.symbol == symbol]
        assert (
            (symbol_pdf.hindsight_regime == "turbulent") == is_turbulent
        ).mean() > 0.99
        assert ((symbol_pdf.regime == "turbulent") == is_turbulent).mean() > 0.98
        thresholds_pdf = symbol_pdf.groupby("regime").jump_threshold.agg(["min", "max"])
        assert thresholds_pdf["min"].equals(thresholds_pdf["max"])
        ratio = thresholds_pdf["min"].turbulent / thresholds_pdf["min"].calm
        assert (
            ratio == pytest.approx(expected_ratio, rel=0.15)
            and symbol_pdf.phase_bars.min() > 100
        )


def test_regimes_are_invariant_to_date_shift(spark):
    original_df, shifted_df = (
        label_regimes(make_df(spark, schemas.BAR, make_synthetic_phases(n)[0]))
        for n in (0, 7)
    )
    assert_rows(
        shifted_df.withColumn(
            "window_start", shift_timestamp("window_start", -7 * DAY)
        ),
        collect_sorted_rows(original_df),
    )


def test_summary_is_calm_and_history_has_persistent_turbulent_phases(
    spark, large_market_data
):
    recent_df = modelling.volatility_regimes(spark, large_market_data)
    assert collect_sorted_rows(recent_df.select("regime").distinct()) == [("calm",)]

    history = modelling.history_volatility_regimes(spark, large_market_data)
    history = history.toPandas().sort_values(["symbol", "window_start"])
    is_turbulent = history.hindsight_regime == "turbulent"
    assert 0.1 < is_turbulent.mean() < 0.4
    assert is_turbulent.sum() / (is_turbulent.astype(int).diff() == 1).sum() > 20
    medians_pdf = history.groupby("regime")[["price_range", "jump_threshold"]].median()
    assert (medians_pdf.loc["turbulent"] > 2 * medians_pdf.loc["calm"]).all()
