"""Baseline, forecasting and clustering models fitted to the summary table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickwright.models.anomalies import score_anomalies
from tickwright.models.clipping import compute_sigma_clipped_baseline
from tickwright.models.jump_risk import forecast_jumps
from tickwright.models.profiles import cluster_profiles, build_volume_profiles
from tickwright.models.regimes import label_regimes
from tickwright.models.seasonality import estimate_expected_volumes
from tickwright.models.smoothing import compute_ewma_baseline
from tickwright.models.volume_forecast import forecast_volumes
from tickwright.operators.bars import get_bars_with_symbol, volume_series
from tickwright.sources.console import report
from tickwright.sources.dataset import read_table

# Default train/test split: forecasts are trained on bars before this timestamp.
TRAINING_CUTOFF = datetime(2025, 7, 14, tzinfo=UTC)


def smoothed_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with an EWMA volume baseline that carries across gaps and sessions."""
    return compute_ewma_baseline(_read_volume_series(spark, data_dir))


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline minute volume, sigma-clipping until no outliers remain."""
    return compute_sigma_clipped_baseline(_read_volume_series(spark, data_dir))


def seasonal_volume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bar's expected volume from its symbol's volume level and the time of day."""
    return estimate_expected_volumes(_read_volume_series(spark, data_dir))


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast volumes from ``cutoff`` on and print the MAE of the model and five-minute mean."""
    forecast = forecast_volumes(_read_volume_series(spark, data_dir), cutoff)
    report(
        "Held-out mean absolute error in ln(1 + volume)",
        model=forecast.model_error,
        baseline=forecast.baseline_error,
    )
    return forecast.predictions


def price_jump_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each minute's price-jump probability from ``cutoff`` on and print the ROC AUC."""
    risk = forecast_jumps(_read_bars(spark, data_dir), cutoff)
    report("Held-out ranking of price jumps", area_under_roc=risk.area_under_roc)
    return risk.predictions


def volume_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday volume profile."""
    return cluster_profiles(build_volume_profiles(_read_volume_series(spark, data_dir)))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bars for range, return and volume anomalies, and flag those that trigger an alert."""
    return score_anomalies(_read_bars(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar's regime as calm or turbulent, with a regime-specific price-jump threshold."""
    return label_regimes(_read_bars(spark, data_dir))


def history_volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regimes and thresholds for historical bars moved out of the summary table."""
    return label_regimes(
        get_bars_with_symbol(read_table(spark, data_dir, "bar_history"))
    )


def _read_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_series(read_table(spark, data_dir, "stock_summary"))


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_bars_with_symbol(read_table(spark, data_dir, "stock_summary"))
