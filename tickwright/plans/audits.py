"""Data quality checks for the topic, the archives and the summary table."""

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas
from tickwright.operators.bar_audits import (
    missing_minutes,
    find_outages,
    reconcile_bars,
)
from tickwright.operators.bars import flatten_window
from tickwright.operators.lateness import late_ticks, compute_lateness_costs
from tickwright.operators.message_audits import (
    find_hot_keys,
    count_field_usage,
    compute_ingest_lag,
    find_offset_gaps,
)
from tickwright.operators.tick_audits import (
    estimate_archive_coverage,
    find_symbol_variants,
    compute_duplicate_volumes,
    find_price_outliers,
    estimate_volume_quantiles,
)
from tickwright.operators.ticks import decode_messages
from tickwright.sources.dataset import read_table


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types received each day, and whether the live job reads them."""
    return count_field_usage(read_table(spark, data_dir, "tick_messages"))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition, which a stream silently skips."""
    return find_offset_gaps(read_table(spark, data_dir, "tick_messages"))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late ticks that a run with one-minute triggers would archive but drop from its bars."""
    return late_ticks(read_table(spark, data_dir, "tick_messages"))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped ticks and affected bars for each of six watermark delays."""
    return compute_lateness_costs(read_table(spark, data_dir, "tick_messages"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick ingestion lag per topic partition and hour."""
    return compute_ingest_lag(read_table(spark, data_dir, "tick_messages"))


def heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 2% of an hour's messages."""
    return find_hot_keys(read_table(spark, data_dir, "tick_messages"))


def resent_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars inflated by duplicate messages, with the excess tick count and volume."""
    messages = read_table(spark, data_dir, "tick_messages")
    return compute_duplicate_volumes(decode_messages(messages, schemas.QUOTE_PAYLOAD))


def symbol_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived symbols that are spelling variants of a more frequent symbol."""
    return find_symbol_variants(read_table(spark, data_dir, "tick_archive"))


def bad_price_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived ticks that deviate more than 20% from their minute's median price."""
    return find_price_outliers(read_table(spark, data_dir, "tick_archive"))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick volume quantiles per symbol and trading day."""
    return estimate_volume_quantiles(read_table(spark, data_dir, "tick_archive"))


def approx_archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and bar counts per archived day and for the whole archive."""
    return estimate_archive_coverage(read_table(spark, data_dir, "tick_archive"))


def reconcile_bar_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bar archive with the summary table by day and symbol."""
    archived_bars = flatten_window(read_table(spark, data_dir, "bar_archive"))
    return reconcile_bars(archived_bars, read_table(spark, data_dir, "stock_summary"))


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's stored bars during trading hours."""
    return missing_minutes(read_table(spark, data_dir, "stock_summary"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals during trading hours with no stored bars for any symbol."""
    return find_outages(read_table(spark, data_dir, "stock_summary"))
