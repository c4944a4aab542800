"""Tick audits: price outliers, symbol variants, duplicates, volume quantiles and coverage."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pandas_udf,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tickwright import schemas
from tickwright.functions.clock import floor_div
from tickwright.functions.measures import relative_change
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.alerts import JUMP_THRESHOLD
from tickwright.operators.bars import BAR_KEY, tick_count, with_window_start
from tickwright.operators.joins import null_safe_join, join_lookup
from tickwright.operators.ordered import with_running_totals
from tickwright.operators.ticks import filter_keyed_ticks
from tickwright.sources.scratch import materialize

OUTLIER_TOLERANCE = 0.2

_PRINT_COLUMNS = ("symbol", "event_time", "price", "volume")
# With only two prices, there is no way to tell which one is the outlier.
_MIN_TICKS_FOR_MEDIAN = 3
_PRICE_BANDS = 2**16
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
_REGISTER_BITS = 14


def find_price_outliers(
    ticks: DataFrame, tolerance: float = OUTLIER_TOLERANCE
) -> DataFrame:
    """Find ticks whose relative deviation from the median price exceeds ``tolerance``.

    The median is exact and computed per symbol and minute.
    """
    prints = _select_prints(ticks)
    outliers = _flag_price_outliers(
        prints, _aggregate_price_ranges(prints), tolerance
    ).where("is_stray")
    return outliers.select(*_PRINT_COLUMNS, "median_price")


def recheck_jumps_without_outliers(
    ticks: DataFrame,
    threshold: float = JUMP_THRESHOLD,
    tolerance: float = OUTLIER_TOLERANCE,
) -> DataFrame:
    """Recompute each price-jump minute's range without outliers (see :func:`find_price_outliers`).

    ``is_false`` marks false positives: jumps whose cleaned range would not have raised an alert.
    """
    prints = _select_prints(ticks)
    inlier_price = when(~col("is_stray"), col("price"))
    raw_range = relative_change(col("low"), col("high"))
    jumps = materialize(
        _aggregate_price_ranges(prints).where(raw_range > threshold), "jumps"
    )
    cleaned = (
        _flag_price_outliers(prints, jumps, tolerance)
        .groupBy(*BAR_KEY)
        .agg(
            count_if("is_stray").alias("stray_ticks"),
            relative_change(F.min(inlier_price), F.max(inlier_price)).alias(
                "clean_range"
            ),
        )
    )
    check_skipped = col("stray_ticks").isNull()
    clean_range = when(check_skipped, raw_range).otherwise(col("clean_range"))
    return jumps.join(cleaned, [*BAR_KEY], "left").select(
        *BAR_KEY,
        raw_range.alias("price_range"),
        coalesce("stray_ticks", lit(0)).alias("stray_ticks"),
        clean_range.alias("clean_range"),
        coalesce(clean_range <= threshold, lit(True)).alias("is_false"),
    )


def _select_prints(ticks: DataFrame) -> DataFrame:
    return with_window_start(
        filter_keyed_ticks(ticks)
        .where(col("price").isNotNull())
        .select(*_PRINT_COLUMNS)
    )


def _aggregate_price_ranges(prints: DataFrame) -> DataFrame:
    by_minute = prints.groupBy(*BAR_KEY)
    return by_minute.agg(
        tick_count(), F.min("price").alias("low"), F.max("price").alias("high")
    )


def _flag_price_outliers(
    prints: DataFrame, price_ranges: DataFrame, tolerance: float
) -> DataFrame:
    """Return ticks in minutes that may contain outliers, with ``median_price`` and ``is_stray``.

    A minute whose full range is within the tolerance cannot contain an outlier, so medians are
    computed only for the few remaining minutes in ``price_ranges``.
    """

    def exceeds_tolerance(deviation: Column, price: Column) -> Column:
        return (1 / tolerance) * F.abs(deviation) > F.abs(price)

    low = col("low")
    high = col("high")
    median = col("median_price")
    has_wide_range = exceeds_tolerance(high - low, low) | exceeds_tolerance(
        high - low, high
    )
    candidate_minutes = price_ranges.where(
        has_wide_range & (col("tick_count") >= _MIN_TICKS_FOR_MEDIAN)
    )
    candidate_ticks = materialize(
        join_lookup(prints, candidate_minutes, BAR_KEY), "ticks"
    )
    ticks_with_median = join_lookup(
        candidate_ticks, _compute_median_prices(candidate_ticks), BAR_KEY
    )
    return ticks_with_median.withColumn(
        "is_stray", exceeds_tolerance(col("price") - median, median)
    )


def _compute_median_prices(ticks: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative price counts, without collecting a minute's ticks."""
    price, count = col("price"), col("tick_count")
    band = floor((price - col("low")) / (col("high") - col("low")) * _PRICE_BANDS)
    price_counts = ticks.groupBy(*BAR_KEY, "tick_count", "low", "high", "price").count()
    ranked = with_running_totals(
        price_counts, BAR_KEY, "price", band, {"through": col("count")}
    )

    def price_at_rank(rank: Column) -> Column:
        return F.min(when(col("through") >= rank, price))

    median = (
        price_at_rank(floor_div(count + 1, 2)) + price_at_rank(floor_div(count + 2, 2))
    ) / 2
    return ranked.groupBy(*BAR_KEY).agg(median.alias("median_price"))


def find_symbol_variants(ticks: DataFrame) -> DataFrame:
    """Find symbols that differ from a more frequent one only in case, padding or Unicode form.

    Symbols are compared byte for byte everywhere else, so each variant gets its own bars and
    baselines. Spark cannot normalize Unicode, so a pandas UDF does it once per distinct symbol.
    """

    @pandas_udf("string")
    def normalize_symbols(symbols: pd.Series) -> pd.Series:
        return symbols.str.normalize("NFKC").str.strip().str.upper()

    variants = (
        ticks.where(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(tick_count())
        .withColumn("plain_form", normalize_symbols("symbol"))
    )
    most_frequent = F.min(struct((-col("tick_count")).alias("rarity"), "symbol"))
    canonical_symbols = variants.groupBy("plain_form").agg(
        most_frequent["symbol"].alias("usual_symbol"),
        (-most_frequent["rarity"]).alias("usual_tick_count"),
    )
    joined = null_safe_join(variants, canonical_symbols, ["plain_form"]).drop(
        "plain_form"
    )
    return joined.where(col("symbol") != col("usual_symbol"))


def compute_duplicate_volumes(quotes: DataFrame) -> DataFrame:
    """Return bars that contain duplicate ticks, with the count and volume of the duplicates."""
    occurrences = col("count")
    volume = col("volume")
    return (
        with_window_start(quotes.groupBy(*schemas.QUOTE.names).count())
        .groupBy(*BAR_KEY)
        .agg(
            F.sum(occurrences).alias("tick_count"),
            F.sum(occurrences - 1).alias("resent_ticks"),
            F.sum(occurrences * volume).alias("total_volume"),
            F.sum((occurrences - 1) * volume).alias("resent_volume"),
        )
        .where(col("resent_ticks") > 0)
    )


def estimate_volume_quantiles(
    ticks: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Estimate the p50, p95 and p99 tick volume per symbol and trading day."""
    quantiles = {"volume_p50": 0.5, "volume_p95": 0.95, "volume_p99": 0.99}
    estimates = percentile_approx(
        "volume", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_keyed_ticks(ticks)
        .where(col("volume").isNotNull())
        .groupBy("symbol", calendar.trade_date("event_time").alias("trade_date"))
        .agg(
            tick_count(),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_archive_coverage(ticks: DataFrame) -> DataFrame:
    """Estimate distinct symbols and bars per ``archive_date``, plus a total row with a null date.

    Only fixed-size sketches are shuffled, and the total is computed by merging the daily sketches.
    """
    # Hash values first because the HLL sketch would ignore an empty-string symbol.
    daily_sketches = (
        with_window_start(filter_keyed_ticks(ticks))
        .groupBy("archive_date")
        .agg(
            tick_count(),
            hll_sketch_agg(xxhash64("symbol"), _REGISTER_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _REGISTER_BITS).alias("bars"),
        )
    )
    grand_total = daily_sketches.agg(
        coalesce(F.sum("tick_count"), lit(0)).alias("tick_count"),
        hll_union_agg("symbols").alias("symbols"),
        hll_union_agg("bars").alias("bars"),
    )
    return daily_sketches.unionByName(grand_total, allowMissingColumns=True).select(
        "archive_date",
        "tick_count",
        hll_sketch_estimate("symbols").alias("symbol_estimate"),
        hll_sketch_estimate("bars").alias("bar_estimate"),
    )


def summarize_archive(
    ticks: DataFrame, date_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute row count, any ``extra_aggs``, total volume and time range per date and symbol."""
    return ticks.groupBy(date_col, "symbol").agg(
        F.count("*").alias("row_count"),
        *extra_aggs,
        F.sum("volume").alias("total_volume"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
