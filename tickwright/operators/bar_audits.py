"""Data quality checks for stored bars: duplicates, cross-store reconciliation and gap detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
)

from tickwright import schemas
from tickwright.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.bars import BAR_KEY, best_version_aggregates
from tickwright.operators.ordered import with_lag


def deduplicate_bars_with_counts(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and minute, counting the stored ``copies`` and ``versions``."""
    versions = bars.groupBy(*BAR_KEY, *schemas.BAR_MEASURES).agg(
        count("*").alias("copies"), F.max("window_end").alias("window_end")
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            *best_version_aggregates(),
            F.max("window_end").alias("window_end"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .select(*schemas.BAR.names, "copies", "versions")
    )


def reconcile_bars(
    archive: DataFrame, summary: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Count the bars per day and symbol that match, differ, or exist in only one of two stores.

    A bar matches if both stores contain the same set of versions, ignoring duplicates.
    """

    def tag_source(bars: DataFrame, is_archive: bool) -> DataFrame:
        return bars.select(*BAR_KEY, *schemas.BAR_MEASURES).withColumns(
            {"in_archive": lit(is_archive), "in_summary": lit(not is_archive)}
        )

    in_archive = col("in_archive")
    in_summary = col("in_summary")
    is_match = col("agreed")
    source_flags = [
        bool_or(in_archive).alias("in_archive"),
        bool_or(in_summary).alias("in_summary"),
    ]
    return (
        tag_source(archive, True)
        .unionByName(tag_source(summary, False))
        .groupBy(*BAR_KEY, *schemas.BAR_MEASURES)
        .agg(*source_flags)
        .groupBy(*BAR_KEY)
        .agg(bool_and(in_archive & in_summary).alias("agreed"), *source_flags)
        .groupBy(calendar.trade_date("window_start").alias("trade_date"), "symbol")
        .agg(
            count_if(is_match).alias("matching"),
            count_if(in_archive & in_summary & ~is_match).alias("differing"),
            count_if(~in_summary).alias("only_archive"),
            count_if(~in_archive).alias("only_summary"),
        )
    )


def missing_minutes(
    bars: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Find gaps during trading hours between each symbol's first and last bar.

    Gaps between consecutive bars are clipped to the trading sessions they overlap, which avoids
    generating a row for every expected minute.
    """
    bar_keys = (
        bars.filter(col("symbol").isNotNull() & calendar.is_open("window_start"))
        .select(*BAR_KEY)
        .distinct()
    )
    day = period_index("window_start", DAY)
    gaps = (
        with_lag(bar_keys, ["symbol"], "window_start", day)
        .select(
            "symbol",
            shift_timestamp("previous_window_start", MINUTE).alias("paused"),
            col("window_start").alias("resumed"),
        )
        .filter(col("paused") < col("resumed"))
    )
    dates = sequence(calendar.trade_date("paused"), calendar.trade_date("resumed"))
    gap_minutes = micros_between("gap_start", "gap_end") / to_micros(MINUTE)
    return (
        gaps.withColumn("date", explode(dates))
        .select("*", inline(calendar.spans_on("date")))
        .select(
            "symbol",
            greatest("paused", "opens").alias("gap_start"),
            least("resumed", "closes").alias("gap_end"),
        )
        .filter(col("gap_start") < col("gap_end"))
        .withColumn("missing_minutes", gap_minutes.cast("int"))
    )


def find_outages(
    bars: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Find gaps during trading hours with no bar for any symbol, between the first and last bar."""
    return missing_minutes(bars.withColumn("symbol", lit("")), calendar).drop("symbol")
