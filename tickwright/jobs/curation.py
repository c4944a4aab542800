"""Curate the raw tick archive into clean ticks, a quarantine table and clean bars."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tickwright import schemas
from tickwright.functions.clock import DAY, utc_date
from tickwright.functions.symbols import normalize_symbol
from tickwright.operators.alerts import (
    DEFAULT_RULES,
    AlertRules,
    is_high_volume,
    is_price_jump,
)
from tickwright.operators.bars import BAR_KEY, bar_aggregates, with_window_start
from tickwright.operators.baselines import with_trailing_baseline
from tickwright.operators.joins import join_lookup
from tickwright.operators.tick_audits import find_price_outliers
from tickwright.sources.folders import PartitionedStore
from tickwright.sources.scratch import Workbench

INVALID = "invalid"
REPEAT = "repeat"
STRAY = "stray"

_TICK_DEDUP_KEY = ["symbol", "event_time", "price", "volume"]
_CURATED_BAR_SCHEMA = schemas.build_schema(
    symbol=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    **dict.fromkeys(["tick_count", "repeat_count", "stray_count"], schemas.LONG),
    **dict.fromkeys(["avg_price", "high_price", "low_price"], schemas.DOUBLE),
    total_volume=schemas.LONG,
    price_jump=schemas.BOOLEAN,
    high_volume=schemas.BOOLEAN,
)


class CuratedArchive:
    """An archive with normalized symbols and a quarantine for invalid, duplicate and outlier rows.

    A row is ``invalid`` unless it has a symbol, a positive price, a non-negative volume and an
    event time within ``max_skew`` of its archive date. Duplicates of a retained tick are marked
    ``repeat``. A remaining tick is marked ``stray`` if its price is far from its minute's median.

    A single write populates the clean and quarantine tables, so each row lands in exactly one.
    """

    def __init__(
        self,
        path: str,
        rules: AlertRules = DEFAULT_RULES,
        max_skew: timedelta = 7 * DAY,
    ) -> None:
        tick_schema = schemas.build_schema(
            schemas.ARCHIVED_TICK, reason=schemas.STRING, table=schemas.STRING
        )
        bar_schema = schemas.build_schema(_CURATED_BAR_SCHEMA, window_date=schemas.DATE)
        self.tick_folder = PartitionedStore(
            f"{path}/ticks", tick_schema, "table", rebalance=False
        )
        self.bar_folder = PartitionedStore(f"{path}/bars", bar_schema, "window_date")
        self.rules, self.max_skew = rules, max_skew

    def curate(self, ticks: DataFrame) -> None:
        """Rebuild and overwrite the clean, quarantine and bar tables from archived ``ticks``."""
        normalized_df = ticks.withColumns(
            {
                "spelling": col("symbol"),
                "symbol": normalize_symbol("symbol"),
                "row": monotonically_increasing_id(),
            }
        )
        first_row_id = F.min(struct("archive_date", "spelling", "timestamp_ms", "row"))[
            "row"
        ]
        with Workbench(ticks.sparkSession) as scratch:
            validated_df = scratch.store(
                normalized_df.withColumn("is_valid", self._is_valid()), "ticks"
            )
            grouped_ticks = validated_df.filter("is_valid").groupBy(*_TICK_DEDUP_KEY)
            deduplicated_df = grouped_ticks.agg(
                first_row_id.alias("kept_row"), count("*").alias("copies")
            )
            deduplicated_df = scratch.store(deduplicated_df, "prints")
            outliers_df = find_price_outliers(deduplicated_df).select(
                *_TICK_DEDUP_KEY, lit(True).alias("is_stray")
            )
            flagged_df = join_lookup(
                deduplicated_df, outliers_df, _TICK_DEDUP_KEY, "left"
            ).fillna({"is_stray": False})
            self.tick_folder.replace_all(_route_rows(validated_df, flagged_df))
            self.bar_folder.replace_all(self._bars_of(flagged_df))

    def clean(self, spark: SparkSession) -> DataFrame:
        """Read the clean ticks, with normalized symbols."""
        return self.tick_folder.read(spark, ["clean"]).drop("reason", "table")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Read the quarantined rows as originally archived, each with its rejection ``reason``."""
        return self.tick_folder.read(spark, ["quarantine"]).drop("table")

    def bars(self, spark: SparkSession) -> DataFrame:
        """Read bars built from clean ticks, with duplicate and outlier counts and alert flags."""
        return self.bar_folder.read(spark).drop("window_date")

    def _is_valid(self) -> Column:
        skew_days = F.abs(datediff(utc_date("event_time"), "archive_date"))
        has_valid_fields = (
            (col("symbol") != "") & (col("price") > 0) & (col("volume") >= 0)
        )
        return (has_valid_fields & (skew_days <= self.max_skew.days)).eqNullSafe(True)

    def _bars_of(self, flagged_df: DataFrame) -> DataFrame:
        is_outlier = col("is_stray")
        bars = (
            with_window_start(flagged_df)
            .withColumns(
                {name: when(~is_outlier, col(name)) for name in ("price", "volume")}
            )
            .groupBy(*BAR_KEY)
            .agg(
                count_if(~is_outlier).alias("tick_count"),
                F.sum(col("copies") - 1).alias("repeat_count"),
                count_if(is_outlier).alias("stray_count"),
                *bar_aggregates(),
            )
        )
        return with_trailing_baseline(bars, self.rules.baseline_span).withColumns(
            {
                "price_jump": is_price_jump(self.rules.jump_threshold).eqNullSafe(True),
                "high_volume": is_high_volume(self.rules.volume_factor).eqNullSafe(
                    True
                ),
                "window_date": utc_date("window_start"),
            }
        )


def _route_rows(validated_df: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Route each row to the clean or quarantine table.

    The lookup contains only duplicated or outlier ticks, which keeps it small.
    """
    lookup_df = flagged_df.filter(col("is_stray") | (col("copies") > 1))
    reason = (
        when(~col("is_valid"), INVALID)
        .when(col("row") != col("kept_row"), REPEAT)
        .when(col("is_stray"), STRAY)
    )
    return join_lookup(validated_df, lookup_df, _TICK_DEDUP_KEY, "left").withColumns(
        {
            "reason": reason,
            "table": when(reason.isNull(), "clean").otherwise("quarantine"),
            "symbol": when(reason.isNull(), col("symbol")).otherwise(col("spelling")),
        }
    )
