"""Volume baselines: the expected volume of a bar, based on its symbol's earlier bars.

Baselines use only existing bars: missing minutes are not counted as zero, and one earlier bar is
sufficient. Bars with a null symbol have no history.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickwright.functions.clock import (
    DAY,
    MINUTE,
    period_index,
    shift_timestamp,
    micros_into_period,
)
from tickwright.functions.measures import median_of_sorted
from tickwright.operators.bars import BAR_KEY
from tickwright.operators.joins import null_safe_join, join_lookup, broadcast_if_small
from tickwright.operators.ordered import trailing_frame, with_bounded_window
from tickwright.operators.skew import (
    MAX_BLOCK_ROWS,
    SymbolSkew,
    get_latest_start_and_skew,
)
from tickwright.sources.scratch import materialize

BASELINE_SPAN = 5 * MINUTE


def with_trailing_baseline(
    bars: DataFrame, span: timedelta = BASELINE_SPAN
) -> DataFrame:
    """Add the mean volume of each bar's symbol over ``[window_start - span, window_start)``.

    ``baseline_volume`` is the mean and ``baseline_rows`` is the number of volumes averaged. Expects
    deduplicated bars; use :func:`with_stored_baseline` for input with any number of duplicates.
    """
    volume = _history_volume()
    weighted = bars.withColumns(
        {"_volume": volume, "_rows": volume.isNotNull().cast("long")}
    )
    return _with_trailing_mean(weighted, span)


def with_baseline_from_history(
    bars: DataFrame, history: DataFrame, span: timedelta = BASELINE_SPAN
) -> DataFrame:
    """Add a trailing baseline computed from ``history`` to deduplicated bars.

    Duplicate history rows each count towards the mean. To avoid a join, the bars are unioned with
    the history as probe rows that do not contribute to the window aggregates.
    """
    probes = bars.withColumn("_is_probe", lit(True))
    combined = probes.unionByName(
        _aggregate_minute_volumes(history), allowMissingColumns=True
    )
    return _with_trailing_mean(combined, span).filter("_is_probe").drop("_is_probe")


def with_stored_baseline(
    rows: DataFrame,
    span: timedelta = BASELINE_SPAN,
    max_block_rows: int = MAX_BLOCK_ROWS,
    crowding: SymbolSkew | None = None,
) -> DataFrame:
    """Add a trailing baseline to every stored row, keeping and counting duplicates.

    Pass precomputed daily symbol skew as ``crowding`` to save one scan of the rows.
    """

    def aggregate_and_join(skewed: DataFrame) -> DataFrame:
        return join_lookup(
            skewed,
            _with_trailing_mean(_aggregate_minute_volumes(skewed), span),
            BAR_KEY,
        )

    apply_window = partial(with_trailing_baseline, span=span)
    crowding = crowding or get_latest_start_and_skew(rows, max_block_rows)[1]
    return crowding.choose(rows, apply_window, aggregate_and_join)


def _history_volume() -> Column:
    return when(col("symbol").isNotNull(), col("total_volume").cast("double"))


def _aggregate_minute_volumes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BAR_KEY).agg(
        F.sum(_history_volume()).alias("_volume"),
        count(_history_volume()).alias("_rows"),
    )


def _with_trailing_mean(weighted: DataFrame, span: timedelta) -> DataFrame:
    def trailing_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.sum(name).over(trailing_frame(window, span))
            for name in ("_volume", "_rows")
        }

    return (
        with_bounded_window(
            weighted, ["symbol"], "window_start", trailing_sums, behind=span
        )
        .withColumn("baseline_rows", coalesce("_rows", lit(0)))
        .withColumn("baseline_volume", try_divide("_volume", "_rows"))
        .drop("_volume", "_rows")
    )


def get_latest_window_start(bars: DataFrame) -> Column:
    """Return the latest ``window_start`` across all symbols as a literal, for filter pushdown."""
    latest_micros = bars.agg(unix_micros(F.max("window_start"))).first()[0]
    return timestamp_micros(lit(latest_micros).cast("long"))


def in_lookback(anchor: Column, span: timedelta = BASELINE_SPAN) -> Column:
    """Return whether a bar starts in ``[anchor - span, anchor)``."""
    start = col("window_start")
    return (start >= shift_timestamp(anchor, -span)) & (start < anchor)


def compute_anchored_baseline(
    history: DataFrame, anchor: Column, span: timedelta = BASELINE_SPAN
) -> DataFrame:
    """Compute each symbol's mean volume over the ``span`` before a shared anchor timestamp."""
    return (
        history.filter(in_lookback(anchor, span))
        .groupBy("symbol")
        .agg(
            anchor.alias("anchor"),
            count("*").alias("history_rows"),
            avg("total_volume").alias("baseline_volume"),
        )
    )


def with_anchored_baseline(
    bars: DataFrame, history: DataFrame, span: timedelta = BASELINE_SPAN
) -> DataFrame:
    """Add each symbol's baseline to a batch of bars, as of the batch's latest minute.

    For a one-minute batch this equals the trailing baseline. In a longer batch, an older bar is
    compared with a mean that may include itself and later bars.
    """
    baselines = compute_anchored_baseline(history, get_latest_window_start(bars), span)
    return bars.join(baselines.select("symbol", "baseline_volume"), "symbol", "left")


def with_batched_baseline(
    rows: DataFrame,
    batch_width: timedelta,
    span: timedelta = BASELINE_SPAN,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Compute :func:`with_anchored_baseline` for every ``batch_width`` interval of a table."""
    keys = ["symbol", "_batch"]
    batch = period_index("window_start", batch_width)
    # Find each batch's anchor and the skewed (symbol, day) keys in a single pass.
    stats = materialize(
        rows.withColumns({"_batch": batch, "_day": period_index("window_start", DAY)})
        .groupingSets([["_batch"], ["symbol", "_day"]], "_batch", "symbol", "_day")
        .agg(F.max("window_start").alias("_anchor"), count("*").alias("count"))
        .filter(col("_batch").isNotNull() | (col("count") > max_block_rows)),
        "census",
    )
    anchors = broadcast_if_small(stats.select("_batch", "_anchor").dropna())
    target_batches = sequence(
        batch, period_index(shift_timestamp("window_start", span), batch_width)
    )
    is_own_batch = col("_batch") == batch
    is_history = in_lookback(col("_anchor"), span)
    mean_volume = avg(when(is_history, _history_volume()))

    def replicate_to_batches(df: DataFrame) -> DataFrame:
        """Assign each row to its own batch and to every later batch whose lookback includes it."""
        exploded = df.withColumn("_batch", explode(target_batches))
        return null_safe_join(exploded, anchors, ["_batch"]).filter(
            is_own_batch | is_history
        )

    def apply_window(unskewed: DataFrame) -> DataFrame:
        baseline = mean_volume.over(Window.partitionBy(*keys))
        with_baseline = replicate_to_batches(unskewed).withColumn(
            "baseline_volume", baseline
        )
        return with_baseline.filter(is_own_batch).drop("_anchor")

    def aggregate_and_join(skewed: DataFrame) -> DataFrame:
        baselines = (
            replicate_to_batches(skewed)
            .groupBy(*keys)
            .agg(mean_volume.alias("baseline_volume"))
        )
        return join_lookup(skewed.withColumn("_batch", batch), baselines, keys)

    skew = SymbolSkew.among(stats.filter(col("_batch").isNull()), max_block_rows)
    return skew.choose(rows, apply_window, aggregate_and_join).drop("_batch")


def with_time_of_day_baseline(volumes: DataFrame, days: int = 14) -> DataFrame:
    """Add the median volume of the same minute on the previous ``days`` days to a volume series.

    ``history_days`` is the number of days with data. Each window partition has one row per day.
    """
    prior_days_window = (
        Window.partitionBy("symbol", micros_into_period("window_start", DAY))
        .orderBy(period_index("window_start", DAY))
        .rangeBetween(-days, -1)
    )
    return (
        volumes.withColumn(
            "_history", collect_list("total_volume").over(prior_days_window)
        )
        .withColumn("_history", sort_array("_history"))
        .withColumn("history_days", size("_history"))
        .withColumn("baseline_volume", median_of_sorted(col("_history")))
        .drop("_history")
    )
