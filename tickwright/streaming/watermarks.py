"""Time-shifted watermarks that prevent pre-epoch rows from being dropped as late.

Spark initializes the watermark to the Unix epoch, so even the first micro-batch would drop rows
with event times at or before it. Event times are therefore shifted forward by 2,000 years for
stateful operators and shifted back afterwards. Spark's progress reports show the shifted times.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from tickwright.functions.clock import DAY, to_interval_string, shift_timestamp

TIME_SHIFT_YEARS = 2000
_TIME_SHIFT = 730_485 * DAY


def with_shifted_watermark(
    df: DataFrame, time_col: str, lateness: timedelta, step: timedelta = DAY
) -> DataFrame:
    """Watermark ``time_col``, shifted forward by a multiple of ``step`` to keep windows aligned."""
    shifted_df = df.withColumn(
        time_col, shift_timestamp(time_col, _TIME_SHIFT // step * step)
    )
    return shifted_df.withWatermark(time_col, to_interval_string(lateness))


def unshift_time(time_col: Column | str, step: timedelta = DAY) -> Column:
    """Restore a timestamp shifted by :func:`with_shifted_watermark` to its original value."""
    return shift_timestamp(time_col, -(_TIME_SHIFT // step * step))
