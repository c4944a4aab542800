"""Per-batch progress logging to help operators spot processing lag and dropped ticks."""

import logging

from pyspark.sql.streaming import listener

from tickwright.streaming.watermarks import TIME_SHIFT_YEARS

log = logging.getLogger(__name__)


class ProgressLogger(listener.StreamingQueryListener):
    """Logs each micro-batch's size, duration and watermark, and warns about dropped late rows."""

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        log.info("%s started", event.name)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        log_prefix = f"{progress.name}, batch {progress.batchId}"
        year, _, rest = progress.eventTime.get("watermark", "1970").partition("-")
        watermark = (
            f"{int(year) - TIME_SHIFT_YEARS:04}-{rest}"
            if int(year) > TIME_SHIFT_YEARS
            else "none"
        )
        log.info(
            "%s: %d rows in %d ms, watermark %s",
            log_prefix,
            progress.numInputRows,
            progress.batchDuration,
            watermark,
        )
        # Ticks are pre-aggregated before the watermark filter, so this count is a lower bound.
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            log.warning("%s: dropped at least %d late rows", log_prefix, dropped_count)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.exception:
            log.error(
                "stream %s failed: %s", event.id, event.exception.partition("\n")[0]
            )
