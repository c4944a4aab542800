"""Spark session setup.

Results never depend on session configuration, so externally created sessions also work.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings applied to the library's own Parquet writes in any session.
WRITE_SETTINGS = {
    # The default, INT96, carries no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tasks with only a few output partitions write them concurrently, avoiding a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit`` or ``settings``."""
    defaults = {"spark.app.name": "tickwright", **SESSION_SETTINGS, **WRITE_SETTINGS}
    return SparkSession.builder.config(
        map=defaults | dict(settings or {})
    ).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**parallelism_settings, **LOCAL_SETTINGS, **(settings or {})})


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
