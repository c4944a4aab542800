"""Console output for monitoring jobs."""

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def preview(title: str, df: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Print a title and the first bars or alerts by time and symbol, without truncating values."""
    print(title)
    df.orderBy("window_start", "symbol").show(limit, truncate=False)


def report(title: str, **metrics: float | None) -> None:
    """Print named metrics on one line."""
    formatted_metrics = (
        f"{name} {'unknown' if value is None else format(value, '.4f')}"
        for name, value in metrics.items()
    )
    print(f"{title}: {', '.join(formatted_metrics)}")
