"""Cluster symbols by their intraday volume profiles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.sources.scratch import materialize

Point = Sequence[float]


def build_volume_profiles(
    volumes: DataFrame,
    slot_minutes: int = 30,
    min_bars: int = 30,
    calendar: TradingCalendar = VIETNAM_CALENDAR,
) -> DataFrame:
    """Build each symbol's ``profile``: the fraction of its volume in each intraday time slot."""
    volume = col("total_volume").cast("double")
    slot = col("slot")
    volume_fractions = [
        F.sum(when(slot == slot_index, volume).otherwise(0)) / F.sum(volume)
        for slot_index in range(math.ceil(calendar.minutes_per_day / slot_minutes))
    ]
    return (
        volumes.withColumn(
            "slot", floor(calendar.minutes_traded("window_start") / slot_minutes)
        )
        .filter(slot.isNotNull() & (volume > 0))
        .groupBy("symbol")
        .agg(array(*volume_fractions).alias("profile"), count("*").alias("bars"))
        .filter(col("bars") >= min_bars)
        .drop("bars")
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.004
) -> DataFrame:
    """Add each profile's ``cluster_id`` and its ``distance`` from that cluster's centroid.

    Runs k-means with three guarantees that Spark ML's estimator lacks: no cluster is empty given
    enough distinct profiles, no other centroid is closer by more than ``tolerance``, and the
    result is independent of partitioning. Each iteration is a single aggregation.
    """
    profiles = materialize(profiles, "profiles")
    seeds = (
        profiles.select("profile").distinct().orderBy(xxhash64("profile"), "profile")
    )
    centroids = [row.profile for row in seeds.take(k)]
    if not centroids:
        return profiles.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})

    while True:
        assigned = profiles.withColumn("nearest", _nearest_centroid(centroids)).select(
            "*", "nearest.*"
        )
        means, farthest_profile = _compute_centroids(assigned, len(centroids[0]))
        if len(means) < len(centroids):
            empty_cluster_id = min(set(range(len(centroids))) - set(means))
            means[empty_cluster_id] = farthest_profile
        # If no centroid moves more than tolerance / 2, every assignment is within tolerance.
        elif all(
            math.dist(mean, centroids[i]) <= tolerance / 2 for i, mean in means.items()
        ):
            break
        centroids = [means.get(i, centroid) for i, centroid in enumerate(centroids)]

    assigned_centroid = _points_literal([means[i] for i in sorted(means)])[
        col("cluster_id")
    ]
    distance = _distance_to(assigned_centroid).alias("distance")
    return assigned.select(*profiles.columns, "cluster_id", distance)


def _compute_centroids(
    assigned: DataFrame, dimensions: int
) -> tuple[dict[int, Point], Point]:
    """Return the mean of each non-empty cluster, and the profile farthest from its centroid."""
    mean = array(*(avg(col("profile")[axis]) for axis in range(dimensions)))
    farthest = F.max(struct("distance", "profile"))
    rows = (
        assigned.groupBy("cluster_id")
        .agg(mean.alias("mean"), farthest.alias("far"))
        .collect()
    )
    return {row.cluster_id: row.mean for row in rows}, max(
        row.far for row in rows
    ).profile


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def to_candidate(centroid: Column, cluster_id: Column) -> Column:
        return struct(
            _distance_to(centroid).alias("distance"), cluster_id.alias("cluster_id")
        )

    return array_min(transform(_points_literal(centroids), to_candidate))


def _distance_to(point: Column) -> Column:
    diffs = zip_with("profile", point, lambda x, y: x - y)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


def _points_literal(points: Sequence[Point]) -> Column:
    return lit([list(point) for point in points])
