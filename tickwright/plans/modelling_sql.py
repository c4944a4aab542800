"""DuckDB reference queries for the :mod:`tickwright.plans.modelling` plans with exact results."""

from tickwright.plans.shared_sql import VOLUME_SERIES

SMOOTHED_VOLUME_BASELINE = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS number
    FROM {VOLUME_SERIES}),
levels AS (
    SELECT *, NULL::DOUBLE AS baseline_volume, total_volume::DOUBLE AS level
    FROM bars WHERE number = 1
    UNION ALL
    SELECT bars.*, level, (bars.total_volume + 2 * level) / 3
    FROM levels JOIN bars ON bars.symbol = levels.symbol AND bars.number = levels.number + 1)
SELECT symbol, window_start, total_volume, baseline_volume FROM levels"""

CLIPPED_VOLUME_BASELINE = f"""
WITH RECURSIVE steps AS (
    SELECT symbol, list(total_volume::HUGEINT) AS kept FROM {VOLUME_SERIES} GROUP BY symbol
    UNION
    SELECT symbol, [v FOR v IN kept
                    IF (n * v - total) * (n * v - total) <= 9 * (n * squares - total * total)]
    FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total,
                 list_sum([v * v FOR v IN kept]) AS squares
          FROM steps))
SELECT symbol, max(len(kept)) AS bar_count, min(len(kept)) AS kept_bars,
       list_avg(arg_min(kept, len(kept))) AS baseline_volume,
       list_stddev_pop(arg_min(kept, len(kept))) AS volume_stddev
FROM steps GROUP BY symbol"""
