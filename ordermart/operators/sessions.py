"""Sessionisation of activity intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fuse_sessions(spans: DataFrame, key: str, count: str, gap: timedelta) -> DataFrame:
    """Merge each key's intervals (`first_at`, `last_at`) that are at most `gap` apart, summing `count`.

    An event is a zero-length interval and a session is also an interval, so stored sessions can be
    merged with late-arriving events. Intervals that start in the same time bucket of length `gap` always
    share a session and are pre-aggregated before the shuffle. The window then sees at most one row per
    bucket, so its size is bounded by the time range even for a hot key.
    """
    gap_micros = gap // timedelta(microseconds=1)
    agg_exprs = [
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
        F.sum(count).alias(count),
    ]
    time_bucket = F.expr(
        f"unix_micros(first_at) - pmod(unix_micros(first_at), {gap_micros}) AS _stretch"
    )
    window_prefix = (
        f"PARTITION BY {key} ORDER BY first_at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    idle_micros = F.expr(
        f"unix_micros(first_at) - unix_micros(max(last_at) OVER ({window_prefix} 1 PRECEDING))"
    )
    return (
        spans.groupBy(key, time_bucket)
        .agg(*agg_exprs)
        .withColumn("_pause", idle_micros)
        .withColumn(
            "_session",
            F.expr(
                f"count_if(_pause > {gap_micros}) OVER ({window_prefix} CURRENT ROW)"
            ),
        )
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
