"""Windowed streaming aggregations for monitoring. State is only one row per window, so it is never evicted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.contract import payloads
from ordermart.contract.document import MALFORMED_ERROR, Contract
from ordermart.contract.validation import validate
from ordermart.functions import money, times
from ordermart.layers import silver
from ordermart.sources.merged_table import upsert_table
from ordermart.streaming import runner
from ordermart.streaming.runner import DRAIN, RunOptions

ALERT_MIN_MESSAGES = 3
ALERT_THRESHOLD_PERCENT = 20


def hourly_volume(
    messages: DataFrame, path: str, options: RunOptions = DRAIN
) -> DataFrame:
    """Aggregate event counts and amounts by event hour and status, and count events over an hour late."""
    hourly_df = (
        payloads.events(messages)
        .withColumn("event_time", times.parse_timestamp("event_ts"))
        .groupBy(
            F.expr("date_trunc('hour', event_time) AS hour_start"),
            F.expr(f"coalesce(status, {silver.DEFAULTS['status']!r}) AS status"),
        )
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(broker_ts > event_time + INTERVAL 1 HOUR) AS late_events"),
            money.total("coalesce(total_amount, 0)").alias("amount"),
        )
    )
    return _upsert_aggregate(hourly_df, path, ["hour_start", "status"], options)


def monitor_reject_rate(
    messages: DataFrame, contract: Contract, path: str, options: RunOptions = DRAIN
) -> DataFrame:
    """Compute the contract violation rate and an alert flag over one-hour windows sliding every 15 minutes."""
    reject_rates_df = (
        validate(messages, contract)
        .groupBy(F.window("broker_ts", "1 hour", "15 minutes"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(NOT is_valid) AS invalid"),
            F.expr(
                f"count_if(array_contains(errors, '{MALFORMED_ERROR}')) AS malformed"
            ),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "messages",
            "invalid",
            "malformed",
            "invalid / messages AS invalid_share",
            f"invalid >= {ALERT_MIN_MESSAGES} AND invalid * 100 > messages * {ALERT_THRESHOLD_PERCENT} AS alert",
        )
    )
    return _upsert_aggregate(reject_rates_df, path, ["window_start"], options)


def _upsert_aggregate(
    aggregate_df: DataFrame, path: str, keys: Sequence[str], options: RunOptions
) -> DataFrame:
    """Upsert the streaming aggregate rows updated by each batch, and return the target table."""
    table = upsert_table(aggregate_df.sparkSession, path, aggregate_df.schema, keys)
    runner.merge_into(table, aggregate_df, options, output_mode="update")
    return table.read().drop("batch_id")
