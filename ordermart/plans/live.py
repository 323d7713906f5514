"""Streaming jobs that replay a stored table in micro-batches of `batch_bytes` until it is fully consumed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermart.contract.document import Contract
from ordermart.layers import merges
from ordermart.plans.wiring import BATCH_BYTES, messages_to_bronze, stream_input
from ordermart.session import new_work_dir
from ordermart.sources.inputs import read_input
from ordermart.streaming import journeys, live_tables, monitors, relay
from ordermart.streaming.runner import RunOptions

REPORT_TIME = datetime(2026, 3, 30, tzinfo=UTC)


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Upsert Bronze events into Silver between refreshes, and return it with each order's message delivery count.

    Versions are compared by their own timestamps, so the result is independent of batch order.
    """
    bronze_stream = stream_input(spark, data_dir, "bronze_orders", batch_bytes)
    return live_tables.upsert_silver(bronze_stream, new_work_dir(spark, "silver"))


def stream_seller_daily(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Maintain the daily seller aggregate directly from the topic, counting only the latest version of each order."""
    message_stream = stream_input(spark, data_dir, "order_messages", batch_bytes)
    return live_tables.maintain_seller_daily(
        messages_to_bronze(message_stream), new_work_dir(spark, "seller-daily")
    )


def stream_additive_merge(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Sum sales increments by day and seller, simulating a crash after the first batch is written.

    The batch is replayed on restart and must not be double-counted.
    """
    increment_stream = stream_input(spark, data_dir, "seller_daily_loads", batch_bytes)
    path = new_work_dir(spark, "sales")
    keys = ["sales_date", "seller_id"]
    live_tables.merge_sales_increments(
        increment_stream, path, keys, RunOptions(stop_after=1)
    )
    return live_tables.merge_sales_increments(increment_stream, path, keys)


def stream_resend_filter(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Deduplicate producer retries by message key and payload, regardless of the time between duplicates."""
    message_stream = stream_input(spark, data_dir, "order_messages", batch_bytes)
    deduplicated_df = relay.deduplicate_messages(
        message_stream, new_work_dir(spark, "passed")
    )
    return deduplicated_df.select("msg_key", "payload", "message_id", "broker_ts")


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Aggregate event counts, late event counts and amounts by event-time hour and status."""
    message_stream = stream_input(spark, data_dir, "order_messages", batch_bytes)
    return monitors.hourly_volume(message_stream, new_work_dir(spark, "hourly-volume"))


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Flag spikes in the message rejection rate.

    Returns one row per one-hour sliding window; `alert` is set when at least three messages, and over 20%, are invalid.
    """
    message_stream = stream_input(spark, data_dir, "order_messages", batch_bytes)
    return monitors.monitor_reject_rate(
        message_stream, Contract.load(), new_work_dir(spark, "reject-rate")
    )


def stream_seller_enrichment(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Fill missing seller names and cities in the stream from the registry, and flag unregistered sellers."""
    message_stream = stream_input(spark, data_dir, "order_messages", batch_bytes)
    registry_df = merges.current_sellers(read_input(spark, data_dir, "seller_loads"))
    return relay.enrich_messages(
        message_stream, registry_df, new_work_dir(spark, "enriched")
    )


def stream_delivery_match(
    spark: SparkSession,
    data_dir: str,
    batch_bytes: int = BATCH_BYTES,
    report_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Classify each created order against the 72-hour SLA as `delivered`, `cancelled`, `pending` or `overdue`."""
    bronze_stream = stream_input(spark, data_dir, "bronze_orders", batch_bytes)
    return journeys.match_deliveries(
        bronze_stream, new_work_dir(spark, "deliveries"), report_time
    )


def stream_buyer_sessions(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Sessionize each buyer's new orders with a 30-minute inactivity gap, returning one row per session."""
    bronze_stream = stream_input(spark, data_dir, "bronze_orders", batch_bytes)
    return journeys.buyer_sessions(bronze_stream, new_work_dir(spark, "sessions"))
