"""Streaming jobs that deduplicate or enrich messages and write them to an append-only sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ordermart.contract import payloads
from ordermart.layers import silver
from ordermart.operators.joins import lookup_join
from ordermart.session import stage_as_parquet
from ordermart.sources.parquet import append_once, is_load_complete, read_table
from ordermart.streaming import runner
from ordermart.streaming.runner import DRAIN, RunOptions

_NUM_DEDUP_BUCKETS = 1024


def deduplicate_stream(stream_df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Keep one row per `dedup_keys`, regardless of how far apart the duplicates arrive.

    The state store holds a 32-byte digest instead of the full row. Streaming deduplication has no
    map-side combine, so rows are first deduplicated within salt buckets derived from the input
    partition ID. This limits skew: at most one row per key and bucket reaches the final deduplication.
    """
    key_exprs = (
        f"coalesce(concat(octet_length(string({name})), ':', {name}), '-')"
        for name in dedup_keys
    )
    salted_df = stream_df.selectExpr(
        "*",
        f"unhex(sha2(concat({', '.join(key_exprs)}), 256)) AS _digest",
        f"pmod(spark_partition_id(), {_NUM_DEDUP_BUCKETS}) AS _lane",
    )
    return (
        salted_df.dropDuplicates(["_digest", "_lane"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_lane")
    )


def deduplicate_messages(
    messages: DataFrame, path: str, options: RunOptions = DRAIN
) -> DataFrame:
    """Append messages deduplicated by key and payload, and return all rows written so far."""
    deduplicated_df = deduplicate_stream(messages, ["msg_key", "payload"])
    return _append_batches(deduplicated_df, lambda batch_df: batch_df, path, options)


def with_seller_details(events_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Fill in missing seller names and cities from the registry, and flag unregistered sellers."""
    lookup_df = registry_df.selectExpr(
        "seller_id", "struct(seller_name, city, registered_at) AS entry"
    )
    return lookup_join(events_df, lookup_df, ["seller_id"]).selectExpr(
        "message_id",
        "order_id",
        "seller_id",
        "entry IS NOT NULL AS is_registered",
        f"coalesce(seller_name, entry.seller_name, {silver.DEFAULTS['seller_name']!r}) AS seller_name",
        f"coalesce(seller_city, entry.city, {silver.DEFAULTS['seller_city']!r}) AS seller_city",
        "entry.registered_at",
    )


def enrich_messages(
    messages: DataFrame, registry_df: DataFrame, path: str, options: RunOptions = DRAIN
) -> DataFrame:
    """Append decodable messages enriched by `with_seller_details`, and return all rows written so far.

    The registry (one row per seller) is snapshotted for the run. The join runs per micro-batch so that
    Spark can split a skewed seller key, which it cannot do in a stream-static join.
    """
    snapshot_df = stage_as_parquet(registry_df, "registry")
    events_df = payloads.events(messages).select(
        "message_id", "order_id", "seller_id", "seller_name", "seller_city"
    )
    return _append_batches(
        events_df,
        lambda batch_df: with_seller_details(batch_df, snapshot_df),
        path,
        options,
    )


def _append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    options: RunOptions,
) -> DataFrame:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if is_load_complete(batch_df.sparkSession, path, load_id):
            runner.materialise_batch(batch_df)
        append_once(transform(batch_df), path, load_id)

    runner.run(stream_df, runner.get_checkpoint_path(path), write_batch, options)
    return read_table(stream_df.sparkSession, path, transform(stream_df).schema)
