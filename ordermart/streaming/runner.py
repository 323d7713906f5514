"""Helpers for running streaming queries with idempotent `foreachBatch` writes."""

from __future__ import annotations

import itertools
import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ordermart.session import SHUFFLE_PARTITIONS_CONF_KEY, applied, get_key_partitions
from ordermart.sources.files import Folder
from ordermart.sources.merged_table import MergedTable

log = logging.getLogger(__name__)

# RocksDB keeps non-expiring state on disk, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunOptions:
    """Options for a streaming job. By default, the job processes all available data and stops.

    - `every`: a processing-time trigger interval, such as "30 seconds". Keeps the query running.
    - `stop_after`: abort after writing this many batches, before the last one is committed to the
      checkpoint. This simulates a worst-case crash for recovery testing.
    - `state_partitions`: the stream's shuffle partition count, by default `get_key_partitions(spark)`.
      Spark keeps one state store open per partition and fixes the count when the query first starts.
    """

    every: str | None = None
    stop_after: int | None = None
    state_partitions: int | None = None


DRAIN = RunOptions()


def run(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
    options: RunOptions = DRAIN,
    output_mode: str = "append",
) -> None:
    """Run `stream_df` as a streaming query, resuming from `checkpoint_path`.

    Each batch is committed to the checkpoint after `write_batch` returns. A restart may therefore
    replay the last batch with the same ID, so `write_batch` must be idempotent.
    """
    batch_counter = itertools.count(1)
    stop_requested = threading.Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        log.info("Batch %d of %s is written", batch_id, checkpoint_path)
        if next(batch_counter) == options.stop_after:
            stop_requested.set()
            raise RuntimeError(f"Stopping after batch {batch_id}, as asked")

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _QUERY_START_LOCK, applied(
        stream_df.sparkSession, _get_state_store_conf(stream_df.sparkSession, options)
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not stop_requested.is_set():
            raise
    finally:
        query.stop()


def merge_into(
    table: MergedTable,
    stream_df: DataFrame,
    options: RunOptions = DRAIN,
    output_mode: str = "append",
) -> None:
    """Merge each batch into `table` exactly once, adding a `batch_id` column for the table's merge function."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            materialise_batch(batch_df)
        else:
            table.merge(batch_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id)

    run(stream_df, get_checkpoint_path(table.path), write_batch, options, output_mode)


def materialise_batch(batch: DataFrame) -> None:
    """Evaluate a batch with a no-op write. Spark updates streaming state only if the batch is evaluated."""
    batch.write.format("noop").mode("append").save()


@contextmanager
def held(batch: DataFrame) -> Iterator[None]:
    """Cache a batch within the context. If an executor is lost, its partitions are recomputed from the source."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def get_checkpoint_path(path: str) -> str:
    """Return the checkpoint path, nested in the output directory so that both are deleted together."""
    return f"{path}/_progress"


def get_stream_name(spark: SparkSession, checkpoint_path: str) -> str:
    """Get or create a unique name stored with the checkpoint, so batch IDs never collide across streams."""
    checkpoint_dir = Folder(spark, checkpoint_path)
    if not checkpoint_dir.exists("name"):
        checkpoint_dir.create_text("name", f"stream-{uuid.uuid4().hex}")
    return checkpoint_dir.read_text("name")


def _get_state_store_conf(spark: SparkSession, options: RunOptions) -> dict[str, str]:
    """Return the session config that a query captures at startup, respecting the user's state store settings."""
    defaults = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    return defaults | {
        SHUFFLE_PARTITIONS_CONF_KEY: str(
            options.state_partitions or get_key_partitions(spark)
        )
    }
