"""Jobs for publishing events to the topic, and for Bronze ingestion and maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.contract.document import Contract
from ordermart.layers import bronze
from ordermart.plans.wiring import BATCH_BYTES, read_bronze, stream_input
from ordermart.session import run_concurrently, new_work_dir
from ordermart.sources.inputs import read_input
from ordermart.sources.parquet import empty_table, read_table
from ordermart.sources.topic import FolderTopic, encode_events
from ordermart.streaming.ingest import Ingest
from ordermart.streaming.runner import DRAIN, RunOptions

BACKFILL_CUTOFFS = ("2026-03-02", "2026-03-16")


def order_event_publish(
    spark: SparkSession, data_dir: str, topic: FolderTopic | None = None
) -> DataFrame:
    """Republish Bronze events to a topic to seed a new environment or replay history.

    Every row, including duplicates and invalid rows, becomes one JSON message keyed by seller. Returns
    the published messages with order ID, status and event time extracted from the payload.
    """
    topic = topic or FolderTopic(new_work_dir(spark, "topic"))
    topic.publish(encode_events(read_bronze(spark, data_dir)))
    payload_fields_expr = "json_tuple(payload, 'order_id', 'status', 'event_ts') AS (order_id, status, event_ts)"
    return topic.read(spark).selectExpr("msg_key", payload_fields_expr, "payload")


def bronze_ingest(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Ingest the topic into Bronze and return the table, with one row per decodable message.

    Nothing is cleaned or deduplicated, so every downstream layer can be rebuilt from Bronze.
    Undecodable messages go to the dead-letter table without blocking the stream.
    """
    ingest = Ingest.under(new_work_dir(spark, "ingest"))
    ingest.run(stream_input(spark, data_dir, "order_messages", batch_bytes))
    return bronze.read(spark, ingest.bronze_path)


def bronze_ingest_resume(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Simulate failure recovery: interrupt ingestion, resume it, then rerun it with no new messages.

    Returns row counts, order counts and ingestion times per date partition, which match an uninterrupted run.
    """
    ingest = Ingest.under(new_work_dir(spark, "ingest"))
    message_stream = stream_input(spark, data_dir, "order_messages", batch_bytes)
    for options in (RunOptions(stop_after=1), DRAIN, DRAIN):
        ingest.run(message_stream, options)
    return bronze.date_summary(bronze.read(spark, ingest.bronze_path))


def gated_ingest(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Ingest only messages that pass contract validation, keeping invalid data out of Bronze.

    Returns one row per message from the Bronze and dead-letter tables, with its route and any errors.
    """
    ingest = Ingest.under(new_work_dir(spark, "ingest"))
    ingest.run_gated(
        stream_input(spark, data_dir, "order_messages", batch_bytes), Contract.load()
    )
    accepted_df = read_table(
        spark,
        ingest.bronze_path,
        schemas.table(schemas.DATED_BRONZE, message_id=schemas.LONG),
    )
    rejected_df = read_table(spark, ingest.dead_letter_path, schemas.REJECTED)
    return accepted_df.selectExpr(
        "message_id",
        "'bronze' AS route",
        "order_id",
        "date",
        "cast(array() AS array<string>) AS errors",
    ).unionByName(
        rejected_df.selectExpr("message_id", "'dead_letter' AS route", "errors"),
        allowMissingColumns=True,
    )


def bronze_backfill(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = BACKFILL_CUTOFFS
) -> DataFrame:
    """Backfill a new Bronze table in batch mode and return it with its date column.

    Each ingestion time range is one idempotent load. A final empty load writes a commit marker
    to record that the backfill is complete.
    """
    path = _backfill(read_bronze(spark, data_dir), cuts)
    bronze.append(empty_table(spark, schemas.BRONZE), path, "backfill-end")
    return bronze.read(spark, path)


def bronze_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = bronze.TARGET_FILE_BYTES
) -> DataFrame:
    """Backfill a Bronze table and write a compacted copy, as fewer, larger files are cheaper to list and scan.

    Returns row and file counts per date before and after compaction. The source table is unchanged.
    """
    path = _backfill(read_bronze(spark, data_dir), BACKFILL_CUTOFFS)
    return bronze.compact(spark, path, new_work_dir(spark, "compacted"), file_bytes)


def bronze_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and archived Bronze tables by column name, allowing for schema differences.

    Missing columns are filled with null, `quantity` is cast to the wider type, and `layout`
    identifies each row's source.
    """
    archive_df = read_input(spark, data_dir, "bronze_archive")
    return bronze.union_layouts(
        {"current": read_bronze(spark, data_dir), "archive": archive_df}
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze events that were delivered more than once.

    Unlike Silver, this keeps every version of an order: one row per distinct event, with its
    delivery count.
    """
    return bronze.deduplicate_events(read_bronze(spark, data_dir))


def _backfill(bronze_df: DataFrame, cuts: Sequence[str]) -> str:
    """Split rows by ingestion time at `cuts`, append each range to a new table as one load, and return its path."""
    path = new_work_dir(bronze_df.sparkSession, "bronze")
    ingested_at = F.col("ingested_at")
    cutoff_conditions = [
        F.lit(True),
        *(ingested_at >= cutoff for cutoff in sorted(cuts)),
        F.lit(False),
    ]
    load_filters = {
        f"backfill-{i}": start & ~end
        for i, (start, end) in enumerate(pairwise(cutoff_conditions))
    }
    run_concurrently(
        bronze_df.sparkSession,
        lambda load_id: bronze.append(
            bronze_df.filter(load_filters[load_id]), path, load_id
        ),
        load_filters,
    )
    return path
