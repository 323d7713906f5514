"""Streaming jobs for order delivery matching and buyer sessionization."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators.joins import lookup_join
from ordermart.operators.sessions import fuse_sessions
from ordermart.reports.versions import with_event_time
from ordermart.sources.merged_table import MergedTable, upsert_table
from ordermart.streaming import runner
from ordermart.streaming.relay import deduplicate_stream
from ordermart.streaming.runner import DRAIN, RunOptions

DELIVERY_DEADLINE = timedelta(hours=72)
SESSION_GAP = timedelta(minutes=30)

# Milestones are salted (the `lane` column) so that an order with many events does not skew one bucket.
_NUM_SALT_BUCKETS = 8
_MILESTONE_SCHEMA = schemas.table(
    order_id=schemas.TEXT,
    lane=schemas.INT,
    status=schemas.TEXT,
    event_time=schemas.TIMESTAMP,
)
_MATCH_SCHEMA = schemas.table(
    order_id=schemas.TEXT,
    created_at=schemas.TIMESTAMP,
    closed_at=schemas.TIMESTAMP,
    outcome=schemas.TEXT,
)
_SESSION_SCHEMA = schemas.table(
    buyer_id=schemas.TEXT,
    first_at=schemas.TIMESTAMP,
    last_at=schemas.TIMESTAMP,
    placements=schemas.LONG,
)


def match_deliveries(
    bronze_stream: DataFrame,
    base_path: str,
    report_time: datetime,
    deadline: timedelta = DELIVERY_DEADLINE,
    options: RunOptions = DRAIN,
) -> DataFrame:
    """Match each created order to its first delivery or cancellation within the deadline.

    A late-arriving creation event with an earlier timestamp can change the match, so all milestones
    are retained and the orders affected by each batch are rematched. Open orders are classified as
    `overdue` or `pending` at read time, because the outcome depends on `report_time`.
    """
    spark = bronze_stream.sparkSession
    merge_keys = ["order_id", "lane"]
    milestones_table = MergedTable(
        spark,
        f"{base_path}/milestones",
        _MILESTONE_SCHEMA,
        merge_keys,
        lambda df: df.distinct(),
    )
    matches_table = upsert_table(
        spark, f"{base_path}/matches", _MATCH_SCHEMA, ["order_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        milestones_table.merge(batch_df, batch_id)
        salted_keys_df = (
            batch_df.select("order_id")
            .distinct()
            .withColumn("lane", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS)))))
        )
        affected_df = milestones_table.read_covering(salted_keys_df)
        matches_table.merge(
            _match_milestones(affected_df, deadline).withColumn(
                "batch_id", F.lit(batch_id)
            ),
            batch_id,
        )

    events_df = with_event_time(bronze_stream).filter(
        "status IN ('CREATED', 'DELIVERED', 'CANCELLED')"
    )
    events_df = events_df.withColumn(
        "lane", F.expr(f"pmod(hash(event_time), {_NUM_SALT_BUCKETS})")
    )
    runner.run(
        events_df.select(*_MILESTONE_SCHEMA.names).dropna(),
        runner.get_checkpoint_path(base_path),
        write_batch,
        options,
    )
    open_outcome = F.when(
        F.col("created_at") < report_time - deadline, "overdue"
    ).otherwise("pending")
    return (
        matches_table.read()
        .drop("batch_id")
        .withColumn("outcome", F.coalesce("outcome", open_outcome))
    )


def _match_milestones(milestones_df: DataFrame, deadline: timedelta) -> DataFrame:
    created_df = (
        milestones_df.filter("status = 'CREATED'")
        .groupBy("order_id")
        .agg(F.expr("min(event_time) AS created_at"))
    )
    # CANCELLED sorts before DELIVERED, so a cancellation takes precedence when timestamps tie.
    closed_df = (
        lookup_join(
            milestones_df.filter("status <> 'CREATED'"),
            created_df,
            ["order_id"],
            "inner",
        )
        .filter(
            F.col("event_time").between(
                F.col("created_at"), F.col("created_at") + deadline
            )
        )
        .groupBy("order_id")
        .agg(
            F.expr(
                "min(struct(event_time AS closed_at, lower(status) AS outcome)) AS closing"
            )
        )
    )
    return created_df.join(closed_df, "order_id", "left").select(
        "order_id", "created_at", "closing.*"
    )


def buyer_sessions(
    bronze_stream: DataFrame,
    path: str,
    gap: timedelta = SESSION_GAP,
    options: RunOptions = DRAIN,
) -> DataFrame:
    """Sessionize each buyer's new orders. A late-arriving order may extend or merge sessions.

    Spark's `session_window` is not used because it either requires a watermark or emits all sessions
    in every batch, and it sorts each buyer's events in a single task.
    """
    created_df = with_event_time(bronze_stream).filter(
        "status = 'CREATED' AND buyer_id <> '' AND order_id <> '' AND event_time IS NOT NULL"
    )
    dedup_keys = ["buyer_id", "order_id", "event_time"]
    placements_df = deduplicate_stream(created_df.select(dedup_keys), dedup_keys)
    intervals_df = placements_df.selectExpr(
        "buyer_id",
        "event_time AS first_at",
        "event_time AS last_at",
        "1L AS placements",
    )
    merge_sessions = partial(fuse_sessions, key="buyer_id", count="placements", gap=gap)
    sessions_table = MergedTable(
        bronze_stream.sparkSession, path, _SESSION_SCHEMA, ["buyer_id"], merge_sessions
    )
    runner.merge_into(sessions_table, intervals_df, options)
    return sessions_table.read()
