"""Tests that streaming jobs recover from interruptions with the same results as uninterrupted runs."""

from collections import Counter
from datetime import UTC, date, datetime
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermart import schemas
from ordermart.contract.document import Contract
from ordermart.layers import bronze, merges
from ordermart.plans.delivery import topic_to_serving
from ordermart.plans.live import REPORT_TIME, stream_silver_upsert
from ordermart.plans.specifications import load_specification
from ordermart.plans.wiring import messages_to_bronze, read_messages, stream_input
from ordermart.sources.files import Folder
from ordermart.sources.inputs import input_path, read_input
from ordermart.sources.parquet import read_table
from ordermart.sources.topic import read_json_lines_stream, replay_as_stream
from ordermart.streaming import journeys, live_tables, monitors, relay, runner
from ordermart.streaming.ingest import Ingest
from ordermart.streaming.runner import DRAIN, RunOptions
from tests.comparing import assert_matches_sql, collect_records, collect_tuples
from tests.made_up import delivery, messages, payload, write_parquet, write_raw_tables

RESTARTABLE_STREAMS = {
    "stream_silver_upsert": ("bronze_orders", live_tables.upsert_silver),
    "stream_buyer_sessions": ("bronze_orders", journeys.buyer_sessions),
    "stream_delivery_match": (
        "bronze_orders",
        lambda df, path, options: journeys.match_deliveries(
            df, path, REPORT_TIME, options=options
        ),
    ),
    "stream_seller_daily": (
        "order_messages",
        lambda df, path, options: live_tables.maintain_seller_daily(
            messages_to_bronze(df), path, options
        ),
    ),
    "stream_hourly_volume": ("order_messages", monitors.hourly_volume),
    "stream_reject_monitor": (
        "order_messages",
        lambda df, path, options: monitors.monitor_reject_rate(
            df, Contract.load(), path, options
        ),
    ),
}


class BronzeStreamSource:
    """Streaming file source for Bronze rows. Each call to `drop` writes one batch of input."""

    def __init__(self, spark, path: Path) -> None:
        path.mkdir()
        self._path = path
        self.stream = spark.readStream.schema(schemas.BRONZE).parquet(str(path))

    def drop(self, *rows: dict) -> None:
        write_parquet(
            self._path / f"{len(list(self._path.iterdir()))}.parquet",
            schemas.BRONZE,
            rows,
        )


@pytest.fixture
def inbox(spark, tmp_path) -> BronzeStreamSource:
    return BronzeStreamSource(spark, tmp_path / "inbox")


@pytest.mark.parametrize("name", RESTARTABLE_STREAMS)
def test_restarted_stream_matches_specification(spark, messy_data, tmp_path, name):
    table, job = RESTARTABLE_STREAMS[name]
    stream = stream_input(spark, messy_data, table, fewest_batches=2)
    partial_rows = collect_tuples(
        job(stream, str(tmp_path), options=RunOptions(stop_after=1))
    )
    final_df = job(stream, str(tmp_path), options=DRAIN)
    assert partial_rows and partial_rows != collect_tuples(final_df)
    assert_matches_sql(final_df, messy_data, load_specification(name))


def test_resumed_ingest_preserves_files_and_writes_messages_exactly_once(
    spark, messy_data, tmp_path
):
    def get_file_mtimes() -> dict:
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}

    ingest = Ingest.under(str(tmp_path))
    stream = stream_input(spark, messy_data, "order_messages", fewest_batches=4)
    ingest.run(stream, RunOptions(stop_after=2))
    partial_mtimes = get_file_mtimes()
    ingest.run(stream)
    final_mtimes = get_file_mtimes()
    ingest.run(stream)

    assert (
        partial_mtimes
        and partial_mtimes.items() < final_mtimes.items()
        and get_file_mtimes() == final_mtimes
    )
    assert_matches_sql(
        bronze.read(spark, ingest.bronze_path),
        messy_data,
        load_specification("bronze_ingest"),
    )
    dead_letter_df = read_table(
        spark, ingest.dead_letter_path, schemas.DEAD_LETTER
    ).drop("shard", "broker_ts")
    assert_matches_sql(dead_letter_df, messy_data, load_specification("dead_letters"))


def test_resumed_validated_ingest_routes_each_message_to_one_sink(
    spark, messy_data, tmp_path
):
    ingest = Ingest.under(str(tmp_path))
    stream = stream_input(spark, messy_data, "order_messages", fewest_batches=2)
    for options in (RunOptions(stop_after=1), DRAIN):
        ingest.run_gated(stream, Contract.load(), options)
    accepted_df = spark.read.parquet(ingest.bronze_path).select("message_id")
    rejected_df = spark.read.parquet(ingest.dead_letter_path).select("message_id")
    assert collect_tuples(accepted_df.union(rejected_df)) == collect_tuples(
        read_messages(spark, messy_data).select("message_id")
    )


def test_topic_to_serving_is_idempotent(spark, tmp_path):
    update_payload = payload(seller_id="s2", event_ts="2026-03-05T08:00:00")
    data_dir = write_raw_tables(
        tmp_path / "raw",
        bronze_orders=[delivery()],
        order_messages=messages([update_payload, "{cut"]),
    )
    for _ in range(2):
        serving_df = topic_to_serving(spark, data_dir, root=str(tmp_path))
        assert collect_tuples(serving_df) == [
            (date(2026, 3, 5), "s2", "Books", 1, 10.0, 0)
        ]
    ingest = Ingest.under(str(tmp_path))
    assert [
        spark.read.parquet(path).count()
        for path in (ingest.bronze_path, ingest.dead_letter_path)
    ] == [2, 1]


def test_two_streams_can_write_to_same_bronze_table(spark, tmp_path):
    ingestion_time = datetime(2026, 4, 13, tzinfo=UTC)
    for source in ("east", "west"):
        (tmp_path / source).mkdir()
        (tmp_path / source / "drop.jsonl").write_text(
            f"{payload(order_id=source, event_ts='?')}\n[{payload()}]\n"
        )
        ingest = Ingest(
            str(tmp_path / "bronze"),
            str(tmp_path / "dead"),
            str(tmp_path / f"{source}-progress"),
        )
        ingest.run(
            read_json_lines_stream(spark, str(tmp_path / source), clock=ingestion_time)
        )

    expected_metadata = ("2026-04-13T00:00:00.000000+00:00", date(2026, 4, 13))
    bronze_df = bronze.read(spark, ingest.bronze_path).select(
        "order_id", "ingested_at", "date"
    )
    assert collect_tuples(bronze_df) == [
        ("east", *expected_metadata),
        ("west", *expected_metadata),
    ]
    dead_letter_df = spark.read.parquet(ingest.dead_letter_path).select(
        "msg_key", "reason"
    )
    assert collect_tuples(dead_letter_df) == [("drop.jsonl", "not_object")] * 2


def test_deduplicates_messages_across_batches_and_restarts(spark, messy_data, tmp_path):
    stream = stream_input(spark, messy_data, "order_messages", fewest_batches=3)
    partial_rows = collect_records(
        relay.deduplicate_messages(stream, str(tmp_path), RunOptions(stop_after=2))
    )
    final_rows = collect_records(relay.deduplicate_messages(stream, str(tmp_path)))
    input_rows = collect_records(read_messages(spark, messy_data))

    dedup_key = itemgetter("msg_key", "payload")
    assert Counter(map(dedup_key, final_rows)) == dict.fromkeys(
        map(dedup_key, input_rows), 1
    )
    assert all(row in input_rows for row in final_rows)
    assert 0 < len(partial_rows) < len(final_rows) < len(input_rows) and all(
        row in final_rows for row in partial_rows
    )


def test_deduplication_keeps_similar_but_distinct_messages(spark, tmp_path):
    key_payload_pairs = [
        (None, None),
        (None, ""),
        ("", None),
        ("", ""),
        ("a", "b"),
        ("ab", ""),
        ("null", None),
    ]
    rows = [
        row | {"msg_key": key}
        for row, (key, _) in zip(
            messages(text for _, text in key_payload_pairs), key_payload_pairs
        )
    ]
    write_parquet(tmp_path / "topic/all.parquet", schemas.MESSAGE, rows * 2)
    stream = spark.readStream.schema(schemas.MESSAGE).parquet(str(tmp_path / "topic"))
    assert relay.deduplicate_messages(stream, str(tmp_path / "passed")).count() == len(
        key_payload_pairs
    )


def test_enrichment_resumes_without_duplicates(spark, messy_data, tmp_path):
    stream = stream_input(spark, messy_data, "order_messages", fewest_batches=2)
    sellers_df = merges.current_sellers(read_input(spark, messy_data, "seller_loads"))
    relay.enrich_messages(stream, sellers_df, str(tmp_path), RunOptions(stop_after=1))
    enriched_df = relay.enrich_messages(stream, sellers_df, str(tmp_path))
    assert_matches_sql(
        enriched_df, messy_data, load_specification("stream_seller_enrichment")
    )


def test_job_supports_processing_time_trigger(inbox, tmp_path):
    inbox.drop(delivery(), delivery())
    options = RunOptions(every="1 second", stop_after=1)
    silver_df = live_tables.upsert_silver(
        inbox.stream, str(tmp_path / "silver"), options
    )
    assert collect_tuples(silver_df.select("order_id", "deliveries")) == [("o1", 2)]


def test_crash_between_aggregate_and_order_writes_applies_correction_once(
    inbox, tmp_path, monkeypatch
):
    def fail(_):
        raise OSError("crashed before the orders were stored")

    root = str(tmp_path / "daily")
    inbox.drop(delivery())
    live_tables.maintain_seller_daily(inbox.stream, root)
    inbox.drop(delivery(seller_id="s2", event_ts="2026-03-05", status="CANCELLED"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_tables.incremental, "tracked", fail)
        live_tables.maintain_seller_daily(inbox.stream, root)
    seller_daily_df = live_tables.maintain_seller_daily(inbox.stream, root)
    assert collect_tuples(seller_daily_df) == [
        (date(2026, 3, 5), "s2", "Books", 1, 10.0, 1)
    ]


def test_late_created_event_changes_matched_closing_event(inbox, tmp_path):
    def process_events(*events: tuple[str, str]) -> list[tuple]:
        inbox.drop(
            *(delivery(status=status, event_ts=event_ts) for status, event_ts in events)
        )
        matched_df = journeys.match_deliveries(
            inbox.stream, str(tmp_path / "matches"), REPORT_TIME
        )
        return collect_tuples(matched_df.select("closed_at", "outcome"))

    assert (
        process_events(("DELIVERED", "2026-03-12"), ("CANCELLED", "2026-03-08")) == []
    )
    assert process_events(("CREATED", "2026-03-09")) == [
        (datetime(2026, 3, 12), "delivered")
    ]
    assert process_events(("CREATED", "2026-03-08")) == [
        (datetime(2026, 3, 8), "cancelled")
    ]
    assert process_events(("CREATED", "2026-03-01")) == [(None, "overdue")]


def test_replays_date_partitioned_bronze_table(spark, messy_data, tmp_path):
    bronze.append(
        read_input(spark, messy_data, "bronze_orders"),
        input_path(str(tmp_path), "bronze_orders"),
        "all",
    )
    orders_df = stream_silver_upsert(spark, str(tmp_path))
    assert_matches_sql(
        orders_df, messy_data, load_specification("stream_silver_upsert")
    )


@pytest.mark.parametrize("files, batches", [(1, 3), (6, 3), (2, 1), (20, 10)])
def test_replay_keeps_batch_size_constant_as_table_grows(
    spark, tmp_path, files, batches
):
    path = str(tmp_path / "table")
    collected_batches = []
    spark.range(20 * batches, numPartitions=files).write.parquet(path)
    batch_bytes = Folder(spark, path).size() // batches + 1
    stream = replay_as_stream(
        spark.read.parquet(path), path, str(tmp_path / "copy"), batch_bytes
    )
    runner.run(
        stream,
        str(tmp_path / "progress"),
        lambda batch_df, _: collected_batches.append(
            [row.id for row in batch_df.collect()]
        ),
    )
    assert [len(batch) for batch in collected_batches] == [20] * batches
    assert sorted(row_id for batch in collected_batches for row_id in batch) == list(
        range(20 * batches)
    )
