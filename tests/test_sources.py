"""Tests for topics, idempotent appends, the commit log and merged tables."""

import json
import shutil
from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from ordermart import schemas
from ordermart.operators.keyed import net_per_key
from ordermart.plans import landing
from ordermart.plans.wiring import read_bronze
from ordermart.sources.files import Folder
from ordermart.sources.journal import CommitLog
from ordermart.sources.merged_table import (
    MAX_PARTS,
    MergedTable,
    find_superseded_partitions,
)
from ordermart.sources.parquet import TASK_BYTES, append_once, read_table, replace_table
from ordermart.sources.topic import FolderTopic, KafkaTopic
from tests.comparing import collect_records, collect_tuples
from tests.made_up import create_df_from_tuples

COUNTS_SCHEMA = schemas.table(k=schemas.TEXT, n=schemas.LONG)


def create_counts_df(spark, **rows: int):
    return create_df_from_tuples(spark, "k string, n long", rows.items())


def create_counts_table(spark, path: Path) -> MergedTable:
    return MergedTable(
        spark, str(path), COUNTS_SCHEMA, ["k"], partial(net_per_key, keys=["k"])
    )


def test_published_payloads_deserialize_to_source_events(spark, messy_data, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), shards=5)
    published = collect_records(landing.order_event_publish(spark, messy_data, topic))
    events = collect_records(read_bronze(spark, messy_data).drop("ingested_at"))

    expected_payloads = (
        {name: value for name, value in fields.items() if value is not None}
        for fields in events
    )
    assert Counter(repr(json.loads(row["payload"])) for row in published) == Counter(
        map(repr, expected_payloads)
    )
    for row in published:
        fields = json.loads(row["payload"])
        assert list(row.values())[:4] == [
            fields.get(name) for name in ("seller_id", "order_id", "status", "event_ts")
        ]

    key_shard_pairs = collect_tuples(
        topic.read(spark)
        .filter("msg_key IS NOT NULL")
        .select("msg_key", "shard")
        .distinct()
    )
    assert len(key_shard_pairs) == len(dict(key_shard_pairs))
    assert set(dict(key_shard_pairs).values()) == set(range(5))


def test_kafka_topic_converts_between_records_and_messages(spark, monkeypatch):
    """Stub Spark's load and save calls and check their inputs, since no broker is available."""
    broker_ts, captured = datetime(2026, 3, 30), {}
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    kafka_df = create_df_from_tuples(
        spark,
        kafka_schema,
        [(b"s1", "é".encode(), 0, 1, broker_ts), (None, None, 1, 1, broker_ts)],
    )
    for builder in (DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            builder, "options", lambda self, **options: captured.update(options) or self
        )
    monkeypatch.setattr(DataStreamReader, "load", lambda self: kafka_df)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: captured.update(sent=self._df.columns)
    )

    topic = KafkaTopic("broker.invalid:9092", "orders")
    messages_df = topic.stream(spark, batch_size=100)
    topic.publish(messages_df)
    assert collect_tuples(messages_df) == [
        (65536, 0, broker_ts, "s1", "é"),
        (65537, 1, broker_ts, None, None),
    ]
    assert captured == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
        "topic": "orders",
        "sent": ["key", "value"],
    }


def test_missing_ok_returns_empty_df_only_for_missing_table(spark, tmp_path):
    empty_df = read_table(
        spark, str(tmp_path / "missing"), COUNTS_SCHEMA, missing_ok=True
    )
    assert (empty_df.schema, empty_df.count()) == (COUNTS_SCHEMA, 0)
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path / "missing"), COUNTS_SCHEMA)

    # Write a deliberately corrupt Parquet file.
    (tmp_path / "part.parquet").write_text("not Parquet")
    with pytest.raises(Py4JJavaError):
        read_table(spark, str(tmp_path), COUNTS_SCHEMA, missing_ok=True).count()


def test_replace_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(create_counts_df(spark, a=1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_after_failure_before_commit_marker(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("lost the connection")

    path = str(tmp_path)
    counts_df = create_counts_df(spark, a=1, b=2, c=3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", fail)
        append_once(counts_df.filter("k < 'c'"), path, "first", ["k"])

    for _ in range(2):
        append_once(counts_df, path, "first", ["k"])
    append_once(create_counts_df(spark, a=1), path, "second", ["k"])
    assert collect_tuples(read_table(spark, path, COUNTS_SCHEMA)) == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_append_avoids_per_file_filesystem_calls(spark, tmp_path, monkeypatch):
    call_counts, original_at = Counter(), Folder._at
    monkeypatch.setattr(
        Folder,
        "_at",
        lambda folder, name: call_counts.update([folder.path])
        or original_at(folder, name),
    )
    for num_files in (2, 20):
        append_once(
            spark.range(num_files).selectExpr("id AS k", "id AS n"),
            str(tmp_path / str(num_files)),
            "load",
            ["k"],
        )
    assert (
        len(list(tmp_path.glob("20/**/*.parquet"))) == 20
        and len(set(call_counts.values())) == 1
    )


def test_folder_removes_only_subfolders_it_created(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    owned_dir = folder.new_subfolder("x")
    retained_dir = folder.new_subfolder("x")
    unowned_dir = Folder(spark, str(tmp_path)).new_subfolder("x")
    for name in (owned_dir, retained_dir, unowned_dir):
        (tmp_path / name).mkdir()
    folder.remove_own(keep=[retained_dir])
    assert {entry.name for entry in tmp_path.iterdir()} == {retained_dir, unowned_dir}


def test_commit_log_rejects_conflicting_write(spark, tmp_path):
    first_writer, second_writer = (
        CommitLog(Folder(spark, str(tmp_path))) for _ in range(2)
    )
    first_writer.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"})
    assert second_writer.history() == [{"by": "first"}]


def test_reopened_table_merges_idempotently_and_reports_superseded_partitions(
    spark, tmp_path
):
    assert collect_tuples(create_counts_table(spark, tmp_path).read()) == []
    expected = Counter()
    for batch_id, batch in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"b": -1, "c": 5}, {}, {"b": 7}] * 2
    ):
        for _ in range(2):
            create_counts_table(spark, tmp_path).merge(
                create_counts_df(spark, **batch), batch_id
            )
        expected.update(batch)
        assert dict(
            collect_tuples(create_counts_table(spark, tmp_path).read())
        ) == dict(+expected)

    superseded_dirs = find_superseded_partitions(spark, str(tmp_path))
    retained_dirs = {
        str(partition_dir) for partition_dir in tmp_path.glob("part=*")
    } - set(superseded_dirs)
    assert len(retained_dirs) == 2
    for partition_dir in superseded_dirs:
        shutil.rmtree(partition_dir)
    # Simulate a new application, where the table directory exists but has no catalog entry.
    spark.sql(f"DROP TABLE {CommitLog(Folder(spark, str(tmp_path))).newest()['name']}")
    assert dict(collect_tuples(create_counts_table(spark, tmp_path).read())) == dict(
        +expected
    )


def test_read_covering_returns_only_requested_and_null_keys(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    for _ in range(2):
        table.merge(
            create_df_from_tuples(
                spark, "k string, n long", [("a", 1), ("b", 1), (None, 1)]
            )
        )
    assert collect_tuples(table.read_covering(create_counts_df(spark, a=0, z=0))) == [
        ("a", 2),
        (None, 2),
    ]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    table.merge(create_counts_df(spark, a=1))
    with pytest.raises(Exception, match="bad batch"):
        table.merge(
            spark.range(1).selectExpr(
                "'a' AS k", "bigint(raise_error('bad batch')) AS n"
            )
        )
    assert collect_tuples(table.read()) == [("a", 1)]
    table.merge(create_counts_df(spark, a=1))
    assert collect_tuples(table.read()) == [("a", 2)]


def test_bucket_count_uses_size_reserved_before_first_merge_attempt(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    parallelism = spark.sparkContext.defaultParallelism
    table.reserve(parallelism * TASK_BYTES + 1)
    with pytest.raises(Exception, match="bad batch"):
        table.merge(
            spark.range(1).selectExpr(
                "'a' AS k", "bigint(raise_error('bad batch')) AS n"
            )
        )
    table.reserve(5 * parallelism * TASK_BYTES)
    table.merge(create_counts_df(spark, a=1))
    assert (
        CommitLog(Folder(spark, str(tmp_path))).newest()["buckets"] == 2 * parallelism
    )


def test_merged_table_retains_only_current_and_previous_snapshots(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    for _ in range(MAX_PARTS + 1):
        previous_df = table.read()
        table.merge(create_counts_df(spark, a=1))
    assert collect_tuples(previous_df) == [("a", MAX_PARTS)]
    table.merge(create_counts_df(spark, a=1))
    assert len(list(tmp_path.glob("part=*"))) == 2
