"""Kafka and file-based implementations of the order topic. All sources return the `schemas.MESSAGE` columns."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.sources.files import Folder
from ordermart.sources.parquet import append_once, count_files, read_table

_MIN_ROWS_PER_FILE = 4_000
_MAX_ROWS_PER_FILE = 1_000_000


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event's non-null fields to a JSON `payload`, with the seller ID as `msg_key`."""
    payload = F.to_json(F.struct(*schemas.EVENT.names), {"ignoreNullFields": "true"})
    return events.select(F.expr("seller_id AS msg_key"), payload.alias("payload"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Publish messages and wait for broker acknowledgment. Messages with the same key share a partition."""
        records = messages.selectExpr("msg_key AS key", "payload AS value")
        records.write.format("kafka").options(**self._options(topic=self.name)).save()

    def stream(self, spark: SparkSession, batch_size: int = 5_000_000) -> DataFrame:
        """Stream from the earliest offset, with at most `batch_size` messages per micro-batch."""
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=str(batch_size),
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID encodes offset and partition, so it is unique within the topic."""
    return records.selectExpr(
        "shiftleft(`offset`, 16) + `partition` AS message_id",
        "`partition` AS shard",
        "`timestamp` AS broker_ts",
        "cast(`key` AS string) AS msg_key",
        "cast(`value` AS string) AS payload",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic emulated by a directory of Parquet files, partitioned by shard."""

    path: str
    shards: int = 24

    def publish(self, messages: DataFrame) -> None:
        """Append messages without a shuffle. Each key maps to one shard, which tasks may write to concurrently.

        Message IDs are unique within a call, and globally unique when combined with `broker_ts`.
        """
        sharded_messages = messages.selectExpr(
            "monotonically_increasing_id() AS message_id",
            f"pmod(hash(coalesce(msg_key, payload)), {self.shards:d}) AS shard",
            "current_timestamp() AS broker_ts",
            "msg_key",
            "payload",
        )
        sharded_messages.write.mode("append").partitionBy("shard").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, schemas.MESSAGE)

    def stream(self, spark: SparkSession, batch_size: int = 1_000) -> DataFrame:
        """Stream from the oldest file, with at most `batch_size` files per micro-batch."""
        return (
            spark.readStream.schema(schemas.MESSAGE)
            .option("maxFilesPerTrigger", batch_size)
            .parquet(self.path)
        )


def read_json_lines_stream(
    spark: SparkSession,
    folder: str,
    batch_size: int = 1_000,
    clock: datetime | None = None,
) -> DataFrame:
    """Stream the files in `folder` as one message per line, with at most `batch_size` files per micro-batch.

    Lines are read as text because Spark's JSON reader would coerce types and explode arrays. The message
    key is the file name, so dead letters can be traced to their source. `clock` sets a fixed `broker_ts`.
    """
    # With the default maxFileAge, Spark skips files that arrive with a week-old modification time.
    lines = spark.readStream.options(
        maxFilesPerTrigger=batch_size, maxFileAge="36500d"
    ).text(folder)
    return lines.select(
        F.expr("cast(NULL AS bigint) AS message_id"),
        F.expr("cast(NULL AS int) AS shard"),
        (F.lit(clock) if clock else F.current_timestamp()).alias("broker_ts"),
        F.expr("_metadata.file_name AS msg_key"),
        F.expr("value AS payload"),
    )


def replay_as_stream(
    df: DataFrame, path: str, staging_path: str, batch_bytes: int, min_batches: int = 1
) -> DataFrame:
    """Replay the Parquet table `df`, stored at `path`, in micro-batches of up to roughly `batch_bytes`.

    The file source cannot split a file across batches. A table with enough files is streamed in place;
    otherwise it is first rewritten as smaller files at `staging_path`. An existing staged copy is
    reused because the streaming checkpoint tracks file names.
    """
    spark = df.sparkSession
    num_batches = max(math.ceil(Folder(spark, path).size() / batch_bytes), min_batches)
    if (num_files := count_files(df)) < max(num_batches, 2):
        append_once(
            df, staging_path, "copy", maxRecordsPerFile=_rows_per_file(df, num_batches)
        )
        path = staging_path
        num_files = count_files(spark.read.schema(df.schema).parquet(staging_path))
    files_per_batch = max(math.ceil(num_files / num_batches), 1)
    stream = (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    return stream.selectExpr(*df.columns)


def _rows_per_file(df: DataFrame, num_batches: int) -> int:
    """Return a row count that yields one file per core per batch, unless the files would be too small or large."""
    rows_per_batch = max(math.ceil(df.count() / num_batches), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = max(
        min(cores, rows_per_batch // _MIN_ROWS_PER_FILE),
        math.ceil(rows_per_batch / _MAX_ROWS_PER_FILE),
    )
    return math.ceil(rows_per_batch / num_files)
