"""Input readers and lakehouse setup helpers shared across jobs."""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.contract import payloads
from ordermart.layers import bronze, gold, silver
from ordermart.layers.lakehouse import Lakehouse
from ordermart.session import new_work_dir
from ordermart.sources.files import Folder
from ordermart.sources.inputs import input_path, read_input
from ordermart.sources.parquet import repartition_if_small
from ordermart.sources.topic import replay_as_stream

BATCH_BYTES = 8 << 30
# Split small tables into at least this many batches so that a replay can always be interrupted midway.
MIN_BATCHES = 3


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_orders")


def get_bronze_size(spark: SparkSession, data_dir: str) -> int:
    return Folder(spark, input_path(data_dir, "bronze_orders")).size()


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_input(spark, data_dir, "order_messages"),
        input_path(data_dir, "order_messages"),
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = BATCH_BYTES,
    root: str | None = None,
    fewest_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Replay a raw table as a stream. Pass a stable `root` if the job needs to resume in a later run."""
    replay_path = f"{root}/replay" if root else new_work_dir(spark, "replay")
    return replay_as_stream(
        read_input(spark, data_dir, table_name),
        input_path(data_dir, table_name),
        replay_path,
        batch_bytes,
        fewest_batches,
    )


def messages_to_bronze(messages_df: DataFrame) -> DataFrame:
    """Parse topic messages into Bronze rows."""
    return bronze.with_ingested_at(payloads.events(messages_df)).selectExpr(
        *schemas.BRONZE.names
    )


def derive_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.build_orders(read_bronze(spark, data_dir))


def derive_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.fact_orders(derive_silver(spark, data_dir))


def open_lakehouse(root: str) -> Lakehouse:
    """Return the lakehouse at `root`, with a serving database name unique to that path."""
    return Lakehouse.under(
        root, database=f"serving_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"
    )


def create_lakehouse(spark: SparkSession) -> Lakehouse:
    return open_lakehouse(new_work_dir(spark, "lakehouse"))


def create_lakehouse_from_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse that reads Bronze in place from `data_dir`."""
    return dataclasses.replace(
        create_lakehouse(spark), bronze_path=input_path(data_dir, "bronze_orders")
    )


def build_gold_lakehouse(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = gold.TABLES
) -> Lakehouse:
    """Create a lakehouse and build unpartitioned Silver and the given Gold tables from the Bronze table in `data_dir`."""
    lakehouse = create_lakehouse_from_bronze(spark, data_dir)
    gold.rebuild(
        silver.write_flat(read_bronze(spark, data_dir), lakehouse.silver_root),
        lakehouse.gold_root,
        table_names,
    )
    return lakehouse
