"""Helpers for reading, overwriting and appending to Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.session import applied
from ordermart.sources.files import Folder

LOAD_MARKER_DIR = "_loads"
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Bytes of Parquet that one task can sort without spilling. Rows are over ten times larger in memory.
TASK_BYTES = 32 << 20

_MIN_SPLIT_BYTES = 4 << 20


@contextmanager
def dense_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily write Parquet with zstd compression and cap input splits at `TASK_BYTES`.

    Order data is mostly hexadecimal IDs and timestamp strings, which Spark's default codec compresses poorly.
    """
    with applied(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ), _use_small_splits(spark):
        yield


def _use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    split_bytes = min(
        TASK_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return applied(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)})


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = ", ".join(
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def read_table(
    spark: SparkSession, path: str, schema: StructType, *, missing_ok: bool = False
) -> DataFrame:
    """Read a table with columns in schema order. Partition values come from the directory names.

    With `missing_ok`, a nonexistent path returns an empty DataFrame. All other errors propagate.
    """
    if missing_ok and not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths out of the JVM."""
    return len(df._jdf.inputFiles())


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table whose scan is too small to use all cores. Useful before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = Folder(df.sparkSession, path).size() < num_cores * _MIN_SPLIT_BYTES
    return df.repartition(num_cores) if is_small else df


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite an entire table, leaving no stale partitions.

    To guard against a mistyped path, raises `FileExistsError` if the directory contains unrelated entries.
    """
    allowed = re.compile(
        rf"_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*|part-.*|({'|'.join(partition_by)})=.*"
    )
    if unexpected := [
        name
        for name in Folder(rows.sparkSession, path).find("*")
        if not allowed.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of the table to replace"
        )
    writer = (
        rebalance_for_write(rows, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).parquet(path)


def append_once(
    rows: DataFrame,
    path: str,
    load_id: str,
    partition_by: Sequence[str] = (),
    *,
    gather: bool = True,
    **options,
) -> None:
    """Idempotently append `rows` under `load_id`. Retrying a complete or partial load adds no duplicates.

    Each load writes a `load=<load_id>` subpartition within each `partition_by` partition, overwriting
    any left by a failed attempt. A marker file then permanently records the load as complete. Unlike
    a streaming file sink, this produces plain directories that streams and backfills can share.
    With `gather=False` there is no shuffle, and each task writes a file to every partition it has rows for.
    `options` are passed to the writer.
    """
    if not is_load_complete(rows.sparkSession, path, load_id):
        output_df = rebalance_for_write(rows, partition_by) if gather else rows
        writer = output_df.withColumn("load", F.lit(load_id)).write.mode("overwrite")
        with nullcontext() if gather else _use_small_splits(rows.sparkSession):
            writer.options(partitionOverwriteMode="dynamic", **options).partitionBy(
                *partition_by, "load"
            ).parquet(path)
        Folder(rows.sparkSession, path).create_text(f"{LOAD_MARKER_DIR}/{load_id}", "")


def is_load_complete(spark: SparkSession, path: str, load_id: str) -> bool:
    """Return whether `append_once` has completed the given load."""
    return Folder(spark, path).exists(f"{LOAD_MARKER_DIR}/{load_id}")


def list_completed_loads(spark: SparkSession, path: str) -> list[str]:
    return Folder(spark, f"{path}/{LOAD_MARKER_DIR}").find("*")


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits oversized partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows
