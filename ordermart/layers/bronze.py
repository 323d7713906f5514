"""Bronze layer: every delivered event in raw form, append-only and partitioned by event date."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart import schemas
from ordermart.functions import times
from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import union_by_name
from ordermart.session import checkpoint, stage_as_parquet
from ordermart.sources.files import Folder
from ordermart.sources.parquet import (
    LOAD_MARKER_DIR,
    append_once,
    count_files,
    list_completed_loads,
    read_table,
)

TARGET_FILE_BYTES = 256 << 20

_PARTITIONED_SCHEMA = schemas.table(schemas.DATED_BRONZE, load=schemas.TEXT)


def with_ingested_at(events: DataFrame) -> DataFrame:
    """Add `ingested_at` from the broker timestamp, so a replayed batch gets the same values."""
    return events.withColumn("ingested_at", times.format_iso_timestamp("broker_ts"))


def with_date(df: DataFrame) -> DataFrame:
    """Add the `date` partition column from the date prefix of `event_ts`, or of `ingested_at` if that is invalid."""
    return df.withColumn(
        "date",
        F.coalesce(
            times.parse_date_prefix("event_ts"), times.parse_date_prefix("ingested_at")
        ),
    )


def append(df: DataFrame, path: str, load_id: str, *, gather: bool = True) -> None:
    """Append rows that have `ingested_at` to their date partitions. Idempotent per `load_id`.

    Bulk loads can disable `gather` to skip the shuffle; each task then writes one file per date in its input.
    """
    append_once(with_date(df), path, load_id, ["date"], gather=gather)


def read(spark: SparkSession, path: str, *, missing_ok: bool = False) -> DataFrame:
    """Read the Bronze table with its declared schema and the `date` partition column."""
    return read_table(spark, path, schemas.DATED_BRONZE, missing_ok=missing_ok)


def read_loads(spark: SparkSession, path: str, load_ids: Sequence[str]) -> DataFrame:
    """Read the rows appended by the given loads. Partition pruning skips the files of all other loads."""
    return (
        read_table(spark, path, _PARTITIONED_SCHEMA)
        .filter(F.col("load").isin(*load_ids))
        .select(*schemas.BRONZE.names)
    )


def union_layouts(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Union Bronze tables with different schemas by column name, labelling each row's source in `layout`."""
    columns = dict.fromkeys(name for df in layouts.values() for name in df.columns)
    return union_by_name(
        df.withColumn("layout", F.lit(label)) for label, df in layouts.items()
    ).select(*columns, "layout")


def deduplicate_events(bronze: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its delivery count and first and last ingestion times."""
    return bronze.groupBy(*schemas.EVENT.names).agg(
        F.expr("count(*) AS deliveries"),
        F.expr("min(ingested_at) AS first_ingested_at"),
        F.expr("max(ingested_at) AS last_ingested_at"),
    )


def date_summary(bronze: DataFrame) -> DataFrame:
    """Return the row count, distinct order count and ingestion time range of each date partition."""
    return bronze.groupBy("date").agg(
        F.expr("count(*) AS bronze_rows"),
        F.expr("count(DISTINCT order_id) AS orders"),
        F.expr("min(ingested_at) AS first_ingested_at"),
        F.expr("max(ingested_at) AS last_ingested_at"),
    )


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy Bronze to the new directory `target` in files of about the target size, leaving `source` unchanged.

    Large date partitions are split across one task per output file. Returns the row and file counts
    per date before and after compaction, and raises if any date's row count changed.

    All stored columns are preserved, including undeclared ones. The copy can replace the original: completed
    loads are merged but keep their markers, and incomplete loads keep their IDs, so appends stay idempotent.
    """
    source_dir = Folder(spark, source)
    target_dir = Folder(spark, target)
    if target_dir.exists():
        raise FileExistsError(f"{target} exists already")
    # Copy the load markers before listing the data files, so the copy has the rows of every load marked complete.
    if source_dir.exists(LOAD_MARKER_DIR):
        source_dir.copy(LOAD_MARKER_DIR, target_dir)
    schema = _infer_merged_schema(spark, source)
    merged_load_id = f"compacted-{uuid.uuid4().hex}"
    source_df = _read_with_file_metadata(spark, source, schema)
    load_ids = {
        row.load for row in source_df.select("load").dropna().distinct().collect()
    }
    incomplete_ids = sorted(load_ids.difference(list_completed_loads(spark, target)))
    source_df = source_df.withColumn(
        "load",
        F.when(F.col("load").isin(incomplete_ids), F.col("load")).otherwise(
            merged_load_id
        ),
    )

    file_stats = source_df.groupBy("date", "file", "file_bytes").agg(
        F.expr("count(*) AS file_rows")
    )
    source_stats = stage_as_parquet(
        file_stats.groupBy("date").agg(
            F.expr("sum(file_rows) AS rows_before"),
            F.expr("count(*) AS files_before"),
            F.expr(
                f"least(count(*), ceil(sum(file_bytes) / {target_file_bytes:d})) AS pieces"
            ),
        ),
        "compaction",
    )
    num_partitions = source_stats.agg(F.sum("pieces")).first()[0] or 1
    # Assign a date's splits to consecutive partition IDs, so no two splits end up in the same file.
    partition_id = F.expr(
        f"int(pmod(hash(date) + pmod(xxhash64(file, file_row), pieces), {num_partitions}))"
    )
    (
        lookup_join(
            source_df, source_stats.select("date", "pieces"), ["date"], nulls_match=True
        )
        .repartitionById(num_partitions, partition_id)
        .drop("file", "file_bytes", "file_row", "pieces")
        .write.partitionBy("date", "load")
        .parquet(target, mode="append")
    )

    target_stats = (
        _read_with_file_metadata(spark, target, schema)
        .groupBy("date")
        .agg(
            F.expr("count(*) AS rows_after"),
            F.expr("count(DISTINCT order_id) AS orders"),
            F.expr("count_if(file_row = 0) AS files_after"),
        )
    )
    metrics = ["rows_before", "rows_after", "orders", "files_before", "files_after"]
    report = checkpoint(
        union_by_name([source_stats, target_stats])
        .groupBy("date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    if mismatch := report.filter("rows_before IS DISTINCT FROM rows_after").first():
        raise RuntimeError(
            f"The compacted copy in {target} does not match its source: {mismatch}"
        )
    target_dir.create_text(f"{LOAD_MARKER_DIR}/{merged_load_id}", "")
    return report


def _infer_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged schema of all files in the table, including the partition columns."""
    if not count_files(read(spark, path)):
        return _PARTITIONED_SCHEMA
    return schemas.table(
        spark.read.parquet(path, mergeSchema=True).schema,
        date=schemas.DATE,
        load=schemas.TEXT,
    )


def _read_with_file_metadata(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(
            "*",
            "_metadata.file_name file",
            "_metadata.file_size file_bytes",
            "_metadata.row_index file_row",
        )
    )
