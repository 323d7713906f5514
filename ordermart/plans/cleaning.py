"""Jobs that build Silver, update it incrementally, and audit the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import money
from ordermart.layers import incremental, silver
from ordermart.plans.wiring import (
    messages_to_bronze,
    get_bronze_size,
    derive_silver,
    read_bronze,
    read_messages,
)
from ordermart.reports import quality, versions
from ordermart.session import stage_as_parquet, new_work_dir
from ordermart.sources.inputs import read_input


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the Bronze records and return the stored orders.

    Orders are deduplicated to their latest version, with defaults filled in, UTC timestamps and a quality flag.
    The flat table and the copy partitioned by date and category are both overwritten, and metrics are logged.
    """
    silver_root = new_work_dir(spark, "silver")
    silver.rebuild(read_bronze(spark, data_dir), silver_root)
    return silver.read(spark, silver_root)


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of Silver summary metrics, including BAD orders, as a sanity check after a rebuild."""
    return silver.summary(derive_silver(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit Bronze-to-Silver deduplication by counting input rows, output orders and rows without an order id."""
    return silver.dedup_audit(read_bronze(spark, data_dir))


def silver_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partitioned Silver from the archive, then overwrite it with current Silver, as a full refresh does.

    Returns order counts and GMV per date and category from the stored partitions. No data from the
    first write remains.
    """
    path = new_work_dir(spark, "silver")
    archive = read_input(spark, data_dir, "bronze_archive").to(
        schemas.table(schemas.BRONZE, quantity=schemas.LONG)
    )
    silver.write_partitioned(silver.build_orders(archive), path)
    silver.write_partitioned(derive_silver(spark, data_dir), path)
    return (
        silver.read_partitioned(spark, path)
        .groupBy("order_date", "category")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(dq_flag = 'BAD') AS bad_orders"),
            money.total("total_amount").alias("gmv"),
        )
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the topic's events into stored Silver, with the same result as a full rebuild.

    Returns one row per order in the batch with its action (`insert`, `update` or `keep`) and post-merge values.
    """
    table = incremental.silver_table(spark, new_work_dir(spark, "silver"))
    table.reserve(get_bronze_size(spark, data_dir))
    table.merge(incremental.tracked(read_bronze(spark, data_dir)))
    batch = stage_as_parquet(
        messages_to_bronze(read_messages(spark, data_dir)), "batch"
    )
    changes = incremental.compute_changes(table, batch)
    table.merge(incremental.tracked(batch))
    return incremental.change_report(changes, table.read_covering(batch))


def dedup_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest version by parsed timestamp, and whether string ordering picks a different one."""
    return versions.latest_by_instant(read_bronze(spark, data_dir))


def flagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders excluded from Gold by the data quality flag, with the reason and their last valid version."""
    return versions.flagged_orders(read_bronze(spark, data_dir))


def silver_defaults_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per seller, the missing fields that Silver fills with defaults."""
    return quality.imputed_defaults(read_bronze(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze with Gold by totalling Bronze row counts and amounts per outcome.

    Each row becomes a fact, was redelivered or superseded, or lacks an order id, seller, amount or timestamp.
    """
    return versions.reconciliation(read_bronze(spark, data_dir))


def gmv_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each day's metrics have been restated since its midnight close.

    Returns one row per order date: order count and GMV at close and now, and the orders added or removed since.
    """
    return versions.restatement(read_bronze(spark, data_dir))
