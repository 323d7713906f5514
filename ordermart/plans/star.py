"""Jobs that build, publish and join the Gold star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.layers import audits, gold, incremental, silver
from ordermart.layers.releases import GoldReleases
from ordermart.operators.keyed import union_by_name
from ordermart.plans.wiring import (
    messages_to_bronze,
    get_bronze_size,
    derive_facts,
    derive_silver,
    read_bronze,
    read_messages,
    build_gold_lakehouse,
)
from ordermart.reports import dashboard
from ordermart.session import stage_as_parquet, new_work_dir


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per GOOD order, including cancelled orders."""
    return derive_facts(spark, data_dir)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension: one row per seller, with attributes from its earliest order."""
    return gold.dim_seller(derive_silver(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per product, with its mean price and attributes from its earliest order."""
    return gold.dim_product(derive_silver(spark, data_dir))


def agg_seller_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, GMV and cancellations by day, seller and category for dashboards."""
    return gold.agg_seller_daily(derive_facts(spark, data_dir))


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four Gold tables from stored Silver, and return a one-row summary of GMV and row counts."""
    return gold.summary(
        gold.read(spark, build_gold_lakehouse(spark, data_dir).gold_root)
    )


def orders_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table by joining each row to the seller and product dimensions."""
    gold_tables = gold.build_star_schema(derive_silver(spark, data_dir))
    orders_df = gold_tables["fact_orders"].select(
        "order_id", "seller_id", "product_id", "category", "unit_price", "total_amount"
    )
    return gold.with_product(
        gold.with_seller(orders_df, gold_tables["dim_seller"]),
        gold_tables["dim_product"],
    )


def products_with_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, joined to the seller of its earliest order."""
    orders_df = derive_silver(spark, data_dir)
    return gold.with_seller(gold.dim_product(orders_df), gold.dim_seller(orders_df))


def seller_daily_with_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join seller names and cities to the daily aggregate, for reports that do not need order-level detail."""
    gold_tables = gold.build_star_schema(derive_silver(spark, data_dir))
    return gold.with_seller(gold_tables["agg_seller_daily"], gold_tables["dim_seller"])


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored Gold tables for duplicate keys, orphaned fact rows and aggregate mismatches."""
    return audits.check_integrity(
        gold.read(spark, build_gold_lakehouse(spark, data_dir).gold_root)
    )


def gold_build_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each Gold table that ingesting the topic would add, remove or change."""
    current_silver_df = stage_as_parquet(derive_silver(spark, data_dir), "silver")
    return audits.diff_builds(
        gold.build_star_schema(current_silver_df),
        gold.build_star_schema(_silver_after_ingest(spark, data_dir)),
    )


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored daily aggregate with the topic's events.

    Superseded order versions are retracted from their previous aggregation key. Returns the keys
    whose measures changed, with their deltas.
    """
    root = new_work_dir(spark, "gold")
    orders_table = incremental.silver_table(spark, f"{root}/orders")
    daily_table = incremental.daily_table(spark, f"{root}/daily")
    for table in (orders_table, daily_table):
        table.reserve(get_bronze_size(spark, data_dir))
    orders_table.merge(incremental.tracked(read_bronze(spark, data_dir)))
    daily_table.merge(incremental.compute_daily_deltas(orders_table.read()))

    batch_df = stage_as_parquet(
        messages_to_bronze(read_messages(spark, data_dir)), "batch"
    )
    deltas_df = stage_as_parquet(
        incremental.corrections(incremental.compute_changes(orders_table, batch_df)),
        "corrections",
    )
    before_df = daily_table.read_covering(deltas_df)
    daily_table.merge(deltas_df)
    orders_table.merge(incremental.tracked(batch_df))
    return incremental.correction_report(before_df, deltas_df)


def gold_versioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a Gold release that is interrupted, completed and rolled back.

    Returns each table's row count and GMV as seen by readers at each of the four stages. Publishing is
    atomic: readers see the second build only while it is published, and never a mix of the two.
    """
    releases = GoldReleases(spark, new_work_dir(spark, "releases"))
    snapshots = {}

    releases.build("one", stage_as_parquet(derive_silver(spark, data_dir), "silver"))
    releases.publish("one")
    snapshots["first"] = releases.current()

    updated_silver_df = _silver_after_ingest(spark, data_dir)
    releases.build("two", updated_silver_df, ["fact_orders", "dim_seller"])
    snapshots["interrupted"] = releases.current()

    releases.build("two", updated_silver_df)
    releases.publish("two")
    snapshots["second"] = releases.current()

    releases.publish("one")
    snapshots["rolled_back"] = releases.current()
    return union_by_name(
        dashboard.table_totals(gold_tables).selectExpr(f"'{stage}' AS moment", "*")
        for stage, gold_tables in snapshots.items()
    )


def _silver_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    combined_df = read_bronze(spark, data_dir).unionByName(
        messages_to_bronze(read_messages(spark, data_dir))
    )
    return stage_as_parquet(silver.build_orders(combined_df), "silver")
