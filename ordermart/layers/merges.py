"""Serving tables that accept inserts between reloads, and their rules for merging rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart import schemas
from ordermart.functions import money
from ordermart.operators.keyed import greatest_per_key, net_per_key
from ordermart.sources.merged_table import MergedTable


def current_sellers(loads: DataFrame) -> DataFrame:
    """Return the latest record for each seller by `registered_at`, breaking ties by the highest `load_id`."""
    return greatest_per_key(loads, ["seller_id"], ["registered_at", "load_id"])


def current_products(loads: DataFrame) -> DataFrame:
    """Return the latest record for each product by `load_id`."""
    return greatest_per_key(loads, ["product_id"], ["load_id"])


def seller_table(spark: SparkSession, path: str) -> MergedTable:
    schema = schemas.table(schemas.DIM_SELLER, load_id=schemas.LONG)
    return MergedTable(spark, path, schema, ["seller_id"], current_sellers)


def product_table(spark: SparkSession, path: str) -> MergedTable:
    schema = schemas.table(schemas.DIM_PRODUCT, load_id=schemas.LONG)
    return MergedTable(spark, path, schema, ["product_id"], current_products)


def totals_table(spark: SparkSession, path: str, keys: StructType) -> MergedTable:
    """Return a table that sums orders, `money.GMV_COMPONENTS` and cancellations per key, dropping keys that net to 0."""
    schema = schemas.table(
        keys,
        total_orders=schemas.LONG,
        **money.GMV_COMPONENTS,
        cancelled_orders=schemas.LONG,
    )
    return MergedTable(
        spark, path, schema, keys.names, partial(net_per_key, keys=keys.names)
    )


def with_gmv(totals: DataFrame, places: int) -> DataFrame:
    """Replace the GMV component columns of `totals_table` rows with `total_gmv`."""
    leading_columns = totals.drop(*money.GMV_COMPONENTS, "cancelled_orders").columns
    return totals.select(
        *leading_columns,
        money.amount_from_components(places).alias("total_gmv"),
        "cancelled_orders",
    )


def sales_table(spark: SparkSession, path: str, keys: Sequence[str]) -> MergedTable:
    """Return a table that sums seller-reported increments by the given key columns."""
    return totals_table(
        spark, path, StructType([schemas.SELLER_DAILY_LOADS[key] for key in keys])
    )


def to_exact_increments(loads: DataFrame) -> DataFrame:
    """Add exact GMV components to the increments, so that a reversal nets its key to exactly 0."""
    return loads.withColumns(money.parts("total_gmv"))


def read_sales(table: MergedTable) -> DataFrame:
    return with_gmv(table.read(), places=6)
