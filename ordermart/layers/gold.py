"""Gold layer: a star schema with an order fact table, two dimensions and a daily seller aggregate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import money
from ordermart.layers.silver import IS_GOOD
from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import union_by_name
from ordermart.session import run_concurrently
from ordermart.sources.parquet import read_table, replace_table

StarSchema = Mapping[str, DataFrame]

TABLES = tuple(schemas.GOLD)


def fact_orders(silver: DataFrame) -> DataFrame:
    """Return the orders that pass data quality checks, including cancelled orders."""
    return silver.filter(IS_GOOD).selectExpr(*schemas.FACT_ORDERS.names)


def dim_seller(silver: DataFrame) -> DataFrame:
    """Return each seller's attributes from its earliest order. Includes BAD orders, so a null ID also gets a row."""
    return (
        silver.groupBy("seller_id")
        .agg(
            F.expr(
                "min(struct(event_ts, order_id, seller_name, seller_city, category)) AS earliest"
            ),
            F.expr("min(event_ts) AS registered_at"),
        )
        .selectExpr(
            "seller_id",
            "earliest.seller_name",
            "earliest.seller_city AS city",
            "earliest.category",
            "registered_at",
        )
    )


def dim_product(silver: DataFrame) -> DataFrame:
    """Return each product's attributes from its earliest order, with the mean unit price of all its orders."""
    return (
        silver.groupBy("product_id")
        .agg(
            F.expr(
                "min(struct(event_ts, order_id, product_name, category, seller_id)) AS earliest"
            ),
            money.mean("unit_price").alias("base_price"),
        )
        .selectExpr(
            "product_id",
            "earliest.product_name",
            "earliest.category",
            "earliest.seller_id",
            "base_price",
        )
    )


def agg_seller_daily(facts: DataFrame) -> DataFrame:
    """Aggregate order count, GMV and cancellations by date, seller and category."""
    return facts.groupBy(F.expr("order_date AS date"), "seller_id", "category").agg(
        F.expr("count(*) AS total_orders"),
        money.total("total_amount").alias("total_gmv"),
        F.expr("count_if(is_cancelled) AS cancelled_orders"),
    )


def build_star_schema(silver: DataFrame) -> StarSchema:
    """Return the four Gold tables as lazy DataFrames, keyed by table name."""
    facts = fact_orders(silver)
    return {
        "fact_orders": facts,
        "dim_seller": dim_seller(silver),
        "dim_product": dim_product(silver),
        "agg_seller_daily": agg_seller_daily(facts),
    }


def rebuild(silver: DataFrame, root: str, names: Iterable[str] = TABLES) -> None:
    """Overwrite the Gold tables under `root`. Pass materialized Silver to avoid deduplicating once per table."""
    tables = build_star_schema(silver)
    run_concurrently(
        silver.sparkSession,
        lambda name: replace_table(tables[name], f"{root}/{name}"),
        names,
    )


def read(spark: SparkSession, root: str, names: Iterable[str] = TABLES) -> StarSchema:
    return {
        name: read_table(spark, f"{root}/{name}", schemas.GOLD[name]) for name in names
    }


def summary(tables: StarSchema) -> DataFrame:
    """Return a single row with the total GMV of the daily aggregate and the row count of each table."""
    stats = union_by_name(
        [
            tables["agg_seller_daily"].agg(
                money.total("total_gmv").alias("total_gmv"),
                F.expr("count(*) daily_rows"),
            ),
            tables["dim_seller"].selectExpr("count(*) AS sellers"),
            tables["dim_product"].selectExpr("count(*) AS products"),
            tables["fact_orders"].selectExpr("count(*) AS fact_rows"),
        ]
    )
    metrics = ("total_gmv", "sellers", "products", "fact_rows", "daily_rows")
    return stats.selectExpr(*(f"max({name}) AS {name}" for name in metrics))


def with_seller(rows: DataFrame, sellers: DataFrame) -> DataFrame:
    """Enrich any table that has a `seller_id` with prefixed attributes from the seller dimension."""
    attributes = sellers.selectExpr(
        "seller_id",
        "seller_name",
        "city AS seller_home_city",
        "category AS seller_category",
        "registered_at AS seller_registered_at",
    )
    return lookup_join(rows, attributes, ["seller_id"])


def with_product(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich any table that has a `product_id` with prefixed attributes from the product dimension."""
    attributes = products.selectExpr(
        "product_id",
        "product_name",
        "category AS product_category",
        "seller_id AS product_seller_id",
        "base_price",
    )
    return lookup_join(rows, attributes, ["product_id"])
