"""Reports on sales, products, sellers, buyers and the order lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.layers import gold, merges
from ordermart.plans.wiring import derive_facts, derive_silver, read_bronze
from ordermart.reports import buyers, estimates, products, sales, sellers, versions
from ordermart.session import stage_as_parquet
from ordermart.sources.inputs import read_input


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by GMV, with order counts and a grand total row."""
    return sales.category_report(derive_facts(spark, data_dir))


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the category with the highest GMV."""
    return sales.top_category(derive_facts(spark, data_dir))


def daily_gmv_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily GMV per category, with its 7-day moving average, running total and week-over-week ratio."""
    return sales.daily_trend(derive_facts(spark, data_dir))


def gmv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute drill-down totals for all 16 grouping sets of month, category, status and buyer city."""
    return sales.cube(derive_facts(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV and order counts by status for each of the 168 hours of the week."""
    return sales.hourly_activity(derive_facts(spark, data_dir))


def city_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by seller city and buyer city, including GMV in the reverse direction."""
    return sales.city_flows(derive_facts(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by GMV in each category, with names, order counts and units sold."""
    orders_df = derive_silver(spark, data_dir)
    return products.top_products(
        gold.fact_orders(orders_df), gold.dim_product(orders_df)
    )


def product_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by GMV and compute the cumulative share of total GMV at each rank."""
    return products.gmv_concentration(derive_facts(spark, data_dir))


def orders_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to the list price as of its event time to identify discounts and markups."""
    return products.prices_as_of(
        derive_facts(spark, data_dir), read_input(spark, data_dir, "product_loads")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely data entry errors in GOOD orders.

    Lists prices above three times or below one third of the product's median, and amounts that do
    not equal price times quantity.
    """
    return products.price_outliers(derive_facts(spark, data_dir))


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: product pairs with at least three buyers in common, and their lift."""
    return products.bought_together(derive_facts(spark, data_dir))


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the transitions between each buyer's consecutive orders."""
    return products.journey_rank(derive_facts(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller with volume, cancellations, buyer loyalty and latest order."""
    orders_df = stage_as_parquet(derive_silver(spark, data_dir), "silver")
    return sellers.scorecard(gold.fact_orders(orders_df), gold.dim_seller(orders_df))


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each seller's name and city, with one row per validity period."""
    return sellers.history(read_input(spark, data_dir, "seller_loads"))


def seller_registry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers that are unregistered, have no orders, or have attributes that differ from the registry."""
    orders_df = derive_silver(spark, data_dir)
    registry_df = merges.current_sellers(read_input(spark, data_dir, "seller_loads"))
    return sellers.registry_diff(
        gold.dim_seller(orders_df), registry_df, gold.fact_orders(orders_df)
    )


def seller_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seller IDs that belong to the same business, returning each with its group's minimum ID and size.

    Groups are connected components: two IDs are linked if they ever shared a name and city.
    """
    return sellers.identity_groups(read_input(spark, data_dir, "seller_loads"))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer retention rate and GMV by first-order week and weeks since."""
    return buyers.cohort_retention(derive_facts(spark, data_dir))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each order first reached each status, and its time to confirmation and delivery."""
    return versions.lifecycle(read_bronze(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order status transition, with its share and median duration."""
    return versions.status_transitions(read_bronze(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 7-day distinct buyers per category from stored daily sketches, with about 1% error.

    Distinct counts are not additive across days, but sketches can be merged without rescanning orders.
    """
    return estimates.estimate_distinct_buyers(
        stage_as_parquet(
            estimates.build_buyer_sketches(derive_facts(spark, data_dir)),
            "buyer-sketches",
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order value from sketches, per category and overall."""
    return estimates.order_value_quantiles(derive_facts(spark, data_dir))


def stratified_order_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a 5% stratified sample of orders, with weights that sum to the total order count.

    Stratifies by category and status, including rare strata. The sample is deterministic for a given `seed`.
    """
    return estimates.sample_orders(derive_facts(spark, data_dir), seed=seed)
