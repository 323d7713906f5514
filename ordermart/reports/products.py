"""Product reports: best sellers, pricing, co-purchases and purchase sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.operators import quantiles
from ordermart.operators.graph import page_rank
from ordermart.operators.joins import as_of_join, lookup_join
from ordermart.operators.keyed import top_per_key
from ordermart.operators.ordered import add_window_columns
from ordermart.operators.overlap import overlapping_pairs
from ordermart.session import checkpoint

MIN_PRICES_FOR_MEDIAN = 5
PRICE_OUTLIER_FACTOR = 3


def filter_purchases(facts: DataFrame) -> DataFrame:
    """Return the fact rows that have both a buyer ID and a product ID."""
    return facts.filter("buyer_id <> '' AND product_id <> ''")


def top_products(facts: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by GMV in each category, with names from the product dimension."""
    sales = (
        facts.filter("product_id IS NOT NULL")
        .groupBy("category", "product_id")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(quantity) AS units"),
            money.total("total_amount").alias("gmv"),
        )
    )
    top_ranked = top_per_key(sales, ["category"], [F.desc("gmv"), "product_id"], count)
    with_names = top_ranked.join(
        products.select("product_id", "product_name"), "product_id", "left"
    )
    return with_names.select(
        "category", "position", "product_id", "product_name", "orders", "units", "gmv"
    )


def gmv_concentration(facts: DataFrame) -> DataFrame:
    """Rank all products by GMV and compute the cumulative GMV and cumulative share at each rank."""
    sales = (
        facts.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.round(money.exact_sum("total_amount"), 2).alias("exact"),
            money.excess_sum("total_amount").alias("rest"),
        )
        .selectExpr(
            "*",
            "nanvl(-(exact + rest), double('-infinity')) AS descending",
            "-exact AS descending_exact",
        )
    )
    ranked = add_window_columns(
        sales,
        [],
        ["descending", "descending_exact", "product_id"],
        running={"position": "1", "exact_so_far": "exact", "rest_so_far": "rest"},
        total={"exact_overall": "exact", "rest_overall": "rest"},
    )
    return ranked.selectExpr(
        "product_id",
        "position",
        "exact + rest AS gmv",
        "exact_so_far + rest_so_far AS cumulative_gmv",
        "try_divide(exact_so_far + rest_so_far, exact_overall + rest_overall) AS cumulative_share",
    )


def prices_as_of(facts: DataFrame, product_loads: DataFrame) -> DataFrame:
    """Compare each order's unit price with the list price as of the order's latest event."""
    list_prices = product_loads.selectExpr(
        "product_id", "loaded_at", "load_id", "base_price AS list_price"
    )
    orders = facts.select("order_id", "product_id", "event_ts", "unit_price")
    with_list_price = as_of_join(
        orders,
        list_prices,
        "product_id",
        time="event_ts",
        since="loaded_at",
        tie_break="load_id",
    )
    return with_list_price.selectExpr(
        "*", "if(list_price > 0, unit_price / list_price, NULL) AS price_ratio"
    )


def price_outliers(facts: DataFrame) -> DataFrame:
    """Find orders priced far from their product's median, or whose amount does not match price times quantity."""
    columns = ["order_id", "product_id", "quantity", "unit_price", "total_amount"]
    priced_orders = checkpoint(
        facts.filter("unit_price > 0 AND total_amount > 0").select(columns)
    )
    median_bounds = (
        quantiles.cumulative_counts(
            priced_orders.filter("product_id IS NOT NULL"), ["product_id"], "unit_price"
        )
        .filter(f"population >= {MIN_PRICES_FOR_MEDIAN}")
        .groupBy("product_id")
        .agg(
            quantiles.percentile(50).alias("low"),
            quantiles.upper_median().alias("high"),
        )
    )

    def build_outlier_columns(to_numeric: Callable[[str], Column]) -> list[Column]:
        price = to_numeric("unit_price")
        amount = to_numeric("total_amount")
        twice_median = to_numeric("low") + to_numeric("high")
        return [
            twice_median.cast("double") / 2,
            (2 * price > PRICE_OUTLIER_FACTOR * twice_median)
            | (2 * price * PRICE_OUTLIER_FACTOR < twice_median),
            F.abs(amount - F.col("quantity") * price) > F.expr("0.01"),
        ]

    # Fall back to doubles only when a value overflows the decimal type.
    median, is_price_outlier, is_amount_mismatch = map(
        F.coalesce, build_outlier_columns(money.exact), build_outlier_columns(F.col)
    )
    flagged = lookup_join(priced_orders, median_bounds, ["product_id"]).select(
        *columns,
        median.alias("median_price"),
        is_price_outlier.eqNullSafe(True).alias("odd_price"),
        is_amount_mismatch.alias("odd_amount"),
    )
    return flagged.filter("odd_price OR odd_amount")


def bought_together(facts: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Find product pairs with at least `min_buyers` buyers in common and compute their lift. Excludes cancelled orders."""
    purchases = filter_purchases(facts).filter("NOT is_cancelled")
    buyer_products = checkpoint(
        purchases.selectExpr("buyer_id AS owner", "product_id AS item").distinct()
    )
    buyer_count = buyer_products.select("owner").distinct().count()
    return overlapping_pairs(buyer_products, min_buyers).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "common_owners AS both_buyers",
        "owners_a AS buyers_a",
        "owners_b AS buyers_b",
        f"double(common_owners) * {buyer_count} / (double(owners_a) * owners_b) AS lift",
    )


def journey_rank(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute product PageRank on a graph with an edge from each product a buyer ordered to the next one."""
    orders = checkpoint(
        filter_purchases(facts)
        .filter("event_ts IS NOT NULL")
        .select("buyer_id", "event_ts", "order_id", "product_id")
    )
    transitions = add_window_columns(
        orders,
        ["buyer_id"],
        ["event_ts", "order_id"],
        previous={"source": "product_id"},
    )
    edges = checkpoint(
        transitions.filter("source <> product_id")
        .groupBy("source", F.expr("product_id AS target"))
        .agg(F.expr("count(*) AS weight"))
    )
    scores = page_rank(
        orders.selectExpr("product_id AS node").distinct(), edges, iterations
    )
    in_weights = edges.groupBy(F.expr("target AS node")).agg(
        F.expr("sum(weight) AS in_weight")
    )
    return (
        scores.join(in_weights, "node", "left")
        .selectExpr("node AS product_id", "in_weight", "score")
        .fillna(0)
    )
