"""Approximate reports based on bounded-size sketches that can be merged across tasks and days."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.keyed import union_by_name
from ordermart.operators.sampling import stratified_sample
from ordermart.session import checkpoint

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
SKETCH_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error of at most about 0.02 percent.
QUANTILE_SKETCH_SIZE = 16_384
# With this many counters, the error in an estimated count is at most 0.035 percent of the total rows.
HOT_KEY_COUNTERS = 10_000

# Merge sketches in two stages for low-cardinality groupings, so no task receives a sketch from every scan task.
_MERGE_BUCKET_EXPR = "pmod(spark_partition_id(), 256) AS merger"


def build_buyer_sketches(facts: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyer IDs per category and day."""
    return (
        facts.filter("buyer_id <> '' AND order_date IS NOT NULL")
        .groupBy("category", "order_date")
        .agg(
            F.expr("count(*) AS orders"),
            F.hll_sketch_agg("buyer_id", SKETCH_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing `window_days`, using only `build_buyer_sketches` output."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1:d})) AS age"
    )
    return (
        exploded.groupBy("category", F.expr("date_add(order_date, age) AS order_date"))
        .agg(
            F.expr("max(orders) FILTER (WHERE age = 0) AS orders"),
            F.expr("max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS buyers"),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(sketch)) AS buyers_{window_days:d}d"
            ),
        )
        .filter("orders IS NOT NULL")
    )


def order_value_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per category and overall (null category)."""
    merge_aggs = [
        F.expr("coalesce(sum(orders), 0) AS orders"),
        F.expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    ]
    sketch_agg = F.expr(
        f"kll_sketch_agg_double(total_amount, {QUANTILE_SKETCH_SIZE}) AS sketch"
    )
    partial_sketches = (
        facts.selectExpr("*", _MERGE_BUCKET_EXPR)
        .groupBy("category", "merger")
        .agg(F.expr("count(*) orders"), sketch_agg)
    )
    category_sketches = checkpoint(
        partial_sketches.groupBy("category").agg(*merge_aggs)
    )
    non_empty_sketch_expr = "if(kll_sketch_get_n_double(sketch) > 0, sketch, NULL)"
    quantiles_expr = f"kll_sketch_get_quantile_double({non_empty_sketch_expr}, array(0.5D, 0.9D, 0.99D)) AS quantiles"
    return (
        union_by_name([category_sketches, category_sketches.agg(*merge_aggs)])
        .selectExpr("category", "orders", quantiles_expr)
        .selectExpr(
            "category",
            "orders",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values estimated to account for at least `min_share` of a string column's non-null rows.

    The table is scanned once, and only frequent-item sketches are shuffled.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "key_value").filter(
        "key_value IS NOT NULL"
    )
    return (
        unpivoted.selectExpr("*", _MERGE_BUCKET_EXPR)
        .groupBy("column_name", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {HOT_KEY_COUNTERS}) AS sketch"),
            F.expr("count(*) AS seen"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {HOT_KEY_COUNTERS}) AS sketch"),
            F.expr("sum(seen) AS total_rows"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (key_value, estimated_rows)",
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )


def sample_orders(
    facts: DataFrame, downsample_factor: int = 20, seed: int = 0
) -> DataFrame:
    """Return a weighted, stratified sample of orders that covers every category and status combination."""
    orders = checkpoint(
        facts.select("order_id", "category", "status", "order_date", "total_amount")
    )
    return stratified_sample(
        orders, ["category", "status"], "order_id", downsample_factor, seed
    )
