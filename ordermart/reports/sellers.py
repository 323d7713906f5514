"""Seller reports: performance, change history and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators import quantiles
from ordermart.operators.graph import connected_components
from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import greatest_per_key
from ordermart.operators.ordered import add_window_columns
from ordermart.session import checkpoint


def scorecard(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute each seller's order count, GMV, cancellation rate, repeat buyers, median order value and last order date."""
    buyer_stats = facts.groupBy("seller_id", "buyer_id").agg(
        F.expr("count(*) AS placed"),
        F.expr("count_if(is_cancelled) AS cancelled"),
        F.expr("sum(total_amount) AS gmv"),
        F.expr("sum(if(is_cancelled, 0, total_amount)) AS net_gmv"),
        F.expr("max(order_date) AS last_order_date"),
    )
    seller_stats = buyer_stats.groupBy("seller_id").agg(
        F.expr("sum(placed) AS orders"),
        F.expr("sum(gmv) AS gmv"),
        F.expr("sum(net_gmv) AS net_gmv"),
        F.expr("sum(cancelled) / sum(placed) AS cancel_rate"),
        F.expr("count_if(buyer_id <> '') AS buyers"),
        F.expr("count_if(buyer_id <> '' AND placed >= 2) AS repeat_buyers"),
        F.expr("max(last_order_date) AS last_order_date"),
    )
    amount_counts = quantiles.cumulative_counts(facts, ["seller_id"], "total_amount")
    medians = amount_counts.groupBy("seller_id").agg(
        quantiles.median().alias("median_amount")
    )
    metric_columns = [
        "orders",
        "gmv",
        "net_gmv",
        "cancel_rate",
        "buyers",
        "repeat_buyers",
        "median_amount",
        "last_order_date",
    ]
    return (
        sellers.filter("seller_id IS NOT NULL")
        .join(seller_stats, "seller_id", "left")
        .join(medians, "seller_id", "left")
        .select("seller_id", "seller_name", *metric_columns)
        .fillna(0, ["orders", "gmv", "net_gmv", "buyers", "repeat_buyers"])
    )


def history(seller_loads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each seller's name, city and category, with contiguous validity periods."""
    valid_loads = seller_loads.filter(
        "seller_id IS NOT NULL AND registered_at IS NOT NULL"
    )
    versions = greatest_per_key(
        valid_loads, ["seller_id", "registered_at"], ["load_id"]
    ).selectExpr(
        "seller_id",
        "registered_at AS valid_from",
        "struct(seller_name, city, category) AS details",
    )
    with_previous = add_window_columns(
        versions, ["seller_id"], ["valid_from"], previous={"earlier": "details"}
    )
    changes = with_previous.filter("details IS DISTINCT FROM earlier").selectExpr(
        *versions.columns, "-unix_micros(valid_from) AS newest_first"
    )
    periods = add_window_columns(
        changes,
        ["seller_id"],
        ["newest_first"],
        running={"from_newest": "1"},
        total={"periods": "1"},
        previous={"valid_to": "valid_from"},
    )
    return periods.selectExpr(
        "seller_id",
        "int(periods - from_newest + 1) AS version",
        "details.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def registry_diff(
    sellers: DataFrame, registry: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile the seller dimension with the current registry records, including each seller's order count."""
    gold_sellers = sellers.selectExpr(
        "seller_id", "true AS in_gold", "seller_name AS gold_name", "city AS gold_city"
    )
    registry_sellers = registry.selectExpr(
        "seller_id",
        "true AS in_registry",
        "seller_name AS registry_name",
        "city AS registry_city",
    )
    order_counts = facts.groupBy("seller_id").agg(F.expr("count(*) AS fact_count"))
    joined = gold_sellers.join(order_counts, "seller_id", "left").join(
        registry_sellers, "seller_id", "full"
    )
    return joined.filter("seller_id IS NOT NULL").selectExpr(
        "seller_id",
        """CASE WHEN in_registry IS NULL THEN 'only_gold'
                WHEN in_gold IS NULL THEN 'only_registry'
                WHEN gold_name <=> registry_name AND gold_city <=> registry_city THEN 'same'
                ELSE 'different' END AS state""",
        "gold_name",
        "registry_name",
        "gold_city",
        "registry_city",
        "coalesce(fact_count, 0) AS fact_count",
    )


def identity_groups(seller_loads: DataFrame) -> DataFrame:
    """Group seller IDs that are linked, directly or transitively, by ever having shared a name and city.

    Each ID is linked only to the minimum ID for its name and city. This yields the same connected
    components as linking all pairs, with one edge per ID regardless of how common the name is.
    """
    match_keys = ["seller_name", "city"]
    normalise_exprs = (
        f"lower(regexp_replace(trim({name}), ' +', ' ')) AS {name}"
        for name in match_keys
    )
    normalised = checkpoint(
        seller_loads.filter("seller_id IS NOT NULL")
        .selectExpr("seller_id", *normalise_exprs)
        .distinct()
    )
    aliases = normalised.filter("seller_name <> '' AND city <> ''")
    min_ids = aliases.groupBy(*match_keys).agg(F.expr("min(seller_id) AS anchor"))
    edges = lookup_join(aliases, min_ids, match_keys, "inner").selectExpr(
        "seller_id AS a", "anchor AS b"
    )

    components = connected_components(edges).selectExpr(
        "node AS seller_id", "root AS group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    sellers = (
        normalised.select("seller_id").distinct().join(components, "seller_id", "left")
    )
    seller_groups = sellers.withColumn("group_id", F.coalesce("group_id", "seller_id"))
    return lookup_join(seller_groups, group_sizes, ["group_id"]).fillna(1)
