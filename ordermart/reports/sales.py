"""Sales reports by category, day, hour and city. Window functions run on aggregates, never on individual orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import money, times
from ordermart.operators.keyed import union_by_name


def category_report(facts: DataFrame) -> DataFrame:
    """Return the order count and GMV per category, ranked by descending GMV and followed by a grand total row."""
    category_totals = facts.groupBy("category").agg(
        F.expr("count(*) AS orders"),
        money.exact_sum("total_amount").alias("exact"),
        money.excess_sum("total_amount").alias("excess"),
    )
    grand_total = category_totals.selectExpr(
        "true AS is_total",
        "'Total' AS category",
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("orders", "exact", "excess")
        ),
        "count(*) AS rows_above",
    )
    report_rows = union_by_name(
        [
            category_totals.selectExpr("false AS is_total", "*", "0 AS rows_above"),
            grand_total,
        ]
    )
    rank_window = (
        "PARTITION BY is_total ORDER BY exact + excess DESC, exact DESC, category"
    )
    return report_rows.selectExpr(
        "is_total",
        "category",
        "orders",
        "double(round(exact, 2)) + excess AS gmv",
        f"int(rows_above + row_number() OVER ({rank_window})) AS position",
    ).orderBy("position")


def top_category(facts: DataFrame) -> DataFrame:
    """The category with the highest GMV."""
    category_totals = facts.groupBy("category").agg(
        F.expr("count(*) AS orders"), money.total("total_amount").alias("gmv")
    )
    return category_totals.orderBy(F.desc("gmv"), "category").limit(1)


def daily_trend(facts: DataFrame) -> DataFrame:
    """Compute daily GMV per category with its seven-day moving average, running total and week-over-week ratio."""
    daily_totals = (
        facts.filter("order_date IS NOT NULL")
        .groupBy("category", "order_date")
        .agg(F.expr("count(*) AS orders"), F.expr("sum(total_amount) AS gmv"))
    )
    window_prefix = "PARTITION BY category ORDER BY order_date RANGE BETWEEN"
    return daily_totals.selectExpr(
        "*",
        f"sum(gmv) OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW) / 7 AS gmv_7d_mean",
        f"sum(gmv) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) AS running_gmv",
        f"try_divide(gmv, sum(gmv) OVER ({window_prefix} 7 PRECEDING AND 7 PRECEDING)) AS week_ratio",
    )


def cube(facts: DataFrame) -> DataFrame:
    """Aggregate orders, GMV and distinct sellers for every grouping set of month, category, status and buyer city.

    `rolled_up` is a bitmask of the rolled-up dimensions, with month as the most significant bit.
    Orders are pre-aggregated by seller and all four dimensions because the cube expands each row into 16.
    """
    dimensions = ["yyyymm", "category", "status", "buyer_city"]
    return (
        facts.withColumn("yyyymm", times.month_key("order_date"))
        .groupBy(*dimensions, "seller_id")
        .agg(F.expr("count(*) AS orders"), F.expr("sum(total_amount) AS gmv"))
        .cube(*dimensions)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(orders) AS orders"),
            F.expr("sum(gmv) AS gmv"),
            F.expr("count(DISTINCT seller_id) AS sellers"),
        )
        .select("rolled_up", *dimensions, "orders", "gmv", "sellers")
    )


def hourly_activity(facts: DataFrame) -> DataFrame:
    """Return GMV and order counts by status for each of the 168 hours of the week. Monday is weekday 1."""
    status_count_exprs = {
        status.lower(): f"count_if(status = '{status}')" for status in schemas.STATUSES
    }
    hourly_totals = facts.groupBy(
        F.expr("weekday(order_date) + 1 AS weekday"), "order_hour"
    ).agg(
        F.expr("count(*) AS orders"),
        *(
            F.expr(f"{count_expr} AS {name}")
            for name, count_expr in status_count_exprs.items()
        ),
        F.expr(f"count(*) - {' - '.join(status_count_exprs.values())} AS other_status"),
        F.expr("sum(total_amount) AS gmv"),
    )
    hour_spine = facts.sparkSession.range(7 * 24).selectExpr(
        "int(id DIV 24) + 1 AS weekday", "int(id % 24) AS order_hour"
    )
    return hour_spine.join(hourly_totals, ["weekday", "order_hour"], "left").fillna(0)


def city_flows(facts: DataFrame) -> DataFrame:
    """Aggregate sales from each seller city to each buyer city, including the GMV in the reverse direction."""
    flows = facts.groupBy("seller_city", "buyer_city").agg(
        F.expr("count(*) AS orders"),
        F.expr("sum(total_amount) AS gmv"),
        F.expr("avg(int(is_cancelled)) AS cancel_rate"),
    )
    city_pair_window = "PARTITION BY least(seller_city, buyer_city), greatest(seller_city, buyer_city) ORDER BY seller_city"
    reverse_gmv_expr = f"coalesce(lag(gmv) OVER ({city_pair_window}), lead(gmv) OVER ({city_pair_window}), 0)"
    return flows.selectExpr(
        "*",
        "orders / sum(orders) OVER (PARTITION BY seller_city) AS outbound_share",
        f"if(seller_city = buyer_city, gmv, {reverse_gmv_expr}) AS reverse_gmv",
    )
