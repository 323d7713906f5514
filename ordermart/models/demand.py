"""Forecast new orders per category and day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.json_values import sql_literals
from ordermart.reports.versions import with_event_time


def daily_demand(bronze: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count distinct orders created per known `category` and `day` in the inclusive range, filling gaps with 0."""
    order_counts = (
        with_event_time(
            bronze.filter("status = 'CREATED'").filter(
                F.col("category").isin(*schemas.CATEGORIES)
            )
        )
        .withColumn("day", F.to_date("event_time"))
        .filter(F.col("day").between(start_date, end_date))
        .groupBy("category", "day")
        .agg(F.expr("count(DISTINCT order_id) AS orders"))
    )
    categories = bronze.sparkSession.sql(
        f"SELECT explode(array({sql_literals(*schemas.CATEGORIES)})) AS category"
    )
    date_spine = categories.withColumn(
        "day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    return date_spine.join(order_counts, ["category", "day"], "left").fillna(0)


def forecast_week(
    bronze: DataFrame, start_date: date, history_weeks: int = 5
) -> DataFrame:
    """Return forecast and actual orders for the seven days from `start_date`, using the preceding weeks as history.

    Market growth is the median week-over-week change. Each historical day is projected to the
    forecast week at that rate, and the median per weekday is the market forecast, which is split
    across categories by historical share. Medians make it robust to outliers such as sales or outages.
    """
    demand = daily_demand(
        bronze,
        start_date - timedelta(weeks=history_weeks),
        start_date + timedelta(days=6),
    )
    # The windows below run on a fixed-size table: one row per known category and day.
    weekday_partition = "PARTITION BY category, weekday(day)"
    return (
        demand.selectExpr(
            "*", f"ceil(datediff(DATE '{start_date}', day) / 7) AS weeks_ago"
        )
        .selectExpr("*", "if(weeks_ago > 0, orders, NULL) AS known")
        .selectExpr("*", "sum(known) OVER (PARTITION BY day) AS market")
        .selectExpr(
            "*",
            f"(market + 1) / (lag(market) OVER ({weekday_partition} ORDER BY day) + 1) AS change",
        )
        .selectExpr(
            "*",
            "coalesce(median(change) OVER (PARTITION BY category), 1) AS growth",
            "try_divide(sum(known) OVER (PARTITION BY category), sum(market) OVER (PARTITION BY category)) AS share",
        )
        .selectExpr(
            "*",
            f"median(market * pow(growth, weeks_ago)) OVER ({weekday_partition}) AS market_forecast",
        )
        .filter("weeks_ago = 0")
        .selectExpr("*", "coalesce(share, 0) * market_forecast AS forecast_orders")
        .selectExpr(
            "category",
            "day AS forecast_date",
            "orders AS actual_orders",
            "forecast_orders",
        )
    )
