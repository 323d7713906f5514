"""Buyer reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly retention and GMV for buyer cohorts, defined by the week of the first order.

    Each window partition holds at most one row per calendar week, regardless of a buyer's or cohort's order count.
    """
    buyer_weeks = (
        facts.filter("buyer_id <> '' AND order_date IS NOT NULL")
        .groupBy("buyer_id", F.expr("trunc(order_date, 'week') AS week"))
        .agg(F.expr("sum(total_amount) AS gmv"))
    )
    cohort_weeks = (
        buyer_weeks.selectExpr(
            "*", "min(week) OVER (PARTITION BY buyer_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(F.expr("count(*) AS active_buyers"), F.expr("sum(gmv) AS gmv"))
    )
    cohort_size_expr = (
        "first(active_buyers) OVER (PARTITION BY cohort_week ORDER BY weeks_since)"
    )
    return cohort_weeks.selectExpr(
        "cohort_week",
        "weeks_since",
        f"{cohort_size_expr} AS cohort_buyers",
        "active_buyers",
        f"active_buyers / {cohort_size_expr} AS retention",
        "gmv",
    )
