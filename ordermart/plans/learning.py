"""Machine learning jobs that train on orders before a `cutoff` date and predict for the period after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.layers import silver
from ordermart.models import cancellation, categories, demand, recommendations, segments
from ordermart.plans.wiring import derive_facts, derive_silver, read_bronze
from ordermart.reports.products import filter_purchases
from ordermart.session import checkpoint, new_work_dir

CUTOFF = date(2026, 3, 23)
SEGMENTATION_DATE = date(2026, 3, 30)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order on or after `cutoff`.

    The model is trained on earlier orders, saved, and reloaded for scoring.
    """
    facts_df = checkpoint(derive_facts(spark, data_dir))
    model_path = new_work_dir(spark, "cancellation-model")
    cancellation.train(facts_df.filter(F.col("order_date") < cutoff), model_path)
    scored_df = cancellation.score(
        facts_df.filter(F.col("order_date") >= cutoff), model_path
    )
    return scored_df.select("order_id", "is_cancelled", "risk")


def category_from_name(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the category from the product name for miscategorized orders and those on or after `cutoff`."""
    named_orders_df = derive_silver(spark, data_dir).filter(
        F.col("product_name") != silver.DEFAULTS["product_name"]
    )
    orders_df = checkpoint(
        named_orders_df.select("order_id", "product_name", "category", "order_date")
    )
    return categories.predict_categories(orders_df, F.col("order_date") < cutoff).drop(
        "order_date"
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast new orders per category for the week starting at `cutoff`, alongside the actuals."""
    return demand.forecast_week(read_bronze(spark, data_dir), cutoff)


def buyer_segments(
    spark: SparkSession, data_dir: str, today: date = SEGMENTATION_DATE
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.assign_segments(
        segments.build_buyer_profiles(derive_facts(spark, data_dir), today)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products each buyer has not purchased, favoring sellers they buy from repeatedly."""
    return recommendations.recommend(
        filter_purchases(derive_facts(spark, data_dir)).filter(
            F.col("order_date") < cutoff
        )
    )
