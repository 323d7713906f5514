"""Predict product categories from product names."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.json_values import sql_literals
from ordermart.operators.joins import lookup_join
from ordermart.session import stage_as_parquet

_CATEGORIES = f"array({sql_literals(*schemas.CATEGORIES)})"
_NUM_HASH_FEATURES = 1 << 18


def predict_categories(orders: DataFrame, train_filter: Column) -> DataFrame:
    """Train on orders that match `train_filter` and have a known category, and return predictions for the rest.

    Adds `predicted_category` and `name_seen`, which is true if the exact product name is in the training set.
    The model is naive Bayes over hashed tokens, so it fits in one pass and has a fixed size.
    """
    is_train = (train_filter & F.col("category").isin(*schemas.CATEGORIES)).eqNullSafe(
        True
    )
    # Deduplicate names so that a best seller's brand does not outweigh the words that describe a product.
    labeled = stage_as_parquet(
        orders.filter(is_train).select("product_name", "category").distinct(), "names"
    )
    # Add each category name as a synthetic training example so that every category can be predicted.
    synthetic = orders.sparkSession.sql(
        f"SELECT col AS product_name, col AS category FROM explode({_CATEGORIES})"
    )
    train = labeled.union(synthetic).withColumn(
        "label", F.expr(f"double(array_position({_CATEGORIES}, category) - 1)")
    )
    stages = [
        RegexTokenizer(
            inputCol="product_name", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
    ]
    model = Pipeline(stages=stages).fit(train)

    seen_names = labeled.selectExpr("product_name", "true AS seen").distinct()
    return model.transform(
        lookup_join(orders.filter(~is_train), seen_names, ["product_name"])
    ).selectExpr(
        *orders.columns,
        "seen IS TRUE AS name_seen",
        f"{_CATEGORIES}[int(prediction)] AS predicted_category",
    )
