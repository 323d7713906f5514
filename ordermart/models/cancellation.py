"""Predict cancellation risk from features available when an order is placed.

A logistic regression on a few order features predicts the log-odds, which are adjusted by a per-seller
offset learned from order history. The regression is small and converges in a few iterations. The offsets
are joined from a lookup table, so the model scales to any number of sellers.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.json_values import sql_literals
from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import union_by_name
from ordermart.session import checkpoint_with_metric
from ordermart.sources.parquet import read_table

_FEATURE_EXPRS = (
    "ln(1 + least(total_amount, 1e9))",
    "double(buyer_city <=> seller_city)",
    *(
        f"double(category <=> {sql_literals(category)})"
        for category in schemas.CATEGORIES
    ),
)
# L2 penalty that shrinks estimates for low-volume sellers and rare features toward the average.
_PRIOR_STRENGTH = 4.0

_SELLER_OFFSET_SCHEMA = schemas.table(seller_id=schemas.TEXT, shift=schemas.DOUBLE)


def train(facts_df: DataFrame, model_path: str) -> None:
    """Train with `is_cancelled` as the label and save the model to the new directory `model_path`."""
    orders_df = _with_features(facts_df).selectExpr(
        "seller_id", "features", "double(is_cancelled) AS label"
    )
    # Add one all-zero example per class so the fit is defined even if a class is missing from the input.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_FEATURE_EXPRS)))
    prior_df = facts_df.sparkSession.sql(
        "VALUES (0D), (1D) AS prior(label)"
    ).withColumn("features", zero_vector)
    training_df, n_examples = checkpoint_with_metric(
        union_by_name([orders_df, prior_df]), "count(*)"
    )

    model = GeneralizedLinearRegression(
        family="binomial", regParam=_PRIOR_STRENGTH / n_examples
    ).fit(training_df)
    model.save(f"{model_path}/regression")
    # Estimate each seller's offset with one Newton step from zero: residual sum over regularized variance.
    seller_offset = F.expr(
        f"sum(label - prediction) / (sum(prediction * (1 - prediction)) + {_PRIOR_STRENGTH}) AS shift"
    )
    model.transform(training_df).groupBy("seller_id").agg(seller_offset).write.parquet(
        f"{model_path}/sellers"
    )


def score(facts_df: DataFrame, model_path: str) -> DataFrame:
    """Add `risk`, the cancellation probability predicted by the saved model. Order status is not used."""
    model = GeneralizedLinearRegressionModel.load(
        f"{model_path}/regression"
    ).setLinkPredictionCol("log_odds")
    seller_offsets_df = read_table(
        facts_df.sparkSession, f"{model_path}/sellers", _SELLER_OFFSET_SCHEMA
    )
    scored_df = lookup_join(
        model.transform(_with_features(facts_df)), seller_offsets_df, ["seller_id"]
    )
    return scored_df.selectExpr(
        *facts_df.columns, "1 / (1 + exp(-log_odds - coalesce(shift, 0))) AS risk"
    )


def _with_features(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_FEATURE_EXPRS)})"))
    )
