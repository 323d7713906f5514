"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint

LAPSED_AFTER_DAYS = 42

_FEATURE_EXPRS = ("ln(1 + orders)", "ln(1 + least(gmv, 1e300))", "recency_days")
_MAX_FIT_ATTEMPTS = 8


def build_buyer_profiles(facts: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each buyer's order count, GMV and days since the last order (capped at `LAPSED_AFTER_DAYS`)."""
    recency_expr = (
        f"coalesce(datediff(DATE '{as_of_date}', max(order_date)), {LAPSED_AFTER_DAYS})"
    )
    return (
        facts.filter("buyer_id <> ''")
        .groupBy("buyer_id")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(total_amount) AS gmv"),
            F.expr(
                f"greatest(0, least({recency_expr}, {LAPSED_AFTER_DAYS})) AS recency_days"
            ),
        )
    )


def assign_segments(
    profiles: DataFrame, max_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `segment` column using k-means on all buyers' standardised log orders, log GMV and recency."""
    profiles = checkpoint(profiles)
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*_standardise_features(profiles)))
    )

    num_segments = (
        profiles.selectExpr(*_FEATURE_EXPRS).distinct().limit(max_segments).count()
    )
    if num_segments < 2:
        return profiles.withColumn("segment", F.lit(0))
    return (
        _fit_kmeans(features_df, num_segments, seed)
        .transform(features_df)
        .drop("features")
    )


def _standardise_features(profiles: DataFrame) -> Iterator[Column]:
    stats = profiles.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    ).first()
    for expr, (mean, stddev) in zip(_FEATURE_EXPRS, stats):
        yield (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)


def _fit_kmeans(features_df: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialisation steps if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments,
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            maxIter=50,
            tol=0.02,
        )
        model = kmeans.setPredictionCol("segment").fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise RuntimeError(
        f"Could not fill {num_segments} segments in {_MAX_FIT_ATTEMPTS} attempts"
    )
