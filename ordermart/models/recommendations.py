"""Recommend products based on seller affinity and product popularity.

Each product is ranked by buyer count in two groups (the `shelf` column): its seller's and the whole
market's. Its score for a buyer is the number of products they bought from a group times its share
of that group's purchases, taking the higher of the two groups. Scores decrease with rank within a
group, so a buyer's best products are among the top few unpurchased ones in each of their groups.
The result is therefore exact without a cross join of buyers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import top_per_key
from ordermart.operators.ordered import add_window_columns
from ordermart.session import checkpoint, stage_as_parquet


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return each buyer's top `count` products by score, among those bought only by other buyers."""
    purchased = checkpoint(
        purchases.groupBy("buyer_id", "product_id").agg(
            F.expr("min(seller_id) AS seller_id")
        )
    )
    rankings = stage_as_parquet(_rank_products(purchased), "shelves")
    candidates = _first_unpurchased_ranks(purchased, rankings, count)
    scored = (
        lookup_join(candidates, rankings, ["shelf", "rank"], "inner")
        .groupBy("buyer_id", "product_id")
        .agg(F.expr("max(taken * share) AS score"))
    )
    top_products = top_per_key(
        scored, ["buyer_id"], [F.desc("score"), "product_id"], count
    )
    return top_products.select("buyer_id", "position", "product_id", "score")


def _rank_products(purchased: DataFrame) -> DataFrame:
    """Compute each product's `rank` and `share` in the whole market and among its main seller's products."""
    products = (
        purchased.groupBy("product_id", "seller_id")
        .agg(F.expr("count(*) AS sold"))
        .groupBy("product_id")
        .agg(
            F.expr("sum(sold) AS buyers"),
            F.expr("max_by(seller_id, (sold, seller_id)) AS seller_id"),
        )
    )
    groups_expr = "explode(array('market', concat('seller ', seller_id))) AS shelf"
    product_groups = products.selectExpr(
        "product_id", "buyers", "-buyers AS most_first", groups_expr
    )
    ranked = add_window_columns(
        product_groups,
        ["shelf"],
        ["most_first", "product_id"],
        running={"rank": "1"},
        total={"sold": "buyers"},
    )
    return ranked.selectExpr("shelf", "rank", "product_id", "buyers / sold AS share")


def _first_unpurchased_ranks(
    purchased: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return the first `count` unpurchased ranks in each group that a buyer has bought from.

    Candidates come from the gaps between purchased ranks, so their number per group is bounded
    regardless of how many products the buyer has bought.
    """
    ranks = purchased.join(rankings, "product_id").select("buyer_id", "shelf", "rank")
    numbered = add_window_columns(
        ranks,
        ["buyer_id", "shelf"],
        ["rank"],
        running={"nth": "1"},
        total={"taken": "1"},
        previous={"before": "rank"},
    )
    gap_before = f"(coalesce(before, 0) + 1 AS low, least(rank - 1, {count:d} + nth - 1) AS high)"
    gap_after_last = f"(rank + 1 AS low, if(nth = taken, {count:d} + nth, 0) AS high)"
    gaps = numbered.selectExpr(
        "buyer_id", "shelf", "taken", f"inline(array({gap_before}, {gap_after_last}))"
    )
    return gaps.filter("low <= high").selectExpr(
        "buyer_id", "shelf", "taken", "explode(sequence(low, high)) AS rank"
    )
