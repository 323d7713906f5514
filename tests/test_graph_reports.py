"""Tests that the two iterative graph reports match pure Python reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from ordermart.plans import insights
from tests import brute_force
from tests.comparing import assert_same_rows, expected_records, collect_tuples


@pytest.mark.parametrize("data", ["medium_data", "messy_data"])
def test_identity_groups_match_connected_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    seller_versions = expected_records(
        data_dir, "SELECT * FROM seller_versions WHERE seller_id IS NOT NULL"
    )
    sellers_by_match_key = defaultdict(set)
    for version in seller_versions:
        match_key = tuple(
            re.sub(" +", " ", (version[name] or "").strip(" ")).lower()
            for name in ("seller_name", "city")
        )
        if all(match_key):
            sellers_by_match_key[match_key].add(version["seller_id"])
    groups = brute_force.components(
        (version["seller_id"] for version in seller_versions),
        sellers_by_match_key.values(),
    )

    expected = [(seller, min(group), len(group)) for seller, group in groups.items()]
    assert max(size for *_, size in expected) > 2
    assert_same_rows(
        collect_tuples(insights.seller_identity_groups(spark, data_dir)), expected
    )


def test_journey_rank_matches_page_rank_over_consecutive_orders(spark, messy_data):
    query = """SELECT * FROM fact_orders WHERE buyer_id <> '' AND product_id <> '' AND event_ts IS NOT NULL
               ORDER BY buyer_id, event_ts, order_id"""
    orders = expected_records(messy_data, query)
    edge_weights = Counter(
        (earlier["product_id"], later["product_id"])
        for earlier, later in pairwise(orders)
        if earlier["buyer_id"] == later["buyer_id"]
        and earlier["product_id"] != later["product_id"]
    )
    scores = brute_force.page_rank(
        {order["product_id"] for order in orders}, edge_weights, 20
    )
    expected = [
        (
            product,
            sum(
                weight
                for (_, target), weight in edge_weights.items()
                if target == product
            ),
            score,
        )
        for product, score in scores.items()
    ]
    assert_same_rows(
        collect_tuples(insights.product_journey_rank(spark, messy_data)), expected
    )
