"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ordermart.plans import governance, insights
from ordermart.plans.wiring import derive_facts
from ordermart.reports import estimates
from tests.comparing import expected_records, collect_records, collect_tuples


@pytest.fixture(scope="module", params=["large_data", "messy_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def facts(data_dir) -> list[dict]:
    return expected_records(data_dir, "SELECT * FROM fact_orders")


def test_approx_distinct_buyers_are_within_five_percent(spark, data_dir, facts):
    buyers = defaultdict(list)
    for fact in facts:
        if fact["buyer_id"] and fact["order_date"]:
            buyers[fact["category"], fact["order_date"]].append(fact["buyer_id"])
    rows = collect_records(insights.approx_distinct_buyers(spark, data_dir))

    assert Counter(
        (row["category"], row["order_date"]) for row in rows
    ) == dict.fromkeys(buyers, 1)
    for row in rows:
        daily_buyers = [
            buyers.get(
                (row["category"], row["order_date"] - timedelta(days=days_ago)), []
            )
            for days_ago in range(7)
        ]
        assert row["orders"] == len(daily_buyers[0])
        assert row["buyers"] == pytest.approx(
            len(set(daily_buyers[0])), rel=0.05, abs=2
        )
        assert row["buyers_7d"] == pytest.approx(
            len(set().union(*daily_buyers)), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, facts):
    rows = collect_records(insights.approx_order_value_quantiles(spark, data_dir))
    assert Counter(row["category"] for row in rows) == dict.fromkeys(
        [None, *(fact["category"] for fact in facts)], 1
    )
    for row in rows:
        amounts = sorted(
            fact["total_amount"]
            for fact in facts
            if row["category"] in (None, fact["category"])
        )
        n = len(amounts)
        assert row["orders"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((q - 0.001) * n), 1)
            max_rank = min(math.ceil((q + 0.001) * n + 1), n)
            assert amounts[min_rank - 1] <= row[name] <= amounts[max_rank - 1]


def test_approx_quantiles_stay_accurate_after_sketch_compaction_and_merge(spark):
    amounts_df = spark.range(2_000_000, numPartitions=20).selectExpr(
        "'Books' AS category", "double(id) AS total_amount"
    )
    for _, order_count, *quantiles in collect_tuples(
        estimates.order_value_quantiles(amounts_df)
    ):
        assert order_count == 2_000_000
        assert quantiles == pytest.approx([1_000_000, 1_800_000, 1_980_000], abs=1_000)


def test_detects_all_hot_keys_with_bounded_count_error(spark, data_dir):
    bronze_rows = expected_records(
        data_dir, "SELECT order_id, buyer_id, seller_id, product_id FROM bronze_orders"
    )
    rows = collect_records(governance.approx_hot_keys(spark, data_dir))
    for column in bronze_rows[0]:
        counts = Counter(row[column] for row in bronze_rows if row[column] is not None)
        total = counts.total()
        hot_keys = {
            row["key_value"]: row for row in rows if row["column_name"] == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= hot_keys.keys()
        for value, row in hot_keys.items():
            assert counts[value] >= 0.004 * total and row["total_rows"] == total
            assert abs(row["estimated_rows"] - counts[value]) <= 0.001 * total


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'warm' ELSE string(id) END AS k"
    )
    hot_keys = dict(
        collect_tuples(
            estimates.find_hot_keys(keys_df, ["k"]).select(
                "key_value", "estimated_rows"
            )
        )
    )
    assert hot_keys == {
        "hot": pytest.approx(333_334, abs=1000),
        "warm": pytest.approx(5_000, abs=1000),
    }


def test_sample_has_expected_size_weights_and_distribution_per_stratum(
    spark, data_dir, facts
):
    strata = defaultdict(dict)
    samples_by_stratum = defaultdict(list)
    for fact in facts:
        strata[fact["category"], fact["status"]][fact["order_id"]] = fact
    for row in collect_records(insights.stratified_order_sample(spark, data_dir)):
        samples_by_stratum[row["category"], row["status"]].append(row)

    assert samples_by_stratum.keys() == strata.keys()
    for stratum, population in strata.items():
        sample, n = samples_by_stratum[stratum], len(population)
        k = math.ceil(n / 20)
        assert len(sample) == len({row["order_id"] for row in sample}) == k
        assert all(
            row.pop("weight") == n / k
            and row.items() <= population[row["order_id"]].items()
            for row in sample
        )
        for column in ("total_amount", "order_date", "order_id"):
            population_values = sorted(
                row[column] for row in population.values() if row[column] is not None
            )
            sample_values = sorted(
                row[column] for row in sample if row[column] is not None
            )
            cdf_diffs = (
                abs(
                    bisect_right(sample_values, value) / k
                    - bisect_right(population_values, value) / n
                )
                for value in population_values
            )
            assert max(cdf_diffs, default=0) <= 3 / math.sqrt(k)


def test_sample_depends_on_seed_not_partitioning(spark, messy_data):
    facts_df = derive_facts(spark, messy_data)
    sample = collect_tuples(estimates.sample_orders(facts_df, seed=1))
    assert sample == collect_tuples(
        estimates.sample_orders(facts_df.repartition(5, "buyer_id"), seed=1)
    )
    assert sample != collect_tuples(estimates.sample_orders(facts_df, seed=2))
