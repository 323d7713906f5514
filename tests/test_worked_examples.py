"""Job tests on small synthetic datasets, with expected results calculated by hand rather than by SQL."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest

from ordermart.plans.index import JOBS
from ordermart.session import run_concurrently
from tests.comparing import assert_same_rows, collect_tuples
from tests.made_up import (
    MISSING,
    TOPIC_START,
    delivery,
    messages,
    payload,
    write_raw_tables,
)

MARCH_4 = date(2026, 3, 4)
NINE = datetime(2026, 3, 4, 9)


def make_orders(*overrides: dict) -> list[dict]:
    return [
        delivery(**{"order_id": f"o{index}", **fields})
        for index, fields in enumerate(overrides, start=1)
    ]


def march_datetime(day: int) -> datetime:
    return datetime(2026, 3, day)


def make_insert_batches(columns: str, *rows: tuple) -> list[dict]:
    """Build load records in the given order, with the first three loaded before the second merge begins."""
    return [
        {
            "load_id": load_id,
            "loaded_at": datetime(2026, 3, 5 + load_id, tzinfo=UTC),
            **dict(zip(columns.split(), row)),
        }
        for load_id, row in enumerate(rows, start=1)
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_results(tables: dict, **expected: list[tuple]) -> None:
        data_dir = write_raw_tables(tmp_path, **tables)
        results = run_concurrently(
            spark,
            lambda job_name: collect_tuples(JOBS[job_name](spark, data_dir)),
            expected,
        )
        for actual_rows, expected_rows in zip(results, expected.values()):
            assert_same_rows(actual_rows, expected_rows)

    return assert_job_results


def test_category_reports_handle_category_named_total_and_ties(check):
    sales = [
        ("Total", 7.0),
        ("Sports", 4.005),
        ("Sports", 2.995),
        ("Books", 1.005),
        ("Books", -9.0),
    ]
    check(
        {
            "bronze_orders": make_orders(
                *(
                    {"category": category, "total_amount": amount}
                    for category, amount in sales
                )
            )
        },
        category_report=[
            (False, "Sports", 2, 7.0, 1),
            (False, "Total", 1, 7.0, 2),
            (False, "Books", 1, 1.01, 3),
            (True, "Total", 4, 15.01, 4),
        ],
        top_category=[("Sports", 2, 7.0)],
    )


def test_top_sellers_chart_is_limited_to_ten_despite_ties(check):
    amounts = [20.0, 19.0, 18.0, 17.0, 16.0, 15.0, 14.0, 13.0, 12.0, 1.0, 1.0]
    sales = [
        {"seller_id": seller_id, "total_amount": amount}
        for seller_id, amount in zip("abcdefghikj", amounts)
    ]
    sales[0] |= {"status": "CANCELLED", "category": "Health"}
    check(
        {"bronze_orders": make_orders(*sales)},
        dashboard_charts=[
            ("orders_by_category", 1, "Books", 10.0),
            ("orders_by_category", 2, "Health", 1.0),
            ("status_distribution", 1, "CREATED", 10.0),
            ("status_distribution", 2, "CANCELLED", 1.0),
            ("gmv_by_category", 1, "Books", 126.0),
            ("gmv_by_category", 2, "Health", 20.0),
            *(
                ("top_sellers", rank, *seller_gmv)
                for rank, seller_gmv in enumerate(zip("abcdefghij", amounts), start=1)
            ),
        ],
    )


def test_joins_match_empty_string_keys_but_not_null_keys(check):
    seller = ("Alder Goods", "Northam", "Books", NINE)
    product = ("Pocket Atlas", "Books")
    check(
        {
            "bronze_orders": make_orders(
                {"seller_id": "", "product_id": ""},
                {"product_id": None},
                {"seller_id": None},
            )
        },
        orders_with_dimensions=[
            ("o1", "", "", "Books", 5.0, 10.0, *seller, *product, "", 5.0),
            ("o2", "s1", None, "Books", 5.0, 10.0, *seller, None, None, None, None),
        ],
        products_with_seller=[
            ("", *product, "", 5.0, *seller),
            (None, *product, "s1", 5.0, *seller),
            ("p1", *product, None, 5.0, None, None, None, None),
        ],
        seller_daily_with_seller=[
            (MARCH_4, seller_id, "Books", 1, 10.0, 0, *seller)
            for seller_id in ("", "s1")
        ],
    )


def test_late_arriving_versions_restate_or_invalidate_orders(check):
    next_day = {"ingested_at": "2026-03-05T00:00:00+00:00"}
    bronze_rows = [
        *make_orders(
            {},
            {"total_amount": 20.0},
            {"total_amount": 40.0, "quantity": None, **next_day},
        ),
        delivery(
            order_id="o1", event_ts="2026-03-05T00:00:00", total_amount=11.0, **next_day
        ),
        delivery(
            order_id="o2", event_ts="2026-03-04T10:00:00", total_amount=-2.0, **next_day
        ),
        delivery(
            order_id="o3",
            total_amount=40.0,
            quantity=None,
            ingested_at="2026-03-05T01:00:00+00:00",
        ),
        delivery(order_id=None, total_amount=None, event_ts="2026-03-05", **next_day),
    ]
    march_5 = date(2026, 3, 5)
    check(
        {"bronze_orders": bronze_rows},
        gmv_restatement=[
            (MARCH_4, 2, 1, 1, 2, 30.0, 40.0),
            (march_5, 1, 1, 0, 0, 11.0, 11.0),
        ],
        layer_reconciliation=[
            ("fact", 2, 2, 51.0),
            ("bad_amount", 1, 1, -2.0),
            ("superseded", 2, 2, 30.0),
            ("redelivered", 1, 1, 40.0),
            ("no_order_id", 1, 0, 0.0),
        ],
        flagged_orders=[
            (
                "o2",
                "bad_amount",
                "s1",
                -2.0,
                "2026-03-04T10:00:00",
                "s1",
                20.0,
                "2026-03-04T09:00:00",
            )
        ],
        silver_defaults_report=[("s1", "quantity", 1, 3, 1 / 3)],
        bronze_folder_arrivals=[
            (MARCH_4, MARCH_4, 0, 2, 0.4),
            (MARCH_4, march_5, 1, 3, 1.0),
            (march_5, march_5, 0, 2, 1.0),
        ],
        ingest_lag_report=[
            (MARCH_4, 2, 0, 0, 0, 10_800.0, 10_800.0, 10_800.0),
            (march_5, 5, 0, 0, 0, 50_400.0, 57_600.0, 57_600.0),
        ],
    )


def test_trends_cohorts_flows_and_scorecards(check):
    week_later = {"event_ts": "2026-03-11T09:00:00"}
    repeat_order = week_later | {"total_amount": 25.0, "status": "CANCELLED"}
    reverse_flow_order = week_later | {
        "buyer_id": "b2",
        "seller_city": "Southam",
        "buyer_city": "Northam",
    }
    check(
        {
            "bronze_orders": make_orders(
                {"total_amount": 14.0},
                repeat_order,
                reverse_flow_order,
                {"seller_id": "s2", "total_amount": 0},
            )
        },
        daily_gmv_trend=[
            ("Books", MARCH_4, 1, 14.0, 2.0, 14.0, None),
            ("Books", date(2026, 3, 11), 2, 35.0, 5.0, 49.0, 2.5),
        ],
        buyer_cohort_retention=[
            (date(2026, 3, 2), 0, 1, 1, 1.0, 14.0),
            (date(2026, 3, 2), 1, 1, 1, 1.0, 25.0),
            (date(2026, 3, 9), 0, 1, 1, 1.0, 10.0),
        ],
        city_trade_flows=[
            ("Northam", "Southam", 2, 39.0, 0.5, 1.0, 10.0),
            ("Southam", "Northam", 1, 10.0, 0.0, 1.0, 39.0),
        ],
        seller_scorecard=[
            ("s1", "Alder Goods", 3, 49.0, 24.0, 1 / 3, 2, 1, 14.0, date(2026, 3, 11)),
            ("s2", "Alder Goods", 0, 0.0, 0.0, None, 0, 0, None, None),
        ],
    )


def test_upserts_handle_late_records_version_ties_and_null_keys(check):
    sellers = make_insert_batches(
        "seller_id seller_name registered_at",
        ("s1", "Alder", march_datetime(1)),
        ("s1", "Alder", march_datetime(4)),
        ("s1", "Tied and earlier", march_datetime(3)),
        ("s1", "Birch", march_datetime(3)),
        ("s1", "Alder", march_datetime(2)),
        ("s1", "Without a version", None),
        (None, "First", None),
        (None, None, None),
    )
    products = make_insert_batches(
        "product_id base_price",
        ("p1", 1.0),
        ("p2", 2.0),
        (None, 3.0),
        ("p1", None),
        (None, 5.0),
    )
    check(
        {
            "seller_loads": sellers * 2,
            "product_loads": products,
            "bronze_orders": make_orders({}, {"seller_id": "s2"}),
        },
        upsert_by_version=[
            ("s1", "Alder", None, None, march_datetime(4), 2),
            (None, None, None, None, None, 8),
        ],
        upsert_last_write=[
            ("p1", None, None, None, None, 4),
            ("p2", None, None, None, 2.0, 2),
            (None, None, None, None, 5.0, 5),
        ],
        seller_history=[
            ("s1", 1, "Alder", None, None, march_datetime(1), march_datetime(3), False),
            ("s1", 2, "Birch", None, None, march_datetime(3), march_datetime(4), False),
            ("s1", 3, "Alder", None, None, march_datetime(4), None, True),
        ],
        seller_registry_diff=[
            ("s1", "different", "Alder Goods", "Alder", "Northam", None, 1),
            ("s2", "only_gold", "Alder Goods", None, "Northam", None, 1),
        ],
    )


def test_order_seller_and_date_update_changes_all_gold_tables(check):
    update_payload = payload(seller_id="s2", event_ts="2026-03-05")
    check(
        {
            "bronze_orders": make_orders({}, {"seller_id": "s3", "product_id": "p3"}),
            "order_messages": messages([update_payload]),
        },
        gold_build_diff=[
            ("fact_orders", 0, 0, 1, 1),
            ("dim_seller", 1, 1, 0, 1),
            ("dim_product", 0, 0, 1, 1),
            ("agg_seller_daily", 1, 1, 0, 1),
        ],
    )


def test_schema_drift_and_draft_rules_count_only_json_objects(check):
    base_rule = {"draft_name": "strict", "field_name": "quantity"}
    draft_rules = [
        base_rule | {"rule_id": 1, "rule_kind": "required"},
        base_rule | {"rule_id": 2, "rule_kind": "minimum"},
    ]
    draft_rules.append(
        base_rule | {"rule_id": 3, "rule_kind": "type", "wanted_type": "integer"}
    )
    first_ts, second_ts, third_ts = (
        TOPIC_START.replace(tzinfo=None, minute=minute) for minute in range(3)
    )
    order_messages = messages(
        [
            '{"quantity": 2.0}',
            '{"quantity": "2", "gift": null}',
            '{"gift": null}',
            "[]",
            "{",
        ]
    )
    check(
        {"order_messages": order_messages, "contract_drafts": draft_rules},
        schema_drift_report=[
            ("quantity", "number", 1, 1 / 3, first_ts, first_ts, True, True),
            ("quantity", "string", 1, 1 / 3, second_ts, second_ts, True, False),
            ("gift", "null", 2, 2 / 3, second_ts, third_ts, False, False),
        ],
        contract_draft_impact=[
            (1, "strict", 1, 1, 2),
            (2, "strict", 0, 0, 2),
            (3, "strict", 1, 1, 2),
        ],
    )


def test_aggregates_include_amounts_that_overflow_decimal(check):
    overflow_order = {"quantity": 1, "unit_price": 1e22, "total_amount": 1e22}
    sports_order = {
        "category": "Sports",
        "product_id": "p2",
        "unit_price": 3.5,
        "total_amount": 7.0,
    }
    check(
        {"bronze_orders": make_orders(overflow_order, {}, {}, {}, {}, sports_order)},
        top_category=[("Books", 5, 1e22)],
        category_report=[
            (False, "Books", 5, 1e22, 1),
            (False, "Sports", 1, 7.0, 2),
            (True, "Total", 6, 1e22, 3),
        ],
        dim_product=[
            ("p1", "Pocket Atlas", "Books", "s1", 2e21),
            ("p2", "Pocket Atlas", "Sports", "s1", 3.5),
        ],
        silver_summary=[(6, 6, 0, 6, 1, 2, 1e22, 0, NINE, NINE)],
        gold_star_build=[(1e22, 1, 2, 6, 2)],
        product_gmv_concentration=[
            ("p1", 1, 1e22, 1e22, 1.0),
            ("p2", 2, 7.0, 1e22, 1.0),
        ],
        price_outliers=[("o1", "p1", 1, 1e22, 1e22, 5.0, True, False)],
    )


def test_stored_totals_propagate_infinity_and_recover_after_retraction(check):
    increments = make_insert_batches(
        "seller_id total_gmv",
        ("a", 1e30),
        ("b", 1e30),
        ("c", inf),
        ("a", -1e30),
        ("d", nan),
    )
    corrected_payload = payload(
        event_ts="2026-03-04T10:00:00", total_amount=3.0, buyer_city=MISSING
    )
    check(
        {
            "bronze_orders": make_orders(
                {"total_amount": inf}, {}, {"total_amount": nan, "category": "Health"}
            ),
            "order_messages": messages(
                [payload(total_amount=1e300), payload(order_id="o2"), corrected_payload]
            ),
            "seller_daily_loads": increments,
        },
        additive_merge=[
            (None, seller_id, None, 0, gmv, 0)
            for seller_id, gmv in (("b", 1e30), ("c", inf), ("d", nan))
        ],
        agg_seller_daily=[
            (MARCH_4, "s1", "Books", 2, inf, 0),
            (MARCH_4, "s1", "Health", 1, nan, 0),
        ],
        gold_incremental_update=[(MARCH_4, "s1", "Books", "update", 0, -inf, 0)],
        stream_seller_daily=[(MARCH_4, "s1", "Books", 2, 13.0, 0)],
    )
