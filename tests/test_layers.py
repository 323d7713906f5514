"""Tests for the Bronze, Silver, Gold and serving layers, using small datasets with hand-computed results."""

import os
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.layers import (
    audits,
    bronze,
    gold,
    incremental,
    incremental_refresh,
    serving,
    silver,
)
from ordermart.layers.incremental_refresh import IncrementalRefresh
from ordermart.layers.lakehouse import Lakehouse
from ordermart.layers.releases import GoldReleases
from ordermart.plans import analysts
from ordermart.plans.delivery import serving_provision
from ordermart.plans.wiring import messages_to_bronze, read_bronze, read_messages
from ordermart.reports.dashboard import PREVIEW_COLUMNS
from ordermart.session import applied
from ordermart.sources import merged_table
from tests.comparing import assert_same_rows, collect_records, collect_tuples
from tests.made_up import delivery, create_df, write_raw_tables

_COLUMNS = "order_id seller_id seller_name product_id category quantity unit_price total_amount status event_ts".split()
EDGE_CASES = [
    delivery(**dict(zip(_COLUMNS, row)))
    for row in [
        (
            "o1",
            "s1",
            "Alpha",
            "p1",
            "Books",
            1,
            10,
            10,
            "CREATED",
            "2026-03-31T09:00:00",
        ),
        (
            "o1",
            "s1",
            "Alpha",
            "p1",
            "Books",
            1,
            10,
            10,
            "CANCELLED",
            "2026-03-31T10:00:00",
        ),
        (
            "o2",
            "s1",
            "Alpha Ltd",
            "p2",
            "Sports",
            2,
            20,
            40,
            "DELIVERED",
            "2026-03-31T23:59:59.999999",
        ),
        (
            "o2",
            "s1",
            "Alpha Ltd",
            "p2",
            "Sports",
            2,
            20,
            40,
            "DELIVERED",
            "2026-03-31T23:59:59.999999",
        ),
        ("o3", "s2", None, "p1", None, None, None, None, None, "2026-04-01T00:00:00"),
        ("o4", None, None, "p3", "Health", 1, 5, 5, "CONFIRMED", "2026-04-01T01:00:00"),
        (
            "o5",
            "s3",
            "Gamma",
            "p3",
            "Health",
            1,
            0,
            0,
            "CONFIRMED",
            "2026-04-01T02:00:00",
        ),
        (
            "o6",
            "s2",
            "Beta",
            "p2",
            "Sports",
            1,
            30,
            30,
            "CREATED",
            "2026-04-01T03:00:00",
        ),
        (
            "o6",
            "s2",
            "Beta",
            "p2",
            "Sports",
            1,
            30,
            -30,
            "CONFIRMED",
            "2026-04-01T04:00:00",
        ),
        (
            None,
            "s1",
            "Alpha",
            "p1",
            "Books",
            1,
            10,
            10,
            "CREATED",
            "2026-04-01T05:00:00",
        ),
        (
            None,
            "s1",
            "Alpha",
            "p1",
            "Books",
            1,
            10,
            10,
            "CREATED",
            "2026-04-01T06:00:00",
        ),
        ("", "s2", "Beta", "p4", "Toys", -1, 7, 7, "cancelled", "2026-04-01T07:00:00"),
    ]
]


def create_bronze_df(spark, rows=EDGE_CASES):
    return create_df(spark, schemas.BRONZE, rows)


def get_data_file_mtimes(path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


@pytest.fixture
def lakehouse(spark, tmp_path) -> Lakehouse:
    instance = Lakehouse.under(str(tmp_path), f"serving_{uuid.uuid4().hex}")
    bronze.append(create_bronze_df(spark), instance.bronze_path, "history")
    return instance


def test_silver_keeps_latest_version_even_if_flagged_bad(spark):
    orders_df = silver.build_orders(create_bronze_df(spark))
    assert collect_tuples(
        orders_df.select(
            "order_id",
            "status",
            "total_amount",
            "order_hour",
            "is_cancelled",
            "dq_flag",
        )
    ) == [
        ("", "cancelled", 7.0, 7, False, "GOOD"),
        ("o1", "CANCELLED", 10.0, 10, True, "GOOD"),
        ("o2", "DELIVERED", 40.0, 23, False, "GOOD"),
        ("o3", "UNKNOWN", 0.0, 0, False, "GOOD"),
        ("o4", "CONFIRMED", 5.0, 1, False, "BAD"),
        ("o5", "CONFIRMED", 0.0, 2, False, "BAD"),
        ("o6", "CONFIRMED", -30.0, 4, False, "BAD"),
    ]
    assert collect_tuples(silver.dedup_audit(create_bronze_df(spark))) == [
        (12, 8, 4, 2)
    ]


def test_silver_rebuild_returns_metrics_and_writes_flat_and_partitioned_tables(
    spark, tmp_path
):
    metrics = silver.rebuild(create_bronze_df(spark), str(tmp_path))
    assert {
        "bronze_rows": 12,
        "duplicates_removed": 4,
        "good_rows": 4,
        "total_gmv": 32.0,
    }.items() <= metrics.items()
    partitioned_df = silver.read_partitioned(
        spark, silver.partitioned_path(str(tmp_path))
    )
    assert (
        collect_tuples(partitioned_df)
        == collect_tuples(silver.read(spark, str(tmp_path)))
        == collect_tuples(silver.build_orders(create_bronze_df(spark)))
    )


def test_gold_builds_facts_from_valid_orders_and_dimensions_from_all_orders(spark):
    gold_tables = gold.build_star_schema(silver.build_orders(create_bronze_df(spark)))
    assert {name: df.dtypes for name, df in gold_tables.items()} == {
        name: create_df(spark, schema, []).dtypes
        for name, schema in schemas.GOLD.items()
    }
    assert collect_tuples(gold_tables["dim_seller"].drop("city")) == [
        ("s1", "Alpha", "Books", datetime(2026, 3, 31, 10)),
        ("s2", "Unknown", "Uncategorized", datetime(2026, 4, 1)),
        ("s3", "Gamma", "Health", datetime(2026, 4, 1, 2)),
        (None, "Unknown", "Health", datetime(2026, 4, 1, 1)),
    ]
    assert collect_tuples(gold_tables["dim_product"].drop("product_name")) == [
        ("p1", "Books", "s1", 5.0),
        ("p2", "Sports", "s1", 25.0),
        ("p3", "Health", None, 2.5),
        ("p4", "Toys", "s2", 7.0),
    ]
    assert collect_tuples(gold_tables["agg_seller_daily"]) == [
        (date(2026, 3, 31), "s1", "Books", 1, 10.0, 1),
        (date(2026, 3, 31), "s1", "Sports", 1, 40.0, 0),
        (date(2026, 4, 1), "s2", "Toys", 1, 7.0, 0),
        (date(2026, 4, 1), "s2", "Uncategorized", 1, 0.0, 0),
    ]
    assert collect_tuples(gold.summary(gold_tables)) == [(57.0, 4, 4, 4, 4)]


def test_integrity_checks_detect_violations(spark):
    gold_tables = dict(
        gold.build_star_schema(silver.build_orders(create_bronze_df(spark)))
    )
    gold_tables["dim_seller"] = gold_tables["dim_seller"].filter("seller_id <> 's1'")
    gold_tables["dim_product"] = gold_tables["dim_product"].union(
        gold_tables["dim_product"].filter("product_id < 'p3'")
    )
    gold_tables["agg_seller_daily"] = (
        gold_tables["agg_seller_daily"]
        .filter("category <> 'Toys'")
        .replace(40.0, 40.01, "total_gmv")
    )
    assert collect_tuples(
        audits.check_integrity(gold_tables).filter("violations > 0")
    ) == [
        ("agg_seller_daily", "matches_facts", 4, 2),
        ("dim_product", "unique_key", 4, 2),
        ("dim_seller", "covers_facts", 2, 1),
    ]


def test_silver_is_unaffected_by_duplicated_and_reordered_bronze_rows(
    spark, messy_data
):
    bronze_df = read_bronze(spark, messy_data)
    shuffled_df = (
        bronze_df.union(bronze_df)
        .repartition(7, F.rand(1))
        .sortWithinPartitions(F.rand(2))
    )
    assert collect_tuples(silver.build_orders(shuffled_df)) == collect_tuples(
        silver.build_orders(bronze_df)
    )


def test_append_does_not_modify_existing_files(spark, lakehouse):
    mtimes_before = get_data_file_mtimes(lakehouse.bronze_path)
    bronze.append(create_bronze_df(spark, []), lakehouse.bronze_path, "nothing")
    assert get_data_file_mtimes(lakehouse.bronze_path) == mtimes_before

    late_rows = [
        delivery(event_ts="2026-03-31T23:00:00-04:00"),
        delivery(event_ts="soon"),
    ]
    late_rows.append(delivery(event_ts=None, ingested_at="?"))
    bronze.append(create_bronze_df(spark, late_rows), lakehouse.bronze_path, "late")
    assert mtimes_before.items() <= get_data_file_mtimes(lakehouse.bronze_path).items()
    counts_by_date = dict(
        collect_tuples(
            bronze.read(spark, lakehouse.bronze_path).groupBy("date").count()
        )
    )
    assert counts_by_date == {
        date(2026, 3, 31): 5,
        date(2026, 4, 1): 8,
        date(2026, 3, 4): 1,
        None: 1,
    }


def test_bulk_append_is_idempotent_and_does_not_repartition(spark, lakehouse, tmp_path):
    path = str(tmp_path / "bulk")
    split_dfs = [
        create_bronze_df(spark, EDGE_CASES[start::2]).coalesce(1) for start in (0, 1)
    ]
    with applied(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        for _ in range(2):
            bronze.append(
                split_dfs[0].union(split_dfs[1]), path, "history", gather=False
            )
    assert collect_tuples(bronze.read(spark, path)) == collect_tuples(
        bronze.read(spark, lakehouse.bronze_path)
    )
    assert (
        len(get_data_file_mtimes(path)),
        len(get_data_file_mtimes(lakehouse.bronze_path)),
    ) == (4, 2)


def test_compaction_scales_file_count_to_partition_size(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    for load_index in range(6):
        large_partition_rows = [
            delivery(order_id=uuid.UUID(int=(load_index * 2000 + n) ** 9).hex)
            for n in range(2000)
        ]
        small_partition_rows = [
            delivery(event_ts="2026-03-05"),
            delivery(event_ts=None, ingested_at="?", order_id=None),
        ]
        bronze.append(
            create_bronze_df(spark, large_partition_rows + small_partition_rows),
            source,
            f"load-{load_index}",
        )
    mtimes_before = get_data_file_mtimes(source)
    target_bytes = (
        sum(
            file.stat().st_size
            for file in get_data_file_mtimes(f"{source}/date=2026-03-04")
        )
        // 3
        + 1
    )

    report = {
        row.pop("date"): row
        for row in collect_records(bronze.compact(spark, source, target, target_bytes))
    }
    assert {
        day: (row["files_before"], row["files_after"]) for day, row in report.items()
    } == {
        date(2026, 3, 4): (6, 3),
        date(2026, 3, 5): (6, 1),
        None: (6, 1),
    }
    assert (report[None]["rows_after"], report[None]["orders"]) == (6, 0)
    assert len(get_data_file_mtimes(target)) == 5
    assert collect_tuples(bronze.read(spark, target)) == collect_tuples(
        bronze.read(spark, source)
    )
    assert get_data_file_mtimes(source) == mtimes_before


def test_compaction_preserves_all_columns_and_load_idempotency(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    loads = {
        "plain": create_bronze_df(spark),
        "gated": create_bronze_df(spark).withColumn("message_id", F.lit(7)),
        "cut": create_bronze_df(spark),
    }
    for load_id, df in loads.items():
        bronze.append(df, source, load_id)
    Path(source, "_loads", "cut").unlink()

    bronze.compact(spark, source, target)
    for load_id, df in loads.items():
        bronze.append(df, target, load_id)
    source_df, compacted_df = (
        spark.read.parquet(path, mergeSchema=True).drop("load")
        for path in (source, target)
    )
    assert "message_id" in source_df.columns and collect_tuples(
        compacted_df.select(source_df.columns)
    ) == collect_tuples(source_df)
    with pytest.raises(FileExistsError):
        bronze.compact(spark, source, target)


def test_partitioned_write_round_trips_categories_and_removes_stale_partitions(
    spark, tmp_path
):
    categories = [
        "Books",
        "books",
        "Books ",
        "",
        "a/b=c%2F",
        "007",
        "Bücher",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
    ]
    orders_df = silver.build_orders(
        create_bronze_df(
            spark,
            [delivery(order_id=category, category=category) for category in categories],
        )
    )
    with applied(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        silver.write_partitioned(
            silver.build_orders(create_bronze_df(spark)), str(tmp_path)
        )
        silver.write_partitioned(orders_df, str(tmp_path))
    assert collect_tuples(
        silver.read_partitioned(spark, str(tmp_path))
    ) == collect_tuples(orders_df)
    assert [partition_dir.name for partition_dir in tmp_path.glob("order_date=*")] == [
        "order_date=2026-03-04"
    ]
    for category in ("", "Books"):
        assert collect_tuples(
            silver.read_partitioned(spark, str(tmp_path), category).select("order_id")
        ) == [(category,)]


@pytest.mark.parametrize("folders", [silver.BY_DATE, silver.BY_DATE_AND_CATEGORY])
def test_replay_rewrites_only_partitions_in_date_range(
    spark, messy_data, tmp_path, folders
):
    bronze_df = read_bronze(spark, messy_data)
    path = str(tmp_path)
    start_date = date(2026, 3, 1)
    end_date = date(2026, 3, 8)
    in_range = F.col("order_date").between(start_date, end_date)
    corrupted_df = silver.build_orders(bronze_df).withColumn(
        "total_amount", F.when(in_range, 0.0).otherwise(F.col("total_amount"))
    )
    orphan_df = silver.build_orders(
        create_bronze_df(spark, [delivery(order_id="stray", event_ts="2026-03-05")])
    )
    silver.write_partitioned(corrupted_df.union(orphan_df), path, folders)
    replayed_partitions = [f"order_date=2026-03-0{day}" for day in range(1, 9)]
    out_of_range_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(path).items()
        if not set(replayed_partitions) & set(file.parts)
    }

    silver.replay_range(bronze_df, path, start_date, end_date, folders)
    assert collect_tuples(silver.read_partitioned(spark, path)) == collect_tuples(
        silver.build_orders(bronze_df)
    )
    assert (
        out_of_range_mtimes
        and out_of_range_mtimes.items() <= get_data_file_mtimes(path).items()
    )


@pytest.mark.parametrize("remaining", [[], ["a/b: 5%"]])
def test_replay_clears_partitions_with_no_remaining_orders(spark, tmp_path, remaining):
    def create_bronze_for_categories(categories: list[str]):
        in_range_rows = [
            delivery(order_id=category, category=category, event_ts="2026-03-05")
            for category in categories
        ]
        return create_bronze_df(
            spark, [*in_range_rows, delivery(order_id="later", event_ts="2026-03-06")]
        )

    path = str(tmp_path)
    replay_date = date(2026, 3, 5)
    silver.write_partitioned(
        silver.build_orders(create_bronze_for_categories(["Books", "a/b: 5%", "x=1"])),
        path,
    )
    silver.replay_range(
        create_bronze_for_categories(remaining),
        path,
        replay_date,
        replay_date,
        silver.BY_DATE_AND_CATEGORY,
    )
    result_df = silver.read_partitioned(spark, path).select("order_id")
    assert collect_tuples(result_df) == [
        (order_id,) for order_id in [*remaining, "later"]
    ]


@pytest.mark.usefixtures("as_if_large")
def test_batch_merge_matches_rebuild_and_is_idempotent(spark, messy_data, tmp_path):
    history_df = read_bronze(spark, messy_data)
    batch_df = messages_to_bronze(read_messages(spark, messy_data))
    orders_table = incremental.silver_table(spark, str(tmp_path / "orders"))
    daily_table = incremental.daily_table(spark, str(tmp_path / "daily"))
    rebuilt_df = silver.build_orders(history_df.union(batch_df))
    snapshots = []
    for df in (history_df, batch_df, batch_df):
        daily_table.merge(
            incremental.corrections(incremental.compute_changes(orders_table, df))
        )
        orders_table.merge(incremental.tracked(df))
        snapshots.append(collect_tuples(orders_table.read()))
        if df is batch_df:
            assert collect_tuples(
                orders_table.read().select(*schemas.SILVER.names)
            ) == collect_tuples(rebuilt_df)
            assert collect_tuples(
                incremental.read_daily(daily_table)
            ) == collect_tuples(gold.build_star_schema(rebuilt_df)["agg_seller_daily"])
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_last_changes_match_computed_changes_even_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "MAX_PARTS", 2)
    orders_table = incremental.silver_table(spark, str(tmp_path))
    for start in range(3):
        batch_df = create_bronze_df(spark, EDGE_CASES[start::3])
        expected_changes = set(
            incremental.compute_changes(orders_table, batch_df)
            .filter("action <> 'keep'")
            .collect()
        )
        orders_table.merge(incremental.tracked(batch_df))
        assert (
            expected_changes
            and set(
                incremental.read_last_changes(orders_table)
                .filter("action <> 'keep'")
                .collect()
            )
            == expected_changes
        )


def test_incremental_refresh_matches_rebuild_after_failure_and_skips_processed_loads(
    spark, lakehouse, monkeypatch
):
    def create_refresh() -> IncrementalRefresh:
        return IncrementalRefresh(spark, lakehouse, f"{lakehouse.gold_root}-refresh")

    def raise_os_error(*_):
        raise OSError("the serving store is down")

    assert create_refresh().run() == 1
    # Corrupt the processed Bronze files so that any attempt to reread them fails.
    for file in get_data_file_mtimes(lakehouse.bronze_path):
        file.write_text("not Parquet")
    overrides = {"event_ts": "2026-04-02T00:00:00", "seller_name": "Alpha"}
    new_rows = [
        delivery(order_id="o5", **overrides),
        delivery(order_id="", seller_id="s2", total_amount=0.0, **overrides),
    ]
    bronze.append(create_bronze_df(spark, new_rows), lakehouse.bronze_path, "new")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(serving, "reload", raise_os_error)
        create_refresh().run()
    assert create_refresh().run() == 2
    mtimes_before = get_data_file_mtimes(Path(lakehouse.gold_root).parent)
    assert (
        create_refresh().run() == 2
        and get_data_file_mtimes(Path(lakehouse.gold_root).parent) == mtimes_before
    )

    orders_df = silver.build_orders(create_bronze_df(spark, EDGE_CASES + new_rows))
    gold_tables = gold.build_star_schema(orders_df)
    assert collect_tuples(silver.read(spark, lakehouse.silver_root)) == collect_tuples(
        orders_df
    )
    for name, df in serving.to_serving_tables(gold_tables).items():
        assert collect_tuples(
            gold.read(spark, lakehouse.gold_root)[name]
        ) == collect_tuples(gold_tables[name])
        assert collect_tuples(
            lakehouse.serving_store.read(spark, name)
        ) == collect_tuples(df)
    products_df = (
        create_refresh().dimension("dim_product").select("product_id", "changed_in_run")
    )
    # p1 is unchanged because its two new orders match its average price; p4 loses its only order and is deleted.
    assert collect_tuples(products_df) == [("p1", 1), ("p2", 1), ("p3", 2)]


def assert_layers_match_rebuild(spark, lakehouse: Lakehouse, bronze_rows: list) -> None:
    """Assert that Silver (flat and partitioned), Gold and serving match a full rebuild from `bronze_rows`."""
    orders_df = silver.build_orders(create_bronze_df(spark, bronze_rows))
    expected = collect_tuples(orders_df)
    flat_df = silver.read(spark, lakehouse.silver_root)
    assert collect_tuples(flat_df) == expected
    assert (
        collect_tuples(
            silver.read_partitioned(
                spark, silver.partitioned_path(lakehouse.silver_root)
            )
        )
        == expected
    )
    gold_tables = gold.build_star_schema(flat_df)
    for name, df in serving.to_serving_tables(gold_tables).items():
        assert collect_tuples(
            gold.read(spark, lakehouse.gold_root)[name]
        ) == collect_tuples(gold_tables[name])
        assert collect_tuples(
            lakehouse.serving_store.read(spark, name)
        ) == collect_tuples(df)


def test_incremental_refresh_clears_stale_partitions_and_skips_unaffected_dates(
    spark, lakehouse
):
    def list_january_files() -> set[Path]:
        files = Path(lakehouse.gold_root).parent.rglob("*.parquet")
        return {
            file
            for file in files
            if {"order_date=2025-01-15", "yyyymm=202501"} & set(file.parts)
        }

    refresh = IncrementalRefresh(spark, lakehouse, f"{lakehouse.gold_root}-refresh")
    old_rows = [
        delivery(order_id="stays", event_ts="2025-01-15T12:00:00"),
        delivery(
            order_id="moves",
            seller_id="closes",
            category="Toys/Games",
            event_ts="2025-02-15T12:00:00",
        ),
        delivery(order_id="misdated", seller_id=None, event_ts="0 o'clock"),
        delivery(order_id="undated", event_ts=None),
        delivery(order_id="stays undated", event_ts=None),
    ]
    bronze.append(create_bronze_df(spark, old_rows), lakehouse.bronze_path, "old")
    refresh.run()
    january_files_before = list_january_files()

    # Simulate a new process: the serving files exist, but the tables are not registered in the catalog.
    for name in schemas.SERVING:
        spark.sql(f"DROP TABLE {lakehouse.serving_store.table_name(name)}")
    new_rows = [
        delivery(order_id=order_id, event_ts="2025-03-15T12:00:00")
        for order_id in ("moves", "misdated", "undated")
    ]
    bronze.append(
        create_bronze_df(spark, [old_rows[0], *new_rows]), lakehouse.bronze_path, "new"
    )
    refresh.run()
    assert_layers_match_rebuild(spark, lakehouse, EDGE_CASES + old_rows + new_rows)
    assert (
        len(january_files_before) == 3 and list_january_files() == january_files_before
    )

    bronze.append(create_bronze_df(spark, old_rows), lakehouse.bronze_path, "replayed")
    assert refresh.run() == 3
    assert_layers_match_rebuild(spark, lakehouse, EDGE_CASES + old_rows + new_rows)


def test_incremental_refresh_removes_stale_version_written_by_full_refresh(
    spark, lakehouse
):
    refresh = IncrementalRefresh(spark, lakehouse, f"{lakehouse.gold_root}-refresh")
    versions = [
        delivery(order_id="moves", event_ts=f"2025-0{month}-15T12:00:00")
        for month in (1, 2, 3)
    ]
    for index, run_refresh in enumerate(
        [refresh.run, lambda: lakehouse.refresh(spark), refresh.run]
    ):
        bronze.append(
            create_bronze_df(spark, [versions[index]]),
            lakehouse.bronze_path,
            f"version-{index}",
        )
        run_refresh()
    assert_layers_match_rebuild(spark, lakehouse, EDGE_CASES + versions)


def test_incremental_refresh_resumes_after_order_merge_and_handles_hash_collisions(
    spark, lakehouse, monkeypatch
):
    def create_refresh() -> IncrementalRefresh:
        return IncrementalRefresh(spark, lakehouse, f"{lakehouse.gold_root}-refresh")

    def raise_os_error(*_):
        raise OSError("the disk is full")

    monkeypatch.setattr(incremental_refresh, "KEY_SLOTS", 1)
    original_conf = spark.conf.getAll
    create_refresh().run()
    new_rows = [
        delivery(
            order_id="o5",
            seller_id="s4",
            product_id="p3",
            event_ts="2026-05-02T00:00:00",
        )
    ]
    bronze.append(create_bronze_df(spark, new_rows), lakehouse.bronze_path, "new")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "footprint", raise_os_error)
        create_refresh().run()
    assert create_refresh().run() == 2 and spark.conf.getAll == original_conf
    assert_layers_match_rebuild(spark, lakehouse, EDGE_CASES + new_rows)
    sellers_df = (
        create_refresh().dimension("dim_seller").select("seller_id", "changed_in_run")
    )
    assert collect_tuples(sellers_df) == [("s1", 1), ("s2", 1), ("s4", 2), (None, 1)]


def test_release_is_visible_only_when_complete_and_immutable_once_published(
    spark, tmp_path
):
    releases = GoldReleases(spark, str(tmp_path))
    reader = GoldReleases(spark, str(tmp_path))
    orders_df = silver.build_orders(create_bronze_df(spark))
    releases.build("one", orders_df, ["fact_orders"])
    with pytest.raises(ValueError, match="lacks dim_seller"):
        releases.publish("one")
    with pytest.raises(LookupError):
        reader.current()

    releases.build("one", orders_df)
    releases.publish("one")
    assert collect_tuples(gold.summary(reader.current())) == [(57.0, 4, 4, 4, 4)]
    with pytest.raises(ValueError, match="must not change"):
        releases.build("one", orders_df)


def test_serving_reload_overwrites_all_previous_data(spark, lakehouse):
    store = lakehouse.serving_store
    old_rows = [
        delivery(
            order_id="gone", seller_id="gone", product_id="gone", event_ts="2025-01-01"
        )
    ]
    gold_tables = gold.build_star_schema(
        silver.build_orders(
            create_bronze_df(
                spark, [delivery(event_ts="1969-12-31T23:59:59.5", quantity=-1)]
            )
        )
    )
    with applied(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        serving.reload(
            gold.build_star_schema(
                silver.build_orders(create_bronze_df(spark, old_rows))
            ),
            store,
        )
        assert serving.reload(gold_tables, store) == dict.fromkeys(schemas.SERVING, 1)

    truncated_ts = datetime(1969, 12, 31, 23, 59, 59)
    facts_df = store.read(spark, "fact_orders")
    assert collect_tuples(facts_df.select("order_id", "quantity", "event_ts")) == [
        ("o1", -1, truncated_ts)
    ]
    assert collect_tuples(
        store.read(spark, "dim_seller").select("seller_id", "registered_at")
    ) == [("s1", truncated_ts)]
    for name in ("dim_product", "agg_seller_daily"):
        assert collect_tuples(store.read(spark, name)) == collect_tuples(
            gold_tables[name]
        )


def test_relative_serving_path_resolves_against_working_directory(spark, tmp_path):
    store = serving.CatalogStore(
        f"serving_{uuid.uuid4().hex}", os.path.relpath(tmp_path)
    )
    store.create_tables(spark)
    store.replace(
        "dim_product", create_df(spark, schemas.DIM_PRODUCT, [{"product_id": "p1"}])
    )
    assert get_data_file_mtimes(tmp_path / "dim_product")


def test_layout_report_detects_unsorted_rows(spark, lakehouse):
    store = lakehouse.serving_store
    store.create_tables(spark)
    products_df = create_df(
        spark,
        schemas.DIM_PRODUCT,
        [{"product_id": product_id} for product_id in ("b", "c", "a", None)],
    )
    products_df.coalesce(1).write.insertInto(store.table_name("dim_product"))
    assert collect_tuples(store.layout_report(spark)) == [
        ("dim_product", None, 4, "a", "c", 2)
    ]


def test_serving_provision_reports_schema_layout_and_row_counts(spark, tmp_path):
    report_df = serving_provision(
        spark, write_raw_tables(tmp_path, bronze_orders=[delivery(total_amount=0.0)])
    )
    assert_same_rows(
        collect_tuples(report_df.drop("sort_position", "splits_by_month")),
        [
            (
                name,
                position,
                column.name,
                column.dataType.simpleString(),
                int(name.startswith("dim")),
            )
            for name, schema in schemas.SERVING.items()
            for position, column in enumerate(schema, start=1)
        ],
    )
    layout_df = report_df.filter("sort_position IS NOT NULL OR splits_by_month")
    assert collect_tuples(
        layout_df.select(
            "table_name", "column_name", "sort_position", "splits_by_month"
        )
    ) == [
        ("agg_seller_daily", "date", 1, True),
        ("agg_seller_daily", "seller_id", 2, False),
        ("dim_product", "product_id", 1, False),
        ("dim_seller", "seller_id", 1, False),
        ("fact_orders", "event_ts", 2, True),
        ("fact_orders", "seller_id", 1, False),
    ]


def test_jdbc_store_applies_table_layouts_and_pushes_down_counts(spark, monkeypatch):
    """No database is available, so mock Spark's JDBC reader and writer and check their arguments."""
    reads, writes = {}, {}

    def mock_jdbc_read(_, url: str, table: str, properties: dict):
        reads[table] = properties
        return spark.sql(
            "SELECT 'toYYYYMM(date)', 'date, seller_id'"
            if "system" in table
            else "SELECT 4 table_rows"
        )

    def mock_jdbc_write(_, url: str, table: str, mode: str, properties: dict):
        writes[table, mode] = properties

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc_read)
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_jdbc_write)
    store = serving.JdbcStore("jdbc:none", {"numPartitions": "4"}, database="shop")
    assert serving.reload(
        gold.build_star_schema(silver.build_orders(create_bronze_df(spark))), store
    ) == dict.fromkeys(schemas.SERVING, 4)

    assert (
        next(iter(reads.values()))["sessionInitStatement"]
        == "CREATE DATABASE IF NOT EXISTS shop"
    )
    assert "(SELECT COUNT(*) AS table_rows FROM shop.fact_orders) AS answer" in reads
    assert "shop.fact_orders" not in reads
    create_options = {
        name: writes[f"shop.{name}", "ignore"]["createTableOptions"]
        for name in schemas.SERVING
    }
    assert (
        "MergeTree PARTITION BY toYYYYMM(event_ts) ORDER BY (seller_id, event_ts)"
        in create_options["fact_orders"]
    )
    assert "MergeTree ORDER BY (product_id)" in create_options["dim_product"]
    assert {"truncate": "true", "numPartitions": "4"}.items() <= writes[
        "shop.dim_seller", "overwrite"
    ].items()
    assert (
        store.layout(spark, "agg_seller_daily") == serving.LAYOUTS["agg_seller_daily"]
    )


def test_full_refresh_stops_at_failed_stage_and_recovers_on_rerun(
    spark, lakehouse, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("Gold's disk is full")

    bronze_mtimes = get_data_file_mtimes(lakehouse.bronze_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gold, "rebuild", raise_os_error)
        lakehouse.refresh(spark)
    assert not spark.catalog.databaseExists(lakehouse.serving_store.database)
    assert collect_tuples(lakehouse.status(spark).filter("is_present")) == [
        ("bronze", True, 12, None),
        ("silver", True, 7, 5),
    ]

    expected = [("bronze", "orders", 12), ("silver", "orders", 7)]
    expected += [
        (layer, name, 4) for layer in ("gold", "serving") for name in schemas.GOLD
    ]
    for _ in range(2):
        lakehouse.refresh(spark)
        assert_same_rows(collect_tuples(lakehouse.row_counts(spark)), expected)
    assert get_data_file_mtimes(lakehouse.bronze_path) == bronze_mtimes


def test_layer_preview_returns_ten_rows_from_each_layer(spark, messy_data):
    bronze_df = read_bronze(spark, messy_data)
    layers = {
        "bronze": bronze_df,
        "silver": silver.build_orders(bronze_df),
        "gold": gold.fact_orders(silver.build_orders(bronze_df)),
    }
    preview_rows = collect_tuples(analysts.layer_preview(spark, messy_data))
    for name, df in layers.items():
        layer_rows = collect_tuples(df.select(*PREVIEW_COLUMNS))
        sampled_rows = [row[2:] for row in preview_rows if row[0] == name]
        assert sorted(row[1] for row in preview_rows if row[0] == name) == list(
            range(1, 11)
        )
        assert all(
            sampled_rows.count(row) <= layer_rows.count(row) for row in sampled_rows
        )
