"""Tests for physical query plans, which determine how jobs perform on tables too large to test directly."""

import re
import uuid
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from ordermart.contract import payloads, validation
from ordermart.contract.document import Contract
from ordermart.layers import bronze, gold, incremental, serving, silver
from ordermart.layers.incremental_refresh import IncrementalRefresh
from ordermart.operators.joins import lookup_join
from ordermart.operators.ordered import add_window_columns
from ordermart.plans import governance, star
from ordermart.plans.wiring import derive_silver, open_lakehouse, read_bronze
from ordermart.session import KEY_PARTITIONS_CONF_KEY, applied
from ordermart.sources.inputs import read_input
from tests.comparing import physical_plan


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def get_max_partition_share(df: DataFrame, column: str) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with applied(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        },
    ):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which one hot key accounts for half of the rows."""
    return spark.range(100_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )


def test_silver_partially_deduplicates_before_single_shuffle(spark, small_data):
    plan = physical_plan(derive_silver(spark, small_data))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*WindowGroupLimit .*Partial", plan, re.DOTALL)
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_dedup_audit_reads_only_order_id(spark, small_data):
    assert "ReadSchema: struct<order_id:string>" in physical_plan(
        silver.dedup_audit(read_bronze(spark, small_data))
    )


def test_validation_and_decoding_parse_payloads_once_without_shuffle(spark, small_data):
    parsed_df = payloads.parse(read_input(spark, small_data, "order_messages"))
    valid_df = payloads.decode(
        validation.with_validation_result(parsed_df, Contract.load())
    ).filter("is_valid AND reason IS NULL")
    plan = physical_plan(valid_df)
    # The second parseJson call is in the fallback branch for payloads that exceed the parser's limits.
    assert (plan.count("parseJson"), count_shuffles(plan)) == (2, 0)


@pytest.mark.parametrize(
    "job", [star.orders_with_dimensions, governance.validation_summary]
)
def test_table_shared_by_multiple_branches_is_scanned_once(spark, small_data, job):
    assert get_final_plan(job(spark, small_data)).count("FileScan") == 1


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, skewed):
    lookup_df = skewed.groupBy("k").agg(F.max("v").alias("greatest"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "16",
    }
    with applied(spark, skew_join_conf):
        assert (
            get_max_partition_share(
                skewed.join(lookup_df, "k", "left").selectExpr("v < greatest AS x"), "x"
            )
            >= 0.5
        )
        assert (
            get_max_partition_share(
                lookup_join(skewed, lookup_df, ["k"]).selectExpr("v < greatest AS x"),
                "x",
            )
            < 0.15
        )


@pytest.mark.usefixtures("as_if_large")
def test_add_window_columns_distributes_hot_key_across_partitions(spark, skewed):
    with applied(spark, {"spark.sql.shuffle.partitions": "32"}):
        windowed_df = add_window_columns(skewed, ["k"], ["v"], running={"place": "1"})
        assert get_max_partition_share(windowed_df, "place") < 0.06
        assert "hashpartitioning(k" not in physical_plan(windowed_df)


def test_merged_table_reads_do_not_shuffle_stored_rows(spark, small_data, tmp_path):
    bronze_df = read_bronze(spark, small_data)
    table = incremental.silver_table(spark, str(tmp_path))
    with applied(spark, {KEY_PARTITIONS_CONF_KEY: "3"}):
        incremental.silver_table(spark, str(tmp_path)).merge(
            incremental.tracked(bronze_df)
        )
    table.merge(incremental.tracked(bronze_df.filter("status = 'CREATED'")))

    full_read_plan = get_final_plan(table.read())
    assert (
        "Bucketed: true" in full_read_plan
        and "Aggregate" in full_read_plan
        and count_shuffles(full_read_plan) == 0
    )
    stored_rows_plan, _, lookup_keys_plan = get_final_plan(
        table.read_covering(bronze_df)
    ).partition("Bucketed: true")
    assert count_shuffles(stored_rows_plan) == 0 < count_shuffles(lookup_keys_plan)


@pytest.mark.usefixtures("as_if_large")
def test_incremental_refresh_merges_with_one_shuffle_and_no_staging_copy(
    spark, small_data, tmp_path, monkeypatch
):
    bronze_df = read_bronze(spark, small_data).filter("event_ts LIKE '2026-03-01%'")
    lakehouse = open_lakehouse(str(tmp_path))
    refresh = IncrementalRefresh(spark, lakehouse, str(tmp_path / "refresh"))
    plans = {}
    staged_columns = set()
    original_insert_into = DataFrameWriter.insertInto
    original_parquet = DataFrameWriter.parquet

    def capture_insert_plan(writer: DataFrameWriter, *args) -> None:
        # Spark only optimizes away a redundant repartition when it has a parent operator, such as the write.
        plans[tuple(writer._df.columns)] = physical_plan(writer._df.coalesce(1))
        original_insert_into(writer, *args)

    def capture_staged_columns(writer: DataFrameWriter, path: str) -> None:
        assert "ExistingRDD" not in physical_plan(writer._df)
        staged_columns.update(() if str(tmp_path) in path else writer._df.columns)
        original_parquet(writer, path)

    bronze.append(bronze_df.filter("status = 'CREATED'"), lakehouse.bronze_path, "old")
    refresh.run()
    bronze.append(bronze_df.filter("status <> 'CREATED'"), lakehouse.bronze_path, "new")
    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_insert_plan)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_staged_columns)
    refresh.run()

    def get_plans_with_column(column: str) -> list[str]:
        return [plan for columns, plan in plans.items() if column in columns]

    assert [
        count_shuffles(plan)
        for plan in get_plans_with_column("as_sent")
        + get_plans_with_column("gmv_exact")
    ] == [1, 1]
    assert [
        set(re.findall(r"\w+Join", plan)) for plan in get_plans_with_column("is_gone")
    ] == [{"BroadcastHashJoin"}] * 2
    assert staged_columns == set(incremental.AFFECTED_KEYS_SCHEMA.names)


def test_silver_summary_does_not_shuffle_order_ids(spark, small_data, tmp_path):
    silver_df = silver.write_flat(read_bronze(spark, small_data), str(tmp_path))
    assert "order_id" not in physical_plan(silver.summary(silver_df))


def test_replay_pushes_down_event_time_filter(spark, small_data):
    plan = physical_plan(
        silver.build_orders_in_range(
            read_bronze(spark, small_data), date(2026, 3, 2), date(2026, 3, 8)
        )
    )
    assert (
        plan.count("GreaterThanOrEqual(event_ts,2026-03-01)")
        == plan.count("FileScan")
        == 2
    )
    assert "ReadSchema: struct<order_id:string,event_ts:string>" in plan


def test_filtered_reads_use_partition_pruning(spark, messy_data, tmp_path):
    bronze_df = read_bronze(spark, messy_data)
    store = serving.CatalogStore(
        f"serving_{uuid.uuid4().hex}", str(tmp_path / "serving")
    )
    bronze.append(bronze_df, str(tmp_path / "bronze"), "history")
    silver.write_partitioned(silver.build_orders(bronze_df), str(tmp_path / "silver"))
    serving.reload(gold.build_star_schema(silver.build_orders(bronze_df)), store)

    def get_partition_filters(df: DataFrame) -> str:
        return re.search(r"PartitionFilters: \[(.*?)\]", physical_plan(df))[1]

    assert "2026-03-01" in get_partition_filters(
        bronze.read(spark, str(tmp_path / "bronze")).filter("date = '2026-03-01'")
    )
    assert "Books" in get_partition_filters(
        silver.read_partitioned(spark, str(tmp_path / "silver"), "Books")
    )
    for name in ("fact_orders", "agg_seller_daily"):
        seller_df = serving.query_date_range(
            spark, store, name, date(2026, 2, 27), date(2026, 3, 2), "s0"
        )
        assert re.search(
            "yyyymm#[0-9]+ >= 202602.*yyyymm#[0-9]+ <= 202603",
            get_partition_filters(seller_df),
        )
        assert "EqualTo(seller_id,s0)" in physical_plan(seller_df)
    assert "later" in get_partition_filters(
        bronze.read_loads(spark, str(tmp_path / "bronze"), ["later"])
    )
