"""Jobs that load the serving tables: reloads, merges and full refreshes."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.layers import bronze, gold, merges, serving
from ordermart.layers.incremental_refresh import DIMENSIONS, IncrementalRefresh
from ordermart.operators.keyed import union_by_name
from ordermart.plans.wiring import (
    BATCH_BYTES,
    messages_to_bronze,
    open_lakehouse,
    create_lakehouse_from_bronze,
    read_bronze,
    read_messages,
    build_gold_lakehouse,
    stream_input,
)
from ordermart.session import new_work_dir
from ordermart.sources.inputs import read_input
from ordermart.sources.merged_table import MergedTable
from ordermart.sources.parquet import dense_files
from ordermart.streaming.ingest import Ingest

SECOND_MERGE_FROM = datetime(2026, 3, 9, tzinfo=UTC)
THIRD_LOAD_FROM = datetime(2026, 4, 6, tzinfo=UTC)

# Date ranges for the dashboard queries: one week of orders, two weeks for the top seller, and one month of daily totals.
LOOKUP_WEEK = (date(2026, 2, 16), date(2026, 2, 22))
LOOKUP_FORTNIGHT = (date(2026, 2, 22), date(2026, 3, 7))
LOOKUP_MONTH = (date(2026, 3, 1), date(2026, 3, 31))


def serving_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving tables from Gold twice to simulate a retry, and return the serving fact table.

    The second load overwrites the first, so no orders are duplicated.
    """
    lakehouse = build_gold_lakehouse(spark, data_dir)
    for _ in range(2):
        serving.reload(gold.read(spark, lakehouse.gold_root), lakehouse.serving_store)
    return lakehouse.serving_store.read(spark, "fact_orders")


def serving_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving tables as sorted files partitioned by month, enabling data skipping.

    Returns the row count, key range and out-of-order row count per table and month, read from the files.
    """
    lakehouse = build_gold_lakehouse(spark, data_dir)
    serving.reload(gold.read(spark, lakehouse.gold_root), lakehouse.serving_store)
    return lakehouse.serving_store.layout_report(spark)


def serving_provision(
    spark: SparkSession, data_dir: str, store: serving.ServingStore | None = None
) -> DataFrame:
    """Create and load a serving database, then rerun table creation as every deployment does.

    Returns each column and its role in the table layout, as reported by the store.
    """
    lakehouse = build_gold_lakehouse(spark, data_dir)
    store = store or lakehouse.serving_store
    serving.reload(gold.read(spark, lakehouse.gold_root), store)
    store.create_tables(spark)
    return serving.describe(spark, store)


def serving_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three date and seller lookups against the serving tables, pruning partitions by month.

    Returns one row per lookup and matching fact or daily aggregate row.
    """
    lakehouse = build_gold_lakehouse(spark, data_dir)
    gold_tables = gold.read(spark, lakehouse.gold_root)
    store = lakehouse.serving_store
    serving.reload(gold_tables, store)
    sellers_df = (
        gold_tables["agg_seller_daily"]
        .groupBy("seller_id")
        .agg(F.expr("-sum(total_orders) AS fewer_orders"))
    )
    top_seller_id = sellers_df.selectExpr(
        "min(struct(fewer_orders, seller_id)).seller_id"
    ).first()[0]

    def run_lookup(lookup_name: str, table_name: str, *filter_args) -> DataFrame:
        select_exprs = {
            "fact_orders": [
                "order_id",
                "event_ts",
                "1L AS orders",
                "total_amount AS amount",
            ],
            "agg_seller_daily": ["total_orders AS orders", "total_gmv AS amount"],
        }
        df = serving.query_date_range(spark, store, table_name, *filter_args)
        return df.selectExpr(
            f"'{lookup_name}' AS lookup",
            "date",
            "seller_id",
            "category",
            *select_exprs[table_name],
        )

    return union_by_name(
        [
            run_lookup("week_orders", "fact_orders", *LOOKUP_WEEK),
            run_lookup(
                "seller_orders", "fact_orders", *LOOKUP_FORTNIGHT, top_seller_id
            ),
            run_lookup("month_daily", "agg_seller_daily", *LOOKUP_MONTH),
        ]
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every layer downstream of Bronze and return row counts for all ten tables."""
    lakehouse = create_lakehouse_from_bronze(spark, data_dir)
    lakehouse.refresh(spark)
    return lakehouse.row_counts(spark)


def incremental_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = THIRD_LOAD_FROM
) -> DataFrame:
    """Refresh after each Bronze load (history, messages before `cut`, the rest), then again with no new data.

    Returns the rows of both dimensions, each with the last run that inserted or updated it.
    """
    root = new_work_dir(spark, "lakehouse")
    messages_df = read_messages(spark, data_dir)
    lakehouse = open_lakehouse(root)
    refresh = IncrementalRefresh(spark, lakehouse, f"{root}/refresh")
    loads = {
        "history": read_bronze(spark, data_dir),
        "early": messages_to_bronze(messages_df.filter(F.col("broker_ts") < cut)),
        "late": messages_to_bronze(messages_df.filter(F.col("broker_ts") >= cut)),
    }
    for load_id, load_df in loads.items():
        with dense_files(spark):
            bronze.append(load_df, lakehouse.bronze_path, load_id, gather=False)
        refresh.run()
    refresh.run()
    dimensions_df = union_by_name(
        refresh.dimension(name).withColumn("table_name", F.lit(name))
        for name in DIMENSIONS
    )
    columns = ["table_name", "seller_id", "product_id", "seller_name", "product_name"]
    return dimensions_df.select(
        *columns, "city", "category", "registered_at", "base_price", "changed_in_run"
    )


def topic_to_serving(
    spark: SparkSession,
    data_dir: str,
    batch_bytes: int = BATCH_BYTES,
    root: str | None = None,
) -> DataFrame:
    """Ingest the topic into a copy of Bronze, refresh all layers, and return the serving daily aggregate.

    Rerunning with the same `root` is idempotent: nothing is copied or ingested twice.
    """
    root = root or new_work_dir(spark, "lakehouse")
    lakehouse = open_lakehouse(root)
    bronze.append(
        read_bronze(spark, data_dir), lakehouse.bronze_path, "history", gather=False
    )
    Ingest.under(root).run(
        stream_input(spark, data_dir, "order_messages", batch_bytes, root)
    )
    lakehouse.refresh(spark)
    return lakehouse.serving_store.read(spark, "agg_seller_daily")


def upsert_by_version(
    spark: SparkSession, data_dir: str, cut: datetime = SECOND_MERGE_FROM
) -> DataFrame:
    """Upsert registry records by seller in two batches split at `cut`.

    The latest `registered_at` wins, so a late-arriving old version cannot overwrite a newer one.
    """
    table = merges.seller_table(spark, new_work_dir(spark, "sellers"))
    _merge_in_two_batches(table, read_input(spark, data_dir, "seller_loads"), cut)
    return table.read()


def upsert_last_write(
    spark: SparkSession, data_dir: str, cut: datetime = SECOND_MERGE_FROM
) -> DataFrame:
    """Upsert price list records by product in two batches split at `cut`. The last write wins."""
    table = merges.product_table(spark, new_work_dir(spark, "products"))
    _merge_in_two_batches(table, read_input(spark, data_dir, "product_loads"), cut)
    return table.read()


def additive_merge(
    spark: SparkSession, data_dir: str, cut: datetime = SECOND_MERGE_FROM
) -> DataFrame:
    """Merge sellers' increments and reversals into daily totals in two batches split at `cut`.

    Sums are exact, and keys whose three measures all net to zero are dropped.
    """
    table = merges.sales_table(
        spark, new_work_dir(spark, "sales"), ["sales_date", "seller_id", "category"]
    )
    _merge_in_two_batches(
        table,
        merges.to_exact_increments(read_input(spark, data_dir, "seller_daily_loads")),
        cut,
    )
    return merges.read_sales(table)


def _merge_in_two_batches(table: MergedTable, loads: DataFrame, cut: datetime) -> None:
    table.merge(loads.filter(F.col("loaded_at") < cut))
    table.merge(loads.filter(F.col("loaded_at") >= cut))
