"""Incremental refresh of a lakehouse from unprocessed Bronze loads.

Processed loads are never reread. Each run merges the new rows into tracked Silver, updates the daily aggregate
and records the dates, sellers and products affected by the changed orders. Only the affected Silver date
partitions and serving table months are rewritten. A new version can change which order is a seller's or
product's earliest, so affected dimension rows are recomputed from all their orders. Flat Silver and the Gold
tables are unpartitioned, so they are fully overwritten from this state, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import times
from ordermart.layers import audits, bronze, gold, incremental, serving, silver
from ordermart.layers.lakehouse import Lakehouse
from ordermart.session import configure_session, run_concurrently
from ordermart.sources.files import Folder
from ordermart.sources.journal import CommitLog
from ordermart.sources.merged_table import upsert_table
from ordermart.sources.parquet import (
    dense_files,
    list_completed_loads,
    read_table,
    replace_table,
)

DIMENSIONS = ("dim_seller", "dim_product")

# Affected keys are hashed into this many slots, which bounds the broadcast size regardless of key cardinality.
KEY_SLOTS = 1 << 20


class IncrementalRefresh:
    """Scheduled incremental refresh of a lakehouse and its serving store, with progress and state under `root`."""

    def __init__(self, spark: SparkSession, lakehouse: Lakehouse, root: str) -> None:
        self._spark = configure_session(spark)
        self._lakehouse = lakehouse
        self._journal = CommitLog(Folder(spark, root))
        self._footprint_path = f"{root}/footprint"
        self._orders = incremental.silver_table(spark, f"{root}/orders")
        self._daily = incremental.daily_table(spark, f"{root}/daily")
        self._dimensions = {
            name: upsert_table(
                spark,
                f"{root}/{name}",
                schemas.table(schemas.GOLD[name], is_gone=schemas.BOOLEAN),
                audits.PRIMARY_KEYS[name],
            )
            for name in DIMENSIONS
        }

    def run(self) -> int:
        """Bring Silver, Gold and serving up to date, and return the number of the last run that had new rows.

        Each run logs its loads before processing and uses its run number as the merge batch ID. If it is
        interrupted at any point, the next call resumes it with the same loads and applies nothing twice.
        """
        entries = self._journal.history()
        last_entry = entries[-1] if entries else {"run": 0, "is_finished": True}
        if not last_entry["is_finished"]:
            self._take_up(last_entry)
        processed_ids = {load_id for entry in entries for load_id in entry["loads"]}
        if pending_ids := sorted(
            set(list_completed_loads(self._spark, self._lakehouse.bronze_path))
            - processed_ids
        ):
            last_entry = {
                "run": last_entry["run"] + 1,
                "loads": pending_ids,
                "is_finished": False,
            }
            self._journal.append(last_entry)
            self._take_up(last_entry)
        return last_entry["run"]

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension with `changed_in_run`, the last run that inserted each row or changed its values."""
        active_rows = self._dimensions[name].read().filter("NOT is_gone")
        return active_rows.selectExpr(
            *schemas.GOLD[name].names, "int(batch_id) AS changed_in_run"
        )

    def _take_up(self, entry: dict) -> None:
        spark = self._spark
        bronze_path = self._lakehouse.bronze_path
        run = entry["run"]
        if run == 1:
            bronze_bytes = Folder(spark, bronze_path).size()
            for table in (self._orders, self._daily, *self._dimensions.values()):
                table.reserve(bronze_bytes)
        with dense_files(spark):
            if not (self._orders.has_batch(run) and self._daily.has_batch(run)):
                self._merge(bronze.read_loads(spark, bronze_path, entry["loads"]), run)
            self._publish(
                read_table(
                    spark, self._footprint_path, incremental.AFFECTED_KEYS_SCHEMA
                ),
                run,
            )
        self._journal.append(entry | {"loads": [], "is_finished": True})

    def _merge(self, batch: DataFrame, run: int) -> None:
        """Merge a batch, shuffling it once into the order table's buckets and reading the changes from there."""
        self._orders.merge(incremental.tracked(batch), run)
        changes = incremental.read_last_changes(self._orders)
        replace_table(incremental.footprint(changes, batch), self._footprint_path)
        self._daily.merge(incremental.corrections(changes), run)

    def _publish(self, affected_keys: DataFrame, run: int) -> None:
        spark = self._spark
        silver_root = self._lakehouse.silver_root
        gold_root = self._lakehouse.gold_root
        replace_table(
            self._orders.read().select(*schemas.SILVER.names),
            silver.flat_path(silver_root),
        )
        orders = silver.read(spark, silver_root)
        gold_tables = {
            "fact_orders": gold.fact_orders(orders),
            "agg_seller_daily": incremental.read_daily(self._daily),
        }
        gold_tables |= {
            name: self._updated_dimension(name, orders, affected_keys, run)
            for name in DIMENSIONS
        }

        def write_gold(name: str) -> None:
            replace_table(gold_tables[name], f"{gold_root}/{name}")

        def publish_gold_and_serving() -> None:
            run_concurrently(spark, write_gold, gold.TABLES)
            months = [
                month
                for (month,) in affected_keys.select(times.month_key("order_date"))
                .distinct()
                .collect()
            ]
            serving.reload(
                gold.read(spark, gold_root), self._lakehouse.serving_store, months
            )

        def write_silver_partitions() -> None:
            silver.update_partitioned(
                orders, silver.partitioned_path(silver_root), affected_keys
            )

        run_concurrently(
            spark,
            lambda step: step(),
            [publish_gold_and_serving, write_silver_partitions],
        )

    def _updated_dimension(
        self, name: str, orders: DataFrame, affected_keys: DataFrame, run: int
    ) -> DataFrame:
        """Upsert the changed rows for the affected keys and return the full dimension.

        Orders are filtered by key hash to avoid a shuffle. Keys matched only by a hash collision stay unchanged.
        """
        keys = audits.PRIMARY_KEYS[name]
        hash_slot = F.pmod(F.xxhash64(*keys), F.lit(KEY_SLOTS))
        affected_slots = F.broadcast(
            affected_keys.select(hash_slot.alias("_slot")).distinct()
        )
        existing, affected_orders = (
            df.join(affected_slots, hash_slot == F.col("_slot"), "left_semi")
            for df in (self.dimension(name).drop("changed_in_run"), orders)
        )
        changes = audits.join_old_and_new(
            existing, gold.build_star_schema(affected_orders)[name], keys
        ).filter("old IS DISTINCT FROM new")
        updates = changes.selectExpr(
            *keys, "new.*", "new IS NULL AS is_gone", f"{run}L AS batch_id"
        )
        self._dimensions[name].merge(updates, run)
        return self.dimension(name).drop("changed_in_run")
