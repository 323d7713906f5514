"""Streaming jobs that incrementally update Silver, the daily aggregate and reported sales.

The target table serves as the state. Keeping every order in Spark's state store as well would duplicate
the largest table for no benefit. Each job returns the contents of its table when the job ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermart.layers import incremental, merges
from ordermart.streaming import runner
from ordermart.streaming.runner import DRAIN, RunOptions


def upsert_silver(
    bronze_stream: DataFrame, path: str, options: RunOptions = DRAIN
) -> DataFrame:
    """Upsert each order's latest version into Silver, regardless of arrival order, and count its `deliveries`."""
    table = incremental.silver_table(
        bronze_stream.sparkSession, path, counters=["deliveries"]
    )
    runner.merge_into(
        table,
        incremental.tracked(bronze_stream).selectExpr("*", "1L AS deliveries"),
        options,
    )
    return table.read().drop("as_sent")


def maintain_seller_daily(
    bronze_stream: DataFrame, base_path: str, options: RunOptions = DRAIN
) -> DataFrame:
    """Incrementally update the daily seller aggregate, retracting the contributions of superseded versions."""
    spark = bronze_stream.sparkSession
    orders_table = incremental.silver_table(spark, f"{base_path}/orders")
    daily_table = incremental.daily_table(spark, f"{base_path}/daily")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with runner.held(batch_df):
            # Populate the cache first, or two concurrent branches of the next plan would each decode the batch.
            runner.materialise_batch(batch_df)
            # Corrections are computed against the pre-batch orders table, so they must be merged first.
            daily_table.merge(
                incremental.corrections(
                    incremental.compute_changes(orders_table, batch_df)
                ),
                batch_id,
            )
            orders_table.merge(incremental.tracked(batch_df), batch_id)

    runner.run(
        bronze_stream, runner.get_checkpoint_path(base_path), write_batch, options
    )
    return incremental.read_daily(daily_table)


def merge_sales_increments(
    increments_df: DataFrame,
    path: str,
    keys: Sequence[str],
    options: RunOptions = DRAIN,
) -> DataFrame:
    """Add a stream of seller sales increments to the totals per `keys`, with exactly-once semantics."""
    table = merges.sales_table(increments_df.sparkSession, path, keys)
    runner.merge_into(table, merges.to_exact_increments(increments_df), options)
    return merges.read_sales(table)
