"""Silver: one cleaned, typed and quality-flagged row per order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import money, times
from ordermart.operators.keyed import greatest_per_key
from ordermart.session import checkpoint_with_metric, run_concurrently
from ordermart.sources.files import Folder
from ordermart.sources.parquet import (
    NULL_PARTITION,
    rebalance_for_write,
    read_table,
    replace_table,
)

log = logging.getLogger(__name__)

# Default values for fields that are null in the source event.
DEFAULTS = {
    "seller_name": "Unknown",
    "seller_city": "Unknown",
    "product_name": "Unknown",
    "category": "Uncategorized",
    "quantity": 1,
    "unit_price": 0.0,
    "total_amount": 0.0,
    "status": "UNKNOWN",
    "buyer_city": "Unknown",
}

# Versions are ordered by the two timestamps, compared as strings. The remaining columns break ties,
# so deduplication is deterministic regardless of read order.
DETAIL_COLUMNS = tuple(
    name for name in schemas.EVENT.names if name not in ("order_id", "event_ts")
)
VERSION_ORDER = ("event_ts", "ingested_at", *DETAIL_COLUMNS)

IS_GOOD = "dq_flag = 'GOOD'"

BY_DATE = ("order_date",)
BY_DATE_AND_CATEGORY = ("order_date", "category")


def build_orders(bronze: DataFrame) -> DataFrame:
    """Build Silver from Bronze, keeping the latest version of each order even if it is flagged BAD."""
    return clean(get_latest_versions(bronze))


def get_latest_versions(bronze: DataFrame) -> DataFrame:
    """Return the latest raw record for each order, dropping rows with a null `order_id`."""
    return greatest_per_key(
        bronze.filter("order_id IS NOT NULL"), ["order_id"], VERSION_ORDER
    )


def dq_reason_sql(parsed_ts_sql: str) -> str:
    """Build SQL for the reason a raw row is BAD, or null if it is valid. Null amounts and timestamps are allowed."""
    return f"""CASE WHEN seller_id IS NULL THEN 'no_seller'
                    WHEN total_amount <= 0 THEN 'bad_amount'
                    WHEN event_ts IS NOT NULL AND {parsed_ts_sql} IS NULL THEN 'bad_time' END"""


def clean(raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Fill in defaults, parse timestamps and flag data quality. `extra_exprs` are evaluated on the raw values."""
    parsed_df = raw_df.withColumns(
        {
            "_event": times.parse_timestamp("event_ts"),
            "_ingested": times.parse_timestamp("ingested_at"),
        }
    )
    return parsed_df.selectExpr(
        "order_id",
        *(
            (
                f"coalesce({name}, {DEFAULTS[name]!r}) AS {name}"
                if name in DEFAULTS
                else name
            )
            for name in DETAIL_COLUMNS
        ),
        "_event AS event_ts",
        "_ingested AS ingested_at",
        "to_date(_event) AS order_date",
        "hour(_event) AS order_hour",
        "status <=> 'CANCELLED' AS is_cancelled",
        f"if({dq_reason_sql('_event')} IS NULL, 'GOOD', 'BAD') AS dq_flag",
        *extra_exprs,
    )


def dedup_audit(bronze: DataFrame) -> DataFrame:
    """Count the rows removed by deduplication. All rows with a null `order_id` count as one order."""
    counts_df = bronze.agg(
        F.expr("count(*) AS bronze_rows"),
        F.expr(
            "count(DISTINCT order_id) + least(count_if(order_id IS NULL), 1) AS deduped_rows"
        ),
        F.expr("count_if(order_id IS NULL) AS null_key_rows"),
    )
    return counts_df.selectExpr(
        "bronze_rows",
        "deduped_rows",
        "bronze_rows - deduped_rows AS duplicates_removed",
        "null_key_rows",
    )


def summary(silver: DataFrame) -> DataFrame:
    """Return one row of summary metrics for all of Silver, including BAD rows.

    Silver has one row per order, so the distinct counts only need to shuffle one row per seller and category.
    """
    grouped_df = silver.groupBy("seller_id", "category").agg(
        F.expr("count(*) AS orders"),
        F.expr(f"count_if({IS_GOOD}) AS good"),
        money.exact_sum("total_amount").alias("exact"),
        money.excess_sum("total_amount").alias("excess"),
        F.expr("count_if(is_cancelled) AS cancelled"),
        F.expr("min(event_ts) AS earliest"),
        F.expr("max(event_ts) AS latest"),
    )
    return grouped_df.selectExpr(
        "coalesce(sum(orders), 0) AS total_orders",
        "coalesce(sum(good), 0) AS good_rows",
        "coalesce(sum(orders - good), 0) AS bad_rows",
        "coalesce(sum(orders), 0) AS unique_orders",
        "count(DISTINCT seller_id) AS unique_sellers",
        "count(DISTINCT category) AS categories",
        "double(round(sum(exact), 2)) + sum(excess) AS total_gmv",
        "coalesce(sum(cancelled), 0) AS cancelled",
        "min(earliest) AS earliest",
        "max(latest) AS latest",
    )


def flat_path(root: str) -> str:
    return f"{root}/orders"


def partitioned_path(root: str) -> str:
    return f"{root}/by_date_and_category"


def read(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, flat_path(root), schemas.SILVER)


def write_flat(bronze: DataFrame, root: str) -> DataFrame:
    """Overwrite the unpartitioned Silver table under `root` and read it back."""
    replace_table(build_orders(bronze), flat_path(root))
    return read(bronze.sparkSession, root)


def store(
    silver: DataFrame, root: str, *consumers: Callable[[DataFrame], object]
) -> list:
    """Overwrite both Silver tables under `root` and return the results of `consumers` on the unpartitioned one.

    The consumers do not depend on the partitioned table, so they run concurrently with its write.
    """
    replace_table(silver, flat_path(root))
    stored_df = read(silver.sparkSession, root)
    steps = [partial(write_partitioned, path=partitioned_path(root)), *consumers]
    return run_concurrently(silver.sparkSession, lambda step: step(stored_df), steps)[
        1:
    ]


def rebuild(
    bronze: DataFrame, root: str, *consumers: Callable[[DataFrame], object]
) -> dict:
    """Rebuild and `store` Silver in one scan of Bronze. Return the `summary` metrics and deduplication counts."""
    observation = Observation()
    observed_df = bronze.observe(
        observation,
        F.expr("count(*) AS loaded"),
        F.expr("count_if(order_id IS NULL) AS null_keys"),
    )
    summary_row, *_ = store(
        build_orders(observed_df), root, lambda df: summary(df).first(), *consumers
    )
    bronze_count, null_key_count = (
        observation.get.get(name) or 0 for name in ("loaded", "null_keys")
    )
    # Same result as `dedup_audit`, without a second shuffle of the Bronze order ids.
    duplicates_removed = (
        bronze_count - summary_row.total_orders - min(null_key_count, 1)
    )
    metrics = {
        "bronze_rows": bronze_count,
        "duplicates_removed": duplicates_removed,
        **summary_row.asDict(),
    }
    log.info(
        "Silver rebuilt: %s",
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return metrics


def write_partitioned(
    silver: DataFrame, path: str, folders: Sequence[str] = BY_DATE_AND_CATEGORY
) -> None:
    """Overwrite the partitioned Silver table, using `folders` as the partition columns."""
    replace_table(_with_partition_values(silver, folders), path, folders)


def read_partitioned(
    spark: SparkSession, path: str, category: str | None = None
) -> DataFrame:
    """Read the partitioned Silver table. Filters on `order_date` and the `category` argument prune partitions."""
    stored_df = read_table(
        spark, path, schemas.table(schemas.SILVER, exact_category=schemas.TEXT)
    )
    if category is not None:
        stored_df = stored_df.filter(
            F.col("category").isin(
                F.lit(category), _safe_partition_value(F.lit(category))
            )
        )
    restored_df = stored_df.withColumn(
        "category", F.coalesce("exact_category", "category")
    ).drop("exact_category")
    return (
        restored_df
        if category is None
        else restored_df.filter(F.col("category") == category)
    )


def replay_range(
    bronze: DataFrame, path: str, first: date, last: date, folders: Sequence[str]
) -> None:
    """Backfill dates `first` to `last` inclusive in the table partitioned by `folders`, leaving other dates unchanged."""
    dates = [
        str(first + timedelta(days=offset)) for offset in range((last - first).days + 1)
    ]
    replacement_df, target_partitions = checkpoint_with_metric(
        _with_partition_values(build_orders_in_range(bronze, first, last), folders),
        _target_partitions_sql(folders),
    )
    _overwrite_date_partitions(
        replacement_df, target_partitions or (), path, dates, folders
    )


def update_partitioned(silver: DataFrame, path: str, changed_df: DataFrame) -> None:
    """Sync the partitioned table with the stored `silver` for each `order_date` in `changed_df`, including null."""
    partition_date = F.expr(_partition_value_sql("order_date"))
    dates = changed_df.agg(F.collect_set(partition_date)).first()[0]
    replacement_df = _with_partition_values(
        silver.filter(partition_date.isin(dates)), BY_DATE_AND_CATEGORY
    )
    target_partitions = replacement_df.selectExpr(
        _target_partitions_sql(BY_DATE_AND_CATEGORY)
    ).first()[0]
    _overwrite_date_partitions(
        replacement_df, target_partitions, path, dates, BY_DATE_AND_CATEGORY
    )


def _target_partitions_sql(folders: Sequence[str]) -> str:
    """Build a SQL aggregate that collects the partition paths the rows will be written to."""
    partition_path_sql = " || '/' || ".join(
        f"'{name}=' || {_partition_value_sql(name)}" for name in folders
    )
    return f"collect_set({partition_path_sql})"


def _overwrite_date_partitions(
    replacement_df: DataFrame,
    target_partitions: Sequence[str],
    path: str,
    dates: Sequence[str],
    folders: Sequence[str],
) -> None:
    """Replace all data for `dates` with `replacement_df`, whose rows belong to `target_partitions`.

    Lists only partition directories, never their files. Safe to retry after an interruption.
    """
    spark = replacement_df.sparkSession
    partition_glob = "/".join(
        [f"order_date={{{','.join(dates)}}}", *(f"{name}=*" for name in folders[1:])]
    )
    existing_partitions = Folder(spark, path).find(partition_glob)

    # Dynamic overwrite only replaces partitions that receive rows, so truncate the others first.
    target_partitions, empty_df = set(target_partitions), replacement_df.drop(
        *folders
    ).filter("false")
    stale_paths = [
        f"{path}/{name}"
        for name in existing_partitions
        if unquote(name) not in target_partitions
    ]
    run_concurrently(spark, partial(replace_table, empty_df), stale_paths)
    writer = (
        rebalance_for_write(replacement_df, folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*folders).parquet(path)


def build_orders_in_range(bronze: DataFrame, first: date, last: date) -> DataFrame:
    """Build only the Silver rows with an `order_date` from `first` to `last` inclusive.

    Full rows are shuffled only for in-range versions. An out-of-range version has a different `event_ts`
    string, so its id and that string are enough to tell whether it is the latest. A UTC offset shifts a
    timestamp by less than a day, which gives string bounds that let the scan skip row groups.
    """
    in_range = F.to_date(times.parse_timestamp("event_ts")).between(first, last)
    recent_df = bronze.filter(F.col("event_ts") >= str(first - timedelta(days=1)))
    candidates_df = get_latest_versions(
        recent_df.filter(in_range & (F.col("event_ts") < str(last + timedelta(days=2))))
    )
    out_of_range_df = (
        recent_df.filter(~in_range.eqNullSafe(True))
        .groupBy("order_id")
        .agg(F.expr("max(event_ts) AS rival_ts"))
    )
    return clean(
        candidates_df.join(out_of_range_df, "order_id", "left").filter(
            "rival_ts IS NULL OR rival_ts < event_ts"
        )
    )


def _partition_value_sql(column: str) -> str:
    """Build SQL that formats a column as a partition directory value."""
    return f"coalesce(string({column}), '{NULL_PARTITION}')"


def _safe_partition_value(category: Column) -> Column:
    """Return the category if it is safe to use in a partition path, otherwise its hash.

    Spark reads an empty partition value back as null, and file systems reject long or unusual names.
    """
    is_path_safe = category.rlike(r"^[A-Za-z0-9][ -~]{0,63}\z")
    return F.when(is_path_safe, category).otherwise(
        F.concat(F.lit("~"), F.md5(category))
    )


def _with_partition_values(silver: DataFrame, folders: Sequence[str]) -> DataFrame:
    if "category" not in folders:
        return silver
    return silver.withColumns(
        {
            "exact_category": F.col("category"),
            "category": _safe_partition_value(F.col("category")),
        }
    )
