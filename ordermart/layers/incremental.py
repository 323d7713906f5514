"""Incremental updates of Silver and the daily aggregate from new events, without a full rebuild.

Cleaning discards information needed to order versions: the raw timestamp strings, and whether a value was
sent or defaulted. Tracked Silver preserves it in a small `as_sent` struct column, so a stored order can
be compared with a new event without rereading Bronze.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import money
from ordermart.layers import merges, silver
from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import net_per_key, union_by_name
from ordermart.session import stage_as_parquet
from ordermart.sources.merged_table import MergedTable

_RAW_VALUES_SCHEMA = schemas.table(
    event_ts=schemas.TEXT,
    ingested_at=schemas.TEXT,
    **{f"has_{name}": schemas.BOOLEAN for name in silver.DEFAULTS},
)
TRACKED_SILVER = schemas.table(schemas.SILVER, as_sent=_RAW_VALUES_SCHEMA)
AFFECTED_KEYS_SCHEMA = schemas.table(
    order_date=schemas.DATE, seller_id=schemas.TEXT, product_id=schemas.TEXT
)

_DAILY_KEYS = schemas.AGG_SELLER_DAILY[:3]
_VERSION = f"struct({', '.join(silver.VERSION_ORDER)})"


def silver_table(
    spark: SparkSession, path: str, counters: Sequence[str] = ()
) -> MergedTable:
    """Return the tracked Silver table. Merging `tracked(bronze_rows)` into it is equivalent to a full rebuild.

    Merges are idempotent unless `counters` is given. Counters are additional columns that are
    summed over all rows of an order.
    """

    def merge_versions(df: DataFrame) -> DataFrame:
        counter_sums = (F.sum(name).alias(name) for name in counters)
        orders = (
            _to_raw_versions(df, *counters)
            .groupBy("order_id")
            .agg(F.expr(f"max({_VERSION}) AS latest"), *counter_sums)
        )
        return _to_tracked_silver(
            orders.select("order_id", "latest.*", *counters), *counters
        )

    schema = schemas.table(TRACKED_SILVER, **dict.fromkeys(counters, schemas.LONG))
    return MergedTable(spark, path, schema, ["order_id"], merge_versions)


def tracked(bronze: DataFrame) -> DataFrame:
    """Convert Bronze rows to tracked Silver rows, dropping those with a null `order_id`."""
    return _to_tracked_silver(bronze.filter("order_id IS NOT NULL"))


def daily_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the daily seller aggregate table with exact GMV, which accumulates `compute_daily_deltas` output."""
    return merges.totals_table(spark, path, _DAILY_KEYS)


def read_daily(table: MergedTable) -> DataFrame:
    """Read the stored daily aggregate in its Gold schema."""
    return merges.with_gmv(table.read().filter("total_orders > 0"), places=2)


def compute_daily_deltas(silver_df: DataFrame, sign: str = "1") -> DataFrame:
    """Return each GOOD order's contribution to the daily aggregate, negated where the expression `sign` is -1."""
    return silver_df.filter(silver.IS_GOOD).select(
        F.expr("order_date AS date"),
        "seller_id",
        "category",
        F.expr(f"{sign} AS total_orders"),
        *(
            component.alias(name)
            for name, component in money.parts("total_amount", sign).items()
        ),
        F.expr(f"if(is_cancelled, {sign}, 0) AS cancelled_orders"),
    )


def compute_changes(table: MergedTable, batch: DataFrame) -> DataFrame:
    """Compute how merging a Bronze batch into tracked Silver would change each order in the batch.

    `action` is `insert`, `update` or `keep`. `old` and `new` are the latest raw versions before and after the merge.
    """
    incoming = (
        batch.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.expr(f"max({_VERSION}) AS offered"))
    )
    return _classify_changes(incoming, table.read_covering(batch))


def read_last_changes(table: MergedTable) -> DataFrame:
    """Read the last merge's changes from its buckets without a shuffle, in the format of `compute_changes`.

    Orders that were not in the batch may also appear, with action `keep`.
    """
    written, before = table.read_last_merge()
    return _classify_changes(
        _to_raw_versions(written).selectExpr("order_id", f"{_VERSION} AS offered"),
        before,
    )


def _classify_changes(incoming: DataFrame, before: DataFrame) -> DataFrame:
    existing = _to_raw_versions(before).selectExpr("order_id", f"{_VERSION} AS old")
    return incoming.join(existing, "order_id", "left").selectExpr(
        "order_id",
        "CASE WHEN old IS NULL THEN 'insert' WHEN offered > old THEN 'update' ELSE 'keep' END AS action",
        "old",
        "greatest(old, offered) AS new",
    )


def footprint(changes: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the dates, sellers and products that the changes from a Bronze batch may affect.

    Includes the dates of versions superseded within the batch, as a full refresh may have published one in the
    meantime. Only versions on otherwise unaffected dates are shuffled to check whether their order changed.
    """
    affected_keys = stage_as_parquet(
        _signed_versions(changes).select(*AFFECTED_KEYS_SCHEMA.names), "footprint"
    )
    affected_dates = F.broadcast(affected_keys.select("order_date").distinct())
    other_date_versions = lookup_join(
        tracked(batch), affected_dates, ["order_date"], "left_anti", nulls_match=True
    )
    superseded = other_date_versions.select(
        "order_id", *AFFECTED_KEYS_SCHEMA.names
    ).distinct()
    additional_keys = superseded.join(
        changes.filter("action <> 'keep'"), "order_id", "left_semi"
    )
    return union_by_name([affected_keys, additional_keys.drop("order_id")])


def change_report(changes: DataFrame, merged: DataFrame) -> DataFrame:
    """Report each order's merge action, its status before the merge and its main Silver values afterwards."""
    old_status = f"if(old IS NULL, NULL, coalesce(old.status, {silver.DEFAULTS['status']!r})) AS old_status"
    after = merged.select(
        "order_id", "status", "seller_id", "total_amount", "event_ts", "dq_flag"
    )
    return changes.selectExpr("order_id", "action", old_status).join(after, "order_id")


def corrections(changes: DataFrame) -> DataFrame:
    """Return the net deltas that apply `changes` to the daily aggregate.

    A new version can move an order to another date, seller or category, or make it BAD, so the old
    version's contribution is retracted from its original group.
    """
    return net_per_key(
        compute_daily_deltas(_signed_versions(changes), "sign"), _DAILY_KEYS.names
    )


def _signed_versions(changes: DataFrame) -> DataFrame:
    """Expand `changes` into Silver rows, with `sign` 1 for added versions and -1 for retracted ones."""
    versions = changes.filter("action <> 'keep'").selectExpr(
        "order_id", "stack(2, 1, new, -1, old) AS (sign, version)"
    )
    return silver.clean(
        versions.filter("version IS NOT NULL").select("order_id", "version.*", "sign"),
        "sign",
    )


def correction_report(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Report how the deltas from `corrections` change the reader-visible metrics of the stored exact aggregate."""
    keys = _DAILY_KEYS.names
    before = totals.select(
        *keys, F.struct("total_orders", *money.GMV_COMPONENTS).alias("stored")
    )
    old_template = "coalesce(stored.{0}, 0)"
    new_template = "(coalesce(stored.{0}, 0) + {0})"
    exact_delta = f"double(round({new_template.format('gmv_exact')}, 2) - round({old_template.format('gmv_exact')}, 2))"
    old_excess = money.excess_from_components(old_template)
    new_excess = money.excess_from_components(new_template)
    return (
        lookup_join(deltas, before, keys, nulls_match=True)
        .selectExpr(
            *keys,
            """CASE WHEN stored IS NULL THEN 'insert'
                    WHEN stored.total_orders + total_orders = 0 THEN 'delete'
                    ELSE 'update' END AS action""",
            "total_orders AS orders_delta",
            f"{exact_delta} + if({new_excess} = {old_excess}, 0, {new_excess} - {old_excess}) AS gmv_delta",
            "cancelled_orders AS cancelled_delta",
        )
        .filter("orders_delta <> 0 OR gmv_delta <> 0 OR cancelled_delta <> 0")
    )


def _to_tracked_silver(versions: DataFrame, *extra_columns: str) -> DataFrame:
    presence_flags = ", ".join(
        f"{name} IS NOT NULL AS has_{name}" for name in silver.DEFAULTS
    )
    return silver.clean(
        versions,
        f"struct(event_ts, ingested_at, {presence_flags}) AS as_sent",
        *extra_columns,
    )


def _to_raw_versions(rows: DataFrame, *extra_columns: str) -> DataFrame:
    detail_exprs = (
        (
            f"if(as_sent.has_{name}, {name}, NULL) AS {name}"
            if name in silver.DEFAULTS
            else name
        )
        for name in silver.DETAIL_COLUMNS
    )
    return rows.selectExpr(
        "order_id",
        "as_sent.event_ts",
        "as_sent.ingested_at",
        *detail_exprs,
        *extra_columns,
    )
