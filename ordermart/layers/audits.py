"""Pre-publish audits for a Gold build: integrity checks and a diff against another build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.layers import gold
from ordermart.operators.keyed import union_by_name

PRIMARY_KEYS = {
    "fact_orders": ("order_id",),
    "dim_seller": ("seller_id",),
    "dim_product": ("product_id",),
    "agg_seller_daily": ("date", "seller_id", "category"),
}


def check_integrity(tables: gold.StarSchema) -> DataFrame:
    """Return one row per integrity rule, with the number of keys checked and the number of violations.

    Checks that primary keys are unique, that every seller and product in the fact table exists in its
    dimension, and that the daily aggregate reconciles with the fact table.
    """
    facts = tables["fact_orders"]
    checks = {
        (name, "unique_key"): tables[name]
        .groupBy(*keys)
        .agg(F.expr("count(*) = 1 AS holds"))
        for name, keys in PRIMARY_KEYS.items()
    }
    for name in ("dim_seller", "dim_product"):
        checks[name, "covers_facts"] = _check_foreign_keys(
            facts, tables[name], PRIMARY_KEYS[name]
        )
    comparison = join_old_and_new(
        gold.agg_seller_daily(facts),
        tables["agg_seller_daily"],
        PRIMARY_KEYS["agg_seller_daily"],
    )
    checks["agg_seller_daily", "matches_facts"] = comparison.selectExpr(
        "old <=> new AS holds"
    )
    return union_by_name(
        results.selectExpr(
            f"'{name}' AS table_name",
            f"'{rule}' AS rule",
            "count(*) AS checked",
            "count_if(NOT holds) AS violations",
        )
        for (name, rule), results in checks.items()
    )


def diff_builds(old: gold.StarSchema, new: gold.StarSchema) -> DataFrame:
    """Count the added, removed, changed and unchanged rows in each table between two builds."""
    return union_by_name(
        join_old_and_new(old[name], new[name], keys).selectExpr(
            f"'{name}' AS table_name",
            "count_if(old IS NULL) AS added",
            "count_if(new IS NULL) AS removed",
            "count_if(old <> new) AS changed",
            "count_if(old = new) AS unchanged",
        )
        for name, keys in PRIMARY_KEYS.items()
    )


def _check_foreign_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct non-null foreign key, with `holds` true if it exists in the dimension."""
    fact_keys = facts.select(*keys).dropna().distinct()
    dimension_keys = dimension.select(*keys, F.lit(True).alias("holds")).distinct()
    return fact_keys.join(dimension_keys, list(keys), "left").fillna(False)


def join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, including null keys, with the non-key columns in `old` and `new` structs."""
    values = F.struct(*(name for name in old.columns if name not in keys))
    combined = union_by_name(
        [old.select(*keys, values.alias("old")), new.select(*keys, values.alias("new"))]
    )
    return combined.groupBy(*keys).agg(
        F.expr("max(old) AS old"), F.expr("max(new) AS new")
    )
