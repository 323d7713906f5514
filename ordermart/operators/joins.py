"""Skew-tolerant joins that make no assumptions about the size of either side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.keyed import greatest_per_key, union_by_name
from ordermart.operators.ordered import add_window_columns


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` on `keys` to `lookup_df`, which must have at most one row per key.

    Spark broadcasts `lookup_df` if it is small, and otherwise splits skewed partitions across tasks.
    Skew handling requires both sides to be shuffled for the join itself, and Spark skips that shuffle for
    a table just grouped by the same key. The null-safe comparison forces the join to use its own shuffles.
    """
    right_df = (
        lookup_df
        if nulls_match
        else lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(right_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, time: str, since: str, tie_break: str
) -> DataFrame:
    """Enrich each row with the value columns of the `history` version in effect at its `time`.

    The match is the version with the same key and the latest `since` at or before `time`, with ties
    resolved by the greatest `tie_break`. Both inputs are unioned into one timeline and versions are
    forward-filled, which avoids joining a row to every version of its key. Unmatched rows get nulls.
    """
    value_cols_sql = ", ".join(
        name for name in history.columns if name not in (key, since)
    )
    valid_history = history.filter(f"{key} IS NOT NULL AND {since} IS NOT NULL")
    versions = greatest_per_key(valid_history, [key, since], [tie_break]).selectExpr(
        key, f"{since} AS {time}", f"struct({value_cols_sql}) AS _entry"
    )
    # Versions have a null `_turn`, so they sort before rows with the same timestamp. The hash lets
    # rows that share a key and timestamp spread across range partitions.
    timeline = union_by_name(
        [df.withColumn("_turn", F.xxhash64(*df.columns)), versions]
    )
    forward_filled = add_window_columns(
        timeline, [key], [time, "_turn"], previous={"_in_force": "_entry"}
    )
    return forward_filled.filter("_turn IS NOT NULL").select(*df.columns, "_in_force.*")
