"""Reduce a DataFrame to a few rows per key. Each reduction runs map-side before the shuffle, so a task
shuffles at most that many rows per key, regardless of skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key, with a 1-based row number in a new `position` column."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {count:d}")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values. Nulls rank lowest."""
    return top_per_key(rows, keys, [F.desc(name) for name in order], 1).drop("position")


def net_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, treating nulls as 0, and drop keys whose sums are all 0."""
    measures = [name for name in rows.columns if name not in keys]
    sums = rows.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    )
    return sums.filter(" OR ".join(f"{name} <> 0" for name in measures))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls and widening types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
