"""Exact quantiles per group without collecting a group's values in a single task.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory. Here
equal values are counted first, and a range-partitioned cumulative count locates the value at the target rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.ordered import add_window_columns


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Return one row per group and distinct `value`, to be grouped by `keys` with the aggregates below.

    `occurrences` is the value's row count, `reached` the cumulative count of non-null values, and
    `population` the group's non-null count. Null gets a row but adds to neither `reached` nor `population`.
    """
    counts = df.groupBy(*keys, F.expr(f"{value_expr} AS value")).agg(
        F.expr("count(*) AS occurrences")
    )
    frequency = "if(value IS NULL, 0, occurrences)"
    return add_window_columns(
        counts,
        keys,
        ["value"],
        running={"reached": frequency},
        total={"population": frequency},
    )


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value whose cumulative share is at least `percent`%."""
    return F.expr(
        f"min(value) FILTER (WHERE reached * 100 >= population * {percent:d})"
    )


def upper_median() -> Column:
    """Return the middle value, or the greater of the two middle values."""
    return F.expr("min(value) FILTER (WHERE reached * 2 > population)")


def median() -> Column:
    """Return the middle value, or the mean of the two middle values, as a double."""
    return (percentile(50) + upper_median()).cast("double") / 2
