"""Skew-tolerant running sums, totals and previous values per group.

A regular window processes each group in a single task. Here rows are range-partitioned by group and
sort order, so a large group spans consecutive partitions (`_slice`). The window runs within each
partition, and a small table of carry-in values supplies the group's aggregates from the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import checkpoint_with_metric


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    total: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns per group of `keys`, sorted ascending by `order` with nulls first.

    Each mapping pairs an output column name with a SQL expression over `df`:

    - `running`: its cumulative sum, including the current row; the expression `1` gives row numbers.
    - `total`: its sum over the whole group.
    - `previous`: its last non-null value before the current row.

    Without keys the whole input is one group. The order of rows that tie on `order` is nondeterministic.
    """
    running, total, previous = running or {}, total or {}, previous or {}
    range_partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range bounds are sampled, so checkpoint to ensure that all consumers see the same partitioning.
    partitioned, max_partition_id = checkpoint_with_metric(
        range_partitioned, "max(_slice)"
    )
    partitioned = partitioned.withColumn(
        "_group", F.struct(*keys) if keys else F.lit(0)
    )

    base_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = base_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Use one task per range partition: hashing could send two partitions of a skewed group to the same task.
    repartitioned = partitioned.repartitionById((max_partition_id or 0) + 1, "_slice")
    local_results = repartitioned.withColumns(
        {
            name: F.expr(f"sum({expr})").over(running_window)
            for name, expr in running.items()
        }
        | {
            name: F.expr(f"sum({expr})").over(total_window)
            for name, expr in total.items()
        }
        | {
            name: F.expr(f"last({expr}, true)").over(preceding_window)
            for name, expr in previous.items()
        }
    )
    if not max_partition_id:
        return local_results.drop("_slice", "_group")

    carry_ins = _compute_carry_ins(
        _get_boundary_groups(partitioned) if keys else partitioned,
        order,
        running,
        total,
        previous,
    )
    return local_results.join(
        F.broadcast(carry_ins), ["_group", "_slice"], "left"
    ).selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            f"coalesce({name} + _carried_{name}, {name}, _carried_{name}) AS {name}"
            for name in (*running, *total)
        ),
        *(f"coalesce({name}, _carried_{name}) AS {name}" for name in previous),
    )


def _get_boundary_groups(partitioned: DataFrame) -> DataFrame:
    """Return the rows of each partition's first and last group, the only groups that can span partitions."""
    boundary_groups = partitioned.groupBy("_slice").agg(
        F.expr("explode(array(min(_group), max(_group))) AS _group")
    )
    return partitioned.join(
        F.broadcast(boundary_groups), ["_slice", "_group"], "left_semi"
    )


def _compute_carry_ins(
    boundary_rows: DataFrame,
    order: Sequence[str],
    running: Mapping[str, str],
    total: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute each group's carry-in values from its other partitions. Returns at most two rows per partition."""
    sum_exprs = {**running, **total}
    sort_key = f"struct({', '.join(order)})"
    partition_aggs = boundary_rows.groupBy("_group", "_slice").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
        *(
            F.expr(
                f"max_by({expr}, {sort_key}) FILTER (WHERE ({expr}) IS NOT NULL) AS {name}"
            )
            for name, expr in previous.items()
        ),
    )
    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return partition_aggs.selectExpr(
        "_group",
        "_slice",
        *(
            f"sum({name}) OVER ({preceding_window}) AS _carried_{name}"
            for name in running
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) - coalesce({name}, 0) AS _carried_{name}"
            for name in total
        ),
        *(
            f"last({name}, true) OVER ({preceding_window}) AS _carried_{name}"
            for name in previous
        ),
    )
