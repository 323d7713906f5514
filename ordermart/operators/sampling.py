"""Reproducible stratified sampling with an exact sample size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup_join
from ordermart.operators.ordered import add_window_columns
from ordermart.session import stage_as_parquet

_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `one_in`) of each stratum's n rows, adding a `weight` column that sums to n.

    Selects the rows with the smallest seeded hash of the unique column `id_col`. A histogram of the
    hashes identifies the cutoff bucket in which each stratum reaches its quota. Earlier buckets are kept
    in full, so only the cutoff bucket, about a thousandth of the stratum, is sorted. `df` is read three
    times, so pass a stored or checkpointed table.
    """
    strata_sql = ", ".join(strata)
    hash_expr = f"xxhash64({seed:d}, {id_col})"
    bucketed = df.selectExpr(
        "*", f"shiftright({hash_expr}, {64 - _BUCKET_BITS}) AS _bucket"
    )
    histogram = bucketed.groupBy(*strata, "_bucket").agg(F.expr("count(*) AS _held"))
    cutoff_buckets = (
        histogram.selectExpr(
            "*",
            f"sum(_held) OVER (PARTITION BY {strata_sql} ORDER BY _bucket) - _held AS _before",
            f"sum(_held) OVER (PARTITION BY {strata_sql}) AS _size",
        )
        .withColumn("_quota", F.expr(f"(_size + {one_in - 1:d}) DIV {one_in:d}"))
        .filter("_before < _quota AND _quota <= _before + _held")
        .selectExpr(
            *strata,
            "_bucket AS _last_bucket",
            "_quota - _before AS _wanted",
            "_size / _quota AS weight",
        )
    )
    with_cutoff = lookup_join(
        bucketed,
        stage_as_parquet(cutoff_buckets, "strata"),
        strata,
        "inner",
        nulls_match=True,
    )
    cutoff_rows = with_cutoff.filter("_bucket = _last_bucket").withColumn(
        "_ticket", F.expr(hash_expr)
    )
    ranked = add_window_columns(
        cutoff_rows, strata, ["_ticket", id_col], running={"_place": "1"}
    )
    output_cols = [*df.columns, "weight"]
    remainder = ranked.filter("_place <= _wanted").select(output_cols)
    return (
        with_cutoff.filter("_bucket < _last_bucket")
        .select(output_cols)
        .union(remainder)
    )
