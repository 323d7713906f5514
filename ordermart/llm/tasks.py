"""Helpers for distributing models, texts and blocks of rows to Python tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.ragged import slice_texts

Model = TypeVar("Model")

# Keeps tables with one row per block small enough to broadcast.
MAX_BLOCKS = 1 << 20


class _PickleByValue:
    """Wrapper that serialises with cloudpickle and unpickles as the wrapped object.

    A plain Spark broadcast would pickle the object's class by reference rather than by value.
    """

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size so that each Python worker receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def apply_text_model(
    spark: SparkSession,
    model: Model,
    method: Callable[[Model, pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Compute one value per text with a broadcast model, in chunks of a few megabytes of whole texts."""
    broadcast_model = broadcast(spark, model)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                method(broadcast_model.value, texts[row_slice])
                for row_slice in slice_texts(texts)
            ]
        )

    return F.arrow_udf(apply, result_type)(sanitized_text())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def block_count(spark: SparkSession, num_rows: int, rows_per_block: int) -> int:
    """Return a block count that targets `rows_per_block`, with at least one block per core, up to `MAX_BLOCKS`."""
    return min(
        max(-(-num_rows // rows_per_block), spark.sparkContext.defaultParallelism),
        MAX_BLOCKS,
    )


def hash_to_block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def group_by_cell(df: DataFrame, cell_id: Column, num_partitions: int) -> GroupedData:
    """Group by cell ID, assigning cells to partitions round-robin. Hashing so few keys would cause skew."""
    cells_df = df.withColumn("cell", F.pmod(cell_id, F.lit(1 << 31)).cast("int"))
    return cells_df.repartitionById(num_partitions, "cell").groupBy("cell")
