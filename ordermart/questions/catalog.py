"""Gold table discovery and schema metadata for SQL authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.json_values import sql_literals
from ordermart.layers.gold import StarSchema
from ordermart.operators.keyed import union_by_name
from ordermart.session import run_concurrently
from ordermart.sources.files import Folder


def register(spark: SparkSession, gold_root: str) -> StarSchema:
    """Register each table under `gold_root` as a temporary view named after its directory or file."""
    entries = Folder(spark, gold_root).find("[^_.]*")
    if not entries:
        raise FileNotFoundError(f"No tables in {gold_root}")
    dfs = run_concurrently(
        spark, lambda entry: spark.read.parquet(f"{gold_root}/{entry}"), entries
    )
    tables = {entry.removesuffix(".parquet"): df for entry, df in zip(entries, dfs)}
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name}`")
    return tables


def describe(tables: StarSchema) -> DataFrame:
    """Return one row per table and column, with the column's position and type and the table's row count."""
    return union_by_name(_describe_table(name, df) for name, df in tables.items())


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    column_structs = ", ".join(
        f"({position}, {sql_literals(*column)})"
        for position, column in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr("count(*) AS table_rows").selectExpr(
        f"{sql_literals(name)} AS table_name",
        f"inline(array({column_structs})) AS (position, column_name, data_type)",
        "table_rows",
    )
