"""Serving layer: Gold tables with narrower schemas, partitioned and sorted for seller and date lookups."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import times
from ordermart.functions.json_values import sql_literals
from ordermart.layers.gold import StarSchema
from ordermart.operators.keyed import union_by_name
from ordermart.session import run_concurrently
from ordermart.sources.files import Folder
from ordermart.sources.parquet import NULL_PARTITION, empty_table, replace_table

log = logging.getLogger(__name__)

# Month keys in yyyyMM format, e.g. 202603. None selects rows with a null timestamp.
Months = Collection[int | None]


class Layout(NamedTuple):
    month_of: str | None
    sort_by: tuple[str, ...]


LAYOUTS = {
    "fact_orders": Layout(month_of="event_ts", sort_by=("seller_id", "event_ts")),
    "dim_seller": Layout(month_of=None, sort_by=("seller_id",)),
    "dim_product": Layout(month_of=None, sort_by=("product_id",)),
    "agg_seller_daily": Layout(month_of="date", sort_by=("date", "seller_id")),
}


class ServingStore(Protocol):
    def create_tables(self, spark: SparkSession) -> None:
        """Create the database and tables with their layouts if missing. Existing objects are left unchanged."""

    def replace(self, name: str, rows: DataFrame) -> None: ...

    def replace_months(self, name: str, rows: DataFrame, months: Months) -> None:
        """Like `replace`, but assume `rows` differs from the stored table only in the given months."""

    def read(self, spark: SparkSession, name: str) -> DataFrame: ...

    def read_dates(
        self, spark: SparkSession, name: str, first: date, last: date
    ) -> DataFrame:
        """Read rows dated `first` to `last` inclusive, pruning all other month partitions."""

    def count(self, spark: SparkSession, name: str) -> DataFrame:
        """Return a single row with `table_rows`, pushing the count down to the store."""

    def layout(self, spark: SparkSession, name: str) -> Layout:
        """Return the partitioning and sort order of the stored table."""


def to_serving_tables(gold: StarSchema) -> StarSchema:
    """Convert Gold to the serving schemas: narrow the fact table and truncate timestamps to seconds."""
    facts = gold["fact_orders"].withColumns(
        {"event_ts": F.date_trunc("second", "event_ts"), "date": F.to_date("event_ts")}
    )
    sellers = gold["dim_seller"].withColumn(
        "registered_at", F.date_trunc("second", "registered_at")
    )
    return {
        **gold,
        "fact_orders": facts.to(schemas.SERVING_FACT),
        "dim_seller": sellers,
    }


def reload(
    gold: StarSchema, store: ServingStore, months: Months | None = None
) -> dict[str, int]:
    """Overwrite the four serving tables and return their row counts.

    If the facts and daily aggregates changed only in `months`, the store may skip the other partitions.
    """
    spark = gold["fact_orders"].sparkSession
    store.create_tables(spark)
    tables = to_serving_tables(gold)

    def load_table(name: str) -> int:
        if months is not None and LAYOUTS[name].month_of:
            store.replace_months(name, tables[name], months)
        else:
            store.replace(name, tables[name])
        return store.count(spark, name).first().table_rows

    row_counts = dict(zip(tables, run_concurrently(spark, load_table, tables)))
    log.info("Serving tables reloaded: %s", row_counts)
    return row_counts


def query_date_range(
    spark: SparkSession,
    store: ServingStore,
    name: str,
    first: date,
    last: date,
    seller_id: str | None = None,
) -> DataFrame:
    """Return facts or daily aggregates dated `first` to `last` inclusive, optionally filtered by seller."""
    if not LAYOUTS[name].month_of:
        raise ValueError(f"{name} has no dates to look up")
    rows = store.read_dates(spark, name, first, last)
    return rows if seller_id is None else rows.filter(F.col("seller_id") == seller_id)


def describe(spark: SparkSession, store: ServingStore) -> DataFrame:
    """Return one row per table column with its type, layout role and table row count, as reported by the store."""

    def describe_table(name: str) -> DataFrame:
        time_column, sort_columns = store.layout(spark, name)
        dtypes = enumerate(store.read(spark, name).dtypes, start=1)
        columns_sql = ", ".join(
            f"({position}, {sql_literals(*column)})" for position, column in dtypes
        )
        columns_df = store.count(spark, name).selectExpr(
            f"inline(array({columns_sql})) AS (position, column_name, data_type)",
            "table_rows",
        )
        return columns_df.selectExpr(
            f"{sql_literals(name)} AS table_name",
            "* EXCEPT (table_rows)",
            f"nullif(find_in_set(column_name, {sql_literals(','.join(sort_columns))}), 0) AS sort_position",
            f"column_name = {sql_literals(time_column or '')} AS splits_by_month",
            "table_rows",
        )

    return union_by_name(map(describe_table, schemas.SERVING))


@dataclass(frozen=True)
class CatalogStore:
    """Serving tables in Spark's catalog, stored as Parquet under `location`."""

    database: str
    location: str

    def table_name(self, name: str) -> str:
        return f"`{self.database}`.{name}"

    def create_tables(self, spark: SparkSession) -> None:
        root_dir = Folder(spark, self.location)
        # Use an absolute URI, since the catalog resolves relative locations against the warehouse directory.
        location = root_dir.uri()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {sql_literals(location)}"
        )
        for name, schema in schemas.SERVING.items():
            if spark.catalog.tableExists(self.table_name(name)):
                continue
            root_dir.make(name)
            time_column, sort_columns = LAYOUTS[name]
            partition_clause = "PARTITIONED BY (yyyymm INT)" if time_column else ""
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({schema.toDDL()}) USING parquet {partition_clause} "
                f"OPTIONS (partitionOverwriteMode 'static') LOCATION {sql_literals(f'{location}/{name}')} "
                f"TBLPROPERTIES (month_of = {sql_literals(time_column or '')}, sort_by = {sql_literals(','.join(sort_columns))})"
            )
            # Without a metastore, table metadata is lost on restart but the partition directories remain.
            if root_dir.find(f"{name}/yyyymm=*"):
                spark.catalog.recoverPartitions(self.table_name(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        self._insert(name, rows, overwrite=True)

    def replace_months(self, name: str, rows: DataFrame, months: Months) -> None:
        """Truncate and reload the given month partitions. Other months are neither shuffled nor rewritten."""
        spark = rows.sparkSession
        table = self.table_name(name)
        location = (
            spark.sql(f"DESCRIBE EXTENDED {table}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        stale_partitions = {
            f"yyyymm={month or NULL_PARTITION}" for month in months
        } & set(Folder(spark, location).find("yyyymm=*"))
        empty_df = empty_table(spark, schemas.SERVING[name])
        run_concurrently(
            spark,
            lambda partition: replace_table(empty_df, f"{location}/{partition}"),
            stale_partitions,
        )
        month_key = times.month_key(LAYOUTS[name].month_of)
        is_target_month = F.when(month_key.isNull(), None in months).otherwise(
            month_key.isin(list(months))
        )
        self._insert(name, rows.filter(is_target_month), overwrite=False)

    def _insert(self, name: str, rows: DataFrame, overwrite: bool) -> None:
        """Write sorted files with non-overlapping key ranges. A high-volume seller spans multiple files."""
        time_column, sort_columns = LAYOUTS[name]
        if time_column:
            rows = rows.withColumn("yyyymm", times.month_key(time_column))
            sort_columns = ("yyyymm", *sort_columns)
        sorted_df = rows.repartitionByRange(
            *sort_columns, F.xxhash64(rows.columns[0])
        ).sortWithinPartitions(*sort_columns)
        sorted_df.write.insertInto(self.table_name(name), overwrite)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.table_name(name)).drop("yyyymm")

    def read_dates(
        self, spark: SparkSession, name: str, first: date, last: date
    ) -> DataFrame:
        month_bounds = (times.month_key(f"DATE '{day}'") for day in (first, last))
        in_range = F.col("yyyymm").between(*month_bounds) & F.col("date").between(
            first, last
        )
        return spark.table(self.table_name(name)).filter(in_range).drop("yyyymm")

    def count(self, spark: SparkSession, name: str) -> DataFrame:
        return self.read(spark, name).selectExpr("count(*) AS table_rows")

    def layout(self, spark: SparkSession, name: str) -> Layout:
        properties = dict(
            spark.sql(f"SHOW TBLPROPERTIES {self.table_name(name)}").collect()
        )
        return Layout(
            properties["month_of"] or None, tuple(properties["sort_by"].split(","))
        )

    def layout_report(self, spark: SparkSession) -> DataFrame:
        """Scan the stored files and report row count, key range and unsorted row count per table and month."""
        return union_by_name(
            _compute_layout_stats(name, spark.table(self.table_name(name)))
            for name in LAYOUTS
        )


class MergeTreeDialect:
    """SQL dialect for defining and inspecting MergeTree table layouts. Subclass it to support other engines."""

    def table_options(self, layout: Layout) -> str:
        partition_clause = (
            f"PARTITION BY toYYYYMM({layout.month_of}) " if layout.month_of else ""
        )
        nullable_settings = "allow_nullable_key = 1, data_type_default_nullable = 1"
        return f"ENGINE = MergeTree {partition_clause}ORDER BY ({', '.join(layout.sort_by)}) SETTINGS {nullable_settings}"

    def layout_query(self, database: str, table: str) -> str:
        """Build a single-row query for the table's partition expression and comma-separated sort columns."""
        predicate = (
            f"database = {sql_literals(database)} AND name = {sql_literals(table)}"
        )
        return f"SELECT partition_key, sorting_key FROM system.tables WHERE {predicate}"


@dataclass(frozen=True)
class JdbcStore:
    """Serving tables in an external database. `options` are Spark's JDBC options, such as `numPartitions`."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    database: str = "serving"
    dialect: MergeTreeDialect = field(default_factory=MergeTreeDialect)

    def create_tables(self, spark: SparkSession) -> None:
        create_database_sql = f"CREATE DATABASE IF NOT EXISTS {self.database}"
        self._query(
            spark, "SELECT 1 AS is_ready", sessionInitStatement=create_database_sql
        ).collect()
        for name, schema in schemas.SERVING.items():
            table_options = self.dialect.table_options(LAYOUTS[name])
            self._write(
                empty_table(spark, schema),
                name,
                "ignore",
                createTableOptions=table_options,
            )

    def replace(self, name: str, rows: DataFrame) -> None:
        """Truncate and reload the table. If Spark drops it instead, it is recreated with its layout."""
        table_options = self.dialect.table_options(LAYOUTS[name])
        self._write(
            rows, name, "overwrite", truncate="true", createTableOptions=table_options
        )

    def replace_months(self, name: str, rows: DataFrame, months: Months) -> None:
        """Fall back to a full reload, since Spark's JDBC writer cannot delete part of a table."""
        self.replace(name, rows)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"{self.database}.{name}", properties=dict(self.options)
        )

    def read_dates(
        self, spark: SparkSession, name: str, first: date, last: date
    ) -> DataFrame:
        """Read a date range, pushing the filter on the partitioning column down to the database."""
        time_column = F.col(LAYOUTS[name].month_of)
        return self.read(spark, name).filter(
            (time_column >= first) & (time_column < F.date_add(F.lit(last), 1))
        )

    def count(self, spark: SparkSession, name: str) -> DataFrame:
        count_df = self._query(
            spark, f"SELECT COUNT(*) AS table_rows FROM {self.database}.{name}"
        )
        return count_df.selectExpr("bigint(table_rows) AS table_rows")

    def layout(self, spark: SparkSession, name: str) -> Layout:
        partition_key, sorting_key = self._query(
            spark, self.dialect.layout_query(self.database, name)
        ).first()
        column_match = re.search(r"\((\w+)\)", partition_key or "")
        return Layout(
            column_match and column_match[1], tuple(re.findall(r"\w+", sorting_key))
        )

    def _query(self, spark: SparkSession, sql_text: str, **options: str) -> DataFrame:
        """Push a query with a small result down to the database, ignoring the JDBC partitioning options."""
        partition_options = ("partitioncolumn", "lowerbound", "upperbound")
        connection_options = {
            name: value
            for name, value in self.options.items()
            if name.lower() not in partition_options
        }
        return spark.read.jdbc(
            self.url, f"({sql_text}) AS answer", properties=connection_options | options
        )

    def _write(self, rows: DataFrame, name: str, mode: str, **options: str) -> None:
        rows.write.jdbc(
            self.url,
            f"{self.database}.{name}",
            mode=mode,
            properties={**options, **self.options},
        )


def _compute_layout_stats(name: str, stored_df: DataFrame) -> DataFrame:
    time_column, sort_columns = LAYOUTS[name]
    sort_key = f"struct({', '.join(sort_columns)})"
    file_window = "PARTITION BY _metadata.file_path ORDER BY _metadata.row_index"
    return (
        stored_df.selectExpr(
            f"'{name}' AS table_name",
            "yyyymm" if time_column else "cast(NULL AS int) AS yyyymm",
            f"{sort_columns[0]} AS first_key",
            f"{sort_key} < lag({sort_key}) OVER ({file_window}) AS is_unsorted",
        )
        .groupBy("table_name", "yyyymm")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("cast(min(first_key) AS string) AS min_key"),
            F.expr("cast(max(first_key) AS string) AS max_key"),
            F.expr("count_if(is_unsorted) AS unsorted_rows"),
        )
    )
