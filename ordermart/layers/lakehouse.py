"""Storage locations, full refresh and row counts for all lakehouse layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart import schemas
from ordermart.layers import bronze, gold, serving, silver
from ordermart.operators.keyed import union_by_name
from ordermart.session import configure_session
from ordermart.sources.files import Folder
from ordermart.sources.parquet import read_table


@dataclass(frozen=True)
class Lakehouse:
    bronze_path: str
    silver_root: str
    gold_root: str
    serving_store: serving.ServingStore

    @classmethod
    def under(cls, root: str, database: str = "serving") -> Lakehouse:
        """Return the default layout: one subdirectory of `root` per layer, with serving tables in the catalog."""
        store = serving.CatalogStore(database, f"{root}/serving")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", store)

    def refresh(self, spark: SparkSession) -> None:
        """Rebuild Silver, Gold and the serving tables from all of Bronze.

        Each stage reads the previous stage's stored output and fully overwrites its own tables. The
        refresh stops at the first failure; rerun it to recover.
        """
        configure_session(spark)
        bronze_df = bronze.read(spark, self.bronze_path)
        silver.rebuild(
            bronze_df,
            self.silver_root,
            lambda silver_df: gold.rebuild(silver_df, self.gold_root),
        )
        serving.reload(gold.read(spark, self.gold_root), self.serving_store)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """Return row counts for all ten tables of a refreshed lakehouse. Silver's two copies count as one table."""
        layers = {
            "bronze": {"orders": bronze.read(spark, self.bronze_path)},
            "silver": {"orders": silver.read(spark, self.silver_root)},
            "gold": gold.read(spark, self.gold_root),
            "serving": {
                name: self.serving_store.read(spark, name) for name in schemas.SERVING
            },
        }
        return union_by_name(
            df.selectExpr(
                f"'{layer}' AS layer",
                f"'{name}' AS table_name",
                "count(*) AS row_count",
            )
            for layer, tables in layers.items()
            for name, df in tables.items()
        )

    def order_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return Bronze, Silver and the Gold fact table, keyed by layer. Missing tables are returned empty."""
        table_names = {"bronze": "bronze", "silver": "silver", "gold": "fact_orders"}
        return {
            layer: read_table(spark, *self._tables()[name], missing_ok=True)
            for layer, name in table_names.items()
        }

    def status(self, spark: SparkSession) -> DataFrame:
        """Report which tables up to Gold exist, their row counts, and the rows removed between Bronze and Silver."""
        counts = union_by_name(
            read_table(spark, path, schema, missing_ok=True).selectExpr(
                f"'{name}' AS table_name",
                f"{Folder(spark, path).exists()} AS is_present",
                "count(*) AS row_count",
            )
            for name, (path, schema) in self._tables().items()
        )
        bronze_minus_silver = """sum(if(table_name = 'bronze', row_count, -row_count))
                                 OVER (PARTITION BY table_name IN ('bronze', 'silver'))"""
        return counts.selectExpr("*", f"{bronze_minus_silver} AS surplus").selectExpr(
            *counts.columns,
            "if(table_name = 'silver' AND surplus > 0, surplus, NULL) AS removed_rows",
        )

    def _tables(self) -> dict[str, tuple[str, StructType]]:
        return {
            "bronze": (self.bronze_path, schemas.BRONZE),
            "silver": (silver.flat_path(self.silver_root), schemas.SILVER),
            **{
                name: (f"{self.gold_root}/{name}", schema)
                for name, schema in schemas.GOLD.items()
            },
        }
