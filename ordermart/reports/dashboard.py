"""Dashboard datasets: a preview of each layer and the data for four charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.layers.gold import StarSchema
from ordermart.operators.keyed import union_by_name

PREVIEW_COLUMNS = (
    "order_id",
    "seller_id",
    "product_id",
    "category",
    "quantity",
    "total_amount",
    "status",
)


def preview_layers(
    layers: Mapping[str, DataFrame],
    num_rows: int = 10,
    columns: Sequence[str] = PREVIEW_COLUMNS,
) -> DataFrame:
    """Return up to `num_rows` arbitrary rows per layer, numbered within each layer. Pass `["*"]` for all columns."""
    previews = union_by_name(
        df.selectExpr(f"'{layer}' AS layer", *columns).limit(num_rows)
        for layer, df in layers.items()
    )
    position_expr = f"row_number() OVER (PARTITION BY layer ORDER BY `{previews.columns[1]}`) AS position"
    return previews.selectExpr("layer", position_expr, "* EXCEPT (layer)")


def count_orders_by(facts: DataFrame, column: str) -> DataFrame:
    """Count orders grouped by `column`, as (`label`, `value`) chart rows."""
    return facts.groupBy(F.col(column).alias("label")).agg(
        F.expr("double(count(*)) AS value")
    )


def sum_gmv_by(df: DataFrame, column: str, amount_column: str) -> DataFrame:
    """Compute the exact sum of `amount_column` grouped by `column`, as (`label`, `value`) chart rows."""
    return df.groupBy(F.col(column).alias("label")).agg(
        money.total(amount_column, places=6).alias("value")
    )


def top_sellers(seller_daily: DataFrame, count: int = 10) -> DataFrame:
    """Return chart rows for the top sellers by GMV. Reads the daily aggregate, which is far smaller than the fact table."""
    return (
        sum_gmv_by(seller_daily, "seller_id", "total_gmv")
        .orderBy(F.desc("value"), "label")
        .limit(count)
    )


def build_charts(gold: StarSchema) -> DataFrame:
    """Build the data for all four charts, with one row per bar, ranked by descending value within each chart."""
    facts = gold["fact_orders"]
    charts = {
        "orders_by_category": count_orders_by(facts, "category"),
        "status_distribution": count_orders_by(facts, "status"),
        "gmv_by_category": sum_gmv_by(facts, "category", "total_amount"),
        "top_sellers": top_sellers(gold["agg_seller_daily"]),
    }
    position_expr = (
        "row_number() OVER (PARTITION BY chart ORDER BY value DESC, label) AS position"
    )
    chart_rows = union_by_name(
        df.selectExpr(f"'{chart}' AS chart", "*") for chart, df in charts.items()
    )
    return chart_rows.selectExpr("chart", position_expr, "label", "value")


def table_totals(gold: StarSchema) -> DataFrame:
    """Return the row count of each Gold table, plus total GMV for the two tables with an amount column."""
    amount_columns = {"fact_orders": "total_amount", "agg_seller_daily": "total_gmv"}
    return union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            F.expr("count(*) AS row_count"),
            money.total(amount_columns.get(name, "NULL"), places=6).alias("gmv"),
        )
        for name, df in gold.items()
    )
