"""Jobs that serve the dashboard and analyst queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.layers import bronze, gold, silver
from ordermart.operators.keyed import union_by_name
from ordermart.plans.wiring import create_lakehouse, read_bronze, build_gold_lakehouse
from ordermart.questions import catalog, english
from ordermart.questions.sql_desk import SqlDesk
from ordermart.reports import dashboard
from ordermart.session import checkpoint, new_work_dir
from ordermart.sources.inputs import read_input


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard chart data from the stored Gold tables, one row per bar.

    The charts are orders by category, orders by status, GMV by category and the ten largest
    sellers.
    """
    tables = ["fact_orders", "agg_seller_daily"]
    return dashboard.build_charts(
        gold.read(
            spark, build_gold_lakehouse(spark, data_dir, tables).gold_root, tables
        )
    )


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten arbitrary rows each from Bronze, Silver and the fact table."""
    bronze_df = read_bronze(spark, data_dir)
    orders = silver.build_orders(bronze_df)
    return dashboard.preview_layers(
        {"bronze": bronze_df, "silver": orders, "gold": gold.fact_orders(orders)}
    )


def layer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new lakehouse layer by layer, recording the dashboard's row counts after each step.

    A table that is not built yet is reported as absent with no rows instead of raising an error.
    """
    lakehouse = create_lakehouse(spark)
    steps = {
        "after_bronze": lambda: bronze.append(
            read_bronze(spark, data_dir), lakehouse.bronze_path, "history", gather=False
        ),
        "after_silver": lambda: silver.write_flat(
            bronze.read(spark, lakehouse.bronze_path), lakehouse.silver_root
        ),
        "after_gold": lambda: gold.rebuild(
            silver.read(spark, lakehouse.silver_root), lakehouse.gold_root
        ),
    }
    statuses = []
    for step_name, run_step in steps.items():
        run_step()
        statuses.append(
            checkpoint(
                lakehouse.status(spark).selectExpr(f"'{step_name}' AS moment", "*")
            )
        )
    return union_by_name(statuses)


def gold_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every table in the Gold directory as a view and list its columns."""
    return catalog.describe(
        catalog.register(spark, build_gold_lakehouse(spark, data_dir).gold_root)
    )


def gold_sql_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each request's SQL against Gold, read-only and isolated from other requests.

    Returns a `label` and `value` per result row, or a single error row for a failed request.
    """
    sql_runner = SqlDesk(spark, build_gold_lakehouse(spark, data_dir).gold_root)
    answers = sql_runner.answer(
        read_input(spark, data_dir, "sql_requests"), new_work_dir(spark, "answers")
    )
    return answers.select(
        "request_id", "outcome", "label", "value", "result_rows", "error"
    )


def english_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each request with text-to-SQL, using only its question text.

    The language model configured in `spark.ordermart.languageModel` generates the SQL. If none is set,
    the recorded responses in `model_replies` are used instead; `sql_source` indicates which was used.
    """
    sql_runner = SqlDesk(spark, build_gold_lakehouse(spark, data_dir).gold_root)
    questions = read_input(spark, data_dir, "sql_requests").select(
        "request_id", "question"
    )
    model = english.load_configured_model(spark)
    recorded_replies = None if model else read_input(spark, data_dir, "model_replies")
    answers = english.answer(
        sql_runner, questions, new_work_dir(spark, "answers"), model, recorded_replies
    )
    return answers.select(
        "request_id",
        "question",
        "sql_text",
        "sql_source",
        "outcome",
        "row_order",
        "row",
        "result_rows",
        "error",
    )
