"""Tests for SQL and natural-language queries on Gold, using synthetic questions and model replies."""

import json
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from ordermart import schemas
from ordermart.plans import analysts
from ordermart.plans.specifications import load_specification
from ordermart.plans.wiring import build_gold_lakehouse
from ordermart.questions import catalog, english, sql_desk
from ordermart.questions.sql_desk import RefusedStatement, SqlDesk
from ordermart.session import applied
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    expected_records,
    collect_records,
    collect_tuples,
)
from tests.made_up import delivery, create_df, create_df_from_tuples, write_raw_tables


@pytest.fixture(scope="module")
def gold_root(spark, messy_data) -> str:
    return build_gold_lakehouse(spark, messy_data).gold_root


@pytest.fixture(scope="module")
def desk(spark, gold_root) -> SqlDesk:
    return SqlDesk(spark, gold_root)


def group_rows_by(column: str, df) -> dict:
    groups = defaultdict(list)
    for row in collect_records(df):
        groups[row[column]].append(row)
    return groups


def test_catalog_reports_gold_schemas_and_row_counts(spark, gold_root, messy_data):
    row_counts = {
        row["table_name"]: row["row_count"]
        for row in expected_records(messy_data, "SELECT * FROM gold_totals")
    }
    expected = [
        (name, position, column.name, column.dataType.simpleString(), row_counts[name])
        for name, schema in schemas.GOLD.items()
        for position, column in enumerate(schema, start=1)
    ]
    session = spark.newSession()
    assert_same_rows(
        collect_tuples(catalog.describe(catalog.register(session, gold_root))), expected
    )
    assert session.table("dim_seller").count() == row_counts["dim_seller"]


def test_sql_request_results_match_duckdb(spark, small_data, monkeypatch):
    monkeypatch.setattr(sql_desk, "STATEMENTS_AT_A_TIME", 10)
    connection = connect_duckdb(small_data)
    expected = []
    for name in schemas.GOLD:
        connection.execute(f"CREATE TABLE {name} AS {load_specification(name)}")
    for request_id, sql_text in connection.sql(
        "SELECT request_id, sql_text FROM sql_requests"
    ).fetchall():
        try:
            rows = connection.sql(
                f"SELECT * FROM (\n{(sql_text or '').rstrip('; ')}\n)"
            ).fetchall()
        except duckdb.Error:
            expected.append((request_id, "error", None, None, None, True))
            continue
        for row in rows or [(None,)]:
            label = row[0] if isinstance(row[0], str) else None
            value = (
                float(row[-1]) if isinstance(row[-1], (int, float, Decimal)) else None
            )
            expected.append((request_id, "answered", label, value, len(rows), None))

    answers_df = analysts.gold_sql_answers(spark, small_data)
    assert_same_rows(
        collect_tuples(answers_df.withColumn("error", answers_df.error != "")), expected
    )


@pytest.mark.parametrize(
    "sql_text",
    [
        None,
        " \n",
        "-- only a comment",
        "fact_orders",
        "DROP VIEW dim_seller",
        "/* note */ DROP VIEW dim_seller",
        "SELECT 1; DROP VIEW dim_seller",
        "BEGIN DROP VIEW dim_seller; END",
        "EXECUTE IMMEDIATE 'DROP VIEW dim_seller'",
        "CREATE OR REPLACE TEMPORARY VIEW dim_seller AS SELECT 1",
        "INSERT OVERWRITE dim_seller SELECT * FROM dim_seller LIMIT 0",
        "WITH s AS (SELECT * FROM dim_seller) INSERT INTO dim_seller SELECT * FROM s",
        "FROM dim_seller INSERT INTO dim_seller SELECT *",
        "SET spark.sql.ansi.enabled = false",
        "RESET",
        "CACHE TABLE dim_seller",
        "SELECT * FROM text.`/etc/hostname`",
    ],
)
def test_rejects_disallowed_statements_before_execution(desk, gold_root, sql_text):
    files_before = set(Path(gold_root.removeprefix("file:")).rglob("*"))
    with pytest.raises(RefusedStatement):
        desk.query(sql_text)
    assert desk.query("TABLE dim_seller").columns == schemas.DIM_SELLER.names
    assert set(Path(gold_root.removeprefix("file:")).rglob("*")) == files_before


@pytest.mark.parametrize(
    "shape",
    [
        "SELECT TRANSFORM(seller_id) {script} FROM dim_seller",
        "FROM dim_seller MAP seller_id {script}",
        "FROM dim_seller REDUCE seller_id {script}",
        "WITH s AS (SELECT TRANSFORM(seller_id) {script} FROM dim_seller) SELECT * FROM s",
        "SELECT (SELECT max(x) FROM (SELECT TRANSFORM(seller_id) {script} FROM dim_seller))",
        "SELECT 1 FROM dim_seller WHERE EXISTS (SELECT 1 WHERE 'a' IN (SELECT TRANSFORM(1) {script}))",
        "SELECT * FROM dim_seller, LATERAL (SELECT TRANSFORM(1) {script})",
    ],
)
def test_rejects_script_transforms_before_execution(desk, tmp_path, shape):
    marker = tmp_path / "marker"
    with pytest.raises(RefusedStatement, match="start a program"):
        desk.query(shape.format(script=f"USING 'touch {marker}; cat' AS (x)")).collect()
    assert not marker.exists()


def test_supports_quoted_identifiers_and_disables_variable_substitution(desk):
    query = """SELECT DISTINCT "order_hour" * 0, '${env:PATH}' FROM fact_orders WHERE order_hour >= 0"""
    assert collect_tuples(desk.query(query)) == [(0, "${env:PATH}")]


def test_preserves_results_of_any_schema_and_isolates_failures(
    spark, gold_root, tmp_path
):
    mixed_types_sql = "/* note */ SELECT 'x' AS a, NULL AS `b c`, INTERVAL 1 DAY AS d, array(1) AS e, 1.5 AS a ; -- done"
    duplicates_sql = "SELECT category FROM fact_orders ORDER BY category DESC"
    failing_queries = [
        "SELECT category, CAST(status AS INT), quantity FROM fact_orders",
        "SELECT reflect('java.lang.System', 'setProperty', 'ordermart.touched', 'yes')",
    ]
    no_columns_sql = "SELECT * EXCEPT (a) FROM (SELECT 1 AS a)"
    requests_df = create_df_from_tuples(
        spark,
        "sql_text string",
        [
            (query,)
            for query in (
                mixed_types_sql,
                duplicates_sql,
                no_columns_sql,
                *failing_queries,
            )
        ],
    )
    with applied(spark, {"spark.sql.ansi.enabled": "false"}):
        sql_runner = SqlDesk(spark, gold_root)
        answers = group_rows_by(
            "sql_text", sql_runner.answer(requests_df, str(tmp_path))
        )

    (mixed_row,) = answers[mixed_types_sql]
    assert (
        mixed_row["label"],
        mixed_row["value"],
        mixed_row["result_rows"],
        json.loads(mixed_row["row"])["e"],
    ) == ("x", 1.5, 1, [1])
    assert (
        len(answers[duplicates_sql])
        == answers[duplicates_sql][0]["result_rows"]
        == sql_runner.tables["fact_orders"].count()
    )
    assert [
        (row["outcome"], row["row"], row["value"]) for row in answers[no_columns_sql]
    ] == [("answered", "{}", None)]
    labels = [
        row["label"]
        for row in sorted(answers[duplicates_sql], key=lambda row: row["row_order"])
    ]
    assert labels == sorted(labels, reverse=True)
    assert [
        [row["outcome"] for row in answers[query]] for query in failing_queries
    ] == [["error"], ["error"]]
    assert (
        spark.sql(
            "SELECT reflect('java.lang.System', 'getProperty', 'ordermart.touched', 'no')"
        ).first()[0]
        == "no"
    )


def test_model_generates_sql_for_questions_without_recorded_reply(
    spark, desk, tmp_path
):
    call_log_path = tmp_path / "calls.txt"

    def stub_model(prompt: str) -> str:
        assert "dim_seller(seller_id string, seller_name string" in prompt
        question = prompt.rpartition(": ")[2]
        with open(call_log_path, "a") as log:
            log.write(f"{question}\n")
        return {
            "How many sellers?": "Here you are:\n```sql\nSELECT count(*) FROM dim_seller;\n```",
            "Tidy up": "DROP VIEW dim_seller",
        }[question]

    questions = [
        "How many sellers?",
        "how  many sellers",
        "Tidy up",
        "Will it rain?",
        "What is seven?",
    ]
    recorded_replies = [
        {"reply_id": 1, "question": "what is seven", "reply_text": "SELECT 6"},
        {"reply_id": 2, "question": "what is seven", "reply_text": "SELECT 7"},
        {
            "reply_id": 3,
            "question": "What is seven?",
            "reply_text": "SELECT 8",
            "call_error": "cut off",
        },
        {"reply_id": 4, "question": "Tidy up", "call_error": "busy"},
    ]
    questions_df = create_df_from_tuples(
        spark, "question string", [(question,) for question in questions]
    )
    replies_df = create_df(spark, schemas.MODEL_REPLIES, recorded_replies)
    answers_df = english.answer(
        desk, questions_df, str(tmp_path / "answers"), stub_model, replies_df
    )
    answers = {
        question: row
        for question, (row,) in group_rows_by("question", answers_df).items()
    }

    seller_count = desk.tables["dim_seller"].count()
    assert [
        (answers[question]["sql_source"], answers[question]["value"])
        for question in questions
    ] == [
        ("model", seller_count),
        ("model", seller_count),
        ("model", None),
        ("model", None),
        ("recorded_reply", 7),
    ]
    assert (
        "read-only" in answers["Tidy up"]["error"]
        and "model failed" in answers["Will it rain?"]["error"]
    )
    assert sorted(call_log_path.read_text().splitlines()) == [
        "How many sellers?",
        "Tidy up",
        "Will it rain?",
    ]


def test_new_question_returns_error_without_model(spark, desk, tmp_path):
    questions_df = create_df_from_tuples(spark, "question string", [("Anything new?",)])
    answers_df = english.answer(
        desk, questions_df, str(tmp_path), english.load_configured_model(spark)
    )
    assert collect_tuples(answers_df.select("outcome", "error")) == [
        ("error", english.NO_MODEL_ERROR)
    ]


def collect_answers(spark, base_dir: Path, questions, **tables) -> list[tuple]:
    requests = [
        {"request_id": request_id, "question": question}
        for request_id, question in enumerate(questions)
    ]
    bronze_rows = [
        delivery(),
        delivery(order_id="o2", seller_id="s2", seller_name="Birch"),
    ]
    data_dir = write_raw_tables(
        base_dir, bronze_orders=bronze_rows, sql_requests=requests, **tables
    )
    answers_df = analysts.english_question_answers(spark, data_dir).orderBy(
        "request_id", "row_order"
    )
    return [
        (row["sql_source"], row["row"] or row["error"].partition(":")[0])
        for row in collect_records(answers_df)
    ]


def test_job_uses_model_from_session_config(spark, tmp_path):
    with applied(spark, {english.MODEL_CONF_KEY: "tests.stand_in_model:complete"}):
        assert collect_answers(
            spark, tmp_path, ["How many orders?", "Who sells?", "Will it rain?"]
        ) == [
            ("model", '{"n":2}'),
            ("model", '{"seller_name":"Birch"}'),
            ("model", '{"seller_name":"Alder Goods"}'),
            ("model", "The language model failed"),
        ]


def test_job_extracts_sql_from_recorded_replies_without_model(spark, tmp_path):
    expected_json = '{"n":1}'
    expected = {
        " \nSELECT 1 AS n;\n": expected_json,
        "Here it is:\n```SQL\r\nSELECT 1 AS n\r\n```\r\nIt uses `n`.": expected_json,
        "```SELECT 1 AS n```": expected_json,
        "```sql\nSELECT 1 AS n": expected_json,
        "```\n-- ```n``` is one\nSELECT 1 AS n```": expected_json,
        "```sql\nSELECT 1 AS n\n```\nThen:\n```sql\nDROP VIEW dim_seller\n```": expected_json,
        "I cannot tell.": "Not a valid read-only query",
        " ": "There is no SQL to run",
        None: "The language model failed",
    }
    recorded_replies = [
        {
            "reply_id": reply_id,
            "question": f"Ask {reply_id}",
            "reply_text": reply,
            "call_error": None if reply else "busy",
        }
        for reply_id, reply in enumerate(expected)
    ]
    variant_reply = {"reply_id": 99, "question": "ask 0", "reply_text": "SELECT 2 AS n"}
    answers = collect_answers(
        spark,
        tmp_path,
        [row["question"] for row in recorded_replies],
        model_replies=[*recorded_replies, variant_reply],
    )
    assert answers == [("recorded_reply", outcome) for outcome in expected.values()]
