"""Translate natural-language questions into SQL using a configurable language model."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.json_values import sql_literals
from ordermart.layers.gold import StarSchema
from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import greatest_per_key
from ordermart.questions.sql_desk import SqlDesk
from ordermart.session import stage_as_parquet
from ordermart.sources.parquet import empty_table

# Takes a prompt and returns the reply. It runs on executors, so it must be picklable.
LanguageModel = Callable[[str], str]

MODEL_CONF_KEY = "spark.ordermart.languageModel"
NO_MODEL_ERROR = f"No reply is recorded for this question, and {MODEL_CONF_KEY} names no language model"

_MODEL_ERROR_PREFIX = "The language model failed: "
_REPLY_SCHEMA = schemas.table(
    wording=schemas.TEXT, reply=schemas.TEXT, model_error=schemas.TEXT
)
# Normalise case, whitespace and trailing punctuation so that equivalent questions share a key.
_NORMALISED_QUESTION_EXPR = (
    r"lower(trim(regexp_replace(question, r'[\s?.!]+\z|\s+', ' '))) AS wording"
)
# Matches a reply's first code block, up to a fence at the end of a line or the end of a truncated reply.
_CODE_BLOCK_PATTERN = r"(?sm)```(?:\w*[ \t]*\r?\n|(?i:sql)\b)?(.*?)(?:```[ \t\r]*$|\z)"


def load_configured_model(spark: SparkSession) -> LanguageModel | None:
    """Load the model set in the session config as `package.module:function`, or return None if unset."""
    import_path = spark.conf.get(MODEL_CONF_KEY, None)
    return pkgutil.resolve_name(import_path) if import_path else None


def build_system_prompt(tables: StarSchema) -> str:
    """Build the prompt that precedes each question, using the live table schemas so it stays in sync."""
    table_schemas = (
        f"{name}({', '.join(' '.join(column) for column in df.dtypes)})"
        for name, df in tables.items()
    )
    return "\n".join(
        [
            "Write one read-only Spark SQL query over these marketplace tables, and nothing else.",
            *table_schemas,
            f"Categories: {', '.join(schemas.CATEGORIES)}.",
            f"Statuses: {', '.join(schemas.STATUSES)}.",
            "GMV is the sum of total_amount, cancelled orders included. Times are in UTC.",
            "The question is: ",
        ]
    )


def answer(
    sql_runner: SqlDesk,
    questions: DataFrame,
    root: str,
    model: LanguageModel | None,
    recorded_replies: DataFrame | None = None,
) -> DataFrame:
    """Generate SQL for each `question` and run it with `SqlDesk.answer`, adding `sql_text` and `sql_source`.

    `recorded_replies` (`schemas.MODEL_REPLIES`) acts as a cache of earlier model calls. Each question uses the
    latest reply matching its exact text, falling back to its normalised text. The model is called once per
    normalised question with no reply. Without a model, such a question fails with its last recorded error.
    """
    if recorded_replies is None:
        recorded_replies = empty_table(questions.sparkSession, schemas.MODEL_REPLIES)
    calls = recorded_replies.selectExpr(
        "question",
        _NORMALISED_QUESTION_EXPR,
        "call_error IS NULL AS succeeded",
        "reply_id",
        "if(call_error IS NULL, reply_text, NULL) AS reply",
        f"concat('{_MODEL_ERROR_PREFIX}', call_error) AS model_error",
    )

    def get_latest_calls(key: str) -> DataFrame:
        latest = greatest_per_key(calls, [key], ["succeeded", "reply_id"])
        return latest.selectExpr(
            key,
            f"struct(reply, model_error, 'recorded_reply' AS sql_source) AS same_{key}",
        )

    distinct_questions = (
        questions.select("question")
        .distinct()
        .selectExpr("question", _NORMALISED_QUESTION_EXPR)
    )
    with_calls = lookup_join(
        lookup_join(distinct_questions, get_latest_calls("question"), ["question"]),
        get_latest_calls("wording"),
        ["wording"],
    )
    cache_misses = with_calls.where(
        "same_wording IS NULL OR same_wording.model_error IS NOT NULL"
    )
    new_calls = _call_model(
        cache_misses.groupBy("wording").agg(F.min("question").alias("question")),
        model,
        build_system_prompt(sql_runner.tables),
    )
    call_expr = "coalesce(new_call, if(same_question.model_error IS NULL, same_question, NULL), same_wording) AS call"
    generated_sql = (
        lookup_join(with_calls, new_calls, ["wording"])
        .selectExpr("question", call_expr)
        .selectExpr(
            "question",
            f"{_extract_sql_expr('call.reply')} AS sql_text",
            "call.sql_source",
            f"if(call IS NULL, {sql_literals(NO_MODEL_ERROR)}, call.model_error) AS model_error",
        )
    )

    # Model calls cost money and are non-deterministic, so materialise the replies before using them.
    answers = sql_runner.answer(
        lookup_join(
            questions,
            stage_as_parquet(generated_sql, "proposals"),
            ["question"],
            nulls_match=True,
        ),
        root,
    )
    return answers.withColumn("error", F.coalesce("model_error", "error")).drop(
        "model_error"
    )


def _extract_sql_expr(reply_column: str) -> str:
    """Build a SQL expression that extracts and trims a reply's first code block, or the whole reply if it has none."""
    extract_expr = f"if(contains({reply_column}, '```'), regexp_extract({reply_column}, r'{_CODE_BLOCK_PATTERN}'), {reply_column})"
    return rf"btrim({extract_expr}, ' \t\r\n')"


def _call_model(
    questions: DataFrame, model: LanguageModel | None, system_prompt: str
) -> DataFrame:
    """Return the model's reply to each question as `new_call`. A failed call affects only its own question."""

    def get_reply_or_error(question: str) -> tuple[str | None, str | None]:
        try:
            return model(system_prompt + question), None
        except Exception as error:
            return None, f"{_MODEL_ERROR_PREFIX}{error!r}"

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (wording, *get_reply_or_error(question))
                for wording, question in zip(batch.wording, batch.question)
            ]
            yield pd.DataFrame(rows, columns=_REPLY_SCHEMA.names)

    spark = questions.sparkSession
    if model is None:
        replies = empty_table(spark, _REPLY_SCHEMA)
    else:
        repartitioned = questions.repartition(
            spark.sparkContext.defaultParallelism, "wording"
        )
        replies = repartitioned.mapInPandas(process_batches, _REPLY_SCHEMA)
    return replies.selectExpr(
        "wording", "struct(reply, model_error, 'model' AS sql_source) AS new_call"
    )
