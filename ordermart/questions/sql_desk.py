"""Run analysts' read-only SQL against the Gold layer, returning a result or an error for each request."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ordermart import schemas
from ordermart.operators.joins import lookup_join
from ordermart.operators.keyed import union_by_name
from ordermart.questions import catalog
from ordermart.session import configure_session, run_concurrently
from ordermart.sources.parquet import read_table

STATEMENTS_AT_A_TIME = 1_000

# Use ANSI casts and double-quoted identifiers. Block direct access to files and environment variables.
_SESSION_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")

_RESULT_SCHEMA = schemas.table(
    statement_id=schemas.TEXT,
    label=schemas.TEXT,
    value=schemas.DOUBLE,
    row=schemas.TEXT,
    row_order=schemas.LONG,
)
_OUTCOME_SCHEMA = schemas.table(statement_id=schemas.TEXT, error=schemas.TEXT)


class RefusedStatement(ValueError):
    """Raised when the SQL text is not a single read-only query."""


class SqlDesk:
    """Run read-only queries in a separate session that has the Gold tables registered as views.

    This prevents writes but does not provide access control: tables in the shared
    catalog remain readable, so run it as a user with appropriate permissions.
    """

    def __init__(self, spark: SparkSession, gold_root: str) -> None:
        self._session = configure_session(spark.newSession())
        inherited_conf = {
            name: value
            for name, value in spark.conf.getAll.items()
            if spark.conf.isModifiable(name)
        }
        for name, value in (inherited_conf | _SESSION_CONF).items():
            self._session.conf.set(name, value)
        _disable_functions(self._session, _REFLECTION_FUNCTIONS)
        self.tables = catalog.register(self._session, gold_root)

    def query(self, sql_text: str | None) -> DataFrame:
        """Return a lazy DataFrame for a single read-only query. Any other SQL raises without being executed.

        `DESCRIBE QUERY` delegates validation to Spark: it accepts only queries and analyses them without running them.
        """
        if not sql_text or not sql_text.strip():
            raise RefusedStatement("There is no SQL to run")
        try:
            self._session.sql(f"DESCRIBE QUERY {sql_text}")
        except PySparkException as error:
            raise RefusedStatement(
                f"Not a valid read-only query: {_summarise_error(error)}"
            ) from error
        result = self._session.sql(sql_text)
        if _has_script_transform(result):
            raise RefusedStatement(
                "Not a read-only query: TRANSFORM, MAP and REDUCE would start a program"
            )
        return result

    def answer(self, requests: DataFrame, root: str) -> DataFrame:
        """Run each request's `sql_text` and write the requests and full results to the new directory `root`.

        Returns the request columns plus `outcome`, `error` and `result_rows`, with one row per result row,
        or a single row if there are no results. `row` holds the result row as JSON. For charts, `label` holds
        its first column if that is a string and `value` its last column if that is numeric. Sort by
        `row_order` to restore the query's ordering.
        """
        spark = requests.sparkSession
        requests_with_ids = requests.withColumn(
            "statement_id", F.expr("sha2(coalesce(sql_text, ''), 256)")
        )
        self._run_all(
            requests_with_ids.groupBy("statement_id").agg(
                F.expr("max(sql_text) AS sql_text")
            ),
            root,
        )
        outcomes = read_table(
            spark, f"{root}/outcomes", _OUTCOME_SCHEMA, missing_ok=True
        )
        results = read_table(spark, f"{root}/results", _RESULT_SCHEMA, missing_ok=True)

        row_counts = results.groupBy("statement_id").agg(F.expr("count(*) AS size"))
        statement_statuses = outcomes.join(
            row_counts, "statement_id", "left"
        ).selectExpr(
            "statement_id",
            "if(error IS NULL, 'answered', 'error') AS outcome",
            "if(error IS NULL, coalesce(size, 0), NULL) AS result_rows",
            "error",
        )
        request_log = lookup_join(
            requests_with_ids, statement_statuses, ["statement_id"]
        )
        request_log.write.parquet(f"{root}/requests")
        stored_requests = read_table(spark, f"{root}/requests", request_log.schema)
        requests_with_results = stored_requests.filter("result_rows > 0").join(
            results, "statement_id"
        )
        return union_by_name(
            [
                requests_with_results,
                stored_requests.filter("coalesce(result_rows, 0) = 0"),
            ]
        )

    def _run_all(self, statements: DataFrame, root: str) -> None:
        """Run each statement as a separate job and record its outcome. Only the statements are fetched to the driver."""
        for batch in batched(statements.toLocalIterator(), STATEMENTS_AT_A_TIME):
            errors = run_concurrently(
                self._session, lambda statement: self._store(statement, root), batch
            )
            ids = [statement.statement_id for statement in batch]
            outcomes = self._session.createDataFrame(
                pa.table([ids, pa.array(errors, pa.string())], _OUTCOME_SCHEMA.names)
            )
            outcomes.write.mode("append").parquet(f"{root}/outcomes")

    def _store(self, statement: Row, root: str) -> str | None:
        """Run one statement and write its full result. On failure, return the error message instead of raising."""
        try:
            result = _normalise_result(self.query(statement.sql_text))
            result.write.parquet(
                f"{root}/results/statement_id={statement.statement_id}"
            )
        except Exception as error:
            return _summarise_error(error)
        return None


def _has_script_transform(result: DataFrame) -> bool:
    """Return whether the analysed plan contains a script transformation, including in subqueries and views."""
    stack = [result._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ScriptTransformation":
            return True
        for plans in (node.children(), node.subqueries()):
            stack += [plans.apply(index) for index in range(plans.size())]
    return False


def _disable_functions(session: SparkSession, names: Iterable[str]) -> None:
    """Override the named built-in functions with a session UDF that raises, since built-ins cannot be dropped."""

    def reject_call(*_args):
        raise PermissionError("Requests may not call into the JVM")

    for name in names:
        session.udf.register(name, reject_call)


def _normalise_result(result: DataFrame) -> DataFrame:
    """Convert a query result to a common schema. Columns are selected by position because names may be duplicated."""
    fields = result.schema.fields
    renamed = result.toDF(*(f"c{index}" for index in range(len(fields))))
    label_expr = (
        renamed.columns[0]
        if fields and isinstance(fields[0].dataType, StringType)
        else "NULL"
    )
    value_expr = (
        renamed.columns[-1]
        if fields and isinstance(fields[-1].dataType, NumericType)
        else "NULL"
    )
    original_columns = (
        F.col(positional_name).alias(field.name)
        for positional_name, field in zip(renamed.columns, fields)
    )
    return renamed.select(
        F.expr(f"string({label_expr}) AS label"),
        F.expr(f"double({value_expr}) AS value"),
        F.to_json(F.struct(*original_columns), {"ignoreNullFields": "false"}).alias(
            "row"
        ),
        F.monotonically_increasing_id().alias("row_order"),
    )


def _summarise_error(error: Exception) -> str:
    """Return the first line of the error message, omitting any query plan or stack trace."""
    message = str(
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return message.strip().partition("\n")[0] or type(error).__name__
