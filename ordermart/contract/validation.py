"""Validate messages against the contract and report on violations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.contract import payloads
from ordermart.contract.document import Contract
from ordermart.functions import json_values as js
from ordermart.operators.fence import block_filter_pushdown
from ordermart.operators.keyed import union_by_name
from ordermart.sources.parquet import read_table

log = logging.getLogger(__name__)


def with_validation_result(
    parsed: DataFrame, contract: Contract, check_formats: bool = False
) -> DataFrame:
    """Add `errors`, the sorted list of all violations, and `is_valid` to parsed messages."""
    with_errors = block_filter_pushdown(
        parsed.withColumn("errors", F.expr(contract.errors(check_formats))), "errors"
    )
    return with_errors.withColumn("is_valid", F.expr("size(errors) = 0"))


def validate(
    messages: DataFrame, contract: Contract, check_formats: bool = False
) -> DataFrame:
    """Add `is_valid` and `errors` to raw messages. Works on batch and streaming DataFrames without a shuffle."""
    validated = with_validation_result(
        payloads.parse(messages), contract, check_formats
    )
    return validated.select(*messages.columns, "is_valid", "errors")


def write_split(validated: DataFrame, path: str) -> DataFrame:
    """Write messages partitioned by validity in a single pass, and return the written table.

    The new table at `path` has the partitions `is_valid=true` and `is_valid=false`.
    """
    validated.write.partitionBy("is_valid").parquet(path)
    written = read_table(validated.sparkSession, path, validated.schema)
    log.info(
        "Validated %d messages: %d valid, %d invalid",
        *count_by_validity(written).first(),
    )
    return written


def count_by_validity(validated: DataFrame, *keys: str) -> DataFrame:
    """Count total, valid and invalid messages, optionally grouped by `keys`."""
    return validated.groupBy(*keys).agg(
        F.expr("count(*) AS total"),
        F.expr("count_if(is_valid) AS valid"),
        F.expr("count_if(NOT is_valid) AS invalid"),
    )


def sender_summary(validated: DataFrame) -> DataFrame:
    """Return message counts and the invalid share per sender, plus a grand total row flagged by `is_total`."""
    by_sender = count_by_validity(validated, "msg_key")
    totals = by_sender.selectExpr(
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("total", "valid", "invalid")
        )
    )
    summary = union_by_name(
        [
            by_sender.selectExpr("false AS is_total", "*"),
            totals.selectExpr("true AS is_total", "*"),
        ]
    )
    return summary.withColumn("invalid_share", F.try_divide("invalid", "total"))


def error_report(validated: DataFrame) -> DataFrame:
    """Summarize each error with message and sender counts, first and last seen times, and an example message ID."""
    return (
        validated.selectExpr(
            "*", "size(errors) = 1 AS is_only", "explode(errors) AS error"
        )
        .groupBy("error")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(is_only) AS only_error"),
            F.expr("count(DISTINCT msg_key) AS senders"),
            F.expr("min(broker_ts) AS first_seen"),
            F.expr("max(broker_ts) AS last_seen"),
            F.expr("min(message_id) AS example_message_id"),
        )
    )


def find_format_violations(
    messages: DataFrame, contract: Contract, field_name: str
) -> DataFrame:
    """Return the messages that would be rejected if the declared format of `field_name` were enforced.

    `otherwise_valid` flags those that currently pass validation, showing the impact of enabling the check.
    """
    failing = payloads.parse_json_objects(messages).filter(
        contract.violations(check_formats=True)[f"$.{field_name}: format"]
    )
    return with_validation_result(failing, contract).selectExpr(
        "message_id",
        f"{js.text(payloads.field_sql(field_name))} AS `{field_name}`",
        "is_valid AS otherwise_valid",
    )
