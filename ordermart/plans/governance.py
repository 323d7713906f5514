"""Jobs that validate messages against the data contract and monitor raw data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.contract import evolution, payloads, repair, validation
from ordermart.contract.document import Contract
from ordermart.layers import bronze
from ordermart.plans.wiring import read_bronze, read_messages
from ordermart.reports import estimates, quality
from ordermart.session import stage_as_parquet, new_work_dir
from ordermart.sources.inputs import read_input
from ordermart.sources.parquet import read_table


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message and return its validity flag and sorted list of rule violations.

    Valid and invalid messages are written separately with their raw payloads, and the counts are logged.
    """
    validated_df = validation.write_split(
        _validate_messages(spark, data_dir), new_work_dir(spark, "validated")
    )
    return validated_df.select("message_id", "is_valid", "errors")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejections by producer: one row per message key, plus a total row flagged by `is_total`."""
    return validation.sender_summary(_validate_messages(spark, data_dir))


def validation_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error with its impact, age and a sample message, for triage."""
    return validation.error_report(_validate_messages(spark, data_dir))


def check_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that violate the `event_ts` format, which the contract declares but does not enforce.

    Returns one row per violating message; `otherwise_valid` flags those that currently pass validation.
    """
    return validation.find_format_violations(
        read_messages(spark, data_dir), Contract.load(), "event_ts"
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable messages unchanged to a dead-letter table, so errors can be reported to producers.

    `reason` is `malformed`, `not_object` or `wrong_type`, and `bad_fields` lists the fields with
    type mismatches.
    """
    dead_letters_df = stage_as_parquet(
        payloads.dead_letters(read_messages(spark, data_dir)), "dead-letters"
    )
    return dead_letters_df.select(
        "message_id", "msg_key", "payload", "reason", "bad_fields"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages whose only errors are spelling, quoting or extra keys.

    Recovered messages are written ready for ingestion; the rest keep their original payload. Returns
    one row per rejected message with its remaining errors or repaired values.
    """
    results_df = repair.replay_rejected(read_messages(spark, data_dir), Contract.load())
    path = new_work_dir(spark, "replayed")
    results_df.write.partitionBy("recovered").parquet(path)
    event_schema = (
        "order_id string, category string, status string, total_amount double"
    )
    stored_df = read_table(spark, path, results_df.schema)
    return stored_df.selectExpr(
        "*", f"from_json(if(recovered, payload, NULL), '{event_schema}') AS event"
    ).select("message_id", "recovered", "errors", "event.*")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload schema drift: one row per top-level key and JSON type seen on the topic."""
    return evolution.detect_schema_drift(read_messages(spark, data_dir))


def contract_draft_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate draft contract rules against real traffic before adopting them.

    Returns one row per rule with the messages it would reject, the producers affected and the
    total impact of its draft.
    """
    return evolution.evaluate_draft_impact(
        read_messages(spark, data_dir), read_input(spark, data_dir, "contract_drafts")
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Bronze: one row per column with its missing values, cardinality, minimum and maximum."""
    return quality.column_profile(read_bronze(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lag percentiles per ingestion date to detect outages and producer clock skew."""
    return quality.ingest_lag(read_bronze(spark, data_dir))


def bronze_folder_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving events for each Bronze date partition, and when the partition stabilizes."""
    return quality.folder_arrivals(bronze.with_date(read_bronze(spark, data_dir)))


def topic_shard_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic skew: one row per shard with its volume, hottest key and incorrectly keyed messages."""
    return quality.shard_skew(read_messages(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would skew a shuffle, using sketches in a single scan.

    Lists each order, buyer, seller and product ID that accounts for roughly 0.5% or more of
    Bronze rows.
    """
    return estimates.find_hot_keys(
        read_bronze(spark, data_dir),
        ["order_id", "buyer_id", "seller_id", "product_id"],
    )


def _validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(read_messages(spark, data_dir), Contract.load())
