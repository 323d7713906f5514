"""Contract evolution: schema drift detection and impact analysis for proposed rules."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.contract import payloads
from ordermart.functions import json_values as js
from ordermart.operators.keyed import union_by_name
from ordermart.operators.ordered import add_window_columns
from ordermart.session import checkpoint

RULES_PER_PASS = 10_000


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: frequency, first and last seen, and whether the schema declares it."""
    # Append a null-key sentinel entry to each message to get the total message count in the same pass.
    entries = payloads.parse_json_objects(messages).selectExpr(
        "broker_ts",
        "inline(array_append(map_entries(fields), NULL)) AS (field_name, value)",
    )
    field_stats = checkpoint(
        entries.groupBy(
            "field_name", F.expr(f"{js.type_name('value')} AS json_type")
        ).agg(
            F.expr("count(*) AS messages"),
            F.expr("min(broker_ts) AS first_seen"),
            F.expr("max(broker_ts) AS last_seen"),
        )
    )
    total_messages = (
        field_stats.filter("field_name IS NULL").select("messages").scalar()
    )
    declared_types = ", ".join(
        js.sql_literals(
            column.name, "string" if column.dataType == schemas.TEXT else "number"
        )
        for column in schemas.EVENT
    )
    return field_stats.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "messages",
        (F.col("messages") / total_messages).alias("share"),
        "first_seen",
        "last_seen",
        F.expr(f"map_contains_key(map({declared_types}), field_name) AS is_declared"),
        F.expr(f"map({declared_types})[field_name] <=> json_type AS is_expected"),
    )


def evaluate_draft_impact(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the messages and senders each proposed rule would reject, and the messages each draft would reject.

    `rules` has the schema `schemas.CONTRACT_DRAFTS`. Messages are pre-aggregated by sender and set of
    violated rules before the per-rule and per-draft counts are computed.
    """
    violation_counts = checkpoint(
        _with_rule_violations(messages, rules)
        .groupBy("msg_key", "broken")
        .agg(F.expr("count(*) AS messages"))
    )
    by_rule = (
        violation_counts.selectExpr("*", "explode(broken.rule_id) AS rule_id")
        .groupBy("rule_id")
        .agg(
            F.expr("sum(messages) AS rejected"),
            F.expr("count(DISTINCT msg_key) AS senders"),
        )
    )
    by_draft = (
        violation_counts.selectExpr(
            "*", "explode(array_distinct(broken.draft_name)) AS draft_name"
        )
        .groupBy("draft_name")
        .agg(F.expr("sum(messages) AS draft_rejected"))
    )
    impact = rules.join(by_rule, "rule_id", "left").join(by_draft, "draft_name", "left")
    return impact.select(
        "rule_id", "draft_name", "rejected", "senders", "draft_rejected"
    ).fillna(0)


def _with_rule_violations(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each JSON object message with the rules it violates in the array column `broken`.

    Up to `RULES_PER_PASS` rules are sent to every task as a scalar subquery result, which avoids shuffling
    the messages. Larger rule sets are evaluated in batches and the results merged per message.
    """
    num_batches = math.ceil(rules.count() / RULES_PER_PASS)
    if num_batches <= 1:
        return _evaluate_rule_batch(messages, rules)
    numbered_rules = add_window_columns(rules, [], ["rule_id"], running={"number": "1"})
    rule_batches = (
        numbered_rules.filter(f"(number - 1) DIV {RULES_PER_PASS} = {index}")
        for index in range(num_batches)
    )
    violations = union_by_name(
        _evaluate_rule_batch(messages, batch) for batch in rule_batches
    )
    return violations.groupBy("message_id", "msg_key").agg(
        F.expr("sort_array(flatten(collect_list(broken))) AS broken")
    )


def _evaluate_rule_batch(messages: DataFrame, rules: DataFrame) -> DataFrame:
    rules_array = rules.agg(F.collect_list(F.struct(*rules.columns))).scalar()
    violated_rules = f"transform(filter(rules, rule -> {_rule_violation_sql()}), rule -> struct(rule.rule_id, rule.draft_name))"
    with_rules = payloads.parse_json_objects(messages).withColumn("rules", rules_array)
    return with_rules.selectExpr("message_id", "msg_key", f"{violated_rules} AS broken")


def _rule_violation_sql() -> str:
    """Return a SQL predicate that is true if a parsed message violates `rule`, and null if the rule is incomplete."""
    value = "fields[rule.field_name]"
    type_cases = " ".join(
        f"WHEN '{name}' THEN {js.has_type(value, name)}" for name in js.TYPE_NAMES
    )
    return f"""CASE rule.rule_kind
        WHEN 'required' THEN {value} IS NULL
        WHEN 'type' THEN NOT CASE rule.wanted_type {type_cases} END
        WHEN 'minLength' THEN {js.is_shorter(value, "rule.lower_limit")}
        WHEN 'minimum' THEN {js.is_below(value, "rule.lower_limit")}
        WHEN 'enum' THEN rule.allowed_values IS NOT NULL AND {js.is_not_in_enum(value, "rule.allowed_values")}
    END"""
