"""Repair unambiguous contract violations so that rejected messages can be replayed."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.contract import payloads
from ordermart.contract.document import Contract
from ordermart.contract.validation import with_validation_result
from ordermart.functions import json_values as js
from ordermart.operators.fence import block_filter_pushdown

_PLAIN_NUMBER = r"^-?\d+(\.\d+)?\z"
_ASCII_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def replay_rejected(messages: DataFrame, contract: Contract) -> DataFrame:
    """Repair and revalidate the messages that violate the contract.

    Unknown keys and null optional fields are dropped, enum values are normalized, and numeric strings
    are coerced to numbers. Missing values are never imputed. Messages flagged as `recovered` have the
    repaired payload and are ready for ingestion. The others keep their original payload, with the
    remaining violations listed in `errors`.
    """
    rejected = with_validation_result(payloads.parse(messages), contract).filter(
        "NOT is_valid"
    )
    repaired = block_filter_pushdown(
        rejected.withColumn("fields", F.expr(_repair_fields_sql(contract))), "fields"
    )
    return (
        with_validation_result(repaired, contract)
        .withColumn("payload", F.expr("if(is_valid, to_json(fields), payload)"))
        .selectExpr(*messages.columns, "errors", "is_valid AS recovered")
    )


def _repair_fields_sql(contract: Contract) -> str:
    """Return SQL for the repaired `fields` map."""
    rules = contract.properties
    optional_fields = [name for name in rules if name not in contract.required]
    is_allowed = _key_in_sql(list(rules)) if contract.closed else "true"
    filtered = f"map_filter(fields, (key, value) -> {is_allowed} AND NOT ({_key_in_sql(optional_fields)} AND is_variant_null(value)))"

    text = js.text("value")
    numeric_fields = [
        name for name in rules if rules[name].get("type") in ("integer", "number")
    ]
    enums = {name: rules[name]["enum"] for name in rules if rules[name].get("enum")}
    cases = [f"WHEN {_key_in_sql(numeric_fields)} THEN {_coerce_number_sql(text)}"]
    cases += [
        f"WHEN {_key_in_sql([name])} THEN {_normalize_enum_sql(text, values)}"
        for name, values in enums.items()
    ]
    return f"transform_values({filtered}, (key, value) -> coalesce(CASE {' '.join(cases)} END, value))"


def _coerce_number_sql(text: str) -> str:
    """Return SQL that converts a plain decimal string to a JSON number, and any other input to null."""
    without_leading_zeros = rf"regexp_replace({text}, r'^(-?)0+(?=\d)', '$1')"
    return f"CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN try_parse_json({without_leading_zeros}) END"


def _normalize_enum_sql(text: str, enum_values: list[str]) -> str:
    """Return SQL for the enum value matching `text`, ignoring case and surrounding spaces, or null if none does.

    Case folding is ASCII-only because upper() would also match a Unicode long s or dotless i.
    """
    normalized = f"translate(trim({text}), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    lookup_entries = ", ".join(
        js.sql_literals(value.translate(_ASCII_UPPER), value) for value in enum_values
    )
    return f"cast(map({lookup_entries})[{normalized}] AS variant)"


def _key_in_sql(names: list[str]) -> str:
    return f"key IN ({js.sql_literals(*names)})" if names else "false"
