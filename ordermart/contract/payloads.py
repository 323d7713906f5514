"""Parse message payloads as strict JSON and decode them into typed events.

`from_json` masks contract violations: it coerces 5 to "5", drops unknown keys and cannot distinguish
a missing key from a null. Payloads are therefore parsed into a map of variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from ordermart import schemas
from ordermart.functions import json_values as js
from ordermart.functions.json_limits import make_parsable, restore_long_strings
from ordermart.operators.fence import block_filter_pushdown


def field_sql(name: str) -> str:
    """Return SQL that selects a top-level field of a parsed message."""
    return f"fields[{js.sql_literals(name)}]"


def parse(messages: DataFrame) -> DataFrame:
    """Add `is_json` and `fields`, a map of the top-level keys and values if the payload is a JSON object.

    A payload counts as JSON if it is a single strict JSON value in UTF-8 with no duplicate keys in any
    object. Any nesting depth is accepted, but only the type of a nested value is reliable.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped in
    an array with its own hash as a sentinel, which is the second element only if there is no trailing content.
    """
    sanitized = f"if(is_valid_utf8(payload), {make_parsable('payload')}, NULL)"
    wrapped = f"concat('[', {sanitized}, ',', xxhash64(payload), ']')"
    fields_map = restore_long_strings(
        "try_variant_get(_json, '$[0]', 'map<string,variant>')", "payload"
    )
    parsed = (
        messages.selectExpr("*", f"try_parse_json({wrapped}) AS _json")
        .selectExpr(
            "*",
            "try_variant_get(_json, '$[1]', 'bigint') <=> xxhash64(payload) AS is_json",
        )
        .selectExpr("* EXCEPT (_json)", f"if(is_json, {fields_map}, NULL) AS fields")
    )
    return block_filter_pushdown(parsed, "is_json", "fields")


def parse_json_objects(messages: DataFrame) -> DataFrame:
    """Parse messages and keep those whose payload is a JSON object."""
    return parse(messages).filter("fields IS NOT NULL")


def decode(parsed: DataFrame) -> DataFrame:
    """Add the typed event columns, plus `reason` and `bad_fields` to describe decoding failures.

    `reason` is null for a decodable message. Otherwise it is `malformed`, `not_object` or `wrong_type`,
    and the event columns should be ignored. Missing fields are null and unknown keys are dropped.
    """
    type_checks = ", ".join(
        f"if({_type_mismatch_sql(schemas.EVENT[name])}, {js.sql_literals(name)}, '')"
        for name in sorted(schemas.EVENT.names)
    )
    checked = block_filter_pushdown(
        parsed.selectExpr("*", f"array_remove(array({type_checks}), '') AS bad_fields"),
        "bad_fields",
    )
    return checked.selectExpr(
        "*",
        """CASE WHEN NOT is_json THEN 'malformed'
                WHEN fields IS NULL THEN 'not_object'
                WHEN size(bad_fields) > 0 THEN 'wrong_type' END AS reason""",
        *map(_cast_field_sql, schemas.EVENT),
    )


def events(messages: DataFrame) -> DataFrame:
    """Return the decodable messages with their typed event columns."""
    return (
        decode(parse(messages))
        .filter("reason IS NULL")
        .selectExpr(*messages.columns, *schemas.EVENT.names)
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that fail decoding, with their original columns plus `reason` and `bad_fields`."""
    return (
        decode(parse(messages))
        .filter("reason IS NOT NULL")
        .selectExpr(*messages.columns, "reason", "bad_fields")
    )


def _cast_field_sql(column: StructField) -> str:
    return f"try_cast({field_sql(column.name)} AS {column.dataType.simpleString()}) AS {column.name}"


def _type_mismatch_sql(column: StructField) -> str:
    """Return a SQL predicate that is true if the field is present, non-null and does not match the column's type."""
    value = field_sql(column.name)
    matches_type = {
        schemas.TEXT: js.has_type(value, "string"),
        schemas.DOUBLE: js.has_type(value, "number"),
        schemas.INT: f"({js.has_type(value, 'integer')} AND try_cast({value} AS int) IS NOT NULL)",
    }[column.dataType]
    return (
        f"NOT {matches_type} AND {value} IS NOT NULL AND NOT is_variant_null({value})"
    )
