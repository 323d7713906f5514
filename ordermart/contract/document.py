"""Compile a data contract into SQL predicates. Supports the subset of JSON Schema needed for flat events."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from ordermart.contract.payloads import field_sql
from ordermart.functions import json_values as js
from ordermart.functions import times

MALFORMED_ERROR = "$: malformed"

_ANNOTATIONS = {"$schema", "$id", "$comment", "title", "description", "examples"}
_OBJECT_KEYWORDS = {"type", "properties", "required", "additionalProperties"}
_FIELD_KEYWORDS = {"type", "minLength", "minimum", "enum", "format"}


@dataclass(frozen=True)
class Contract:
    """Validation rules for a flat JSON object."""

    properties: Mapping[str, Mapping]
    required: tuple[str, ...]
    closed: bool

    @classmethod
    def load(cls, path: str | None = None) -> Contract:
        """Load a contract from a JSON Schema file, defaulting to the bundled order event contract."""
        source = (
            Path(path) if path else resources.files(__package__) / "order_event.json"
        )
        return cls.from_document(json.loads(source.read_text(encoding="utf-8")))

    @classmethod
    def from_document(cls, json_schema: Mapping) -> Contract:
        """Build a contract from a JSON Schema. Raise ValueError if it contains unsupported rules."""
        unsupported = sorted(_unsupported_rules(json_schema))
        if unsupported:
            raise ValueError(f"Unsupported contract rules: {', '.join(unsupported)}")
        return cls(
            properties=json_schema.get("properties", {}),
            required=tuple(json_schema.get("required", ())),
            closed=json_schema.get("additionalProperties") is False,
        )

    def violations(self, check_formats: bool = False) -> dict[str, str]:
        """Map each possible error to a SQL predicate that detects it in a parsed message.

        As in JSON Schema, `format` is only an annotation unless `check_formats` is set.
        """
        predicates = {
            MALFORMED_ERROR: "NOT is_json",
            "$: type": "is_json AND fields IS NULL",
        }
        if self.closed:
            unknown_keys = f"array_except(map_keys(fields), array({js.sql_literals(*self.properties)}))"
            predicates["$: additionalProperties"] = f"size({unknown_keys}) > 0"
        for name in self.required:
            predicates[f"$: required {name}"] = (
                f"NOT map_contains_key(fields, {js.sql_literals(name)})"
            )
        for name, rules in self.properties.items():
            for keyword in _FIELD_KEYWORDS.intersection(rules):
                if check_formats or keyword != "format":
                    predicates[f"$.{name}: {keyword}"] = _violation_sql(
                        keyword, rules[keyword], field_sql(name)
                    )
        return predicates

    def errors(self, check_formats: bool = False) -> str:
        """Return SQL for the sorted array of a parsed message's validation errors."""
        predicates = sorted(self.violations(check_formats).items())
        entries = ", ".join(
            f"if({predicate}, {js.sql_literals(error)}, '')"
            for error, predicate in predicates
        )
        return f"array_remove(array({entries}), '')"


def _violation_sql(keyword: str, constraint, value: str) -> str:
    match keyword:
        case "type":
            return f"NOT ({' OR '.join(js.has_type(value, name) for name in _type_names(constraint))})"
        case "minLength":
            return js.is_shorter(value, str(int(constraint)))
        case "minimum":
            return js.is_below(value, f"double({float(constraint)!r})")
        case "enum":
            return js.is_not_in_enum(value, f"array({js.sql_literals(*constraint)})")
        case _:
            return f"{js.has_type(value, 'string')} AND NOT {times.is_date_time(f'cast({value} AS string)')}"


def _type_names(type_spec: str | list[str]) -> list[str]:
    return [type_spec] if isinstance(type_spec, str) else type_spec


def _unsupported_rules(json_schema: Mapping) -> Iterator[str]:
    yield from json_schema.keys() - _OBJECT_KEYWORDS - _ANNOTATIONS
    if json_schema.get("type", "object") != "object":
        yield "type"
    if not isinstance(json_schema.get("additionalProperties", True), bool):
        yield "additionalProperties"
    for name, rules in json_schema.get("properties", {}).items():
        yield from (
            f"{name}.{keyword}"
            for keyword in rules.keys() - _FIELD_KEYWORDS - _ANNOTATIONS
        )
        if not set(_type_names(rules.get("type", []))).issubset(js.TYPE_NAMES):
            yield f"{name}.type"
        if not all(isinstance(enum_value, str) for enum_value in rules.get("enum", ())):
            yield f"{name}.enum"
        if rules.get("format", "date-time") != "date-time":
            yield f"{name}.format"
