"""SQL expression builders for JSON values. Each `value` is a variant, where SQL null means a missing key.

These functions return SQL strings. A contract expands to hundreds of operations, and passing Spark a
single string is far cheaper than making one JVM call per operation.
"""

# Spark variant type name prefixes for each JSON type.
_VARIANT_TYPES = {
    "string": ("STRING",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "null": ("VOID",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}

TYPE_NAMES = (*_VARIANT_TYPES, "integer")


def sql_literals(*strings: str) -> str:
    """Escape and quote strings as comma-separated SQL literals."""
    escaped = (
        string.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        for string in strings
    )
    return ", ".join(f"'{string}'" for string in escaped)


def has_type(value: str, json_type: str) -> str:
    """Return SQL that checks whether the value has the given JSON type. As in JSON Schema, 2.0 is an integer."""
    if json_type == "integer":
        return f"({has_type(value, 'number')} AND try_cast({value} AS double) % 1 = 0)"
    prefixes = sql_literals(*(name[:2] for name in _VARIANT_TYPES[json_type]))
    return f"(substr(schema_of_variant({value}), 1, 2) IN ({prefixes}))"


def type_name(value: str) -> str:
    """Return SQL for the value's JSON type: string, number, boolean, null, array or object."""
    pairs = ", ".join(
        sql_literals(name[:2], json_type)
        for json_type, names in _VARIANT_TYPES.items()
        for name in names
    )
    return f"map({pairs})[substr(schema_of_variant({value}), 1, 2)]"


def text(value: str) -> str:
    """Return SQL that extracts a JSON string, or null for other types. A plain cast would coerce 5 to "5"."""
    return f"(CASE WHEN {has_type(value, 'string')} THEN cast({value} AS string) END)"


def is_shorter(value: str, min_length: str) -> str:
    """Return SQL that checks whether the value is a string of fewer than `min_length` code points."""
    return f"(length(try_cast({value} AS string)) < {min_length} AND {has_type(value, 'string')})"


def is_below(value: str, minimum: str) -> str:
    """Return SQL that checks whether the value is a number below `minimum`."""
    return f"(try_cast({value} AS double) < {minimum} AND {has_type(value, 'number')})"


def is_not_in_enum(value: str, allowed_values: str) -> str:
    """Return SQL that checks whether the value is present but not in the string array `allowed_values`."""
    return f"({value} IS NOT NULL AND array_contains({allowed_values}, {text(value)}) IS NOT TRUE)"
