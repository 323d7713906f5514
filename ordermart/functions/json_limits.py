"""SQL expressions that rewrite JSON to fit Spark's parser limits without changing whether it is valid.

Spark's variant functions are recursive, so JSON nested a thousand levels deep would overflow the executor's
stack. They also reject very long keys, numbers and strings. The rare document that exceeds a limit is
rewritten before parsing, using non-recursive array functions; all others pass through unchanged.
"""

from ordermart.functions.json_values import sql_literals

MAX_NESTING_DEPTH = 100
MAX_KEY_LENGTH = 50_000
MAX_NUMBER_LENGTH = 1_000
MAX_STRING_LENGTH = 20_000_000

_STRING = r'"(?:[^"\\]++|\\[\s\S]?)*+"?'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_STRICT_STRING = rf"^{_VALID_STRING}\z"
_STRICT_KEY = rf"^{_VALID_STRING}[ \t\r\n]*+:\z"
# A chunk of string content that never splits an escape sequence or a surrogate pair.
_STRING_CHUNK = r"(?:[^\\]|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.){1,65536}+"
_STRICT_NUMBER = r"^(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_ALL_BUT_BRACKETS = rf'{_STRING}|[^"\[\]{{}}]++'
# A bracket and everything up to the next bracket.
_SEGMENT = rf"[\[\]{{}}](?:{_ALL_BUT_BRACKETS})*+"
_TOKEN = rf'{_STRING}(?:\s*+:)?|\d[\d.eE+-]*+|[^"\d]++'


def make_parsable(text: str) -> str:
    """Return SQL for parsable JSON with the same top-level values, or null if the rewrite finds it invalid.

    If nesting is too deep, arrays and objects below the top level are emptied. Oversized keys are replaced
    by their digest and oversized numbers by the nearest double. Oversized strings are split into chunks,
    which `restore_long_strings` reassembles.
    """
    long_number_pattern = sql_literals(
        rf"(?<![\d.eE+-])[\d.eE+-]{{{MAX_NUMBER_LENGTH}}}"
    )
    size = f"octet_length({text})"
    may_be_oversized = f"{size} >= {MAX_NUMBER_LENGTH} AND ({size} >= {MAX_KEY_LENGTH} OR {text} RLIKE {long_number_pattern})"
    is_within_limits = f"{_is_within_depth_limit(text)} AND NOT ({may_be_oversized})"
    rewritten = _shorten_long_tokens(
        _empty_nested_containers(text), mark=f"xxhash64({text})"
    )
    return f"if({is_within_limits}, {text}, {rewritten})"


def restore_long_strings(fields: str, text: str) -> str:
    """Return SQL that reassembles chunked strings in `fields`, the variant map parsed from `make_parsable(text)`.

    Chunks are tagged with the hash of the original text to distinguish them from arrays in the input.
    """
    is_chunked = f"try_variant_get(value, '$[0]', 'bigint') = xxhash64({text})"
    joined_chunks = "cast(array_join(try_variant_get(value, '$[1]', 'array<string>'), '') AS variant)"
    restored = f"transform_values({fields}, (key, value) -> if({is_chunked}, {joined_chunks}, value))"
    return f"if(octet_length({text}) < {MAX_STRING_LENGTH}, {fields}, {restored})"


def _let(name: str, value: str, body: str) -> str:
    """Emulate a let binding in SQL: evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _is_within_depth_limit(text: str) -> str:
    """Return SQL that checks nesting depth with a regex over the brackets, with a byte-search fast path for flat JSON."""
    after_first_byte = f"substr(binary({text}), 2)"
    is_flat = f"NOT contains({after_first_byte}, binary('{{')) AND NOT contains({after_first_byte}, binary('['))"
    brackets = f"regexp_replace({text}, {sql_literals(_ALL_BUT_BRACKETS)}, '')"
    pattern = (
        "^" + r"(?:[\[{]" * MAX_NESTING_DEPTH + r"[\]}])*+" * MAX_NESTING_DEPTH + "$"
    )
    return f"({is_flat} OR {brackets} RLIKE {sql_literals(pattern)})"


def _shorten_long_tokens(text: str, mark: str = "0") -> str:
    chunks = f"regexp_extract_all(substr(token, 2, length(token) - 2), {sql_literals(_STRING_CHUNK)}, 0)"
    short_token = f"""CASE
        WHEN octet_length(token) >= {MAX_STRING_LENGTH} AND token RLIKE {sql_literals(_STRICT_STRING)}
            THEN concat('[', {mark}, ',["', array_join({chunks}, '","'), '"]]')
        WHEN octet_length(token) >= {MAX_KEY_LENGTH} AND token RLIKE {sql_literals(_STRICT_KEY)}
            THEN concat('"', sha2(trim(TRAILING ': \\t\\r\\n' FROM token), 256), '":')
        WHEN octet_length(token) >= {MAX_NUMBER_LENGTH} AND token RLIKE {sql_literals(_STRICT_NUMBER)}
            THEN replace(string(double(token)), 'Infinity', '1e999')
        ELSE token END"""
    return f"array_join(transform(regexp_extract_all({text}, {sql_literals(_TOKEN)}, 0), token -> {short_token}), '')"


def _empty_nested_containers(text: str) -> str:
    """Return SQL for the JSON with its nested arrays and objects emptied, or null if any of them is invalid.

    The k-th opening bracket, at index p among all brackets, opens depth 2k - p, so no stack is needed.
    Sorting the segments by depth reassembles each container with its children emptied.
    """
    segments = f"regexp_extract_all(concat('[', {text}), {sql_literals(_SEGMENT)}, 0)"
    flat_segment = """concat(
        CASE left(segment, 1) WHEN ']' THEN '[' WHEN '}' THEN '{' ELSE ',' END,
        segment,
        CASE left(get(segments, place + 1), 1) WHEN ']' THEN ']' WHEN '}' THEN '}' ELSE '' END)"""
    indexed_segments = f"""transform(segments, (segment, place) -> named_struct(
        'place', place, 'opens', left(segment, 1) IN ('[', '{{'), 'segment', segment, 'flat', {flat_segment}))"""
    segments_by_depth = """sort_array(concat(
        transform(filter(placed, s -> s.opens), (s, k) -> named_struct('depth', 2 * k - s.place, 's', s)),
        transform(filter(placed, s -> NOT s.opens), (s, k) -> named_struct('depth', s.place - 2 * k - 2, 's', s))))"""

    nested_json = _shorten_long_tokens(
        "array_join(transform(filter(levels, l -> l.depth > 1), l -> l.s.flat), '')"
    )
    top_level_segments = """sort_array(transform(
        filter(levels, l -> l.depth <= 1 OR l.depth = 2 AND l.s.opens),
        l -> named_struct('place', l.s.place, 'kept', if(l.depth <= 1, l.s.segment, left(l.s.segment, 1)))))"""
    pruned_json = (
        f"substr(array_join(transform({top_level_segments}, o -> o.kept), ''), 2)"
    )
    validated_json = f"if(try_parse_json(concat('[0', {nested_json}, ']')) IS NULL, NULL, {pruned_json})"
    return _let(
        "levels",
        _let("placed", _let("segments", segments, indexed_segments), segments_by_depth),
        validated_json,
    )
