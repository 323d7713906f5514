"""Tests for contract validation, decoding and repair, using synthetic invalid payloads."""

import json
import zlib

import pytest

from ordermart import schemas
from ordermart.contract import evolution, payloads, repair, validation
from ordermart.contract.document import Contract
from ordermart.functions.json_limits import MAX_STRING_LENGTH
from ordermart.plans.governance import contract_draft_impact
from ordermart.plans.specifications import load_specification
from tests import brute_force
from tests.comparing import assert_matches_sql, collect_records
from tests.made_up import (
    MISSING,
    event,
    create_df,
    create_df_from_tuples,
    generate_corrupted_payloads,
    messages,
    payload,
)


def build_nested_json(depth: int) -> str:
    return '{"status": ' * depth + "1" + "}" * depth


VALID_PAYLOAD = payload()


def build_payload_with_unknown_field(value: str, key: str = "extra") -> str:
    return f'{VALID_PAYLOAD[:-1]}, "{key}": {value}}}'


def wrap_in_arrays(value: str, depth: int) -> str:
    return "[" * depth + value + "]" * depth


PARSER_LIMIT_PAYLOADS = [
    *(
        build_payload_with_unknown_field(wrap_in_arrays('{"a": "]"}', depth))
        for depth in (98, 99, 101, 995, 50_000)
    ),
    build_payload_with_unknown_field(build_nested_json(2_000)),
    build_payload_with_unknown_field("1", key="k" * 60_000),
    build_payload_with_unknown_field("-0." + "3" * 2_000),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD.replace('"', "'"),
    f"{VALID_PAYLOAD} x",
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD}]",
    f"{VALID_PAYLOAD},0]",
    f"{VALID_PAYLOAD[:-1]},}}",
    f'{VALID_PAYLOAD[:-1]}, "status": "CREATED"}}',
    f'{VALID_PAYLOAD[:-1]}, "\\u0073tatus": "CREATED"}}',
    f'{VALID_PAYLOAD[:-1]}, "extra": {{"a": 1, "a": 2}}}}',
    payload(unit_price=float("nan")),
    VALID_PAYLOAD.replace("Pocket Atlas", "Pocket\nAtlas"),
    VALID_PAYLOAD.replace('"quantity": 2', '"quantity": 02'),
    f"/* note */{VALID_PAYLOAD}",
    *(text[:-trim_length] for text in PARSER_LIMIT_PAYLOADS for trim_length in (1, 30)),
    *(
        build_payload_with_unknown_field(wrap_in_arrays(invalid_json, 200))
        for invalid_json in ("1,", "[}", '{"a": 1, "a": 2}', "[] []", "{[]: 1}", "01")
    ),
    build_payload_with_unknown_field(wrap_in_arrays("1", 200)) + ", 1",
    build_payload_with_unknown_field(f'1, "{"k" * 60_000}" : 2', key="k" * 60_000),
    build_payload_with_unknown_field("0" * 2_000),
    "]" * 2_000 + "[" * 2_000,
    "[" * 50_000,
]


def transform_payloads(spark, raw_payloads, transform) -> dict:
    """Apply `transform` and return its rows keyed by input payload, omitting payloads it filters out."""
    raw_payloads = list(raw_payloads)
    return {
        raw_payloads[row["message_id"]]: row
        for row in collect_records(
            transform(create_df(spark, schemas.MESSAGE, messages(raw_payloads)))
        )
    }


def get_errors_by_payload(
    spark, raw_payloads, contract: Contract | None = None, **options
) -> dict:
    rows = transform_payloads(
        spark,
        raw_payloads,
        lambda df: validation.validate(df, contract or Contract.load(), **options),
    )
    assert all(row["is_valid"] == (not row["errors"]) for row in rows.values())
    return {text: row["errors"] for text, row in rows.items()}


def test_validate_reports_expected_error_for_each_rule(spark):
    expected = {
        VALID_PAYLOAD: [],
        f" \n{json.dumps(event(), indent=2)}\n": [],
        payload(quantity=2.0, total_amount=0, event_ts="junk"): [],
        payload(quantity=10**30, seller_name=MISSING, buyer_city=""): [],
        payload(product_name='[{"\\' * 5_000): [],
        payload(parcels=[{"items": []}] * 500): ["$: additionalProperties"],
        payload(quantity=2.5): ["$.quantity: type"],
        payload(quantity="0"): ["$.quantity: type"],
        payload(quantity=False): ["$.quantity: type"],
        payload(quantity=0): ["$.quantity: minimum"],
        payload(quantity=0.5): ["$.quantity: minimum", "$.quantity: type"],
        payload(unit_price=-1e-9): ["$.unit_price: minimum"],
        payload(order_id=5): ["$.order_id: type"],
        payload(buyer_id=""): ["$.buyer_id: minLength"],
        payload(seller_id=MISSING): ["$: required seller_id"],
        payload(seller_id=None): ["$.seller_id: type"],
        payload(seller_name=None): ["$.seller_name: type"],
        payload(category=None): ["$.category: enum", "$.category: type"],
        payload(category=["Books"]): ["$.category: enum", "$.category: type"],
        payload(status="cancelled"): ["$.status: enum"],
        payload(coupon=1, ingested_at="x"): ["$: additionalProperties"],
        payload(status=MISSING, Status="CREATED"): [
            "$: additionalProperties",
            "$: required status",
        ],
        **dict.fromkeys(
            [f"[{VALID_PAYLOAD}]", "17", "null", json.dumps(VALID_PAYLOAD)], ["$: type"]
        ),
        **dict.fromkeys(PARSER_LIMIT_PAYLOADS, ["$: additionalProperties"]),
        **dict.fromkeys(MALFORMED_PAYLOADS, ["$: malformed"]),
    }
    assert get_errors_by_payload(spark, expected) == expected


def test_decode_does_not_truncate_strings_over_parser_limit(spark):
    long_string = 'é"😀\\\n' * 70_000 + "x" * MAX_STRING_LENGTH
    raw_payloads = [
        payload(product_name=long_string, parcels=[1, ["a"]]),
        payload(quantity=long_string),
        json.dumps(long_string),
    ]
    decoded_df = payloads.decode(
        payloads.parse(
            create_df(
                spark, schemas.MESSAGE, messages([*raw_payloads, raw_payloads[0][:-1]])
            )
        )
    )
    rows = sorted(
        decoded_df.selectExpr(
            "message_id", "reason", "crc32(product_name) AS title"
        ).collect()
    )
    assert [row.reason for row in rows] == [
        None,
        "wrong_type",
        "not_object",
        "malformed",
    ]
    assert rows[0].title == zlib.crc32(long_string.encode())


def test_corrupted_payload_errors_match_python_reference(spark):
    raw_payloads = generate_corrupted_payloads(seed=1, count=10_000)
    assert get_errors_by_payload(spark, raw_payloads) == {
        text: brute_force.contract_errors(text) for text in raw_payloads
    }


def test_deeply_nested_corrupted_value_errors_match_python_reference(spark):
    values = generate_corrupted_payloads(seed=2, count=500)
    errors_by_payload = get_errors_by_payload(
        spark,
        (
            build_payload_with_unknown_field(wrap_in_arrays(value, 120))
            for value in values
        ),
    )
    for text, errors in errors_by_payload.items():
        assert errors == brute_force.contract_errors(text)


def test_decodes_events_with_fields_over_parser_limits(spark):
    raw_payloads = [
        *PARSER_LIMIT_PAYLOADS,
        VALID_PAYLOAD.replace('"unit_price": 5.0', '"unit_price": 5.' + "0" * 2_000),
    ]
    decoded = transform_payloads(spark, raw_payloads, payloads.events)
    assert [
        {name: decoded[text][name] for name in schemas.EVENT.names}
        for text in raw_payloads
    ] == [event()] * len(raw_payloads)


def test_validate_reports_all_errors_in_order(spark):
    text = json.dumps(
        {"order_id": "", "buyer_id": "b2", "quantity": -1, "status": "LOST"}
    )
    missing_fields = [
        "category",
        "event_ts",
        "product_id",
        "seller_id",
        "total_amount",
        "unit_price",
    ]
    field_errors = ["$.order_id: minLength", "$.quantity: minimum", "$.status: enum"]
    assert get_errors_by_payload(spark, [text])[text] == field_errors + [
        f"$: required {name}" for name in missing_fields
    ]


def test_validate_checks_formats_when_enabled(spark):
    expected = {
        VALID_PAYLOAD: [],
        payload(event_ts="2026-03-04"): ["$.event_ts: format"],
        payload(event_ts=1): ["$.event_ts: type"],
    }
    assert get_errors_by_payload(spark, expected, check_formats=True) == expected


def test_invalid_utf8_is_malformed(spark):
    raw_df = create_df_from_tuples(
        spark,
        "value binary",
        [(VALID_PAYLOAD.encode().replace(b"Atlas", b"\xff\xfe"),)],
    )
    validated_df = validation.validate(
        raw_df.selectExpr("string(value) AS payload"), Contract.load()
    )
    assert validated_df.select("errors").first().errors == ["$: malformed"]


def test_loads_custom_contract_from_file(spark, tmp_path):
    document = {
        "required": ["it's"],
        "properties": {"a.b": {"type": ["string", "null"], "minLength": 2}},
    }
    path = tmp_path / "contract.json"
    path.write_text(json.dumps(document))
    expected = {
        """{"it's": 1, "a.b": null, "open": true}""": [],
        """{"a.b": "\U0001f381"}""": ["$.a.b: minLength", "$: required it's"],
        """{"it's": 1, "a.b": 5}""": ["$.a.b: type"],
    }
    assert get_errors_by_payload(spark, expected, Contract.load(str(path))) == expected


@pytest.mark.parametrize(
    "document",
    [
        {"oneOf": []},
        {"type": "array"},
        {"additionalProperties": {"type": "string"}},
        {"properties": {"a": {"multipleOf": 2}}},
        {"properties": {"a": {"type": "text"}}},
        {"properties": {"a": {"enum": [1]}}},
        {"properties": {"a": {"format": "email"}}},
    ],
)
def test_contract_rejects_unsupported_rules(document):
    with pytest.raises(ValueError, match="Unsupported"):
        Contract.from_document(document)


def test_write_split_partitions_messages_by_validity(spark, tmp_path, caplog):
    validated_df = validation.validate(
        create_df(
            spark, schemas.MESSAGE, messages([VALID_PAYLOAD, VALID_PAYLOAD, "{cut"])
        ),
        Contract.load(),
    )
    with caplog.at_level("INFO", "ordermart"):
        validation.write_split(validated_df, str(tmp_path / "split"))
    invalid_df = spark.read.parquet(str(tmp_path / "split/is_valid=false"))
    assert [(row["payload"], row["errors"]) for row in collect_records(invalid_df)] == [
        ("{cut", ["$: malformed"])
    ]
    assert "3 messages: 2 valid, 1 invalid" in caplog.text


def test_decode_preserves_input_values(spark):
    input_events = [
        event(
            quantity=2.0,
            unit_price=3,
            total_amount=0.1 + 0.2,
            product_name=' A "b"\n\U0001f381 ',
        ),
        event(
            quantity=-(2**31),
            unit_price=1e-300,
            total_amount=123456789.123456789,
            category="unlisted",
            order_id="",
        ),
        event(
            quantity=MISSING,
            status=MISSING,
            Status="CREATED",
            seller_id=None,
            ingested_at=5,
        ),
        {},
    ]
    decoded = transform_payloads(spark, map(json.dumps, input_events), payloads.events)
    for input_event in input_events:
        row = decoded[json.dumps(input_event)]
        assert [row[name] for name in schemas.EVENT.names] == [
            input_event.get(name) for name in schemas.EVENT.names
        ]


def test_dead_letters_include_reason_and_bad_fields(spark):
    expected = {
        payload(quantity=2**31): ("wrong_type", ["quantity"]),
        payload(unit_price="5", quantity=1.5, buyer_city={}): (
            "wrong_type",
            ["buyer_city", "quantity", "unit_price"],
        ),
        payload(total_amount=True, order_id=5): (
            "wrong_type",
            ["order_id", "total_amount"],
        ),
        build_nested_json(995): ("wrong_type", ["status"]),
        **dict.fromkeys(["[]", "null", wrap_in_arrays("", 995)], ("not_object", [])),
        **dict.fromkeys(MALFORMED_PAYLOADS, ("malformed", [])),
    }
    dead_letters = transform_payloads(
        spark,
        [*expected, VALID_PAYLOAD, "{}", payload(quantity=None)],
        payloads.dead_letters,
    )
    assert {
        row["payload"]: (row["reason"], row["bad_fields"])
        for row in dead_letters.values()
    } == expected


def test_repair_makes_recoverable_payloads_ingestible(spark):
    recoverable = {
        payload(coupon="X", seller_name=None): event(seller_name=MISSING),
        payload(category="  home & KITCHEN ", status="Created"): event(
            category="Home & Kitchen"
        ),
        payload(quantity="007", unit_price="0.50"): event(quantity=7, unit_price=0.5),
        payload(total_amount="3.5"): event(total_amount=3.5),
    }
    results = transform_payloads(
        spark,
        [*recoverable, VALID_PAYLOAD],
        lambda df: repair.replay_rejected(df, Contract.load()),
    )
    assert {
        text: json.loads(row["payload"])
        for text, row in results.items()
        if row["recovered"]
    } == recoverable
    assert len(
        transform_payloads(
            spark, [row["payload"] for row in results.values()], payloads.events
        )
    ) == len(recoverable)


def test_repair_leaves_unrecoverable_payloads_unchanged(spark):
    expected = {
        payload(seller_id=None, coupon="X"): ["$.seller_id: type"],
        payload(category="Book\N{LATIN SMALL LETTER LONG S}"): ["$.category: enum"],
        payload(category="Boo\N{KELVIN SIGN}s"): ["$.category: enum"],
        payload(status="\tCREATED"): ["$.status: enum"],
        payload(quantity="1e3", unit_price=" 5", total_amount="5\n"): [
            "$.quantity: type",
            "$.total_amount: type",
            "$.unit_price: type",
        ],
        payload(total_amount="-3"): ["$.total_amount: minimum"],
        "[]": ["$: type"],
        None: ["$: malformed"],
    }
    results = transform_payloads(
        spark, expected, lambda df: repair.replay_rejected(df, Contract.load())
    )
    assert {row["payload"]: row["errors"] for row in results.values()} == expected


def test_draft_impact_matches_sql_when_rules_span_multiple_passes(
    spark, messy_data, monkeypatch
):
    monkeypatch.setattr(evolution, "RULES_PER_PASS", 25)
    impact_df = contract_draft_impact(spark, messy_data)
    assert_matches_sql(
        impact_df, messy_data, load_specification("contract_draft_impact")
    )
