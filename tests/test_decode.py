"""Tests for message decoding. The malformed messages are synthetic."""

import json
import math
import random
from datetime import date

from orderfeed.operators.decode import decode, decode_and_validate, profile_fields
from orderfeed.schema import ORDER_COLUMNS
from tests.build import records, values
from tests.compare import rows_of


def decode_field_values(spark, field: str, literals) -> dict:
    """Map each JSON literal to its decoded value when used as the value of ``field``."""
    messages_df = records(
        spark, *(f'{{"{field}": {literal}, "user_id": "kept"}}' for literal in literals)
    )
    rows = values(decode(messages_df), "msg_offset", "user_id", field)
    assert {user_id for _, user_id, _ in rows} == {"kept"}
    return {literal: value for literal, (*_, value) in zip(literals, rows, strict=True)}


def test_decodes_all_order_fields(spark):
    payload = {
        "order_id": "A-1",
        "user_id": "u7",
        "product_id": "p3",
        "product_name": 'Lamp "Noir"\\\n😀',
        "category": "042",
        "price": 19.5,
        "quantity": 2,
        "order_date": "2025-03-01",
        "order_status": "Pending",
        "delivery_date": "2025-03-04",
    }
    dates = {"order_date": date(2025, 3, 1), "delivery_date": date(2025, 3, 4)}
    assert rows_of(decode(records(spark, payload)).select(*ORDER_COLUMNS)) == [
        payload | dates
    ]


def test_payload_other_than_single_json_object_decodes_to_nulls(spark):
    valid = '{"order_id":"A"}'
    malformed = [
        None,
        "",
        "ping",
        "null",
        "7",
        "{'order_id':'A'}",
        b"\xff\xfe",
        valid[:-1],
    ]
    suffixes = [" x", ",", valid, f",{valid}", "]", ",null]", ",null] x"]
    malformed += [f"[{valid}]", *(valid + suffix for suffix in suffixes)]
    rows = rows_of(decode(records(spark, *malformed)).select(*ORDER_COLUMNS))
    assert rows == [dict.fromkeys(ORDER_COLUMNS)] * len(malformed)


def test_fuzzed_messages_parse_iff_valid_json_objects(spark):
    rng = random.Random(1)
    original = json.dumps(
        {"user_id": {"a": [1, "b"]}, "category": 'é"', "price": 2.5, "other": None}
    )

    def mutate(text: str) -> str:
        index = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", "", "", *'{}[]",:\\\n0x'])
        return (
            text[:index]
            + inserted
            + text[index + rng.choice([0, 1, 1, 3, len(text)]) :]
        )

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = {
        text
        for _ in range(5000)
        for text in (mutate(original), mutate(mutate(original)))
    }
    parsed_df = decode_and_validate(records(spark, *payloads)).filter(
        "reason = 'no_order_id'"
    )
    assert values(parsed_df, "raw_text") == sorted(filter(is_json_object, payloads))


def test_price_accepts_numbers_and_rejects_quoted_digits(spark):
    expected = {
        "25.99": 25.99,
        "3": 3.0,
        "-1e3": -1000.0,
        "0.30000000000000004": 0.30000000000000004,
        "1" + "0" * 45: 1e45,
        '"Infinity"': math.inf,
        **dict.fromkeys(['"25.99"', '"abc"', '""', "true", "null", "[1]", '{"a":1}']),
    }
    assert decode_field_values(spark, "price", expected) == expected


def test_quantity_accepts_only_32_bit_integers(spark):
    expected = {
        "2": 2,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "9" * 30, "2.0", "2.5", "2e0", '"2"', "true"]),
    }
    assert decode_field_values(spark, "quantity", expected) == expected


def test_date_must_be_complete_and_valid(spark):
    valid = ['"2024-02-29"', '"2024-02-29 10:00:00"', '"2024-02-29T23:30:00-08:00"']
    invalid = [
        '"2025-02-29"',
        '"2025"',
        '"2025-3-1"',
        '"2025/03/01"',
        '"soon"',
        "20250301",
    ]
    invalid += ['"2025-03-01 soon"', '"2025-03-01Tomorrow"']
    expected = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert decode_field_values(spark, "order_date", expected) == expected


def test_string_field_decodes_non_string_values_as_json_text(spark):
    expected = {"12": "12", "true": "true", "[1,2]": "[1,2]", r'"é "': "é ", '""': ""}
    assert decode_field_values(spark, "order_id", expected) == expected


def test_string_field_preserves_numeric_literals_verbatim(spark):
    literals = [
        "1.50",
        "1.5",
        "1e3",
        "-0",
        "12345678901234567890.1",
        "12345678901234567890.2",
    ]
    literals += ['{"order_id":1.50,"b":["2.50",-1E+2]}']
    assert decode_field_values(spark, "order_id", literals) == {
        text: text for text in literals
    }
    assert decode_field_values(spark, "order_id", [r'"a\":1.50,\\"']) == {
        r'"a\":1.50,\\"': 'a":1.50,\\'
    }


def test_price_preserves_negative_zero_and_duplicate_key_object_nulls_only_its_field(
    spark,
):
    decoded = decode_field_values(spark, "price", ["-0.0", '{"a":1,"a":2}'])
    assert repr([*decoded.values()]) == "[-0.0, None]"
    payload = '{"price":{"a":1,"a":2},"order_date":"2025-03-01 soon"}'
    profile_df = profile_fields(records(spark, payload))
    assert values(profile_df, "field_name", "lost_values") == [
        ("order_date", 1),
        ("price", 1),
    ]


def test_non_standard_json_numbers_invalidate_message(spark):
    numbers = ["NaN", "Infinity", "-Infinity", "+INF", "01", "1.", "+1", "{1:2}"]
    fields = ["price", "order_id", "unknown"]
    payloads = [
        f'{{"user_id":"A","{field}":{number}}}'
        for field in fields
        for number in numbers
    ]
    assert set(
        values(decode_and_validate(records(spark, *payloads)), "user_id", "reason")
    ) == {(None, "not_object")}
    assert profile_fields(records(spark, *payloads)).isEmpty()


def test_decodes_large_message_with_many_numbers_and_escapes(spark):
    payload = {
        "other": list(range(50_000)),
        "product_name": '"\\' * 50_000,
        "quantity": 3,
    }
    actual = values(decode(records(spark, payload)), "product_name", "quantity")
    assert actual == [(payload["product_name"], 3)]


def test_keys_match_exactly_and_duplicates_use_last_value(spark):
    messages_df = records(
        spark,
        '{"ORDER_ID":"A","nested":{"order_id":"A"},"price":1}',
        r'{"order_id":"A","order_id":"B","price":1,"price":"mistyped"}',
    )
    assert values(decode(messages_df), "order_id", "price") == [
        ("B", None),
        (None, 1.0),
    ]


def test_validation_reports_reason_for_missing_order_id(spark):
    payloads = [None, " \t\n", "ping", '{"order_id":null}', '{"order_id":""}']
    validated_df = decode_and_validate(records(spark, *payloads))
    assert values(validated_df, "msg_offset", "reason", "raw_text") == [
        (0, "empty", None),
        (1, "empty", " \t\n"),
        (2, "not_object", "ping"),
        (3, "no_order_id", '{"order_id":null}'),
        (4, None, None),
    ]


def test_profile_counts_duplicate_key_once_using_last_value(spark):
    messages_df = records(
        spark, '{"price":1,"price":"2","note":"x"}', '{"price":null}', "ping"
    )
    profile_df = profile_fields(messages_df)
    assert values(profile_df, *profile_df.columns) == [
        ("note", False, 1, 0, 1),
        ("price", True, 2, 1, 1),
    ]
