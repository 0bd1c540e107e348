"""Tests for the wire format of streaming requests. The corrupt messages are synthetic."""

import json
import math

from ridecast.operators import forms
from ridecast.operators.messages import JSON_KEYS, decode_inputs
from ridecast.plans.scoring import encode_form_messages
from ridecast.schemas import REQUEST_INPUTS
from ridecast.sources.tables import read_table
from tests.odd_rows import make_message_value
from tests.support import (
    DEFAULT_INPUTS,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_records,
)

VALID_MESSAGE = make_message_value()


def assert_decoded(spark, expected: dict[bytes | None, dict]) -> None:
    messages_df = make_df(
        spark, {"value": "binary"}, [{"value": value} for value in expected]
    )
    assert_same_rows(
        (row.values() for row in collect_records(decode_inputs(messages_df))),
        (
            (value, *map(inputs.get, REQUEST_INPUTS))
            for value, inputs in expected.items()
        ),
    )


def test_payload_other_than_single_json_object_decodes_to_nulls(spark):
    values = [
        None,
        b"null",
        b"42",
        b"[" + VALID_MESSAGE + b"]",
        VALID_MESSAGE + b" x",
        VALID_MESSAGE + VALID_MESSAGE,
        VALID_MESSAGE + b"," + VALID_MESSAGE,
        VALID_MESSAGE + b"]",
        VALID_MESSAGE + b",{}] {}",
        VALID_MESSAGE.replace(b'"', b"'"),
        VALID_MESSAGE.replace(b"North", b"N\xffrth"),
        *(VALID_MESSAGE[:length] for length in range(len(VALID_MESSAGE))),
    ]
    assert_decoded(spark, {value: {} for value in values})


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        ("month", value) for value in ("1", 1.0, False, 2**31, [1], {"a": 1}, "", None)
    ]
    invalid_fields += [
        ("trip_distance", value) for value in ("4.5", True, "nan", "+INF", [])
    ]
    assert_decoded(
        spark,
        {
            make_message_value(**{name: value}): DEFAULT_INPUTS | {name: None}
            for name, value in invalid_fields
        },
    )


def test_distance_accepts_any_number_and_borough_any_value(spark):
    cases = [
        ("trip_distance", 7, 7.0),
        ("trip_distance", math.nan, math.nan),
        ("trip_distance", "NaN", math.nan),
        ("trip_distance", math.inf, math.inf),
        ("trip_distance", "-Infinity", -math.inf),
        ("puborough", 42, "42"),
        ("puborough", {"a": 1}, '{"a":1}'),
        ("puborough", ' Île "}" \\ 🚕', ' Île "}" \\ 🚕'),
    ]
    assert_decoded(
        spark,
        {
            make_message_value(**{name: raw}): DEFAULT_INPUTS | {name: decoded}
            for name, raw, decoded in cases
        },
    )


def test_keys_are_top_level_case_sensitive_and_last_duplicate_wins(spark):
    expected = {
        b'{"puborough": "North", "MONTH": 1, "app": {"month": 2}}': {},
        b' {\n"\\u006donth" : 3 }\r\n': {"month": 3},
        b'{"month": 1, "month": 2}': {"month": 2},
        b'{"month": "x", "month": 2}': {"month": 2},
        b'{"month": 1, "month": "2", "is_holiday": 0}': {"is_holiday": 0},
    }
    assert_decoded(spark, expected)


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    decoded_df = decode_inputs(read_table(spark, sample_dir, "request_messages"))
    assert (
        get_physical_plan(decoded_df.dropna()).count("from_json")
        == get_physical_plan(decoded_df).count("from_json")
        == 2
    )


def test_published_messages_round_trip_to_cast_form_fields(spark, odd_dir):
    posts_df = read_table(spark, odd_dir, "form_posts").filter(
        "endpoint = '/predict_streaming'"
    )
    expected_df = forms.cast_form_fields(posts_df).select(
        "post_id", "received_at", *REQUEST_INPUTS
    )

    published_df = encode_form_messages(spark, odd_dir)

    assert_same_rows(
        published_df.drop("topic", "value").collect(), expected_df.collect()
    )
    for row in published_df.collect():
        payload = json.loads(row.value)
        assert row.topic == "duration_requests"
        assert list(payload) == list(JSON_KEYS.values())
        assert (payload["PUBorough"], payload["month"]) == (row.puborough, row.month)
