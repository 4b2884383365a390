"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import json
import math

import pytest

from plumeline.operators.records import DEFAULT_TIME_ZONE_SETTING
from plumeline.schemas import FEED_RECORD_SCHEMA, MESSAGE_SCHEMA, OBSERVATION_SCHEMA
from plumeline.streaming import codec
from tests.builders import at, make_message_rows, make_df
from tests.compare import assert_same_rows, assert_same_table, collect_rows

RESPONSE_JSON = json.dumps(
    {
        "status": "success",
        "data": {
            "city": 'Peña "Alta"',
            "state": "12",
            "outlook": [{"aqius": 1}, [None]],
            "current": {
                "pollution": {
                    "ts": "2025-07-01T09:00:00.000+02:00",
                    "aqius": 48,
                    "mainus": "p2",
                },
                "weather": {"tp": -1, "pr": 1016, "hu": 91, "ws": 3, "wd": 0},
            },
        },
    }
)
FLATTENED_RESPONSE = ('Peña "Alta"', "12", at(7), 48, "p2", -1, 1016, 91, 3.0, 0)


def messages(spark, payloads):
    return make_df(spark, make_message_rows(payloads), MESSAGE_SCHEMA).repartition(1)


@pytest.mark.parametrize(
    "valid, wrong, field",
    [
        ("48", '"48"', "aqi"),
        ("48", "4800000000", "aqi"),
        ("1016", "1016.5", "air_pressure"),
        ('"ws": 3', '"ws": "NaN"', "wind_speed"),
        ('"12"', "12", "state"),
        ('"p2"', '{"aqius": 1}', "pollutant"),
        ('"2025-07-01T09:00:00.000+02:00"', "1751353200", "timestamp"),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, valid, wrong, field):
    expected = tuple(
        None if name == field else v
        for name, v in zip(FEED_RECORD_SCHEMA.names, FLATTENED_RESPONSE)
    )
    records_df = codec.flatten_responses(
        messages(spark, [RESPONSE_JSON, RESPONSE_JSON.replace(valid, wrong)]), ()
    )
    assert_same_rows(records_df, [FLATTENED_RESPONSE, expected])


def test_payload_is_unreadable_iff_not_a_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    offsets = range(len(RESPONSE_JSON) + 1)
    mutated_payloads = [
        *(RESPONSE_JSON[:end] for end in offsets),
        *(RESPONSE_JSON[start:] for start in offsets),
        *(
            RESPONSE_JSON + suffix
            for suffix in (
                ',"more":1',
                ",2",
                ",null",
                f",{RESPONSE_JSON}",
                RESPONSE_JSON,
                " \r\n",
            )
        ),
        *(RESPONSE_JSON[:i] + RESPONSE_JSON[i + 1 :] for i in offsets),
        *(
            RESPONSE_JSON[:i] + char + RESPONSE_JSON[i:]
            for i in offsets
            for char in '{}[],:"\\x\n0'
        ),
    ]
    unreadable_df = codec.find_invalid_responses(
        messages(spark, mutated_payloads)
    ).filter("verdict = 'unreadable'")
    unreadable_payloads = {
        mutated_payloads[row.message_id] for row in unreadable_df.collect()
    }
    assert unreadable_payloads == {
        text for text in mutated_payloads if not is_json_object(text)
    }


def test_payload_cannot_escape_json_wrapper(spark):
    payloads = [
        '{"aqi":50}],"x":[1',
        '{"aqi":51}],"_closed":true} junk',
        '{"aqi":52},{}]} junk',
        '1],"objects":[{"aqi":53}',
    ]
    messages_df = messages(spark, payloads)
    assert_same_rows(codec.from_messages(messages_df, fields=["aqi"]), [(None,)] * 4)
    assert_same_rows(
        codec.find_invalid_responses(messages_df).select("verdict"),
        [("unreadable",)] * 4,
    )


def test_duplicate_keys_use_last_value_without_affecting_other_fields(spark):
    cases = {
        '{"aqi":56,"humidity":"x","u":1,"u":2}': (None, 56),
        '{"city":"29","u":1,"u":2}': ("29", None),
        '{"u":"\\"","city":29,"u":2,"aqi":1}': (None, 1),
        '{"city":29,"c\\u0069ty":"[30]"}': ("[30]", None),
    }
    decoded_df = codec.from_messages(messages(spark, cases), fields=["city", "aqi"])
    assert collect_rows(decoded_df) == list(cases.values())


@pytest.mark.parametrize("zone, local", [(None, None), ("Europe/Berlin", at(8))])
def test_parses_iso_8601_timestamp_variants(spark, configure, zone, local):
    configure({DEFAULT_TIME_ZONE_SETTING: zone} if zone else {})
    cases = {
        "20250701T100000Z": at(10),
        "2025-07-01T10:00:00,5Z": at(10, micros=500_000),
        "20250701T1230+0230": at(10),
        "2025-07-01T09-01": at(10),
        "2025-07-01T10:00:00": local,
        "20250231T100000Z": None,
    }
    messages_df = messages(spark, [json.dumps({"timestamp": text}) for text in cases])
    assert collect_rows(codec.from_messages(messages_df, fields=["timestamp"])) == [
        *zip(cases.values())
    ]


def test_classifies_invalid_responses(spark):
    cases = {
        None: ("unreadable", None),
        RESPONSE_JSON.encode().replace(b"Alta", b"\xff"): ("unreadable", None),
        '{"status": "fail", "data": {"message": "bus\\u00fd"}}': ("api_error", "busý"),
        '{"status": "Success"}': ("api_error", None),
        "{}": ("api_error", None),
        '{"status": "success", "data": {"message": "fine"}}': ("no_timestamp", None),
    }
    messages_df = messages(spark, [*cases, RESPONSE_JSON.replace("success", "fail")])
    invalid_df = codec.find_invalid_responses(messages_df).select(
        "message_id", "verdict", "error_message"
    )
    assert_same_rows(
        invalid_df, [(n, *verdict) for n, verdict in enumerate(cases.values())]
    )
    assert_same_rows(
        codec.parse_valid_responses(messages_df).drop(*codec.ENVELOPE_COLUMNS),
        [FLATTENED_RESPONSE],
    )


def test_encoded_messages_are_compact_and_omit_nulls(spark, configure):
    configure({"spark.sql.jsonGenerator.ignoreNullFields": False})
    cases = [
        ({}, "{}"),
        ({"aqi": 5, "city": 'ñ/"\\\n😀'}, '{"city":"ñ/\\"\\\\\\n😀","aqi":5}'),
        (
            {"observed_at": at(9, 5, micros=1999)},
            '{"timestamp":"2025-07-01T09:05:00.001Z"}',
        ),
        ({"wind_speed": 3.0}, '{"wind_speed":3.0}'),
        ({"wind_speed": 0.1 + 0.2}, '{"wind_speed":0.30000000000000004}'),
        ({"wind_speed": 0.0}, '{"wind_speed":0.0}'),
        ({"wind_speed": -1.25e-4}, '{"wind_speed":-0.000125}'),
        ({"wind_speed": 1e-5 / 3}, '{"wind_speed":0.0000033333333333333337}'),
        (
            {"wind_speed": 1e7, "wind_direction": 1},
            '{"wind_speed":10000000.0,"wind_direction":1}',
        ),
        ({"wind_speed": math.nan}, '{"wind_speed":"NaN"}'),
        ({"wind_speed": -math.inf}, '{"wind_speed":"-Infinity"}'),
    ]
    encoded_df = codec.observations_to_messages(
        make_df(spark, [row for row, _ in cases], OBSERVATION_SCHEMA)
    )
    assert [row[-1].decode() for row in collect_rows(encoded_df)] == [
        text for _, text in cases
    ]


def test_clean_topic_round_trip_is_lossless(spark):
    responses_df = messages(
        spark, [RESPONSE_JSON, RESPONSE_JSON.replace(".000+", ".000123+"), "broken"]
    )
    records_df = codec.flatten_responses(responses_df)
    assert_same_table(
        codec.from_messages(codec.to_messages(records_df), codec.ENVELOPE_COLUMNS),
        records_df,
    )
