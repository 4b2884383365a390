"""Parsing and serialization of API responses and feed records, for both batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.operators.records import encode_json, flatten_json
from plumeline.schemas import (
    FEED_RECORD_SCHEMA,
    OBSERVATION_SCHEMA,
    SERVICE_RESPONSE_SCHEMA,
)

ENVELOPE_COLUMNS = ("message_id", "received_at")

# Maps each feed record field to its JSON path in the API response.
RESPONSE_FIELD_PATHS = {
    "city": "data.city",
    "state": "data.state",
    "timestamp": "data.current.pollution.ts",
    "aqi": "data.current.pollution.aqius",
    "pollutant": "data.current.pollution.mainus",
    "temperature": "data.current.weather.tp",
    "air_pressure": "data.current.weather.pr",
    "humidity": "data.current.weather.hu",
    "wind_speed": "data.current.weather.ws",
    "wind_direction": "data.current.weather.wd",
}

QUARANTINE_SCHEMA = "message_id bigint, received_at timestamp, payload binary, verdict string, error_message string"


def flatten_responses(
    messages: DataFrame, keep: Sequence[str] = ENVELOPE_COLUMNS
) -> DataFrame:
    """Flatten API responses to feed records. Error or malformed responses yield all-null fields."""
    return flatten_json(messages, SERVICE_RESPONSE_SCHEMA, RESPONSE_FIELD_PATHS, keep)


def parse_valid_responses(messages: DataFrame) -> DataFrame:
    """Return feed records for responses that have an event time. Other fields may be null."""
    return flatten_responses(messages).filter(F.isnotnull("timestamp"))


def find_invalid_responses(messages: DataFrame) -> DataFrame:
    """Return raw responses rejected by `parse_valid_responses`, with the reason in `verdict`."""
    paths = {
        "timestamp": RESPONSE_FIELD_PATHS["timestamp"],
        "status": "status",
        "error": "data.message",
    }
    responses = flatten_json(
        messages,
        SERVICE_RESPONSE_SCHEMA,
        paths,
        [*ENVELOPE_COLUMNS, "payload"],
        "readable",
    )
    is_error = ~F.col("status").eqNullSafe("success")
    rejection_reason = (
        F.when(F.isnull("readable"), "unreadable")
        .when(is_error, "api_error")
        .otherwise("no_timestamp")
    )
    return responses.filter(F.isnull("timestamp")).select(
        *ENVELOPE_COLUMNS,
        "payload",
        rejection_reason.alias("verdict"),
        F.when(is_error, F.col("error")).alias("error_message"),
    )


def from_messages(
    messages: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = tuple(FEED_RECORD_SCHEMA.names),
) -> DataFrame:
    """Parse clean-topic messages into typed feed records, optionally limited to `fields`."""
    return flatten_json(
        messages, FEED_RECORD_SCHEMA, {name: name for name in fields}, keep
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Serialize feed records as clean-topic messages. An all-null record is encoded as `{}`."""
    return records.select(
        *ENVELOPE_COLUMNS, encode_json(FEED_RECORD_SCHEMA).alias("payload")
    )


def observations_from_messages(messages: DataFrame) -> DataFrame:
    return from_messages(messages, ENVELOPE_COLUMNS).toDF(*OBSERVATION_SCHEMA.names)


def observations_to_messages(observations: DataFrame) -> DataFrame:
    """Serialize stored observations as messages, truncating the event time to milliseconds."""
    micros = F.unix_micros("observed_at")
    records = observations.withColumns(
        {
            "message_id": F.col("observation_id"),
            "timestamp": F.timestamp_micros(micros - F.pmod(micros, 1000)),
        }
    )
    return to_messages(records)
