"""Tests for the poller, using stubs for the service and the HTTP call."""

import io
import json
from itertools import pairwise
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest

from plumeline.schemas import LOCATION_SCHEMA
from plumeline.sources import poller
from plumeline.sources.topics import FolderTopic, format_messages_as_text
from plumeline.streaming.feed import start_quarantining_cleaner
from plumeline.streaming.running import await_all
from tests.builders import add_parquet_file, make_df
from tests.compare import assert_same_rows

# Dummy service URL and access key.
SETTINGS = {
    poller.SERVICE_URL_SETTING: "https://air.example/city",
    poller.SERVICE_ACCESS_KEY_SETTING: "made-up",
}


def make_locations(cities):
    return [
        {"location_id": location_id, "city": city, "state": "S", "country": "X"}
        for location_id, city in enumerate(cities)
    ]


def test_polls_every_location_and_publishes_every_response(spark, tmp_path):
    def stub_service(city, state, country):
        return b"<html>busy" if city == "Down" else f"{city}|{state}|{country}".encode()

    locations_path = add_parquet_file(
        tmp_path / "places", make_locations(["Peña", "Down", "Peña"]), LOCATION_SCHEMA
    )
    topic = str(tmp_path / "topic")
    poller.poll_service(
        spark, locations_path, topic, 60_000, connections=4, service=stub_service
    )
    assert_same_rows(
        format_messages_as_text(
            FolderTopic(topic).read(spark, poller.RESPONSE_MESSAGE_SCHEMA),
            "location_id",
        ),
        [(0, None, "Peña|S|X"), (1, None, "<html>busy"), (2, None, "Peña|S|X")],
    )


def test_message_ids_are_unique_across_polls(spark, tmp_path):
    def stub_service(city, state, country):
        response = {"data": {"current": {"pollution": {"ts": "2025-07-01T10:00:00Z"}}}}
        return json.dumps(response).encode() if city < "5" else b"<html>busy"

    locations_path = add_parquet_file(
        tmp_path / "places", make_locations(map(str, range(10))), LOCATION_SCHEMA
    )
    topic, clean_path, quarantine_path, checkpoint_path = (
        str(tmp_path / name) for name in "abcd"
    )
    for connections in (3, 4):
        poller.poll_service(
            spark, locations_path, topic, 600_000, connections, stub_service
        )
    await_all(
        start_quarantining_cleaner(
            spark, topic, clean_path, quarantine_path, checkpoint_path
        ).values()
    )
    ids = [
        row.message_id
        for path in (clean_path, quarantine_path)
        for row in spark.read.parquet(path).collect()
    ]
    assert len(ids) == len(set(ids)) == 20


@pytest.mark.parametrize("connections", [1, 3])
def test_rate_limit_applies_across_all_connections(spark, connections):
    locations_df = make_df(spark, make_locations(map(str, range(30))), LOCATION_SCHEMA)
    responses_df = poller.fetch_responses(
        locations_df, lambda *_: b"{}", 1200, connections
    )
    timestamps = sorted(row.received_at.timestamp() for row in responses_df.collect())
    assert len(timestamps) == 30
    assert (
        min(b - a for a, b in pairwise(timestamps[:: 2 * connections]))
        >= connections / 20
    )
    assert timestamps[-1] - timestamps[0] >= 0.95 * (30 - connections) / 20


def test_request_includes_location_and_configured_access_key(
    spark, configure, monkeypatch
):
    configure(SETTINGS)
    monkeypatch.setattr(
        poller, "urlopen", lambda url, timeout: io.BytesIO(url.encode())
    )
    service = poller.HttpService.configured(spark)
    request_url = urlsplit(service("A & B", "Süd", "X").decode())
    assert request_url.netloc + request_url.path == "air.example/city"
    assert parse_qs(request_url.query) == {
        "city": ["A & B"],
        "state": ["Süd"],
        "country": ["X"],
        "key": ["made-up"],
    }
    assert "made-up" not in repr(service)


def test_configured_service_is_called_from_executors(spark, configure, tmp_path):
    # A data URL returns its own content, so no server is needed.
    configure({**SETTINGS, poller.SERVICE_URL_SETTING: "data:,"})
    topic = str(tmp_path / "topic")
    poller.poll_service(
        spark,
        add_parquet_file(tmp_path / "places", make_locations(["A"]), LOCATION_SCHEMA),
        topic,
    )
    responses_df = FolderTopic(topic).read(spark).select("payload")
    assert_same_rows(responses_df, [(b"?city=A&state=S&country=X&key=made-up",)])


def test_failed_requests_return_error_responses(monkeypatch):
    def get_error_response(error):
        def failing_urlopen(url, timeout):
            raise error

        monkeypatch.setattr(poller, "urlopen", failing_urlopen)
        return poller.HttpService("https://air.example")("A", "S", "X")

    assert (
        get_error_response(HTTPError("", 429, "", {}, io.BytesIO(b"quota"))) == b"quota"
    )
    for error in (URLError("no route"), TimeoutError()):
        assert json.loads(get_error_response(error))["status"] == "fail"


def test_service_url_must_be_configured(spark):
    with pytest.raises(ValueError, match=poller.SERVICE_URL_SETTING):
        poller.HttpService.configured(spark)
