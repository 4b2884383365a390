"""Poll the live data service for each listed location and publish the responses."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.schemas import LOCATION_SCHEMA, MESSAGE_SCHEMA
from plumeline.sources.stores import Store
from plumeline.sources.topics import open_topic

# A service takes a city, state and country and returns the response body.
Service = Callable[[str, str, str], bytes]

SERVICE_URL_SETTING = "spark.plumeline.service.url"
# Spark redacts the values of config keys with this suffix from its logs.
SERVICE_ACCESS_KEY_SETTING = "spark.plumeline.service.access.key"

REQUESTS_PER_MINUTE = 4.0

# Schema of polled messages in a file-based topic. Kafka stores only the payloads.
RESPONSE_MESSAGE_SCHEMA = StructType(list(MESSAGE_SCHEMA)).add("location_id", "long")

# Flush responses at least this often so that a slow poll doesn't publish stale readings.
_FLUSH_SECONDS = 1.0


@dataclass(frozen=True)
class HttpService:
    """An HTTP client that sends the location and access key as GET query parameters."""

    url: str
    access_key: str | None = field(default=None, repr=False)
    timeout_seconds: float = 30.0

    @classmethod
    def configured(cls, spark: SparkSession) -> "HttpService":
        url = spark.conf.get(SERVICE_URL_SETTING, None)
        if not url:
            raise ValueError(
                f"set {SERVICE_URL_SETTING} to the address of the live data service"
            )
        return cls(url, spark.conf.get(SERVICE_ACCESS_KEY_SETTING, None))

    def __call__(self, city: str, state: str, country: str) -> bytes:
        """Return the response body, even on HTTP errors. Network failures return an error body."""
        query = {"city": city, "state": state, "country": country}
        if self.access_key:
            query["key"] = self.access_key
        try:
            with urlopen(
                f"{self.url}?{urlencode(query)}", timeout=self.timeout_seconds
            ) as resp:
                return resp.read()
        except HTTPError as error:
            return error.read()
        except (OSError, HTTPException):
            return json.dumps(
                {"status": "fail", "data": {"message": "unreachable"}}
            ).encode()


def fetch_responses(
    locations: DataFrame,
    service: Service,
    requests_per_minute: float = REQUESTS_PER_MINUTE,
    connections: int = 1,
) -> DataFrame:
    """Return one message per location, with its `location_id` and the raw response as payload.

    Locations are partitioned across `connections` tasks, which split the rate limit equally. Every
    evaluation of the result resends the requests, so publish or store it once. A message ID is its
    arrival time in nanoseconds, rounded to a value reserved for its connection, so later polls
    never reuse it.
    """
    if requests_per_minute <= 0 or connections < 1:
        raise ValueError(
            "the request rate and the number of connections must be positive"
        )
    fetch = partial(_fetch_rate_limited, service, 60 / requests_per_minute, connections)
    return (
        locations.select(*LOCATION_SCHEMA.names)
        .repartition(connections, "location_id")
        .mapInArrow(fetch, "message_id bigint, payload binary, location_id bigint")
        .withColumn("received_at", F.timestamp_micros(F.expr("message_id div 1000")))
    )


def poll_service(
    spark: SparkSession,
    locations: str,
    topic: str,
    requests_per_minute: float = REQUESTS_PER_MINUTE,
    connections: int = 1,
    service: Service | None = None,
) -> None:
    """Poll each stored location once and publish every response, including errors."""
    df = Store.at(locations).read_input(spark, LOCATION_SCHEMA)
    service = service or HttpService.configured(spark)
    open_topic(topic).publish(
        fetch_responses(df, service, requests_per_minute, connections)
    )


def _fetch_rate_limited(
    service: Service,
    spacing: float,
    connections: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch responses in slots `spacing` seconds apart, shared round-robin across connections."""
    schema = pa.schema(
        {"message_id": pa.int64(), "payload": pa.binary(), "location_id": pa.int64()}
    )
    message_id = partition_id = TaskContext.get().partitionId()
    next_request_at = time.monotonic() + spacing * partition_id
    responses, last_flush_at = [], next_request_at
    for location in (row for batch in batches for row in batch.to_pylist()):
        time.sleep(max(next_request_at - time.monotonic(), 0))
        next_request_at = time.monotonic() + spacing * connections
        payload = service(location["city"], location["state"], location["country"])
        message_id += max((time.time_ns() - message_id) // connections, 1) * connections
        responses.append({**location, "message_id": message_id, "payload": payload})
        if next_request_at - last_flush_at >= _FLUSH_SECONDS:
            yield pa.RecordBatch.from_pylist(responses, schema)
            responses, last_flush_at = [], next_request_at
    if responses:
        yield pa.RecordBatch.from_pylist(responses, schema)
