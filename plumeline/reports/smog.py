"""Spatial clustering of cities that had polluted air on the same day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.columns import all_not_null
from plumeline.functions.geo import cartesian_km, chord_km
from plumeline.functions.times import utc_date
from plumeline.operators.proximity import with_clusters
from plumeline.operators.records import flatten_json
from plumeline.operators.relational import join_summary
from plumeline.schemas import CITY_KEY, SERVICE_RESPONSE_SCHEMA
from plumeline.streaming.codec import RESPONSE_FIELD_PATHS


def find_polluted_cities(messages: DataFrame, threshold: int) -> DataFrame:
    """Return cities whose AQI exceeded `threshold` per UTC date, with their latest coordinates."""
    field_paths = {
        name: RESPONSE_FIELD_PATHS[name] for name in (*CITY_KEY, "timestamp", "aqi")
    }
    responses_df = flatten_json(
        messages,
        SERVICE_RESPONSE_SCHEMA,
        {**field_paths, "position": "data.location.coordinates"},
        ["message_id"],
    )
    longitude = F.get("position", 0)
    latitude = F.get("position", 1)
    has_valid_position = (
        (F.size("position") == 2)
        & longitude.between(-180, 180)
        & latitude.between(-90, 90)
    )
    return (
        responses_df.filter(
            all_not_null(*CITY_KEY, "timestamp")
            & (F.col("aqi") > threshold)
            & has_valid_position
        )
        .groupBy(utc_date("timestamp").alias("observed_on"), *CITY_KEY)
        .agg(
            F.max("aqi").alias("max_aqi"),
            F.max_by(longitude, "message_id").alias("longitude"),
            F.max_by(latitude, "message_id").alias("latitude"),
        )
    )


def smog_regions(
    messages: DataFrame, threshold: int = 50, reach_km: float = 50.0
) -> DataFrame:
    """Assign each polluted city to a region for each day.

    A region is a connected component of the graph linking cities at most `reach_km` apart. It is
    named after its first city, ordered by state and name.
    """
    cities_df = find_polluted_cities(messages, threshold).withColumns(
        cartesian_km(F.col("longitude"), F.col("latitude"))
    )
    clustered_df = with_clusters(cities_df, ["observed_on"], chord_km(reach_km))
    first_city = F.min(F.struct(*CITY_KEY))
    regions_df = clustered_df.groupBy("component").agg(
        first_city["state"].alias("region_state"),
        first_city["city"].alias("region_city"),
        F.count("*").alias("region_cities"),
    )
    return join_summary(clustered_df, regions_df, ["component"]).select(
        "observed_on",
        *CITY_KEY,
        "max_aqi",
        "region_state",
        "region_city",
        "region_cities"
    )
