"""Geospatial helpers for coordinates, distances and compass directions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def cartesian_km(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y`, `z`, avoiding edge cases at the poles and antimeridian."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    angle = min(great_circle_km / EARTH_RADIUS_KM, math.pi)
    return 2 * EARTH_RADIUS_KM * math.sin(angle / 2)


def compass_point(degrees: Column) -> Column:
    """Map a bearing from 0 to 360 degrees to the nearest of the eight compass points."""
    index = F.pmod(F.floor((degrees + 22.5) / 45), F.lit(len(COMPASS_POINTS))).cast(
        "int"
    )
    return F.get(F.lit(list(COMPASS_POINTS)), index)
