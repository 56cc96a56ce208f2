"""Geospatial column expressions.

Distances are computed between unit vectors to avoid edge cases at the antimeridian and the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    radians,
    sin,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from placebook.functions.numbers import NUMBER_PATTERN, finite_or_null
from placebook.functions.text import match_group

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# A well-known text (WKT) point: longitude, then latitude.
_POINT_PATTERN = rf"(?i:point)\s*+\(\s*+({NUMBER_PATTERN}\s++{NUMBER_PATTERN})\s*+\)"


def parse_point(text: Column | str) -> Column:
    """Parse `Point(lon lat)` into a latitude/longitude struct, or null. Ranges are not checked."""

    def to_point(coordinates: Column) -> Column:
        longitude = finite_or_null(coordinates[0])
        latitude = finite_or_null(coordinates[1])
        point = struct(latitude.alias("latitude"), longitude.alias("longitude"))
        return when(latitude.isNotNull() & longitude.isNotNull(), point)

    coordinates = split(match_group(text, _POINT_PATTERN), r"\s+").cast("array<double>")
    return transform(array(coordinates), to_point)[0]


def has_valid_coordinates(point: Column) -> Column:
    return (F.abs(point.latitude) <= 90) & (F.abs(point.longitude) <= 180)


def is_null_island(point: Column) -> Column:
    """Check whether `point` is (0, 0), a common placeholder for an unknown location."""
    return (point.latitude == 0) & (point.longitude == 0)


def swap_axes(point: Column) -> Column:
    return struct(point.longitude.alias("latitude"), point.latitude.alias("longitude"))


def unit_vector(point: Column) -> Column:
    """Convert `point` to an Earth-centred unit vector, as a struct of x, y and z."""
    latitude = radians(point.latitude)
    longitude = radians(point.longitude)
    return struct(
        (cos(latitude) * cos(longitude)).alias("x"),
        (cos(latitude) * sin(longitude)).alias("y"),
        sin(latitude).alias("z"),
    )


def norm(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x * x + y * y + z * z)


def chord(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between unit vectors, monotonic in great-circle distance."""
    return norm(*(left[axis] - right[axis] for axis in AXES))


def chord_to_km(length: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * asin(when(length > 2, 1.0).otherwise(length / 2))


def km_to_chord(distance_km: float) -> float:
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
