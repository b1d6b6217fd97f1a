"""Geospatial points, bounding boxes and great-circle calculations. Coordinates are in degrees; nulls propagate."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    col,
    cos,
    degrees,
    lit,
    radians,
    sin,
    sqrt,
)

from kerbside.functions.numeric import clip

EARTH_RADIUS_KM = 6371.0


class Point(NamedTuple):
    latitude: Column
    longitude: Column

    @classmethod
    def named(cls, prefix: str) -> "Point":
        """Create a point from the ``<prefix>_latitude`` and ``<prefix>_longitude`` columns."""
        return cls(col(f"{prefix}_latitude"), col(f"{prefix}_longitude"))

    @classmethod
    def of(cls, struct_col: Column) -> "Point":
        """Create a point from the ``latitude`` and ``longitude`` fields of a struct."""
        return cls(struct_col["latitude"], struct_col["longitude"])

    def is_known(self) -> Column:
        return self.latitude.isNotNull() & self.longitude.isNotNull()


class BoundingBox(NamedTuple):
    south: float
    north: float
    west: float
    east: float

    def contains(self, point: Point) -> Column:
        return point.latitude.between(self.south, self.north) & point.longitude.between(
            self.west, self.east
        )


class CoordinateTolerance(NamedTuple):
    """Maximum difference per axis, in degrees, for two points to be treated as the same location."""

    latitude: float
    longitude: float

    def covers(self, a: Point, b: Point) -> Column:
        """Check whether the points are within the tolerance (inclusive); false if any coordinate is null."""
        latitude_matches = F.abs(a.latitude - b.latitude) <= self.latitude
        longitude_matches = F.abs(a.longitude - b.longitude) <= self.longitude
        return coalesce(latitude_matches & longitude_matches, lit(False))


def haversine_km(a: Point, b: Point) -> Column:
    """Return the great-circle distance in kilometres."""
    sin_half_dlat = sin(radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = sin(radians(b.longitude - a.longitude) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clip(haversine, 0.0, 1.0)))


def bearing(origin: Point, target: Point) -> Column:
    """Return the initial bearing in degrees clockwise from north, in [0, 360); 0 for identical points."""
    origin_lat = radians(origin.latitude)
    target_lat = radians(target.latitude)
    dlon = radians(target.longitude - origin.longitude)
    east = sin(dlon) * cos(target_lat)
    north = cos(origin_lat) * sin(target_lat) - sin(origin_lat) * cos(target_lat) * cos(
        dlon
    )
    return (degrees(atan2(east, north)) + 360) % 360


def cartesian_km(point: Point) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which are continuous across the antimeridian and the poles."""
    latitude = radians(point.latitude)
    longitude = radians(point.longitude)
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return (
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )


def chord_km(arc_km: Column) -> Column:
    """Convert a great-circle distance to the chord length, the straight-line distance through the Earth."""
    return 2 * EARTH_RADIUS_KM * sin(clip(arc_km / EARTH_RADIUS_KM, 0.0, math.pi) / 2)
