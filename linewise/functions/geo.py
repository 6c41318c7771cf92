"""Distances on a spherical Earth. A position is a struct of ``lat`` and ``lon`` in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius, and the train speed assumed for straight-line travel time estimates.
EARTH_RADIUS_M = 6_371_000
ASSUMED_SPEED_MPS = 10


def make_position(lat: Column, lon: Column) -> Column:
    """Build a position struct, or return null unless both coordinates are finite."""
    is_finite = (F.abs(lat) < math.inf) & (F.abs(lon) < math.inf)
    return F.when(is_finite, F.struct(lat.alias("lat"), lon.alias("lon")))


def haversine_distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two positions, or null if either is null."""
    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    hav_angle = _haversine(end["lat"] - start["lat"]) + cos_lat_product * _haversine(
        end["lon"] - start["lon"]
    )
    # Clamp to [0, 1]: floating-point error can push the value out of range, making a square root NaN.
    hav_angle = F.greatest(F.least(hav_angle, F.lit(1.0)), F.lit(0.0))
    central_angle = 2 * F.atan2(F.sqrt(hav_angle), F.sqrt(1 - hav_angle))
    return F.when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_M * central_angle)


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def straight_line_seconds(
    distance_m: Column, speed_mps: float = ASSUMED_SPEED_MPS
) -> Column:
    """Return the travel time in seconds at a constant speed, or 0 if the distance is null."""
    return F.coalesce(distance_m / speed_mps, F.lit(0.0))


def to_cartesian_m(position: Column) -> tuple[Column, Column, Column]:
    """Convert to Cartesian coordinates in metres, which are continuous at the antimeridian and the poles."""
    lat = F.radians(position["lat"])
    lon = F.radians(position["lon"])
    axis_distance_m = EARTH_RADIUS_M * F.cos(lat)
    return (
        axis_distance_m * F.cos(lon),
        axis_distance_m * F.sin(lon),
        EARTH_RADIUS_M * F.sin(lat),
    )
