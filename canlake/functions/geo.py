"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the distance in metres between two points in degrees, using haversine for short-range accuracy."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    clamped = F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamped))
