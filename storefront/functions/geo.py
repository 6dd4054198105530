"""Distances on a sphere of the Earth's mean radius."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), across + along)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point on a sphere of radius 1 around the origin. The chord between two points grows with their distance."""
    lat, lon = F.radians(lat), F.radians(lon)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
