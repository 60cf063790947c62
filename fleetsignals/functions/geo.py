"""Geospatial expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_usable_fix(gps_fix: Column) -> Column:
    """Return whether ``lat`` and ``lon`` are in range and not (0, 0), which a receiver reports when it has no fix."""
    lat, lon = gps_fix["lat"], gps_fix["lon"]
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two ``lat``/``lon`` structs; exactly 0 for identical points."""
    sin_half_dlat = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def cartesian_m(gps_fix: Column) -> tuple[Column, Column, Column]:
    """Convert a GPS fix to Earth-centred (x, y, z) in metres, avoiding grid edge cases at the antimeridian and poles."""
    lat = F.radians(gps_fix["lat"])
    lon = F.radians(gps_fix["lon"])
    xy_radius = EARTH_RADIUS_M * F.cos(lat)
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_M * F.sin(lat)
