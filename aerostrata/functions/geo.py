"""Geospatial functions for a spherical Earth model.

A *point* is a struct of ``latitude`` and ``longitude`` in degrees. Spatial searches use a 3D
Cartesian grid, which needs no special handling for the poles or the antimeridian. Chord distance
never exceeds great-circle distance, so these searches have no false negatives.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    shiftleft,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def point(latitude: Column, longitude: Column) -> Column:
    """Build a point struct, normalizing longitude to zero at the poles."""
    longitude = when(F.abs(latitude) == 90, 0.0).otherwise(longitude)
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = sin(radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def position_km(location: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``."""
    latitude = radians(location["latitude"])
    longitude = radians(location["longitude"])
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def z_order(location: Column) -> Column:
    """Compute a point's Z-order (Morton) code. Points with similar codes are usually nearby."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return conv(F.bin(floor(fraction * (2**31 - 1))), 4, 10).try_cast("bigint")

    lat_bits = spread_bits((location["latitude"] + 90) / 180)
    lon_bits = spread_bits((location["longitude"] + 180) / 360)
    return shiftleft(lat_bits, 1).bitwiseOR(lon_bits)
