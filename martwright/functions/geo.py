"""Geospatial helpers. Latitudes and longitudes are in degrees."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    when,
)

from martwright.functions import ColumnOrName, to_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return true where both coordinates are non-null and in range."""
    return to_column(lat).between(-90, 90) & to_column(lon).between(-180, 180)


def nullify_invalid_coordinates(
    lat: str = "lat", lon: str = "lon"
) -> dict[str, Column]:
    """Return the coordinate columns keyed by name, with both set to null if either is invalid."""
    return {name: when(is_valid_coordinate(lat, lon), col(name)) for name in (lat, lon)}


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(to_column(lat2) - to_column(lat1)) / 2)
    sin_half_dlon = sin(radians(to_column(lon2) - to_column(lon1)) / 2)
    cos_product = cos(radians(lat1)) * cos(radians(lat2))
    return chord_to_km(
        2 * sqrt(F.abs(sin_half_dlat**2 + cos_product * sin_half_dlon**2))
    )


def to_unit_vector(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Convert a point to ``x``, ``y`` and ``z``, which avoids pole and antimeridian edge cases."""
    phi, lam = radians(lat), radians(lon)
    return {"x": cos(phi) * cos(lam), "y": cos(phi) * sin(lam), "z": sin(phi)}


def vector_to_lat_lon(
    x: ColumnOrName, y: ColumnOrName, z: ColumnOrName
) -> dict[str, Column]:
    """Convert a vector of any magnitude to ``lat`` and ``lon``."""
    return {"lat": degrees(atan2(z, hypot(x, y))), "lon": degrees(atan2(y, x))}


def chord_distance(
    left: Sequence[ColumnOrName], right: Sequence[ColumnOrName]
) -> Column:
    """Return the Euclidean distance, which sorts like great-circle distance but is cheaper."""
    dx, dy, dz = (to_column(a) - to_column(b) for a, b in zip(left, right, strict=True))
    return sqrt(dx**2 + dy**2 + dz**2)


def chord_to_km(length: Column) -> Column:
    """Convert a unit-sphere chord to arc length in km. Rounding can push a chord past 2."""
    return 2 * EARTH_RADIUS_KM * nanvl(asin(length / 2), lit(math.pi / 2))


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
