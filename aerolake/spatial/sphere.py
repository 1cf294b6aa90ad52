"""Cartesian ``x, y, z`` coordinates on the unit sphere, which avoid special cases at the poles and the antimeridian."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")
POSITION_COLUMNS = ("longitude", "latitude")


def with_xyz(df: DataFrame) -> DataFrame:
    """Add ``x, y, z`` columns. Equivalent positions, such as longitudes 180 and -180, map to the same point."""
    longitude_rad = "radians(if(longitude = 180, -180, longitude))"
    radius = _ring_radius("latitude")
    xyz_exprs = (
        f"{radius} * cos({longitude_rad}) AS x",
        f"{radius} * sin({longitude_rad}) AS y",
        "sin(radians(latitude)) AS z",
    )
    return df.selectExpr("*", *xyz_exprs)


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_chord(left_prefix: str = "", right_prefix: str = "other_") -> Column:
    """Return the squared Euclidean distance between two points, identified by their column prefixes."""
    squares = (
        f"({left_prefix}{axis} - {right_prefix}{axis}) * ({left_prefix}{axis} - {right_prefix}{axis})"
        for axis in AXES
    )
    return expr(" + ".join(squares))


def is_within(
    chord: float, left_prefix: str = "", right_prefix: str = "other_"
) -> Column:
    """Check whether two points, identified by their column prefixes, are at most ``chord`` apart."""
    return squared_chord(left_prefix, right_prefix) <= chord * chord


def distance_km() -> Column:
    """Return the great-circle (haversine) distance between a row's position and its ``other_`` position."""
    longitude_diff = "abs(longitude - other_longitude)"
    longitude_term = (
        f"pow(sin(radians(least({longitude_diff}, 360 - {longitude_diff})) / 2), 2)"
    )
    latitude_term = "pow(sin(radians(latitude - other_latitude) / 2), 2)"
    haversine = f"{latitude_term} + {_ring_radius('latitude')} * {_ring_radius('other_latitude')} * {longitude_term}"
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def cube_indexes(side: float) -> list[Column]:
    """Return a point's ``cube_x``, ``cube_y`` and ``cube_z`` indices in a cubic grid with the given side length."""
    return [expr(f"floor({axis} / {side}D) AS cube_{axis}") for axis in AXES]


def clique_side(chord: float) -> float:
    """Return a side length such that any two points in one cube are within ``chord``, allowing for rounding error."""
    return chord / math.sqrt(3) * (1 - 1e-9)


def _ring_radius(latitude: str) -> str:
    return f"if(abs({latitude}) = 90, 0, cos(radians({latitude})))"
