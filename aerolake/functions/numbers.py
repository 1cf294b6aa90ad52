"""Validation and bucketing of numeric values that may be null, NaN, infinite or out of range."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

LOWEST_ELEVATION, HIGHEST_ELEVATION = -500, 9000


def finite_or_null(value_col: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value_col) < math.inf, col(value_col))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def bucket_start(value_col: str, width: float) -> Column:
    """Round a value down to a multiple of ``width``, or return null if it is not finite.

    Uses modulo because ``floor`` returns a 64-bit integer, which overflows for large floats.
    """
    value = finite_or_null(value_col).cast("double")
    remainder = value % width
    return value - remainder - when(remainder < 0, width).otherwise(0)


def is_plausible_elevation(elevation_col: str) -> Column:
    """Check that an elevation in meters is within the plausible range for land. Returns null for null input."""
    return col(elevation_col).between(LOWEST_ELEVATION, HIGHEST_ELEVATION)


def has_usable_position() -> Column:
    """Check that ``longitude`` and ``latitude`` are in range and not the placeholder (0, 0). Never returns null."""
    return expr(
        "(abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude != 0 OR latitude != 0)) IS TRUE"
    )
