"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

from quarterbook.expressions import Expression
from quarterbook.functions.arithmetic import clamp, finite

# The earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: Expression,
    lon1: Expression,
    lat2: Expression,
    lon2: Expression,
    unit: str = "mi",
) -> Column:
    """Compute the great-circle distance between two points given in degrees.

    Returns null if any coordinate is null or not finite.
    """
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    lat1, lon1, lat2, lon2 = (
        radians(finite(angle)) for angle in (lat1, lon1, lat2, lon2)
    )
    hav_angle = _haversine(lat2 - lat1) + cos(lat1) * cos(lat2) * _haversine(
        lon2 - lon1
    )
    # For antipodal points, rounding error can push the value just outside the domain of asin.
    central_angle = asin(sqrt(clamp(hav_angle, 0.0, 1.0))) * 2
    return central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)
