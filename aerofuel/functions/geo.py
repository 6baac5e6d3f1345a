"""Geodesy helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Null when any coordinate is null.  ``1 - a`` is clamped at 0 so rounding
    never yields the square root of a negative number.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    c = 2 * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(1.0) - a, F.lit(0.0))))
    return F.lit(radius_km) * c


def parse_coordinate(text: Column) -> Column:
    """Decimal text to double; unparsable text gives null."""
    return text.try_cast("double")


def round_coordinate(value: Column, digits: int = 7) -> Column:
    """Round half to even, as coordinates are stored."""
    return F.bround(value, digits)
