"""Great-circle distance as a native Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance between two points given in degrees.

    ``2 R asin(sqrt(a))`` with ``a = sin²(Δφ/2) + cos φ₁ cos φ₂ sin²(Δλ/2)``.
    Rounding can push ``a`` a hair above 1 for antipodal points, so it is
    clamped; the clamp is written with ``when`` so a NULL ``a`` stays NULL
    (``least(1, NULL)`` would be 1). Any NULL coordinate gives NULL.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))
