"""Great-circle distance as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance: metres for segment work, kilometres for trips.
EARTH_RADIUS_M = 6371000.0
EARTH_RADIUS_KM = 6371.0


def haversine(*, lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float) -> Column:
    """Haversine distance between two points given in degrees, in the unit of ``radius``.

    ``a`` is capped at 1 so that rounding near antipodes cannot produce NaN.
    Any null coordinate gives null.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlambda = F.radians(lon2) - F.radians(lon1)
    s_lat, s_lon = F.sin(dphi / 2), F.sin(dlambda / 2)
    a = s_lat * s_lat + F.cos(phi1) * F.cos(phi2) * s_lon * s_lon
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))
