"""Great-circle distance and travel speed."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EARTH_RADIUS_KM = 6371.0
# Speed reported when two events with known places share one timestamp.
NO_ELAPSED_TIME_SPEED = 10000.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines in km, rounded to 4 decimals.

    The cosine is clamped to [-1, 1] so rounding error never yields NaN, and
    equal coordinates give exactly 0.  Any NULL input gives NULL.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2) - F.radians(lon1)
    cosine = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))
    km = F.round(F.lit(EARTH_RADIUS_KM) * F.acos(clamped), 4)
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    same = (lat1 == lat2) & (lon1 == lon2)
    return F.when(known, F.when(same, F.lit(0.0)).otherwise(km))


def speed_kmh(distance_km: Column, hours: Column) -> Column:
    """0 when distance or time is unknown, the sentinel at zero time, else km/h."""
    return (F.when(distance_km.isNull() | hours.isNull(), F.lit(0.0))
            .when(hours == 0, F.lit(NO_ELAPSED_TIME_SPEED))
            .otherwise(distance_km / hours))
