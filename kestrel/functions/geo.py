"""Geography on a sphere: points, great-circle distance and a radius pre-filter."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def geo_point(lng: Column | str, lat: Column | str) -> Column:
    """A point as ``struct<lng double, lat double>``; null when either coordinate is null."""
    lng, lat = _col(lng), _col(lat)
    return F.when(lng.isNotNull() & lat.isNotNull(), F.struct(lng.alias("lng"), lat.alias("lat")))


def great_circle_m(lng1, lat1, lng2, lat2) -> Column:
    """Haversine distance in metres; the ``asin`` argument is clamped to 1."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def within_radius(lng: Column | str, lat: Column | str, centre_lng: float, centre_lat: float,
                  radius_m: float) -> Column:
    """Strictly within ``radius_m`` of the centre.

    A bounding box on the raw coordinates comes first: it is cheap and rejects almost
    every row before the trigonometry.  It stays correct across the antimeridian (the
    longitude test wraps) and near the poles (the longitude test is dropped when the
    circle reaches a pole).
    """
    lng, lat = _col(lng), _col(lat)
    ang = radius_m / EARTH_RADIUS_M
    dlat = math.degrees(ang)
    box = (lat >= centre_lat - dlat) & (lat <= centre_lat + dlat)
    if abs(centre_lat) + dlat < 90.0 and ang < math.pi / 2:
        s = math.sin(ang) / math.cos(math.radians(centre_lat))
        dlng = math.degrees(math.asin(min(1.0, s))) + 1e-9
        if dlng < 180.0:
            wrapped = F.abs(F.pmod(lng - F.lit(centre_lng) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0))
            box = box & (wrapped <= dlng)
    dist = great_circle_m(F.lit(centre_lng), F.lit(centre_lat), lng, lat)
    return box & (dist < F.lit(float(radius_m)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
