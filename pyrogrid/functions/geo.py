"""Closed-form geometry for axis-aligned grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mercator_centroid_lat(min_lat: Column | str, max_lat: Column | str) -> Column:
    """Latitude of a cell's centroid taken in Web Mercator.

    The Mercator y of latitude phi is asinh(tan(phi)); the centroid of a box is the
    midpoint of its y range, mapped back with atan(sinh(y)).
    """
    a = F.radians(min_lat)
    b = F.radians(max_lat)
    return F.degrees(F.atan(F.sinh((F.asinh(F.tan(a)) + F.asinh(F.tan(b))) / 2.0)))


def polygon_geometry(min_lon: str = "min_lon", min_lat: str = "min_lat",
                     max_lon: str = "max_lon", max_lat: str = "max_lat") -> Column:
    """GeoJSON Polygon struct: one closed counter-clockwise ring of [lon, lat] pairs."""
    def pt(x: str, y: str) -> Column:
        return F.array(F.col(x).cast("double"), F.col(y).cast("double"))

    ring = F.array(
        pt(max_lon, min_lat), pt(max_lon, max_lat), pt(min_lon, max_lat),
        pt(min_lon, min_lat), pt(max_lon, min_lat),
    )
    return F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates"))
