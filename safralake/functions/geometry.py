"""Geometry functions on plain coordinate columns, in degrees.

A vertex is ``[longitude, latitude]``, a ring is an array of vertices, a polygon is an exterior ring
followed by its holes, and a geometry is an array of polygons.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asin,
    coalesce,
    cos,
    flatten,
    get,
    lit,
    radians,
    sin,
    size,
    sqrt,
    transform,
    when,
)

from safralake.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def haversine_distance_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine great-circle distance in km; exactly 0 for equal coordinates."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return asin(sqrt(haversine)) * (2 * EARTH_RADIUS_KM)


def vertices(geometry: ColumnOrName) -> Column:
    """Flatten a geometry into one array of the vertices of all its polygons and rings."""
    return flatten(flatten(geometry))


def bounding_box(points: Column) -> dict[str, Column]:
    """Return the ``west``, ``east``, ``south`` and ``north`` bounds of an array of vertices.

    The bounds are null if the array is empty.
    """
    longitudes = transform(points, lambda vertex: get(vertex, 0))
    latitudes = transform(points, lambda vertex: get(vertex, 1))
    return {
        "west": array_min(longitudes),
        "east": array_max(longitudes),
        "south": array_min(latitudes),
        "north": array_max(latitudes),
    }


def _ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Test a point by eastward ray casting: true inside, false outside, null on the boundary."""

    def ray_crosses_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % size(ring)]
        # With coordinates relative to the point, reversing an edge only flips the sign of the
        # cross product, so adjacent polygons never both contain a point near their shared edge.
        ax = start[0] - x
        ay = start[1] - y
        bx = end[0] - x
        by = end[1] - y
        cross_product = ax * by - ay * bx
        on_edge = (cross_product == 0) & (ax * bx + ay * by <= 0)
        return when(
            ~on_edge, ((ay > 0) != (by > 0)) & ((cross_product > 0) == (by > 0))
        )

    return aggregate(
        transform(ring, ray_crosses_edge),
        lit(False),
        lambda acc, crosses: acc != crosses,
    )


def polygon_contains(
    polygon: ColumnOrName, longitude: Column, latitude: Column
) -> Column:
    """Return whether a point is strictly inside a polygon, excluding boundaries and holes."""
    ring_checks = transform(
        polygon,
        lambda ring, index: _ring_contains(ring, longitude, latitude).eqNullSafe(
            index == 0
        ),
    )
    return coalesce(array_min(ring_checks), lit(False))
