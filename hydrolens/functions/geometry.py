"""Planar point-in-polygon tests over rings stored as ARRAY<STRUCT<lon, lat>>.

The ring is closed from its last point back to the first; a ring that already
repeats its first point at the end gets no extra edge. x is longitude, y is
latitude. The tests are higher-order array expressions evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance, in degrees, within which a point counts as lying on an edge.
# About a tenth of a millimetre: it absorbs the rounding of coordinates that
# were placed on a shared edge by interpolation.
EDGE_TOLERANCE = 1e-9


def open_ring(ring: Column) -> Column:
    """The ring without a repeated closing point."""
    n = F.size(ring)
    closed = (n > 1) & (F.element_at(ring, -1) == F.element_at(ring, 1))
    return F.when(closed, F.slice(ring, 1, n - 1)).otherwise(ring)


def _edges(ring: Column):
    pts = open_ring(ring)
    n = F.size(pts)
    idx = F.sequence(F.lit(0), n - 1)
    return pts, n, idx


def crossings_inside(ring: Column, x: Column, y: Column) -> Column:
    """Half-open ray test: an odd number of edges with (y1 > y) != (y2 > y)
    and x < x1 + (y - y1)(x2 - x1)/(y2 - y1) puts the point inside.

    On a square this counts the low-x and low-y edges as inside and the
    other two as outside. The division sits behind the crossing test, so an
    edge parallel to the ray never divides by zero.
    """
    pts, n, idx = _edges(ring)

    def step(acc, i):
        p1 = F.get(pts, i)
        p2 = F.get(pts, (i + 1) % n)
        x1, y1, x2, y2 = p1["lon"], p1["lat"], p2["lon"], p2["lat"]
        crosses = (y1 > y) != (y2 > y)
        hit = F.when(crosses, F.when(x < x1 + (y - y1) * (x2 - x1) / (y2 - y1), 1).otherwise(0)).otherwise(0)
        return acc + hit

    count = F.aggregate(idx, F.lit(0), step)
    return F.when(n >= 3, (count % 2) == 1).otherwise(F.lit(False))


def on_boundary(ring: Column, x: Column, y: Column, tol: float = EDGE_TOLERANCE) -> Column:
    """True when the point lies on an edge or a vertex of the ring."""
    pts, n, idx = _edges(ring)

    def near(i):
        p1 = F.get(pts, i)
        p2 = F.get(pts, (i + 1) % n)
        x1, y1, x2, y2 = p1["lon"], p1["lat"], p2["lon"], p2["lat"]
        in_box = (
            (x >= F.least(x1, x2) - tol) & (x <= F.greatest(x1, x2) + tol)
            & (y >= F.least(y1, y2) - tol) & (y <= F.greatest(y1, y2) + tol)
        )
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        length = F.sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))
        return in_box & (F.abs(cross) <= F.lit(tol) * F.greatest(length, F.lit(tol)))

    return F.when(n >= 1, F.exists(idx, near)).otherwise(F.lit(False))


def contains(ring: Column, x: Column, y: Column, edges_inside: bool) -> Column:
    """Containment with the half-open rule, optionally counting edges as inside."""
    inside = crossings_inside(ring, x, y)
    if edges_inside:
        inside = inside | on_boundary(ring, x, y)
    return inside


def ring_extent(ring: Column) -> dict[str, Column]:
    """Bounding box of a ring."""
    lons = F.transform(ring, lambda p: p["lon"])
    lats = F.transform(ring, lambda p: p["lat"])
    return {
        "min_lon": F.array_min(lons), "max_lon": F.array_max(lons),
        "min_lat": F.array_min(lats), "max_lat": F.array_max(lats),
    }
