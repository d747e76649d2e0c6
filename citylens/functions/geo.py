"""Spherical geometry as column expressions.

Distances are great-circle (haversine) distances on a sphere of radius
6371 km. Points are also mapped to unit vectors, which gives a grid that is
free of singularities at the poles and the antimeridian; the radius join
uses it to turn a distance predicate into an equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in km, and the default search radius in km.
EARTH_RADIUS_KM = 6371.0
SEARCH_RADIUS_KM = 1.5


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM, cos1: Column | None = None,
                 cos2: Column | None = None) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``h = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2)`` and ``d = 2R·asin(√h)``;
    ``h`` is clamped to 1 so that rounding never yields NaN. ``cos1`` and
    ``cos2`` may carry precomputed ``cos φ`` of either point.
    """
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    c1 = cos1 if cos1 is not None else F.cos(F.radians(lat1))
    c2 = cos2 if cos2 is not None else F.cos(F.radians(lat2))
    h = F.pow(F.sin(dphi / 2), 2) + c1 * c2 * F.pow(F.sin(dlam / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return 2.0 * radius_km * F.asin(F.sqrt(h))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """(x, y, z) of the point on the unit sphere: cos φ cos λ, cos φ sin λ, sin φ."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def from_unit_vector(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """(lat, lon) in degrees of the direction (x, y, z)."""
    return F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x))


def grid_cell_size(radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> float:
    """Side of a cubic grid cell such that points within ``radius_km`` lie in
    the same or an adjacent cell.

    Two points at central angle θ are a chord 2·sin(θ/2) apart, and each unit
    vector coordinate differs by at most that chord. A small margin covers
    rounding.
    """
    chord = 2.0 * math.sin(min(radius_km / earth_radius_km, math.pi) / 2.0)
    return chord * (1.0 + 1e-9)


# A packed cell key holds each axis index in 21 bits, offset to be positive.
_AXIS_BITS = 21
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)


def packs_cells(cell_size: float) -> bool:
    """True when every cell index of this grid, and its neighbours, fits a packed key."""
    return 1.0 / cell_size + 2 < _AXIS_OFFSET


def packed_cell_of(lat: Column, lon: Column, cell_size: float) -> Column:
    """Grid cell of a point as one long: three 21-bit axis indexes.

    A single long key lets a hash join use Spark's specialised long-keyed
    map. Valid when ``packs_cells(cell_size)``.
    """
    x, y, z = unit_vector(lat, lon)

    def axis(v: Column) -> Column:
        return (F.floor(v / cell_size) + _AXIS_OFFSET).cast("long")

    return (F.shiftleft(axis(x), 2 * _AXIS_BITS)
            .bitwiseOR(F.shiftleft(axis(y), _AXIS_BITS))
            .bitwiseOR(axis(z)))


def packed_neighbour_cells(cell: Column) -> Column:
    """Array of the 27 packed cells around and including ``cell``.

    Neighbour indexes stay inside their 21 bits, so adding the shifted
    offsets never carries from one axis into the next.
    """
    offsets = sorted({(dx << (2 * _AXIS_BITS)) + (dy << _AXIS_BITS) + dz
                      for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)})
    return F.array(*[cell + F.lit(o) for o in offsets])


def packed_cell_meets_sphere(cell: Column, cell_size: float) -> Column:
    """False for a packed cell that lies wholly inside or outside the unit sphere, where no point can be."""
    near, far = F.lit(0.0), F.lit(0.0)
    for shift in (2 * _AXIS_BITS, _AXIS_BITS, 0):
        index = F.shiftright(cell, shift).bitwiseAND(F.lit((1 << _AXIS_BITS) - 1)) - _AXIS_OFFSET
        middle = F.abs(index + 0.5)
        near += F.pow((middle - 0.5) * cell_size, 2)
        far += F.pow((middle + 0.5) * cell_size, 2)
    return (near <= 1 + 1e-12) & (far >= 1 - 1e-12)


def cell_of(lat: Column, lon: Column, cell_size: float) -> Column:
    """Grid cell of a point, as a struct of three longs (cx, cy, cz)."""
    x, y, z = unit_vector(lat, lon)
    return F.struct(
        F.floor(x / cell_size).alias("cx"),
        F.floor(y / cell_size).alias("cy"),
        F.floor(z / cell_size).alias("cz"),
    )


def neighbour_cells(cell: Column) -> Column:
    """Array of the 27 cells around and including ``cell``."""
    offsets = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    return F.array(*[
        F.struct(
            (cell["cx"] + dx).alias("cx"),
            (cell["cy"] + dy).alias("cy"),
            (cell["cz"] + dz).alias("cz"),
        )
        for dx, dy, dz in offsets
    ])


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """True for finite latitude within ±90 and longitude within ±180."""
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & (F.abs(lat) <= 90.0) & (F.abs(lon) <= 180.0))
