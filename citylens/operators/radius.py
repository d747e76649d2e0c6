"""Radius join and nearest-neighbour search on the sphere.

Spark plans a distance predicate as a nested loop. Here it becomes an
equi-join on grid cells: every point maps to the cell of its unit vector,
with cells just wider than the chord of the search radius, so any two points
within the radius lie in the same or an adjacent cell. Targets (block
centroids, report rows) are bounded by the size of the city, points are not.
So each target is copied into those of the 27 cells around it that the sphere
passes through, and each point looks
once into its own cell, where the exact haversine distance decides (boundary
included). A pair meets in one cell only.

The copied targets are broadcast when they are within ``BROADCAST_ROW_LIMIT``
rows, and the points then stay where they are. Beyond that both sides are
shuffled by cell. A cell that holds very many points, such as a busy address,
is split over several tasks, and its targets are repeated for each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import (
    EARTH_RADIUS_KM,
    cell_of,
    grid_cell_size,
    haversine_km,
    neighbour_cells,
    packed_cell_meets_sphere,
    packed_cell_of,
    packed_neighbour_cells,
    packs_cells,
    unit_vector,
)
from citylens.operators.salting import split_heavy
from citylens.session import BROADCAST_ROW_LIMIT, materialize

CELLS_IN_REACH = 27  # a cell and its neighbours


def around(targets: DataFrame, radius_km: float, earth_radius_km: float) -> tuple[DataFrame, Column]:
    """``targets`` copied into all cells within reach (``_cell``), and the
    cell of a point, an expression over ``lat`` and ``lon``."""
    size = grid_cell_size(radius_km, earth_radius_km)
    cell, neighbours = ((packed_cell_of, packed_neighbour_cells) if packs_cells(size) else (cell_of, neighbour_cells))
    home = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), cell(F.col("lat"), F.col("lon"), size))
    # The home cell has a column of its own: inline, each of the 27 cells would repeat its trigonometry.
    copies = (targets.withColumn("_home", home).where(F.col("_home").isNotNull())
              .withColumn("_cell", F.explode(neighbours(F.col("_home")))).drop("_home"))
    if packs_cells(size):
        copies = copies.where(packed_cell_meets_sphere(F.col("_cell"), size))
    return copies, home


def _in_cells(located: DataFrame, copies: DataFrame, target_rows: int) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides ready to be joined on the cell, and the join condition."""
    same_cell = F.col("_home") == F.col("_cell")
    if target_rows * CELLS_IN_REACH <= BROADCAST_ROW_LIMIT:
        return located, F.broadcast(copies), same_cell
    located = materialize(located)  # read twice: first to find the heavy cells
    return *split_heavy(located, "_home", copies, "_cell"), same_cell & (F.col("_salt") == F.col("_target_salt"))


def radius_join(points: DataFrame, targets: DataFrame, radius_km: float, *,
                target_key: str = "block_id", target_rows: int | None = None,
                how: str = "inner", earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pair every point with every target within ``radius_km``.

    ``points`` needs ``lat`` and ``lon`` (degrees); ``targets`` needs
    ``target_key``, ``lat`` and ``lon``. The result has all point columns,
    ``target_key``, ``t_lat``, ``t_lon`` and ``distance_km``.

    With ``how="left"`` a point without a target in range (one with NULL
    coordinates included) has one row, with NULL target columns.

    ``target_rows`` is the number of targets if known; it decides whether they
    are broadcast and is counted when not given.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if target_rows is None:
        target_rows = targets.count()
    copies, home = around(targets.select(target_key, "lat", "lon"), radius_km, earth_radius_km)
    vector = unit_vector(F.col("lat"), F.col("lon"))
    t = copies.select(target_key, F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"),
                      F.cos(F.radians("lat")).alias("_t_cos"), "_cell",
                      *[v.alias(f"_t_{i}") for i, v in zip("xyz", vector)])
    located = points.withColumns({"_home": home, "_cos": F.cos(F.radians("lat")),
                                  **{f"_{i}": v for i, v in zip("xyz", vector)}})
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon"), earth_radius_km,
                            cos1=F.col("_cos"), cos2=F.col("_t_cos"))
    # Straight lines between unit vectors tell nearly all pairs apart; only those on the border need the exact distance.
    chord = grid_cell_size(radius_km, earth_radius_km)
    margin = 1e-8 * chord + 1e-14
    dx, dy, dz = (F.col(f"_{i}") - F.col(f"_t_{i}") for i in "xyz")
    square = dx * dx + dy * dy + dz * dz
    in_range = (square < max(chord - margin, 0.0) ** 2) | ((square <= (chord + margin) ** 2) & (distance <= radius_km))
    located, t, same_cell = _in_cells(located, t, target_rows)
    return (located.join(t, same_cell & in_range, how).withColumn("distance_km", distance)
            .drop("_cell", "_home", "_cos", "_t_cos", "_salt", "_target_salt", *[f"{p}{i}" for p in ("_", "_t_") for i in "xyz"]))


def nearest_within(probes: DataFrame, targets: DataFrame, radius_km: float, *,
                   target_key: str = "block_id", target_rows: int | None = None,
                   earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For every probe, the nearest target within ``radius_km``.

    ``probes`` needs ``lat`` and ``lon`` (NULL coordinates allowed); the result
    has one row per probe row: all probe columns, ``target_key`` and
    ``distance_km``, both NULL when no target is in range. Ties go to the
    smallest ``target_key``.

    Each cell holds the list of targets in its reach, so a probe finds its
    answer in one row and nothing is grouped by probe. Targets at one location
    count once, by their smallest key, which wins the tie anyway.
    """
    if target_rows is None:
        target_rows = targets.count()
    places = targets.groupBy("lat", "lon").agg(F.min(target_key).alias(target_key))
    copies, home = around(places, radius_km, earth_radius_km)
    lists = copies.groupBy("_cell").agg(F.collect_list(F.struct(
        "lat", "lon", F.cos(F.radians("lat")).alias("cos"), target_key)).alias("_near"))
    located = probes.withColumns({"_home": home, "_cos": F.cos(F.radians("lat"))})

    def measured(t: Column) -> Column:
        distance = haversine_km(F.col("lat"), F.col("lon"), t["lat"], t["lon"], earth_radius_km,
                                cos1=F.col("_cos"), cos2=t["cos"])
        return F.struct(distance.alias("distance_km"), t[target_key].alias(target_key))

    in_range = F.filter(F.transform("_near", measured), lambda x: x["distance_km"] <= radius_km)
    located, lists, same_cell = _in_cells(located, lists, target_rows)
    return (located.join(lists, same_cell, "left")
            .withColumn("_best", F.array_min(in_range))
            .select(*probes.columns, F.col("_best")[target_key].alias(target_key),
                    F.col("_best")["distance_km"].alias("distance_km")))


def nearest_anywhere(probes: DataFrame, targets: DataFrame, *,
                     target_key: str = "block_id", start_km: float = 1.5, growth: float = 4.0,
                     target_rows: int | None = None,
                     earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For every probe, the nearest target at any distance (exact).

    Probes are searched within ``start_km`` first; those with no target in
    range are searched again with the radius multiplied by ``growth``, until
    every probe has a target or the radius spans the globe. A probe's answer
    within radius r is its true nearest target whenever any target lies
    within r, so every round is exact, and each round touches only the
    probes still unanswered. Probes with NULL coordinates, or with no target
    at all, get NULL.
    """
    if target_rows is None:
        target_rows = targets.count()
    cols = probes.columns
    half_circumference = math.pi * earth_radius_km
    remaining = probes
    answered = []
    radius = start_km
    while True:
        near = materialize(nearest_within(remaining, targets, radius, target_key=target_key, target_rows=target_rows,
                                          earth_radius_km=earth_radius_km))
        answered.append(near.where(F.col(target_key).isNotNull()))
        missing = near.where(F.col(target_key).isNull())
        searchable = missing.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        if radius >= half_circumference or searchable.count() == 0:
            answered.append(missing)
            break
        answered.append(missing.where(F.col("lat").isNull() | F.col("lon").isNull()))
        remaining = searchable.select(*cols)
        radius = min(radius * growth, half_circumference)
    out = answered[0]
    for more in answered[1:]:
        out = out.unionByName(more)
    return out
