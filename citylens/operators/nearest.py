"""The nearest of very many targets.

``radius.nearest_within`` lists every target within reach of a cell, which
suits the blocks of a city but not all of its lots. Here the search starts in
small rings, where lists are short, and most points find their nearest target.
The points left are far from any target. For those, the occupied small cells
within reach are compared first, and only targets in cells that may hold the
nearest one are measured. As the cells in reach grow with the square of the
radius, this starts with a part of it as well.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import EARTH_RADIUS_KM, cell_of, grid_cell_size, haversine_km, neighbour_cells, unit_vector
from citylens.operators.radius import nearest_within
from citylens.session import materialize

# The rings searched first, as fractions of the radius.
RINGS = (1 / 64, 1 / 16)
# The rings then searched by way of the occupied cells; the last one is the whole radius.
FAR_RINGS = (1 / 4, 1)


def nearest_of_many(probes: DataFrame, targets: DataFrame, radius_km: float, *, target_key: str,
                    earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For every probe, the nearest of ``targets`` within ``radius_km``.

    Takes and returns what ``nearest_within`` does: one row per probe row, with
    ``target_key`` and ``distance_km``, both NULL when no target is in range;
    ties go to the smallest ``target_key``. Both sides may be large.
    """
    places = materialize(targets.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                         .groupBy("lat", "lon").agg(F.min(target_key).alias(target_key)))
    count = places.count()
    rest, found = probes, None
    for ring in (*RINGS, *FAR_RINGS):
        if ring in RINGS:
            near = nearest_within(rest, places, radius_km * ring, target_key=target_key, target_rows=count,
                                  earth_radius_km=earth_radius_km)
        else:
            near = _far(rest, places, radius_km * ring, radius_km * RINGS[-1], target_key, earth_radius_km)
        if ring == FAR_RINGS[-1]:
            return found.unionByName(near)
        near = materialize(near)
        here = near.where(F.col(target_key).isNotNull())
        found = here if found is None else found.unionByName(here)
        rest = near.where(F.col(target_key).isNull()).select(*probes.columns)


def _far(probes: DataFrame, places: DataFrame, radius_km: float, small_km: float, target_key: str,
         earth_radius_km: float) -> DataFrame:
    """``nearest_of_many`` for few probes, by way of the occupied cells of ``small_km``."""
    wide, small = (grid_cell_size(km, earth_radius_km) for km in (radius_km, small_km))
    half = small * math.sqrt(3) / 2  # no point of a cell is farther from its centre
    placed = places.select(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), target_key,
                           cell_of(F.col("lat"), F.col("lon"), small).alias("_small"))
    homes = placed.withColumn("_home", cell_of(F.col("t_lat"), F.col("t_lon"), wide))
    # How many small cells a wide one reaches is set by their sizes, not by the number of targets.
    lists = (homes.select("_small", "_home").distinct()
             .select("_small", F.explode(neighbour_cells(F.col("_home"))).alias("_wide")).distinct()
             .groupBy("_wide").agg(F.collect_list("_small").alias("_cells")))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    located = probes.withColumns({"_row": F.monotonically_increasing_id(), "_x": x, "_y": y, "_z": z,
                                  "_home": cell_of(F.col("lat"), F.col("lon"), wide)})
    squares = " + ".join(f"pow({p} - (c.{i} + 0.5D) * {small!r}D, 2)" for p, i in (("_x", "cx"), ("_y", "cy"), ("_z", "cz")))
    cells = located.join(lists, F.col("_home") == F.col("_wide"), "left").withColumn(
        "_cells", F.expr(f"transform(_cells, c -> struct(sqrt({squares}) AS away, c AS cell))"))
    # The nearest target is no farther than any point of the nearest cell.
    limit = F.array_min("_cells")["away"] + 2 * half + 1e-12
    cells = cells.withColumn("_limit", limit).withColumn(
        "_cell", F.explode_outer(F.expr("filter(_cells, c -> c.away <= _limit).cell")))
    pairs = cells.join(placed, F.col("_cell") == F.col("_small"), "left")
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon"), earth_radius_km)
    best = F.min(F.when(distance <= radius_km, F.struct(distance.alias("distance_km"), F.col(target_key).alias("key"))))
    return (pairs.groupBy("_row").agg(F.first(F.struct(*probes.columns)).alias("_probe"), best.alias("_best"))
            .select("_probe.*", F.col("_best.key").alias(target_key), F.col("_best.distance_km").alias("distance_km")))
