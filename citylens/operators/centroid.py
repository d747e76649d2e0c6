"""Spherical centroid of groups of points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import from_unit_vector, unit_vector


def spherical_centroids(points: DataFrame, key: str, lat: str = "lat", lon: str = "lon",
                        count_as: str | None = "points") -> DataFrame:
    """One row per ``key``: the spherical mean of its points.

    Each point is mapped to its unit vector; the vectors are averaged and the
    mean direction converted back to degrees. Every row counts, repeats
    included. The three averages combine on the map side, so a key holding
    many rows costs no more than a plain count.
    """
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    means = points.groupBy(key).agg(
        F.avg(x).alias("_x"), F.avg(y).alias("_y"), F.avg(z).alias("_z"),
        *([F.count(F.lit(1)).alias(count_as)] if count_as else []),
    )
    c_lat, c_lon = from_unit_vector(F.col("_x"), F.col("_y"), F.col("_z"))
    return means.select(key, c_lat.alias(lat), c_lon.alias(lon), *([count_as] if count_as else []))
