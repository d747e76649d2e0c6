"""City blocks from cleaned tax lots: centroids and the block-to-zip bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import from_unit_vector, unit_vector
from citylens.functions.weights import block_key
from citylens.operators.centroid import spherical_centroids


def with_block_id(df: DataFrame) -> DataFrame:
    """Add ``block_id`` = ``<boro_code>_<block>`` as exact text."""
    return df.withColumn("block_id", block_key(F.col("boro_code"), F.col("block")))


def block_centroids(lots: DataFrame) -> DataFrame:
    """One row per block: ``block_id``, ``lat``, ``lon`` (spherical mean of its
    lot rows, repeats included) and ``lots`` (number of lot rows).

    Lots without a zip code still place their block.
    """
    return spherical_centroids(with_block_id(lots), "block_id", count_as="lots")


def block_zips(lots: DataFrame) -> DataFrame:
    """Distinct ``(block_id, zipcode)`` of the lots, ``UNKNOWN`` zips left out.

    A block may lie in several zips and a zip holds many blocks.
    """
    return (with_block_id(lots).where(F.col("zipcode") != F.lit("UNKNOWN"))
            .select("block_id", "zipcode").distinct())


def block_table(lots: DataFrame) -> DataFrame:
    """Centroids and zips of every block from one pass over the lots.

    Columns: ``block_id``, ``lat``, ``lon``, ``lots`` and ``zipcodes`` (the
    block's distinct zips other than ``UNKNOWN``, sorted). A block spans a
    handful of zips, so each list is small; the zip sets merge on the map side
    like the centroid sums.
    """
    keyed = with_block_id(lots)
    zips = F.array_sort(F.collect_set(F.when(F.col("zipcode") != F.lit("UNKNOWN"), F.col("zipcode"))))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    sums = keyed.groupBy("block_id").agg(
        F.avg(x).alias("_x"), F.avg(y).alias("_y"), F.avg(z).alias("_z"),
        F.count(F.lit(1)).alias("lots"), zips.alias("zipcodes"))
    c_lat, c_lon = from_unit_vector(F.col("_x"), F.col("_y"), F.col("_z"))
    return sums.select("block_id", c_lat.alias("lat"), c_lon.alias("lon"), "lots", "zipcodes")


def zips_of(table: DataFrame) -> DataFrame:
    """The ``(block_id, zipcode)`` bridge from a ``block_table``."""
    return table.select("block_id", F.explode("zipcodes").alias("zipcode"))


def block_zip_lists(zips: DataFrame) -> DataFrame:
    """``(block_id, zipcodes)``: each block's distinct zips sorted ascending.

    A block spans a handful of zips, so each list is small.
    """
    return zips.groupBy("block_id").agg(F.array_sort(F.collect_set("zipcode")).alias("zipcodes"))
