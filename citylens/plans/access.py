"""Access views: which blocks lack schools, whom stations serve, how crime near
each zip code moves from year to year and how it compares with its residents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import SEARCH_RADIUS_KM
from citylens.operators.nearest import nearest_of_many
from citylens.operators.radius import nearest_anywhere, radius_join
from citylens.plans.cleaning import report_year


def school_deserts(blocks: DataFrame, schools: DataFrame, radius_km: float = SEARCH_RADIUS_KM,
                   block_rows: int | None = None) -> DataFrame:
    """Blocks with lots but no school within the radius of their centroid.

    Columns: ``block_id``, ``lots``, ``lat``, ``lon``. The schools probe the
    block grid and the blocks they reach are removed with an anti-join, so the
    cost follows the number of school-block pairs.
    """
    reached = radius_join(schools.select("lat", "lon"), blocks.select("block_id", "lat", "lon"),
                          radius_km, target_rows=block_rows).select("block_id").distinct()
    return blocks.join(reached, "block_id", "left_anti").select("block_id", "lots", "lat", "lon")


def station_catchment(stations: DataFrame, blocks: DataFrame, radius_km: float = SEARCH_RADIUS_KM,
                      block_rows: int | None = None) -> DataFrame:
    """Per station row: the blocks whose centroid lies within the radius and their lots.

    Columns: ``station_id``, ``name``, ``lines``, ``blocks``, ``lots``; a
    station that reaches no block has 0 for both. Repeated station rows are
    reported once per distinct (station_id, name, lines, point).
    """
    located = stations.select("station_id", "name", "lines", "lat", "lon").distinct()
    pairs = radius_join(located, blocks.select("block_id", "lat", "lon"), radius_km,
                        target_rows=block_rows, how="left")
    lots = blocks.select("block_id", F.col("lots").alias("_lots"))
    counted = pairs.join(lots, "block_id", "left").groupBy("station_id", "name", "lines", "lat", "lon").agg(
        F.count("block_id").alias("blocks"), F.coalesce(F.sum("_lots"), F.lit(0)).cast("bigint").alias("lots"))
    return counted.select("station_id", "name", "lines", "blocks", "lots")


def zip_crime_trend(scores_by_year: DataFrame, zips: DataFrame) -> DataFrame:
    """Per zip and report year, the mean yearly crime score of the zip's blocks.

    Every block with lots counts once in each of its zips (``UNKNOWN`` zips
    are not in the bridge). Columns: ``zipcode``, ``year``, ``blocks``,
    ``crime_score``.
    """
    return (scores_by_year.join(zips, "block_id")
            .groupBy("zipcode", "year")
            .agg(F.count(F.lit(1)).alias("blocks"), F.avg("crime_score").alias("crime_score")))


def nearest_school_distance(blocks: DataFrame, schools: DataFrame) -> DataFrame:
    """Every block with the distance to its nearest school, however far.

    Columns: ``block_id``, ``lots``, ``nearest_school_km`` (NULL only when
    there is no school at all). Blocks above 1.5 km are the school deserts.
    """
    sites = (schools.select("lat", "lon").distinct()
             .select(F.concat_ws(",", F.col("lat").cast("string"), F.col("lon").cast("string")).alias("site"),
                     "lat", "lon"))
    near = nearest_anywhere(blocks.select("block_id", "lat", "lon"), sites, target_key="site")
    return (blocks.select("block_id", "lots").join(near.select("block_id", "distance_km"), "block_id", "left")
            .select("block_id", "lots", F.col("distance_km").alias("nearest_school_km")))


def zip_crime_rates(incidents: DataFrame, lots: DataFrame, population: DataFrame,
                    radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Felonies per 1,000 residents for each zip code and report year.

    An incident belongs to the zip code of the nearest lot that has one, within
    the radius; of equally near lots the smallest zip code counts. Incidents
    without such a lot count nowhere. Columns: ``zipcode``, ``year``,
    ``incidents``, ``felonies``, ``population`` (0 if absent) and
    ``felony_rate`` (NULL without residents).

    Incidents are added up by location first, so a busy address is placed once.
    """
    places = incidents.groupBy("lat", "lon", report_year(F.col("report_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count(F.when(F.col("level") == "FELONY", 1)).alias("felonies"))
    homes = lots.where(F.col("zipcode") != "UNKNOWN").select("lat", "lon", "zipcode")
    placed = nearest_of_many(places, homes, radius_km, target_key="zipcode").where(F.col("zipcode").isNotNull())
    counts = placed.groupBy("zipcode", "year").agg(F.sum("incidents").alias("incidents"), F.sum("felonies").alias("felonies"))
    residents = F.coalesce("population", F.lit(0.0))
    return (counts.join(population.select("zipcode", "population"), "zipcode", "left")
            .select("zipcode", "year", "incidents", "felonies", residents.alias("population"),
                    F.when(residents > 0, 1000 * F.col("felonies") / residents).alias("felony_rate")))
