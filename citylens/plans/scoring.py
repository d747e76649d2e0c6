"""Proximity scores of city blocks.

Three point layers are scored against the block centroids:

* ``crime``     -- cleaned incidents, weight 1 for a ``FELONY``, else 0;
* ``subway``    -- cleaned stations, weight = served lines + 1;
* ``education`` -- cleaned schools, weight 1.

A point pairs with every block whose centroid lies within the search radius
(haversine, boundary included). A block's sum is the total weight of its
pairs; a block is in range of a layer when it has a pair, even of weight 0.
Scores scale the sums of in-range blocks to [0, 10] per layer; blocks out of
range score 0.

Points at identical coordinates are summed before the join (a busy address
may carry a large share of all complaints), and whole groups of locations
within the radius of a block are added at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import SEARCH_RADIUS_KM
from citylens.functions.weights import constant_weight, felony_weight, station_weight
from citylens.operators.radius import radius_join
from citylens.operators.scaling import minmax_scale, share_of_total
from citylens.operators.sums import sums_within
from citylens.plans.cleaning import report_year
from citylens.session import materialize

# Up to so many blocks, every pair is joined; among more, groups of points are added at once.
PAIRED_BLOCKS = 5_000

LAYERS = ("crime", "subway", "education")
SCORE_COLUMNS = {"crime": "crime_score", "subway": "subway_score", "education": "education_score"}


def crime_points(incidents: DataFrame) -> DataFrame:
    return incidents.select(F.lit("crime").alias("layer"), "lat", "lon",
                            felony_weight(F.col("level")).alias("weight"))


def subway_points(stations: DataFrame) -> DataFrame:
    return stations.select(F.lit("subway").alias("layer"), "lat", "lon",
                           station_weight(F.col("lines")).alias("weight"))


def education_points(schools: DataFrame) -> DataFrame:
    return schools.select(F.lit("education").alias("layer"), "lat", "lon",
                          constant_weight().alias("weight"))


def layer_points(incidents: DataFrame | None = None, stations: DataFrame | None = None,
                 schools: DataFrame | None = None) -> DataFrame:
    """The weighted point layers ``(layer, lat, lon, weight)`` in one table."""
    parts = []
    if incidents is not None:
        parts.append(crime_points(incidents))
    if stations is not None:
        parts.append(subway_points(stations))
    if schools is not None:
        parts.append(education_points(schools))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def by_location(points: DataFrame, by: tuple[str, ...] = ("layer",)) -> DataFrame:
    """``points`` added up by ``by`` and location, computed once: ``n`` and ``weight``."""
    return materialize(points.groupBy(*by, "lat", "lon").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("weight")))


def proximity_sums(points: DataFrame, blocks: DataFrame, radius_km: float = SEARCH_RADIUS_KM, *,
                   by: tuple[str, ...] = ("layer",), block_rows: int | None = None) -> DataFrame:
    """Per ``by`` and block with at least one pair: ``points`` (pairs) and
    ``weight_sum`` (their total weight).

    ``points`` needs ``lat``, ``lon``, ``weight`` and the ``by`` columns.
    """
    return _sums_of(by_location(points, by), blocks, radius_km, by, block_rows)


def _sums_of(located: DataFrame, blocks: DataFrame, radius_km: float, by: tuple[str, ...], block_rows: int | None) -> DataFrame:
    if block_rows is None:
        block_rows = blocks.count()
    if block_rows > PAIRED_BLOCKS:
        sums = sums_within(located, blocks, radius_km, by=by)
    else:
        # Few bytes but much work: keep the session's partitions rather than a single task.
        spread = located.repartition(int(located.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        pairs = radius_join(spread, blocks.select("block_id", "lat", "lon"), radius_km, target_rows=block_rows)
        sums = pairs.groupBy(*by, "block_id").agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"))
    return sums.select(*by, "block_id", F.col("n").alias("points"), F.col("weight").alias("weight_sum"))


def scaled_sums(sums: DataFrame, by: tuple[str, ...] = ("layer",)) -> DataFrame:
    """Add ``score`` in [0, 10] to proximity sums, scaled within each ``by``."""
    return minmax_scale(sums, "weight_sum", by=list(by), output="score")


def layer_shares(sums: DataFrame) -> DataFrame:
    """``(layer, block_id, share)``: the block's share of its layer's total weight."""
    return share_of_total(sums, "weight_sum", by=["layer"]).select("layer", "block_id", "share")


def block_scores(blocks: DataFrame, sums: DataFrame, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Every block with its centroid and one score column per layer.

    Columns: ``block_id``, ``<layer>_score`` for each layer, ``lat``, ``lon``.
    Scaling happens over the in-range blocks of each layer before the
    scores meet, so blocks without a price still set a layer's minimum and
    maximum.
    """
    scaled = scaled_sums(sums)
    wide = scaled.groupBy("block_id").agg(*[
        F.max(F.when(F.col("layer") == layer, F.col("score"))).alias(SCORE_COLUMNS[layer])
        for layer in layers
    ])
    out = blocks.select("block_id", "lat", "lon").join(wide, "block_id", "left")
    return out.select(
        "block_id",
        *[F.coalesce(F.col(SCORE_COLUMNS[layer]), F.lit(0.0)).alias(SCORE_COLUMNS[layer]) for layer in layers],
        "lat", "lon",
    )


def layer_score(blocks: DataFrame, points: DataFrame, layer: str, radius_km: float = SEARCH_RADIUS_KM,
                block_rows: int | None = None) -> DataFrame:
    """``(block_id, <layer>_score, lat, lon)`` for every block, one layer."""
    sums = materialize(proximity_sums(points, blocks, radius_km, block_rows=block_rows))  # scaling reads them twice
    return block_scores(blocks, sums, (layer,))


def crime_scores_by_year(blocks: DataFrame, incidents: DataFrame, radius_km: float = SEARCH_RADIUS_KM,
                         block_rows: int | None = None) -> DataFrame:
    """``(year, block_id, crime_score)`` for every report year and block.

    Each year is scaled over its own in-range blocks; blocks without a pair
    in a year score 0 for it. The distinct report years are a handful of
    integers, read once and used as a literal list, so every block is
    repeated once per year without a join.
    """
    dated = incidents.select(report_year(F.col("report_date")).alias("year"), "lat", "lon",
                             felony_weight(F.col("level")).alias("weight"))
    located = by_location(dated, ("year",))
    scaled = scaled_sums(materialize(_sums_of(located, blocks, radius_km, ("year",), block_rows)), by=("year",)).select("year", "block_id", "score")
    years = sorted(r["year"] for r in located.select("year").distinct().collect())
    if not years:
        return blocks.sparkSession.createDataFrame([], "year int, block_id string, crime_score double")
    grid = blocks.select(F.explode(F.array(*[F.lit(y) for y in years])).alias("year"), "block_id")
    return (grid.join(scaled, ["year", "block_id"], "left")
            .select(F.col("year").cast("int").alias("year"), "block_id",
                    F.coalesce(F.col("score"), F.lit(0.0)).alias("crime_score")))


def radius_pairs(incidents: DataFrame, blocks: DataFrame, radius_km: float = SEARCH_RADIUS_KM,
                 block_rows: int | None = None) -> DataFrame:
    """Every (incident row, block within the radius) pair with its distance."""
    pairs = radius_join(incidents.select("complaint_id", "level", "lat", "lon"),
                        blocks.select("block_id", "lat", "lon"), radius_km, target_rows=block_rows)
    return pairs.select("complaint_id", "level", "block_id", "distance_km")


def level_counts(incidents: DataFrame, blocks: DataFrame, radius_km: float = SEARCH_RADIUS_KM,
                 block_rows: int | None = None) -> DataFrame:
    """``(block_id, level, incidents)``: incident rows within the radius by level."""
    sums = proximity_sums(incidents.select("level", "lat", "lon", F.lit(0.0).alias("weight")),
                          blocks, radius_km, by=("level",), block_rows=block_rows)
    return sums.select("block_id", "level", F.col("points").alias("incidents"))


def top_felony_blocks(incidents: DataFrame, blocks: DataFrame, radius_km: float = SEARCH_RADIUS_KM,
                      limit: int = 20, block_rows: int | None = None) -> DataFrame:
    """The ``limit`` blocks with most felonies within the radius.

    ``rank`` 1..limit by felonies descending, ties by ``block_id``; blocks
    without felonies are never returned.
    """
    felonies = incidents.where(F.col("level") == F.lit("FELONY")).select(
        "lat", "lon", F.lit(1.0).alias("weight"))
    sums = proximity_sums(felonies, blocks, radius_km, by=(), block_rows=block_rows)
    top = (sums.select("block_id", F.col("points").alias("felonies"))
           .orderBy(F.col("felonies").desc(), F.col("block_id")).limit(limit))
    # The at most ``limit`` rows are numbered from one sorted list.
    listed = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("felonies")).alias("_order"), "block_id", "felonies"))).alias("_rows"))
    ranked = listed.select(F.posexplode("_rows").alias("_pos", "_r")).select(
        (F.col("_pos") + 1).cast("int").alias("rank"), "_r.block_id", "_r.felonies")
    return (ranked.join(blocks.select("block_id", "lat", "lon"), "block_id")
            .select("rank", "block_id", "felonies", "lat", "lon").orderBy("rank"))
