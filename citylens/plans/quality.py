"""Data-quality views over the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.operators.profiling import union_all

# Fields whose number of distinct values is estimated, by cleaned feed.
DISTINCT_FIELDS = {
    "incidents": ["complaint_id", "offense", "level", "borough", "suspect_age", "suspect_race",
                  "suspect_sex"],
    "stations": ["name", "lines"],
    "schools": ["bbl", "zipcode"],
    "valuations": ["parcel_id", "zipcode", "zoning", "year_built"],
    "lots": ["bbl", "zipcode", "borough"],
}

# Relative standard deviation asked of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01


def approx_distinct_counts(cleaned: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(dataset, field, estimate)``: approximate distinct values per field.

    One pass per feed with a HyperLogLog++ sketch per field; the sketches
    merge on the map side, so the cost does not grow with the number of
    distinct values.
    """
    parts = []
    for feed, fields in DISTINCT_FIELDS.items():
        df = cleaned[feed]
        est = df.agg(*[F.approx_count_distinct(F.coalesce(F.col(f).cast("string"), F.lit("")), rsd)
                       .alias(f) for f in fields])
        rows = F.array(*[F.struct(F.lit(feed).alias("dataset"), F.lit(f).alias("field"),
                                  F.col(f).cast("double").alias("estimate")) for f in fields])
        parts.append(est.select(F.inline(rows)))
    return union_all(parts)


def incident_hotspots(incidents: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` exact locations with most cleaned complaints.

    ``rank`` by incidents descending, ties by lat then lon; ``felonies`` counts
    the rows of level ``FELONY``. The per-location counts combine on the map
    side, so a hot location costs one row per task.
    """
    counts = incidents.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("level") == F.lit("FELONY"), 1)).alias("felonies"))
    top = counts.orderBy(F.col("incidents").desc(), F.col("lat"), F.col("lon")).limit(limit)
    # The at most ``limit`` rows are numbered from one sorted list.
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("incidents")).alias("_order"), "lat", "lon", "incidents", "felonies"))).alias("_rows"))
    return (ranked.select(F.posexplode("_rows").alias("_pos", "_r"))
            .select((F.col("_pos") + 1).cast("int").alias("rank"), "_r.lat", "_r.lon", "_r.incidents",
                    "_r.felonies")
            .orderBy("rank"))
