"""Lookups: answer tables of requests by zip code or by coordinate.

Requests grow with use while the reports they are answered from are bounded
by the size of the city, so a report is materialized once, its size checked,
and broadcast to the requests; the request side is never shuffled for the
match itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import SEARCH_RADIUS_KM, valid_coordinates
from citylens.functions.text import to_double
from citylens.operators.nearest import nearest_of_many
from citylens.operators.radius import nearest_within
from citylens.plans.blocks import block_zip_lists
from citylens.session import BROADCAST_ROW_LIMIT, materialize

OK, BAD_REQUEST = 200, 400

# Up to so many blocks, each request goes through all blocks near it; among more it looks close by first.
LISTED_BLOCKS = 10_000

LOCATION_ANSWER_COLUMNS = ["request_id", "status", "block_id", "distance_km", "avg_price",
                           "crime_score", "subway_score", "education_score", "zipcodes"]
ZIP_ANSWER_COLUMNS = ["request_id", "zipcode", "status", "avg_price", "crime_score",
                      "subway_score", "education_score", "response"]


def bounded(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    done = materialize(df)
    return done, done.count()


def _broadcast_if_bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def zip_response(status: Column, zipcode: Column, price: Column, crime: Column,
                 subway: Column, education: Column) -> Column:
    """The JSON answer to a zip lookup; measures appear only for status 200.

    JSON leaves out null members, so a request without a zip gets its null
    ``zipcode`` from a struct of its own.
    """
    no_zip = F.to_json(F.struct(status.alias("status"), zipcode.alias("zipcode")), {"ignoreNullFields": "false"})
    return F.when(zipcode.isNull(), no_zip).otherwise(F.to_json(F.struct(
        status.alias("status"),
        zipcode.alias("zipcode"),
        price.alias("averagePropertyPrice"),
        crime.alias("crimeScore"),
        subway.alias("subwayScore"),
        education.alias("educationScore"),
    )))


def zip_matches(zip_report: DataFrame) -> DataFrame:
    """The zip report keyed by lower-cased zip, with the number of rows per key."""
    return zip_report.groupBy(F.lower(F.col("zipcode")).alias("_key")).agg(
        F.count(F.lit(1)).alias("_matches"),
        F.first(F.struct("avg_price", "crime_score", "subway_score", "education_score")).alias("_m"),
    )


def written_report_answers(zip_requests: DataFrame, location_requests: DataFrame, zip_report: DataFrame,
                           block_report: DataFrame, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Answer both request logs from the two reports alone.

    Columns: ``source`` (``zip`` or ``location``), ``request_id``, ``status``,
    ``place`` (the matched zip code, or the nearest reported block within the
    radius) and the four measures. Status 400 has no place and no measures.
    """
    measures = ["avg_price", "crime_score", "subway_score", "education_score"]
    # One row per zip code ignoring case, if only one row of the report has it.
    places = zip_report.groupBy(F.lower("zipcode").alias("_place")).agg(
        F.count(F.lit(1)).alias("_matches"), F.first(F.struct(F.col("zipcode").alias("place"), *measures)).alias("_m")
    ).where("_matches = 1").select("_place", "_m.*")
    by_zip = zip_requests.select(F.lit("zip").alias("source"), "request_id", F.lower("zipcode").alias("_key"))
    by_location = nearest_blocks(location_requests, block_report, radius_km).select(
        F.lit("location").alias("source"), "request_id", F.col("block_id").alias("_key"))
    blocks = block_report.select(F.col("block_id").alias("_place"), F.col("block_id").alias("place"), *measures)
    answered = (by_zip.join(places, F.col("_key") == F.col("_place"), "left")
                .unionByName(by_location.join(blocks, F.col("_key") == F.col("_place"), "left")))
    return answered.select("source", "request_id",
                           F.when(F.col("place").isNull(), BAD_REQUEST).otherwise(OK).alias("status"), "place", *measures)


def zip_interest(zip_requests: DataFrame, location_requests: DataFrame, blocks: DataFrame, zips: DataFrame,
                 block_rows: int | None = None) -> DataFrame:
    """Lookups and users per zip code and month, over both request logs.

    A zip request is about the zip codes equal to its own, ignoring case and
    outer spaces; a location request is about all zip codes of its nearest
    block. Others count nowhere. Months follow the stored time, whatever the
    session's time zone.
    """
    stored = F.to_utc_timestamp("requested_at", F.current_timezone())
    month = F.date_format(stored, "yyyy-MM").alias("month")
    known = zips.select("zipcode").distinct().withColumn("_key", F.lower("zipcode"))
    typed = zip_requests.select(F.lower(F.trim("zipcode")).alias("_key"), month, "user_id")
    # The month and user of a request travel with its id.
    whole = location_requests.withColumn("request_id", F.struct(month, "user_id"))
    placed = nearest_blocks(whole, blocks, target_rows=block_rows).select("block_id", "request_id.*")
    about = (typed.join(known, "_key").select("zipcode", "month", "user_id", F.lit(1).alias("by_zip"))
             .unionByName(placed.join(zips, "block_id").select("zipcode", "month", "user_id", F.lit(0).alias("by_zip"))))
    return about.groupBy("zipcode", "month").agg(
        F.sum("by_zip").alias("zip_lookups"), F.sum(1 - F.col("by_zip")).alias("location_lookups"),
        F.count_distinct("user_id").alias("users"))


def lookup_zip(requests: DataFrame, matches: DataFrame, match_rows: int | None = None) -> DataFrame:
    """Answer zip lookups from ``zip_matches`` of a zip report.

    A request matches a report row whose zip equals the typed zip ignoring
    case; nothing is trimmed. Exactly one match gives status 200 and the
    row's measures, anything else (a NULL zip included) status 400.
    """
    if match_rows is None:
        match_rows = matches.count()
    keyed = requests.select("request_id", "zipcode", F.lower(F.col("zipcode")).alias("_key"))
    joined = keyed.join(_broadcast_if_bounded(matches, match_rows), "_key", "left")
    ok = F.coalesce(F.col("_matches") == 1, F.lit(False))
    status = F.when(ok, F.lit(OK)).otherwise(F.lit(BAD_REQUEST))

    def measure(name: str) -> Column:
        return F.when(ok, F.col("_m")[name])

    out = joined.select(
        "request_id", "zipcode", status.alias("status"),
        *[measure(m).alias(m) for m in ["avg_price", "crime_score", "subway_score", "education_score"]],
    )
    return out.withColumn("response", zip_response(
        F.col("status"), F.col("zipcode"), F.col("avg_price"), F.col("crime_score"),
        F.col("subway_score"), F.col("education_score"))).select(*ZIP_ANSWER_COLUMNS)


def parse_location(requests: DataFrame) -> DataFrame:
    """Requests with ``lat``/``lon`` as doubles, NULL unless both are valid.

    The typed text is trimmed of spaces and must be a decimal number; the
    point must be finite with |lat| <= 90 and |lon| <= 180.
    """
    lat = to_double(F.trim(F.col("lat")))
    lon = to_double(F.trim(F.col("lon")))
    parsed = requests.select("request_id", lat.alias("_lat"), lon.alias("_lon"))
    ok = valid_coordinates(F.col("_lat"), F.col("_lon"))
    return parsed.select("request_id", F.when(ok, F.col("_lat")).alias("lat"),
                         F.when(ok, F.col("_lon")).alias("lon"))


def nearest_blocks(requests: DataFrame, targets: DataFrame, radius_km: float = SEARCH_RADIUS_KM,
                   target_rows: int | None = None) -> DataFrame:
    """``(request_id, block_id, distance_km)``: the nearest target block within
    the radius (ties by smallest block_id), NULL for invalid requests or none
    in range."""
    probes = parse_location(requests)
    places = targets.select("block_id", "lat", "lon")
    if target_rows is None:
        target_rows = places.count()
    if target_rows > LISTED_BLOCKS:
        near = nearest_of_many(probes, places, radius_km, target_key="block_id")
    else:
        near = nearest_within(probes, places, radius_km, target_rows=target_rows)
    return near.select("request_id", "block_id", "distance_km")


def lookup_location(requests: DataFrame, report: DataFrame, zips: DataFrame,
                    radius_km: float = SEARCH_RADIUS_KM, report_rows: int | None = None,
                    zip_lists: DataFrame | None = None) -> DataFrame:
    """Answer coordinate lookups from a block report.

    Status 200 with the nearest reported block within the radius, its
    distance, price, scores and sorted zips (empty if none); status 400 with
    NULL columns for an invalid coordinate or no block in range. ``zip_lists``
    (``block_id, zipcodes``), when at hand, saves regrouping the ``zips``
    bridge.
    """
    if report_rows is None:
        report, report_rows = bounded(report)
    near = nearest_blocks(requests, report, radius_km, target_rows=report_rows)
    lists = zip_lists if zip_lists is not None else block_zip_lists(zips)
    details = report.select("block_id", "avg_price", "crime_score", "subway_score",
                            "education_score").join(lists, "block_id", "left")
    out = near.join(_broadcast_if_bounded(details, report_rows), "block_id", "left")
    found = F.col("block_id").isNotNull()
    return out.select(
        "request_id",
        F.when(found, F.lit(OK)).otherwise(F.lit(BAD_REQUEST)).alias("status"),
        "block_id", "distance_km", "avg_price", "crime_score", "subway_score", "education_score",
        F.when(found, F.coalesce(F.col("zipcodes"), F.array().cast("array<string>"))).alias("zipcodes"),
    )
