"""Readers for the raw feeds and the lookup request logs.

A raw feed is a table of physical text lines, header lines included, either
as plain text files or as a Parquet table with a single string column
``line``. Nothing is parsed here; the cleaners in ``citylens.plans.cleaning``
split and validate the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

ZIP_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("zipcode", T.StringType(), True),
])

LOCATION_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("lat", T.StringType(), True),
    T.StructField("lon", T.StringType(), True),
])


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """Read a raw feed as ``(line)``.

    With ``with_order`` the rows also carry ``line_order``, a sortable struct
    that follows the order of lines in the table (file path, then position in
    the file), for feeds where a later line overrides an earlier one.
    """
    if _is_parquet(path):
        # The schema is known: passing it skips reading file footers to infer it.
        df = spark.read.schema(LINE_SCHEMA).parquet(path)
        if not with_order:
            return df.select("line")
        order = F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
        return df.select("line", order.alias("line_order"))
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if not with_order:
        return df
    # Text files are split at byte offsets; the offset of the split and the
    # row's increasing id within it keep the file order.
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("row"),
                     F.monotonically_increasing_id().alias("seq"))
    return df.select("line", order.alias("line_order"))


def read_zip_requests(spark: SparkSession, path: str) -> DataFrame:
    """Zip code lookups: request_id, requested_at, user_id, zipcode (as typed)."""
    return spark.read.schema(ZIP_REQUEST_SCHEMA).parquet(path)


def read_location_requests(spark: SparkSession, path: str) -> DataFrame:
    """Coordinate lookups: request_id, requested_at, user_id, lat, lon (text as typed)."""
    return spark.read.schema(LOCATION_REQUEST_SCHEMA).parquet(path)


@dataclass(frozen=True)
class FeedPaths:
    """Where the raw feeds of one data set live.

    ``FeedPaths.in_folder(root)`` expects ``<root>/<name>.parquet`` for each
    feed, the layout the feed exports use.
    """

    complaints: str
    lots: str
    valuations: str
    stations: str
    schools: str
    population: str
    zip_requests: str = ""
    location_requests: str = ""

    @classmethod
    def in_folder(cls, root: str) -> "FeedPaths":
        root = root.rstrip("/")
        return cls(
            complaints=f"{root}/complaint_lines.parquet",
            lots=f"{root}/lot_lines.parquet",
            valuations=f"{root}/valuation_lines.parquet",
            stations=f"{root}/station_lines.parquet",
            schools=f"{root}/school_lines.parquet",
            population=f"{root}/population_lines.parquet",
            zip_requests=f"{root}/zip_requests.parquet",
            location_requests=f"{root}/location_requests.parquet",
        )

    @classmethod
    def in_csv_folder(cls, root: str) -> "FeedPaths":
        """The six CSV files as the city publishes them, in one folder. Each may
        be a file or a folder of part files. There are no request logs."""
        root = root.rstrip("/")
        return cls(
            complaints=f"{root}/crime.csv",
            lots=f"{root}/pluto.csv",
            valuations=f"{root}/property.csv",
            stations=f"{root}/subway.csv",
            schools=f"{root}/education.csv",
            population=f"{root}/zipcodePopulation.csv",
        )

    def raw(self) -> dict[str, str]:
        """The five feeds the cleaners read, by feed name."""
        return {
            "incidents": self.complaints,
            "stations": self.stations,
            "schools": self.schools,
            "valuations": self.valuations,
            "lots": self.lots,
        }
