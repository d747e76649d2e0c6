"""Writers for cleaned tables, reports and profiles.

Every writer replaces earlier output at its path, so a rerun of a job leaves
the same result as a first run. Tables are Parquet by default. CSV tables have
no header; ``read_table`` gives back what ``write_table`` wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Double quotes are doubled, spaces stay, an empty text is quoted and NULL is not.
CSV_OPTIONS = {"quote": '"', "escape": '"', "emptyValue": '""', "nullValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Unquoted empty fields read as this text, which stands for NULL.
NULL_TEXT = "\0\0null"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown table format {fmt!r}")


def read_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table that ``write_table`` wrote to ``path``; ``schema`` names its columns."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    # A quoted text may hold line breaks, so each part file is read as a whole.
    options = CSV_OPTIONS | {"emptyValue": "", "nullValue": NULL_TEXT, "multiLine": True}
    return spark.read.schema(schema).options(**options).csv(path)


def write_sorted_table(df: DataFrame, path: str, *order: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df`` sorted by ``order``.

    Range partitioning keeps the sort distributed: part files hold
    consecutive ranges, so reading them in name order gives the sorted rows.
    """
    write_table(df.repartitionByRange(*order).sortWithinPartitions(*order), path, fmt)


def write_profile(profile: DataFrame, path: str) -> None:
    """Write a long profile ``(metric, key, value)`` as one folder per metric.

    Each folder holds text lines ``key : value``, sorted by key as text.
    """
    lines = profile.select(
        "metric", "key",
        F.concat_ws(" : ", F.coalesce(F.col("key"), F.lit("")),
                    F.coalesce(F.col("value").cast("string"), F.lit("NULL"))).alias("value"),
    )
    (lines.repartitionByRange("metric", "key").sortWithinPartitions("metric", "key")
     .select("metric", "value")
     .write.mode("overwrite").partitionBy("metric").text(path))
