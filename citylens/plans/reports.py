"""Block, zip and borough reports and the long zip metric table.

All inputs here are keyed by block or zip and bounded by the size of the
city, so their joins are small; adaptive execution picks broadcast or
shuffle at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.operators.skyline import skyline

MEASURES = ["crime_score", "subway_score", "education_score", "avg_price"]
BLOCK_REPORT_COLUMNS = ["block_id", "crime_score", "subway_score", "education_score", "avg_price",
                        "lat", "lon"]
ZIP_REPORT_COLUMNS = ["zipcode", "crime_score", "subway_score", "education_score", "avg_price",
                      "population"]
BLOCK_REPORT_SCHEMA = ", ".join(f"{c} {'string' if c == 'block_id' else 'double'}" for c in BLOCK_REPORT_COLUMNS)
ZIP_REPORT_SCHEMA = ", ".join(f"{c} {'string' if c == 'zipcode' else 'double'}" for c in ZIP_REPORT_COLUMNS)


def block_report(scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Scores, price and centroid of every block that has both lots and a price.

    ``scores`` comes from ``scoring.block_scores`` (every block, already
    scaled) and ``prices`` from ``pricing.block_prices``.
    """
    return scores.join(prices, "block_id").select(*BLOCK_REPORT_COLUMNS)


def zip_report(report: DataFrame, zips: DataFrame, population: DataFrame) -> DataFrame:
    """Unweighted means of the block measures per zip, with the zip's population.

    Each reported block counts once, in full, in every zip its lots lie in.
    Population is matched by exact zip text, 0 when absent.
    """
    means = (report.join(zips, "block_id")
             .groupBy("zipcode").agg(*[F.avg(m).alias(m) for m in MEASURES]))
    out = means.join(population.select("zipcode", "population"), "zipcode", "left")
    return out.select("zipcode", *MEASURES,
                      F.coalesce(F.col("population"), F.lit(0.0)).alias("population"))


def sorted_zip_report(report: DataFrame) -> DataFrame:
    """The zip report ordered by population ascending, ties by zip code."""
    return report.orderBy("population", "zipcode")


def borough_report(report: DataFrame) -> DataFrame:
    """Per borough code (block_id before its first ``_``): blocks and mean measures."""
    return (report.withColumn("boro_code", F.substring_index("block_id", "_", 1))
            .groupBy("boro_code")
            .agg(F.count(F.lit(1)).alias("blocks"), *[F.avg(m).alias(m) for m in MEASURES]))


def best_value_blocks(report: DataFrame) -> DataFrame:
    """The reported blocks that no other one beats on crime, transit, schools
    and price at once, with their four measures."""
    return skyline(report, lower=["crime_score", "avg_price"], higher=["subway_score", "education_score"]).select(
        "block_id", *MEASURES)


def zip_metric_table(report: DataFrame) -> DataFrame:
    """One row per zip and measure: ``zipcode, population, metric, value``."""
    return (report.unpivot(["zipcode", "population"], MEASURES, "metric", "value")
            .select("zipcode", "population", "metric", F.col("value").cast("double").alias("value")))
