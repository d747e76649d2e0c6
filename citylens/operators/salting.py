"""Equi-joins in which one key may hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.session import materialize

# Rows of one key that a single task joins at most, roughly.
HEAVY_ROWS = 1_000_000


def split_heavy(points: DataFrame, point_key: str, targets: DataFrame, target_key: str,
                heavy_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join, with ``_salt`` and ``_target_salt`` as a second key.

    The rows of ``points`` under a key with more than ``heavy_rows`` of them
    are dealt out over several salts, and the rows of ``targets`` under that
    key are repeated for each. Every pair of rows still meets exactly once, and
    each point has one salt, so left joins from the points keep their rows.

    The heavy keys are few, one for every ``heavy_rows`` points at most, and
    are broadcast.
    """
    heavy_rows = heavy_rows or HEAVY_ROWS
    heavy = F.broadcast(materialize(
        points.where(F.col(point_key).isNotNull()).groupBy(F.col(point_key).alias("_heavy"))
        .agg(F.ceil(F.count(F.lit(1)) / heavy_rows).cast("int").alias("_salts")).where("_salts > 1")))
    salt = F.when(F.col("_salts").isNull(), 0).otherwise(F.pmod(F.monotonically_increasing_id(), "_salts")).cast("int")
    spread = points.join(heavy, F.col(point_key) == F.col("_heavy"), "left").withColumn("_salt", salt)
    repeated = targets.join(heavy, F.col(target_key) == F.col("_heavy"), "left").withColumn(
        "_target_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
    return spread.drop("_heavy", "_salts"), repeated.drop("_heavy", "_salts")
