"""Scaling of per-group sums: share of total and min-max scaling.

Both compare each row with an aggregate over all rows of its partition key
(a layer, a year). The aggregate is computed once per key with map-side
combining and joined back by broadcast: it has one row per key, so its size
is bounded by the number of keys, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_stats(df: DataFrame, by: list[str], *aggs) -> DataFrame:
    if not by:
        # A single group: a constant key joins each row to the one-row aggregate.
        keyed = df.withColumn("_all", F.lit(0))
        return _with_stats(keyed, ["_all"], *aggs).drop("_all")
    return df.join(F.broadcast(df.groupBy(*by).agg(*aggs)), by)


def share_of_total(df: DataFrame, value: str, by: list[str] | None = None,
                   output: str = "share") -> DataFrame:
    """Add ``output`` = value / (sum of value over the rows of the same ``by``).

    The share is 0 when that total is 0.
    """
    by = by or []
    out = _with_stats(df, by, F.sum(value).alias("_total"))
    share = F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(value), F.col("_total")))
    return out.withColumn(output, share.cast("double")).drop("_total")


def minmax_scale(df: DataFrame, value: str, by: list[str] | None = None, output: str = "score",
                 scale: float = 10.0) -> DataFrame:
    """Add ``output`` = scale · (v − min) / (max − min) over rows of the same ``by``.

    When all values of a group are equal the result is 0.
    """
    by = by or []
    out = _with_stats(df, by, F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    spread = F.col("_hi") - F.col("_lo")
    scaled = F.when(spread == 0, F.lit(0.0)).otherwise(
        F.lit(scale) * F.try_divide(F.col(value) - F.col("_lo"), spread))
    return out.withColumn(output, scaled.cast("double")).drop("_lo", "_hi")
