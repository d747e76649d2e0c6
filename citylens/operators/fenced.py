"""Positional quartiles and the fenced (outlier-trimmed) mean per group.

For a group of n values sorted ascending as v[0..n-1]:

* n <= 2: the result is the plain mean;
* otherwise q1 = v[n div 4] and q3 = v[min((n + n div 2 + 1) div 2, n - 1)],
  the fences are q1 - 1.5·IQR (inclusive) and q3 + 1.5·IQR (exclusive), and
  the result is the mean of the values between them, or 0 if none remain.

Ranks within a group are found without gathering a group into one task. The
values are range-partitioned on (group, value), which splits a hot group
over several partitions, and sorted within each partition; an increasing id
then numbers the rows in global order. Counting each group's rows per
partition (a small table: at most one row per group and partition) gives the
offset of every partition's run, so the id of the row at any rank follows by
arithmetic. Only the two quartile rows per group are then picked out, by a
join on the id, and the fenced mean is an ordinary map-side-combined
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.session import BROADCAST_ROW_LIMIT, materialize

# Fence factor: the fences lie 1.5 interquartile ranges beyond the quartiles.
FENCE_FACTOR = 1.5

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def quartile_positions(n: Column) -> tuple[Column, Column]:
    """0-based positions of q1 and q3 in a sorted group of ``n`` values."""
    k1 = F.floor(n / 4)
    k3 = F.least(F.floor((n + F.floor(n / 2) + 1) / 2), n - 1)
    return k1, k3


def fenced_means(values: DataFrame, keys: list[str], value: str, *,
                 factor: float = FENCE_FACTOR, upper_inclusive: bool = False) -> DataFrame:
    """One row per group of ``keys`` with the fence statistics of ``value``.

    Columns: the keys, ``n`` (values in the group), ``q1``, ``q3``,
    ``lower_fence``, ``upper_fence`` (NULL when n <= 2), ``kept`` (values
    within the fences; all n when n <= 2) and ``fenced_mean``. Repeated
    values count each time. NULL values are ignored.
    """
    # Range partitioning reads its input twice, first to find the ranges, so the values are computed before it.
    vals = materialize(values.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_v"),
        # Identical values of a group are interchangeable; the tie-breaker
        # only lets the range partitioner split a group of equal values.
        F.monotonically_increasing_id().alias("_tie"),
    ))
    ordered = materialize(
        vals.repartitionByRange(*keys, "_v", "_tie")
        .sortWithinPartitions(*keys, "_v", "_tie")
        .select(*keys, "_v", F.monotonically_increasing_id().alias("_seq"))
    )

    runs = ordered.groupBy(F.shiftright(F.col("_seq"), _PARTITION_SHIFT).alias("_part"), *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    runs = runs.select(
        *keys, "_cnt", "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("n"),
    )
    groups = runs.groupBy(*keys).agg(F.first("n").alias("n"))
    n_groups = groups.count()

    k1, k3 = quartile_positions(F.col("n"))

    def at(k: Column) -> Column:
        inside = (F.col("_offset") <= k) & (k < F.col("_offset") + F.col("_cnt"))
        return F.when(inside, F.col("_first") + k - F.col("_offset"))

    targets = (runs.where(F.col("n") >= 3)
               .select(*keys, F.explode(F.array(
                   F.struct(F.lit(1).alias("_which"), at(k1).alias("_at")),
                   F.struct(F.lit(3).alias("_which"), at(k3).alias("_at")))).alias("_t"))
               .select(*keys, "_t._which", "_t._at")
               .where(F.col("_at").isNotNull()))
    picked = ordered.select("_seq", "_v").join(
        _maybe_broadcast(targets, 2 * n_groups), F.col("_seq") == F.col("_at"))
    quartiles = picked.groupBy(*keys).agg(
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("q1"),
        F.max(F.when(F.col("_which") == 3, F.col("_v"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = groups.join(quartiles, keys, "left").select(
        *keys, "n", "q1", "q3",
        (F.col("q1") - factor * iqr).alias("lower_fence"),
        (F.col("q3") + factor * iqr).alias("upper_fence"),
    )

    v = F.col("_v")
    upper_ok = (v <= F.col("upper_fence")) if upper_inclusive else (v < F.col("upper_fence"))
    keep = F.col("lower_fence").isNull() | ((v >= F.col("lower_fence")) & upper_ok)
    sums = ordered.join(_maybe_broadcast(fences, n_groups), keys).groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("q3").alias("q3"),
        F.first("lower_fence").alias("lower_fence"), F.first("upper_fence").alias("upper_fence"),
        F.count(F.when(keep, 1)).alias("kept"),
        F.sum(F.when(keep, v)).alias("_kept_sum"),
    )
    mean = F.when(F.col("kept") > 0, F.col("_kept_sum") / F.col("kept")).otherwise(F.lit(0.0))
    return sums.select(*keys, "n", "q1", "q3", "lower_fence", "upper_fence", "kept",
                       mean.cast("double").alias("fenced_mean"))
