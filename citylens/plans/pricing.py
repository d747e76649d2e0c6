"""Property prices per unit of land area, trimmed of outliers per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.geo import SEARCH_RADIUS_KM
from citylens.operators.fenced import fenced_means
from citylens.operators.radius import radius_join
from citylens.plans.blocks import with_block_id
from citylens.session import materialize


def unit_prices(valuations: DataFrame) -> DataFrame:
    """Every cleaned valuation with ``block_id`` and ``unit_price`` = value / area.

    Columns: ``parcel_id``, ``block_id``, ``zipcode``, ``unit_price``, plus
    ``year`` when the valuations carry one. Repeated rows stay; negative
    values stay.
    """
    extra = ["year"] if "year" in valuations.columns else []
    return with_block_id(valuations).select(
        "parcel_id", "block_id", "zipcode",
        F.try_divide(F.col("market_value").cast("double"), F.col("area")).alias("unit_price"),
        *extra,
    )


def price_stats(prices: DataFrame, keys: list[str]) -> DataFrame:
    """Fence statistics and fenced mean of ``unit_price`` per group of ``keys``."""
    return fenced_means(prices, keys, "unit_price")


def positive_prices(stats: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, avg_price)`` for groups whose fenced mean is above 0."""
    return (stats.where(F.col("fenced_mean") > 0)
            .select(*keys, F.col("fenced_mean").alias("avg_price")))


def block_prices(valuations: DataFrame) -> DataFrame:
    """``(block_id, avg_price)``: the fenced mean unit price of each block, if above 0."""
    return positive_prices(price_stats(unit_prices(valuations), ["block_id"]), ["block_id"])


def block_price_quartiles(stats: DataFrame) -> DataFrame:
    """Quartiles, fences and kept count for blocks with three or more values."""
    return (stats.where(F.col("n") >= 3)
            .select("block_id", "n", "q1", "q3", "lower_fence", "upper_fence", "kept"))


def zip_fenced_prices(valuations: DataFrame) -> DataFrame:
    """``(zipcode, valuations, avg_price)`` over the valuations' own zip field."""
    stats = price_stats(unit_prices(valuations), ["zipcode"])
    return (stats.where(F.col("fenced_mean") > 0)
            .select("zipcode", F.col("n").alias("valuations"), F.col("fenced_mean").alias("avg_price")))


def year_block_prices(valuations_all_years: DataFrame) -> DataFrame:
    """``(year, block_id, avg_price)`` for every roll year on file."""
    stats = price_stats(unit_prices(valuations_all_years), ["year", "block_id"])
    return positive_prices(stats, ["year", "block_id"])


def unpriced_blocks(blocks: DataFrame, stats: DataFrame) -> DataFrame:
    """Blocks with lots but no price, with the number of valuations and why.

    ``no_valuation``: no kept valuation row has the block's key;
    ``fenced_out``: more than two values and none within the fences;
    ``not_positive``: otherwise, the mean is not above 0.
    """
    joined = blocks.select("block_id").join(stats, "block_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    reason = (F.when(n == 0, F.lit("no_valuation"))
              .when((n > 2) & (F.col("kept") == 0), F.lit("fenced_out"))
              .otherwise(F.lit("not_positive")))
    return (joined.where(F.col("fenced_mean").isNull() | (F.col("fenced_mean") <= 0))
            .select("block_id", n.cast("bigint").alias("valuations"), reason.alias("reason")))


def orphan_valuation_blocks(valuations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Valuation block keys that no block with lots has, with their row counts."""
    counts = with_block_id(valuations).groupBy("block_id").agg(F.count(F.lit(1)).alias("valuations"))
    return counts.join(blocks.select("block_id"), "block_id", "left_anti")


def complete_block_prices(blocks: DataFrame, prices: DataFrame, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """A price for every block: its own, or the mean of the priced blocks
    within the radius.

    Columns: ``block_id``, ``price``, ``basis`` (``own``, ``nearby`` or
    ``none``) and ``neighbours``, the number of blocks averaged. Filled prices
    feed no other block.
    """
    known = materialize(blocks.select("block_id", "lat", "lon").join(prices.select("block_id", "avg_price"), "block_id", "left"))
    priced = known.where("avg_price IS NOT NULL")
    near = radius_join(known.where("avg_price IS NULL").select("block_id", "lat", "lon"),
                       priced.select(F.col("avg_price").alias("near_price"), "lat", "lon"), radius_km,
                       target_key="near_price", how="left")
    filled = near.groupBy("block_id").agg(F.avg("near_price").alias("price"), F.count("near_price").alias("neighbours"))
    return (priced.select("block_id", F.col("avg_price").alias("price"), F.lit("own").alias("basis"),
                          F.lit(0).cast("long").alias("neighbours"))
            .unionByName(filled.withColumn("basis", F.when(F.col("neighbours") > 0, "nearby").otherwise("none"))))
