"""Forecasts of block prices from earlier assessment rolls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.session import materialize

# Years that a forecast learns from.
FORECAST_YEARS = 3


def forecast_prices(year_prices: DataFrame, year: int, years: int = FORECAST_YEARS) -> DataFrame:
    """The price per unit of area to expect of each block in ``year``.

    ``year_prices`` has year, block_id and avg_price (above 0). Only the
    ``years`` before ``year`` are used. The city's yearly growth is the median,
    over all blocks, of the change from one year to the next. Each price of a
    block is carried forward by that growth, and the median of the carried
    prices is the forecast, so a single odd year does not decide it.

    One row per block with a price in one of the years: block_id and
    forecast_price, above 0.
    """
    known = materialize(year_prices.where(F.col("year").isin([str(y) for y in range(year - years, year)])).select(
        "block_id", F.col("year").cast("int").alias("year"), F.log("avg_price").alias("log_price")))
    block = Window.partitionBy("block_id").orderBy("year")  # a few rows per block
    change = (F.col("log_price") - F.lag("log_price").over(block)) / (F.col("year") - F.lag("year").over(block))
    growth = known.select(change.alias("change")).agg(F.percentile_approx("change", 0.5, 10_000)).first()[0] or 0.0
    carried = F.col("log_price") + growth * (year - F.col("year"))
    return known.groupBy("block_id").agg(F.exp(F.median(carried)).alias("forecast_price"))
