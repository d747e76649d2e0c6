"""One data set's feeds and the tables derived from them.

``City`` binds the raw feeds of one data set (or the cleaned tables an
earlier run wrote) and builds every derived table on demand, once: block
centroids are checkpointed and counted, since every layer and report joins
against them; the layer sums and price statistics are shared by the scores,
reports and diagnostics that read them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citylens.functions.geo import SEARCH_RADIUS_KM
from citylens.plans import blocks as B
from citylens.plans import cleaning as C
from citylens.plans import pricing as P
from citylens.plans import reports as R
from citylens.plans import scoring as S
from citylens.session import materialize
from citylens.sources.feeds import FeedPaths, read_lines


class City:
    """Derived tables of one data set.

    Build it from raw feeds with ``City(spark, FeedPaths...)`` or from a
    folder of cleaned tables with ``City.from_cleaned``.
    """

    def __init__(self, spark: SparkSession, paths: FeedPaths | None = None,
                 cleaned_dir: str | None = None):
        self.spark = spark
        self.paths = paths
        self.cleaned_dir = cleaned_dir
        self._cleaned: dict[str, DataFrame] = {}
        self._sums: dict[float, DataFrame] = {}
        self._scores: dict[float, DataFrame] = {}
        self._reports: dict[float, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "City":
        return cls(spark, FeedPaths.in_folder(root))

    @classmethod
    def from_cleaned(cls, spark: SparkSession, cleaned_dir: str, paths: FeedPaths | None = None) -> "City":
        """Score from cleaned tables written by ``clean_stage`` (raw feeds unread)."""
        return cls(spark, paths, cleaned_dir=cleaned_dir)

    # Raw and cleaned feeds ------------------------------------------------

    def raw(self, feed: str) -> DataFrame:
        return read_lines(self.spark, self.paths.raw()[feed])

    def classified(self, feed: str) -> DataFrame:
        return C.CLEANERS[feed].classify(self.raw(feed))

    def cleaned(self, feed: str) -> DataFrame:
        if feed not in self._cleaned:
            if self.cleaned_dir is not None:
                self._cleaned[feed] = C.read_cleaned(self.spark, self.cleaned_dir, feed)
            else:
                self._cleaned[feed] = C.clean(feed, self.raw(feed))
        return self._cleaned[feed]

    @property
    def incidents(self) -> DataFrame:
        return self.cleaned("incidents")

    @property
    def valuations(self) -> DataFrame:
        return self.cleaned("valuations")

    @property
    def lots(self) -> DataFrame:
        return self.cleaned("lots")

    @cached_property
    def population(self) -> DataFrame:
        if self.cleaned_dir is not None:
            return self.spark.read.parquet(f"{self.cleaned_dir}/population")
        return C.load_population(read_lines(self.spark, self.paths.population, with_order=True))

    # Blocks ---------------------------------------------------------------

    @cached_property
    def block_table(self) -> DataFrame:
        """Block centroids with their zips, computed once and checkpointed."""
        return materialize(B.block_table(self.lots))

    @cached_property
    def blocks(self) -> DataFrame:
        """Block centroids: ``block_id``, ``lat``, ``lon``, ``lots``."""
        return self.block_table.select("block_id", "lat", "lon", "lots")

    @cached_property
    def block_rows(self) -> int:
        return self.block_table.count()

    @cached_property
    def zips(self) -> DataFrame:
        """The block-to-zip bridge."""
        return B.zips_of(self.block_table)

    # Scores ---------------------------------------------------------------

    def points(self) -> DataFrame:
        return S.layer_points(self.cleaned("incidents"), self.cleaned("stations"), self.cleaned("schools"))

    def sums(self, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
        """Proximity sums of all three layers, computed once per radius."""
        if radius_km not in self._sums:
            self._sums[radius_km] = materialize(
                S.proximity_sums(self.points(), self.blocks, radius_km, block_rows=self.block_rows))
        return self._sums[radius_km]

    def scores(self, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
        if radius_km not in self._scores:
            self._scores[radius_km] = S.block_scores(self.blocks, self.sums(radius_km))
        return self._scores[radius_km]

    def layer_score(self, layer: str, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
        cleaned = {"crime": "incidents", "subway": "stations", "education": "schools"}[layer]
        builder = {"crime": S.crime_points, "subway": S.subway_points,
                   "education": S.education_points}[layer]
        return S.layer_score(self.blocks, builder(self.cleaned(cleaned)), layer, radius_km,
                             block_rows=self.block_rows)

    # Prices ---------------------------------------------------------------

    @cached_property
    def unit_prices(self) -> DataFrame:
        return P.unit_prices(self.valuations)

    @cached_property
    def price_stats(self) -> DataFrame:
        """Fence statistics of unit prices per block."""
        return P.price_stats(self.unit_prices, ["block_id"])

    @cached_property
    def prices(self) -> DataFrame:
        return P.positive_prices(self.price_stats, ["block_id"])

    # Reports --------------------------------------------------------------

    def block_report(self, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
        if radius_km not in self._reports:
            self._reports[radius_km] = R.block_report(self.scores(radius_km), self.prices)
        return self._reports[radius_km]

    def zip_report(self, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
        return R.zip_report(self.block_report(radius_km), self.zips, self.population)
