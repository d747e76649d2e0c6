"""Cleaners for the five raw feeds and the population list.

Each cleaner classifies every raw line once, in a single pass of built-in
expressions:

* ``header``   -- a header line (it may repeat mid-file), dropped;
* ``rejected`` -- a malformed line, quarantined with the first failing check;
* ``filtered`` -- a well-formed line outside the wanted rows (report year
  before 2019, roll year other than 2020, zero value or area), dropped;
* ``kept``     -- a row of the cleaned table.

The classified frame carries the raw ``line``, ``outcome``, ``reason`` and
the typed output columns, so the cleaned table, the quarantine and the line
accounting all derive from one parse. Repeated lines stay repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.geo import valid_coordinates
from citylens.functions.text import (
    NUMBER_PATTERN,
    fill_blank,
    is_empty,
    is_integer,
    named_field,
    strip_chars,
    strip_edges,
    to_double,
    with_fields,
)
from citylens.sources.sinks import write_table

HEADER, KEPT, FILTERED, REJECTED = "header", "kept", "filtered", "rejected"

# Suspect age groups a complaint may carry; anything else becomes UNKNOWN.
AGE_GROUPS = ["<18", "18-24", "25-44", "45-64", "65+"]

# Borough abbreviations of the lot feed and the names they stand for.
BOROUGH_NAMES = {
    "BX": "Bronx",
    "BK": "Brooklyn",
    "MN": "Manhattan",
    "QN": "Queens",
    "SI": "Staten Island",
}

# First report year the incident table keeps, and the roll year of valuations.
FIRST_REPORT_YEAR = 2019
VALUATION_ROLL_YEAR = "2020"

INCIDENT_COLUMNS = ["complaint_id", "report_date", "offense", "level", "borough", "lat", "lon",
                    "x_coord", "y_coord", "suspect_age", "suspect_race", "suspect_sex"]
STATION_COLUMNS = ["station_id", "name", "lat", "lon", "lines"]
SCHOOL_COLUMNS = ["school_code", "bbl", "lat", "lon", "zipcode", "name", "grades", "open_date"]
VALUATION_COLUMNS = ["parcel_id", "zipcode", "market_value", "boro_code", "block", "lot",
                     "zoning", "year_built", "area"]
LOT_COLUMNS = ["bbl", "boro_code", "borough", "block", "lot", "zipcode", "address", "lat", "lon",
               "x_coord", "y_coord"]


def _decide(steps: list[tuple[Column, str, str | None]]) -> tuple[Column, Column]:
    """Outcome and reason of the first step whose condition holds, else kept.

    The conditions are tested once, in order, into a step number; outcome and
    reason are then looked up by that number.
    """
    step: Column = F.lit(0)
    for i, (condition, _, _) in reversed(list(enumerate(steps, start=1))):
        step = F.when(F.coalesce(condition, F.lit(False)), F.lit(i)).otherwise(step)
    outcomes = F.array(F.lit(KEPT), *[F.lit(result) for _, result, _ in steps])
    reasons = F.array(F.lit(None).cast("string"), *[F.lit(why).cast("string") for _, _, why in steps])
    return F.element_at(outcomes, step + 1), F.element_at(reasons, step + 1)


def _fields(lines: DataFrame, positions: list[int], keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line once and name the fields a cleaner reads ``f<position>``.

    Each field is unquoted a single time; later projections refer to the
    named columns, which keeps the generated code small.
    """
    p = with_fields(lines, keep=keep)
    return p.select("line", F.size("fields").alias("n_fields"), *keep,
                    *[named_field("fields", i).alias(f"f{i}") for i in sorted(set(positions))])


def _any_empty(positions: list[int]) -> Column:
    cond = F.lit(False)
    for p in positions:
        cond = cond | is_empty(F.col(f"f{p}"))
    return cond


def _classified(parsed: DataFrame, typed: dict[str, Column], steps,
                outputs: dict[str, Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify parsed lines: derive ``typed`` values, decide, and project."""
    staged = parsed.withColumns(typed) if typed else parsed
    outcome, reason = _decide(steps)
    decided = staged.select("*", outcome.alias("outcome"), reason.alias("reason"))
    # The classified rows pass through a generator so that filters on the
    # outcome stay above it: pushed below, they would repeat every check.
    row = F.struct(
        F.col("line").alias("line"), F.col("outcome").alias("outcome"), F.col("reason").alias("reason"),
        *[F.col(c).alias(c) for c in keep],
        *[expr.alias(name) for name, expr in outputs.items()],
    )
    return decided.select(F.inline(F.array(row)))


def report_year(report_date: Column) -> Column:
    """Year of a report date: the trimmed text from its 7th character, as an int.

    NULL when that text is not an integer.
    """
    text = F.substring(strip_edges(report_date), 7, 2**31 - 1)
    return F.when(is_integer(text), text.try_cast("int"))


def classify_incidents(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify police complaint lines (35 fields; header ``CMPLNT_NUM``).
    Columns of ``lines`` named in ``keep`` stay."""
    p = _fields(lines, [0, 6, 8, 12, 13, 21, 22, 23, 24, 25, 27, 28], keep)
    c = F.col
    typed = {"lat_v": to_double(c("f27")), "lon_v": to_double(c("f28")), "year_v": report_year(c("f6"))}
    steps = [
        (c("line").startswith("CMPLNT_NUM"), HEADER, None),
        (c("n_fields") != 35, REJECTED, "field_count"),
        (_any_empty([0, 6, 21, 22, 27, 28]), REJECTED, "missing_field"),
        (c("year_v").isNull(), REJECTED, "bad_date"),
        (~valid_coordinates(c("lat_v"), c("lon_v")), REJECTED, "bad_coordinate"),
        (c("year_v") < FIRST_REPORT_YEAR, FILTERED, None),
    ]
    outputs = {
        "complaint_id": c("f0"),
        "report_date": c("f6"),
        "offense": fill_blank(c("f8")),
        "level": fill_blank(c("f12")),
        "borough": fill_blank(c("f13")),
        "lat": c("lat_v"),
        "lon": c("lon_v"),
        "x_coord": c("f21"),
        "y_coord": c("f22"),
        "suspect_age": F.when(c("f23").isin(AGE_GROUPS), c("f23")).otherwise(F.lit("UNKNOWN")),
        "suspect_race": fill_blank(c("f24")),
        "suspect_sex": fill_blank(c("f25")),
    }
    return _classified(p, typed, steps, outputs, keep)


def current_incidents(lines: DataFrame) -> DataFrame:
    """The last kept row of each complaint number, in the order of the feed.

    ``lines`` needs ``line_order``. All columns come from one line; a later
    line that is rejected or filtered replaces nothing.
    """
    kept = kept_rows(classify_incidents(lines, ("line_order",)), [*INCIDENT_COLUMNS, "line_order"])
    return (kept.groupBy("complaint_id").agg(F.max_by(F.struct(*INCIDENT_COLUMNS[1:]), "line_order").alias("_last"))
            .select("complaint_id", "_last.*"))


_WKT_POINT = r"^POINT \((" + NUMBER_PATTERN + r") (" + NUMBER_PATTERN + r")\)\z"


def classify_stations(lines: DataFrame) -> DataFrame:
    """Classify subway station lines (6 fields; header ``URL``)."""
    p = _fields(lines, [1, 2, 3, 4, 5])
    c = F.col
    typed = {
        "lon_v": F.regexp_extract(c("f3"), _WKT_POINT, 1).try_cast("double"),
        "lat_v": F.regexp_extract(c("f3"), _WKT_POINT, 2).try_cast("double"),
        "wkt_ok": F.coalesce(c("f3").rlike(_WKT_POINT), F.lit(False)),
    }
    steps = [
        (c("line").startswith("URL"), HEADER, None),
        (c("n_fields") != 6, REJECTED, "field_count"),
        (is_empty(c("f5")), REJECTED, "empty_last_field"),
        (_any_empty([1, 2, 3]), REJECTED, "missing_field"),
        (~(c("wkt_ok") & valid_coordinates(c("lat_v"), c("lon_v"))), REJECTED, "bad_geometry"),
    ]
    outputs = {
        "station_id": c("f1"),
        "name": c("f2"),
        "lat": c("lat_v"),
        "lon": c("lon_v"),
        "lines": fill_blank(c("f4")),
    }
    return _classified(p, typed, steps, outputs)


# From the first "NY 1" of a school location: the zip text up to "(", then
# "(lat, lon)".
_ADDRESS_POINT = r"^(1[^(]*)\(([^,)]*),([^)]*)\)"


def classify_schools(lines: DataFrame) -> DataFrame:
    """Classify school location lines (39 fields; header ``FISCAL_YEAR``)."""
    p = _fields(lines, [0, 4, 9, 10, 20, 38])
    c = F.col
    at = F.instr(c("f38"), "NY 1")
    p = p.withColumn("tail", F.when(at > 0, F.substring(c("f38"), at + 3, 2**31 - 1)))
    typed = {
        "zip_v": strip_edges(F.regexp_extract(c("tail"), _ADDRESS_POINT, 1)),
        "lat_v": to_double(strip_edges(F.regexp_extract(c("tail"), _ADDRESS_POINT, 2))),
        "lon_v": to_double(strip_edges(F.regexp_extract(c("tail"), _ADDRESS_POINT, 3))),
        "point_ok": F.coalesce(c("tail").rlike(_ADDRESS_POINT), F.lit(False)),
    }
    steps = [
        (c("line").startswith("FISCAL_YEAR"), HEADER, None),
        (c("n_fields") != 39, REJECTED, "field_count"),
        (_any_empty([0, 20, 38]), REJECTED, "missing_field"),
        (~(c("point_ok") & valid_coordinates(c("lat_v"), c("lon_v"))), REJECTED, "bad_location"),
    ]
    outputs = {
        "school_code": strip_edges(c("f0")),
        "bbl": strip_edges(c("f20")),
        "lat": c("lat_v"),
        "lon": c("lon_v"),
        "zipcode": c("zip_v"),
        "name": strip_edges(c("f4")),
        "grades": strip_edges(c("f9")),
        "open_date": strip_edges(c("f10")),
    }
    return _classified(p, typed, steps, outputs)


def classify_valuations(lines: DataFrame, roll_year: str | None = VALUATION_ROLL_YEAR) -> DataFrame:
    """Classify property assessment lines (139 fields; header ``PARID``).

    Only roll year ``roll_year`` is kept; with ``roll_year=None`` every
    non-empty year is kept and the rows carry a ``year`` column.
    """
    p = _fields(lines, [0, 1, 2, 3, 7, 57, 73, 77, 88, 90])
    c = F.col
    typed = {
        # A market value is an optional minus followed by digits.
        "value_v": F.when(F.coalesce(c("f57").rlike(r"^-?[0-9]+\z"), F.lit(False)),
                          c("f57").try_cast("bigint")),
        "area_v": to_double(c("f88")),
    }
    wrong_year = (c("f7") != F.lit(roll_year)) if roll_year is not None else is_empty(c("f7"))
    area = c("area_v")
    steps = [
        (c("line").startswith("PARID"), HEADER, None),
        (c("n_fields") != 139, REJECTED, "field_count"),
        (wrong_year, FILTERED, None),
        (_any_empty([0, 1, 2, 3, 57, 77, 88]), REJECTED, "missing_field"),
        (c("value_v").isNull(), REJECTED, "bad_value"),
        (area.isNull() | F.isnan(area) | (F.abs(area) == float("inf")), REJECTED, "bad_area"),
        ((c("value_v") == 0) | (area == 0.0), FILTERED, None),
    ]
    outputs = {
        "parcel_id": c("f0"),
        "zipcode": c("f77"),
        "market_value": c("value_v"),
        "boro_code": c("f1"),
        "block": c("f2"),
        "lot": c("f3"),
        "zoning": c("f73"),
        "year_built": c("f90"),
        "area": area,
    }
    if roll_year is None:
        outputs["year"] = c("f7")
    return _classified(p, typed, steps, outputs)


def classify_lots(lines: DataFrame) -> DataFrame:
    """Classify tax lot lines (75 or more fields; header ``borough``)."""
    p = _fields(lines, [0, 1, 2, 8, 14, 67, 68, 71, 72, 73, 74])
    c = F.col
    names = F.create_map(*[F.lit(x) for kv in BOROUGH_NAMES.items() for x in kv])
    typed = {"lat_v": to_double(c("f73")), "lon_v": to_double(c("f74"))}
    steps = [
        (c("line").startswith("borough"), HEADER, None),
        (c("n_fields") < 75, REJECTED, "field_count"),
        (is_empty(c("f73")) | is_empty(c("f74")), REJECTED, "missing_coordinate"),
        (~valid_coordinates(c("lat_v"), c("lon_v")), REJECTED, "bad_coordinate"),
        (~c("f0").isin(list(BOROUGH_NAMES)), REJECTED, "bad_borough"),
    ]
    outputs = {
        "bbl": c("f68"),
        "boro_code": fill_blank(c("f67")),
        "borough": F.try_element_at(names, c("f0")),
        "block": fill_blank(c("f1")),
        "lot": fill_blank(c("f2")),
        "zipcode": fill_blank(c("f8")),
        "address": fill_blank(c("f14")),
        "lat": c("lat_v"),
        "lon": c("lon_v"),
        "x_coord": c("f71"),
        "y_coord": c("f72"),
    }
    return _classified(p, typed, steps, outputs)


def classify_population(lines: DataFrame) -> DataFrame:
    """Classify population lines ``zip,population``; no header is expected.

    A line needs two fields, a zip and a population that reads as a finite
    number once double quotes and thousands commas are removed. ``line_order``
    is passed through when the input has it.
    """
    keep = ("line_order",) if "line_order" in lines.columns else ()
    p = _fields(lines, [0, 1], keep=keep)
    c = F.col
    typed = {"population_v": to_double(strip_chars(c("f1"), '",'))}
    pop = c("population_v")
    steps = [
        (c("n_fields") < 2, REJECTED, "field_count"),
        (is_empty(c("f0")), REJECTED, "missing_zipcode"),
        (pop.isNull() | F.isnan(pop) | (F.abs(pop) == float("inf")), REJECTED, "bad_population"),
    ]
    outputs = {"zipcode": c("f0"), "population": pop}
    return _classified(p, typed, steps, outputs, keep=keep)


def load_population(lines: DataFrame) -> DataFrame:
    """Population by zip code, the latest line in table order winning.

    ``lines`` needs ``line_order`` (see ``read_lines(..., with_order=True)``).
    One row per zip: ``zipcode`` (as written, untrimmed), ``population``.
    """
    kept = classify_population(lines).where(F.col("outcome") == KEPT)
    return (kept.groupBy("zipcode")
            .agg(F.max_by("population", "line_order").alias("population")))


@dataclass(frozen=True)
class Cleaner:
    """A feed's classifier and the columns of its cleaned table."""

    name: str
    classify: Callable[[DataFrame], DataFrame]
    columns: list[str]


CLEANERS: dict[str, Cleaner] = {
    "incidents": Cleaner("incidents", classify_incidents, INCIDENT_COLUMNS),
    "stations": Cleaner("stations", classify_stations, STATION_COLUMNS),
    "schools": Cleaner("schools", classify_schools, SCHOOL_COLUMNS),
    "valuations": Cleaner("valuations", classify_valuations, VALUATION_COLUMNS),
    "lots": Cleaner("lots", classify_lots, LOT_COLUMNS),
}


def kept_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """The cleaned table: output columns of the kept lines."""
    return classified.where(F.col("outcome") == KEPT).select(*columns)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The quarantine: each rejected line as read, with its first failing check."""
    return classified.where(F.col("outcome") == REJECTED).select("line", "reason")


def clean(feed: str, lines: DataFrame) -> DataFrame:
    """The cleaned rows of ``feed`` ("incidents", "stations", ...) from raw lines."""
    cleaner = CLEANERS[feed]
    return kept_rows(cleaner.classify(lines), cleaner.columns)


def rejects(feed: str, lines: DataFrame) -> DataFrame:
    """The quarantined lines of ``feed`` with their reasons."""
    return rejected_rows(CLEANERS[feed].classify(lines))


def line_accounting(feed: str, classified: DataFrame) -> DataFrame:
    """One row ``(feed, raw_lines, header_lines, kept, filtered, rejected)``.

    ``raw_lines = header_lines + kept + filtered + rejected`` by construction.
    """
    def n(outcome: str) -> Column:
        return F.count(F.when(F.col("outcome") == outcome, 1))

    return classified.agg(
        F.lit(feed).alias("feed"),
        F.count(F.lit(1)).alias("raw_lines"),
        n(HEADER).alias("header_lines"),
        n(KEPT).alias("kept"),
        n(FILTERED).alias("filtered"),
        n(REJECTED).alias("rejected"),
    )


def cleaned_path(out_dir: str, feed: str) -> str:
    return f"{out_dir}/{feed}"


def rejects_path(out_dir: str, feed: str) -> str:
    return f"{out_dir}/{feed}_rejects"


def run_cleaner(spark: SparkSession, feed: str, lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean one feed into ``<out_dir>/<feed>`` and ``<out_dir>/<feed>_rejects``.

    The lines are parsed once: the classified rows are persisted while both
    tables and the line accounting are produced, then released. Earlier
    output is replaced. Returns the accounting row, read from the written
    accounting table ``<out_dir>/<feed>_accounting``.
    """
    cleaner = CLEANERS[feed]
    # Only quarantined rows need the raw text and only kept rows their values;
    # without the rest, the persisted rows are about the size of the cleaned table.
    classified = (cleaner.classify(lines)
                  .select(F.when(F.col("outcome") == REJECTED, F.col("line")).alias("line"), "outcome", "reason",
                          *[F.when(F.col("outcome") == KEPT, F.col(c)).alias(c) for c in cleaner.columns])
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_table(kept_rows(classified, cleaner.columns), cleaned_path(out_dir, feed))
        write_table(rejected_rows(classified), rejects_path(out_dir, feed))
        write_table(line_accounting(feed, classified).coalesce(1), f"{out_dir}/{feed}_accounting")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_dir}/{feed}_accounting")


def clean_stage(spark: SparkSession, raw_paths: dict[str, str], out_dir: str,
                read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """Run all five cleaners and account for every input line.

    ``raw_paths`` maps feed names to raw feed paths and ``read`` reads one
    (usually ``citylens.sources.read_lines``). Writes five cleaned tables,
    five reject tables and ``<out_dir>/accounting`` (one row per feed).
    """
    # The feeds are independent: their jobs are submitted together and
    # Spark's scheduler shares the executors between them.
    with ThreadPoolExecutor(max_workers=len(CLEANERS)) as pool:
        accounts = list(pool.map(
            lambda feed: run_cleaner(spark, feed, read(spark, raw_paths[feed]), out_dir), CLEANERS))
    combined = accounts[0]
    for more in accounts[1:]:
        combined = combined.unionByName(more)
    write_table(combined.coalesce(1), f"{out_dir}/accounting")
    return spark.read.parquet(f"{out_dir}/accounting")


def read_cleaned(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """A cleaned table written by ``run_cleaner`` or ``clean_stage``."""
    return spark.read.parquet(cleaned_path(out_dir, feed)).select(*CLEANERS[feed].columns)
