"""The whole batch job: clean, profile, score and report.

Layout of an output folder ``out``:

* ``out/cleaned/<feed>``, ``out/cleaned/<feed>_rejects`` -- the five cleaned
  tables and their quarantines; ``out/cleaned/population`` and
  ``out/cleaned/population_rejects``; ``out/cleaned/accounting``;
* ``out/profiled/<dataset>/metric=<name>/`` -- text lines ``key : value``,
  and ``out/profiled/all`` with the combined long profile;
* ``out/processed/block_report`` and ``out/processed/zip_report`` (sorted by
  population, then zip code); as headerless CSV they are
  ``out/processed/boroughBlock`` and ``out/processed/zipcode``.

Every stage replaces its outputs, so a run stopped part way and started
again leaves the same outputs as an uninterrupted run; ``resume_scoring``
restarts from the cleaned tables without reading the raw feeds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from citylens.functions.geo import SEARCH_RADIUS_KM
from citylens.plans import cleaning as C
from citylens.plans import lookup as L
from citylens.plans import profiles as PR
from citylens.plans import reports as R
from citylens.plans.city import City
from citylens.sources.feeds import FeedPaths, read_lines, read_location_requests, read_zip_requests
from citylens.sources.sinks import read_table, write_profile, write_sorted_table, write_table

# Folders of the block report and the zip report, by the format they are written in.
REPORT_FOLDERS = {"parquet": ("block_report", "zip_report"), "csv": ("boroughBlock", "zipcode")}


def cleaned_dir(out: str) -> str:
    return f"{out}/cleaned"


def clean_all(spark: SparkSession, paths: FeedPaths, out: str) -> DataFrame:
    """Clean the five feeds and the population list into ``out/cleaned``.

    Returns the line accounting of the five feeds.
    """
    target = cleaned_dir(out)
    accounting = C.clean_stage(spark, paths.raw(), target, read_lines)
    population_lines = read_lines(spark, paths.population, with_order=True)
    write_table(C.load_population(population_lines), f"{target}/population")
    write_table(C.rejected_rows(C.classify_population(population_lines)), f"{target}/population_rejects")
    return accounting


def profile_all(spark: SparkSession, out: str) -> DataFrame:
    """Write the profiles of the five feeds from their written cleaned tables
    and the line accounting; no raw feed is read.

    Returns the combined long profile ``(dataset, metric, key, value)``.
    """
    account = {r["feed"]: r for r in spark.read.parquet(f"{cleaned_dir(out)}/accounting").collect()}

    def one(feed: str) -> DataFrame:
        cleaned = C.read_cleaned(spark, cleaned_dir(out), feed)
        prof = PR.profile(feed, cleaned, account[feed]["raw_lines"] - account[feed]["kept"])
        write_profile(prof, f"{out}/profiled/{PR.PROFILE_DATASETS[feed]}")
        return prof

    with ThreadPoolExecutor(max_workers=len(C.CLEANERS)) as pool:
        profiles = dict(zip(C.CLEANERS, pool.map(one, C.CLEANERS)))
    combined = PR.profile_stage(profiles)
    write_table(combined, f"{out}/profiled/all")
    return spark.read.parquet(f"{out}/profiled/all")


def score_and_report(spark: SparkSession, out: str, radius_km: float = SEARCH_RADIUS_KM,
                     fmt: str = "parquet") -> DataFrame:
    """Build both reports from the cleaned tables in ``out/cleaned``.

    Writes the block report and the sorted zip report to their folders in
    ``out/processed``; returns the zip report as written.
    """
    city = City.from_cleaned(spark, cleaned_dir(out))
    block_path, zip_path = (f"{out}/processed/{x}" for x in REPORT_FOLDERS[fmt])
    write_table(city.block_report(radius_km), block_path, fmt)
    report = read_table(spark, block_path, R.BLOCK_REPORT_SCHEMA, fmt)
    zips = R.zip_report(report, city.zips, city.population)
    write_sorted_table(zips, zip_path, "population", "zipcode", fmt=fmt)
    return read_table(spark, zip_path, R.ZIP_REPORT_SCHEMA, fmt)


def full_run(spark: SparkSession, paths: FeedPaths, out: str,
             radius_km: float = SEARCH_RADIUS_KM, fmt: str = "parquet") -> DataFrame:
    """Clean, profile, score and report one set of raw feeds into ``out``; the
    reports are written as ``fmt``."""
    clean_all(spark, paths, out)
    profile_all(spark, out)
    return score_and_report(spark, out, radius_km, fmt)


def full_run_csv(spark: SparkSession, root: str) -> DataFrame:
    """The whole job over one folder of six CSV files, with everything it makes
    in ``root/output`` and both reports as CSV. A line of a file ends at LF, CR
    or CR LF. Returns the zip report as read back."""
    return full_run(spark, FeedPaths.in_csv_folder(root), f"{root.rstrip('/')}/output", fmt="csv")


def resume_scoring(spark: SparkSession, out: str, radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Rebuild both reports from the cleaned tables an earlier run wrote.

    Returns the block report as written.
    """
    score_and_report(spark, out, radius_km)
    return spark.read.parquet(f"{out}/processed/block_report")


def answer_from_reports(spark: SparkSession, out: str, requests: FeedPaths) -> DataFrame:
    """Answer both request logs from the reports an earlier run wrote to
    ``out/processed``; no raw feed is read."""
    return L.written_report_answers(read_zip_requests(spark, requests.zip_requests),
                                    read_location_requests(spark, requests.location_requests),
                                    spark.read.parquet(f"{out}/processed/zip_report"),
                                    spark.read.parquet(f"{out}/processed/block_report"))
