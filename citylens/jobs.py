"""Ready-to-run jobs over one folder of feed exports.

Each function takes a ``SparkSession`` and the folder holding the feed
exports (``complaint_lines.parquet``, ``lot_lines.parquet``, ... see
``citylens.sources.FeedPaths.in_folder``) and returns a DataFrame. Jobs
that write tables put them under ``spark.checkpoint.dir`` in a folder named
after the job and its input, so a rerun replaces its earlier output and a
restarted stream resumes from its checkpoint.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from citylens.plans import access as A
from citylens.plans import cleaning as C
from citylens.plans import forecast as FC
from citylens.plans import lookup as L
from citylens.plans import pipeline as PL
from citylens.plans import pricing as P
from citylens.plans import profiles as PR
from citylens.plans import quality as Q
from citylens.plans import reports as R
from citylens.plans import scoring as S
from citylens.plans import stats as ST
from citylens.plans.city import City
from citylens.session import run_folder
from citylens.sources.feeds import FeedPaths, read_lines, read_location_requests, read_zip_requests
from citylens.sources.sinks import write_profile, write_sorted_table, write_table
from citylens import streaming as SS

ONE_KM = 1.0


# Cleaning -----------------------------------------------------------------

def _clean_job(spark: SparkSession, root: str, feed: str) -> DataFrame:
    out = run_folder(spark, "clean", root)
    raw = FeedPaths.in_folder(root).raw()[feed]
    C.run_cleaner(spark, feed, read_lines(spark, raw), out)
    return C.read_cleaned(spark, out, feed)


def clean_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned complaints (reports from 2019 on); writes the table and its quarantine."""
    return _clean_job(spark, root, "incidents")


def clean_stations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned subway stations; writes the table and its quarantine."""
    return _clean_job(spark, root, "stations")


def clean_schools(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned school locations; writes the table and its quarantine."""
    return _clean_job(spark, root, "schools")


def clean_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned 2020 valuations; writes the table and its quarantine."""
    return _clean_job(spark, root, "valuations")


def clean_lots(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tax lots; writes the table and its quarantine."""
    return _clean_job(spark, root, "lots")


def clean_stage(spark: SparkSession, root: str) -> DataFrame:
    """All five cleaners, written; one accounting row per feed."""
    paths = FeedPaths.in_folder(root)
    return C.clean_stage(spark, paths.raw(), run_folder(spark, "clean_stage", root), read_lines)


def load_population(spark: SparkSession, root: str) -> DataFrame:
    """Population by zip code, the later of repeated zips winning; writes the quarantine."""
    lines = read_lines(spark, FeedPaths.in_folder(root).population, with_order=True)
    write_table(C.rejected_rows(C.classify_population(lines)),
                f"{run_folder(spark, 'clean', root)}/population_rejects")
    return C.load_population(lines)


def current_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One row per complaint number: the last one the cleaner keeps."""
    return C.current_incidents(read_lines(spark, FeedPaths.in_folder(root).complaints, with_order=True))


def _rejects(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return City.from_folder(spark, root).classified(feed).where("outcome = 'rejected'").select("line", "reason")


def incident_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Complaint lines the incident cleaner quarantines, with the first failing check."""
    return _rejects(spark, root, "incidents")


def station_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Station lines the station cleaner quarantines."""
    return _rejects(spark, root, "stations")


def school_rejects(spark: SparkSession, root: str) -> DataFrame:
    """School lines the school cleaner quarantines."""
    return _rejects(spark, root, "schools")


def valuation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Assessment lines the valuation cleaner quarantines."""
    return _rejects(spark, root, "valuations")


def lot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Tax lot lines the lot cleaner quarantines."""
    return _rejects(spark, root, "lots")


# Blocks and scores --------------------------------------------------------

def block_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Every block at the spherical mean of its lots, with its lot count."""
    return City.from_folder(spark, root).blocks


def block_zips(spark: SparkSession, root: str) -> DataFrame:
    """The block-to-zip bridge."""
    return City.from_folder(spark, root).zips


def crime_score(spark: SparkSession, root: str) -> DataFrame:
    """Every block scored 0-10 by felonies within 1.5 km."""
    return City.from_folder(spark, root).layer_score("crime")


def subway_score(spark: SparkSession, root: str) -> DataFrame:
    """Every block scored 0-10 by stations within 1.5 km, weighted by lines."""
    return City.from_folder(spark, root).layer_score("subway")


def education_score(spark: SparkSession, root: str) -> DataFrame:
    """Every block scored 0-10 by schools within 1.5 km."""
    return City.from_folder(spark, root).layer_score("education")


def radius_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every complaint paired with every block centroid within 1.5 km."""
    city = City.from_folder(spark, root)
    return S.radius_pairs(city.incidents, city.blocks, block_rows=city.block_rows)


def proximity_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per layer and block: points within 1.5 km and their total weight."""
    return City.from_folder(spark, root).sums()


def layer_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per layer and block: the share of the layer's total weight in range."""
    return S.layer_shares(City.from_folder(spark, root).sums())


def top_felony_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The twenty blocks with most felonies within 1.5 km."""
    city = City.from_folder(spark, root)
    return S.top_felony_blocks(city.incidents, city.blocks, block_rows=city.block_rows)


def block_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complaints within 1.5 km of each block by offense level."""
    city = City.from_folder(spark, root)
    return S.level_counts(city.incidents, city.blocks, block_rows=city.block_rows)


def crime_score_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Felony scores per block for each report year."""
    city = City.from_folder(spark, root)
    return S.crime_scores_by_year(city.blocks, city.incidents, block_rows=city.block_rows)


def school_deserts(spark: SparkSession, root: str) -> DataFrame:
    """Blocks with lots and no school within 1.5 km."""
    city = City.from_folder(spark, root)
    return A.school_deserts(city.blocks, city.cleaned("schools"), block_rows=city.block_rows)


def nearest_school_distance(spark: SparkSession, root: str) -> DataFrame:
    """Every block with the distance to its nearest school, with no radius cap."""
    city = City.from_folder(spark, root)
    return A.nearest_school_distance(city.blocks, city.cleaned("schools"))


def station_catchment(spark: SparkSession, root: str) -> DataFrame:
    """Per station: blocks and lots within 1.5 km."""
    city = City.from_folder(spark, root)
    return A.station_catchment(city.cleaned("stations"), city.blocks, block_rows=city.block_rows)


def zip_crime_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per zip and report year: the mean yearly felony score of its blocks."""
    city = City.from_folder(spark, root)
    yearly = S.crime_scores_by_year(city.blocks, city.incidents, block_rows=city.block_rows)
    return A.zip_crime_trend(yearly, city.zips)


def zip_crime_rate(spark: SparkSession, root: str) -> DataFrame:
    """Felonies per 1,000 residents for each zip code and report year."""
    city = City.from_folder(spark, root)
    return A.zip_crime_rates(city.incidents, city.lots, city.population)


# Prices -------------------------------------------------------------------

def block_price(spark: SparkSession, root: str) -> DataFrame:
    """Outlier-trimmed mean unit price per block."""
    return City.from_folder(spark, root).prices


def valuation_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Unit price of every cleaned 2020 valuation, tagged with its block."""
    return City.from_folder(spark, root).unit_prices.select("parcel_id", "block_id", "zipcode", "unit_price")


def block_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Positional quartiles, fences and kept count per block."""
    return P.block_price_quartiles(City.from_folder(spark, root).price_stats)


def zip_fenced_price(spark: SparkSession, root: str) -> DataFrame:
    """Outlier-trimmed mean unit price per valuation zip code."""
    return P.zip_fenced_prices(City.from_folder(spark, root).valuations)


def _valuations_of_all_years(spark: SparkSession, root: str) -> DataFrame:
    lines = read_lines(spark, FeedPaths.in_folder(root).valuations)
    return C.kept_rows(C.classify_valuations(lines, roll_year=None), C.VALUATION_COLUMNS + ["year"])


def valuation_year_prices(spark: SparkSession, root: str) -> DataFrame:
    """Block prices for every roll year on file."""
    return P.year_block_prices(_valuations_of_all_years(spark, root))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The 2021 price of each block, as expected from the three rolls before."""
    earlier = _valuations_of_all_years(spark, root).where("year IN ('2018', '2019', '2020')")
    return FC.forecast_prices(P.year_block_prices(earlier), 2021)


def complete_block_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every block with its own price or that of its surroundings."""
    city = City.from_folder(spark, root)
    return P.complete_block_prices(city.blocks, city.prices)


def unpriced_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks with lots but no price, and why."""
    city = City.from_folder(spark, root)
    return P.unpriced_blocks(city.blocks, city.price_stats)


def orphan_valuation_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Valuation block keys that match no block with lots."""
    city = City.from_folder(spark, root)
    return P.orphan_valuation_blocks(city.valuations, city.blocks)


# Reports ------------------------------------------------------------------

def block_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship block report, written as a table."""
    out = run_folder(spark, "reports", root)
    write_table(City.from_folder(spark, root).block_report(), f"{out}/block_report")
    return spark.read.parquet(f"{out}/block_report")


def zip_report(spark: SparkSession, root: str) -> DataFrame:
    """The zip report, written sorted by population then zip code."""
    out = run_folder(spark, "reports", root)
    write_sorted_table(City.from_folder(spark, root).zip_report(), f"{out}/zip_report",
                       "population", "zipcode")
    return spark.read.parquet(f"{out}/zip_report")


def block_report_1km(spark: SparkSession, root: str) -> DataFrame:
    """The block report with a 1 km search radius."""
    return City.from_folder(spark, root).block_report(ONE_KM)


def zip_report_1km(spark: SparkSession, root: str) -> DataFrame:
    """The zip report rolled up from the 1 km block report."""
    return City.from_folder(spark, root).zip_report(ONE_KM)


def zip_metric_table(spark: SparkSession, root: str) -> DataFrame:
    """One value per zip and measure, with population."""
    return R.zip_metric_table(City.from_folder(spark, root).zip_report())


def borough_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean scores and price of the reported blocks of each borough."""
    return R.borough_report(City.from_folder(spark, root).block_report())


def best_value_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The blocks that no other block beats on all of crime, transit, schools and price."""
    return R.best_value_blocks(City.from_folder(spark, root).block_report())


def score_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each score with block price."""
    return ST.score_price_correlation(City.from_folder(spark, root).block_report())


def price_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of block price on the three scores."""
    return ST.price_regression(City.from_folder(spark, root).block_report())


# Lookups ------------------------------------------------------------------

def lookup_zip(spark: SparkSession, root: str) -> DataFrame:
    """Answers to the zip code lookups."""
    city = City.from_folder(spark, root)
    matches, rows = L.bounded(L.zip_matches(city.zip_report()))
    requests = read_zip_requests(spark, FeedPaths.in_folder(root).zip_requests)
    return L.lookup_zip(requests, matches, rows)


def _lookup_location(spark: SparkSession, root: str, radius_km: float) -> DataFrame:
    city = City.from_folder(spark, root)
    report, rows = L.bounded(city.block_report())
    requests = read_location_requests(spark, FeedPaths.in_folder(root).location_requests)
    return L.lookup_location(requests, report, city.zips, radius_km, report_rows=rows,
                             zip_lists=city.block_table.select("block_id", "zipcodes"))


def lookup_location(spark: SparkSession, root: str) -> DataFrame:
    """Answers to the coordinate lookups (nearest reported block within 1.5 km)."""
    return _lookup_location(spark, root, 1.5)


def lookup_location_1km(spark: SparkSession, root: str) -> DataFrame:
    """Answers to the coordinate lookups with a 1 km search radius."""
    return _lookup_location(spark, root, ONE_KM)


def nearest_block(spark: SparkSession, root: str) -> DataFrame:
    """Each requested coordinate placed in the nearest block within 1.5 km."""
    city = City.from_folder(spark, root)
    requests = read_location_requests(spark, FeedPaths.in_folder(root).location_requests)
    return L.nearest_blocks(requests, city.blocks, target_rows=city.block_rows)


def lookup_written_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write both reports with ``full_run``, then answer both request logs from them."""
    full_run(spark, root)
    paths = FeedPaths.in_folder(root)
    return PL.answer_from_reports(spark, run_folder(spark, "full_run", root), paths)


def zip_interest(spark: SparkSession, root: str) -> DataFrame:
    """Requests and users per zip code and month over both request logs."""
    city = City.from_folder(spark, root)
    return L.zip_interest(read_zip_requests(spark, city.paths.zip_requests),
                          read_location_requests(spark, city.paths.location_requests),
                          city.blocks, city.zips, city.block_rows)


# Profiles and quality -----------------------------------------------------

def _profile_job(spark: SparkSession, root: str, feed: str) -> DataFrame:
    city = City.from_folder(spark, root)
    prof = PR.profile(feed, city.classified(feed))
    write_profile(prof, f"{run_folder(spark, 'profiles', root)}/{PR.PROFILE_DATASETS[feed]}")
    return prof


def profile_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the complaint feed, written one folder per metric."""
    return _profile_job(spark, root, "incidents")


def profile_stations(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the station feed, written one folder per metric."""
    return _profile_job(spark, root, "stations")


def profile_schools(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the school feed, written one folder per metric."""
    return _profile_job(spark, root, "schools")


def profile_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the valuation feed, written one folder per metric."""
    return _profile_job(spark, root, "valuations")


def profile_lots(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the tax lot feed, written one folder per metric."""
    return _profile_job(spark, root, "lots")


def profile_stage(spark: SparkSession, root: str) -> DataFrame:
    """All five profiles in one long table, each written under its dataset."""
    with ThreadPoolExecutor(max_workers=len(C.CLEANERS)) as pool:
        profiles = dict(zip(C.CLEANERS, pool.map(lambda feed: _profile_job(spark, root, feed), C.CLEANERS)))
    return PR.profile_stage(profiles)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of the profiled fields."""
    city = City.from_folder(spark, root)
    return Q.approx_distinct_counts({feed: city.cleaned(feed) for feed in C.CLEANERS})


def incident_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The twenty exact locations with most complaints."""
    return Q.incident_hotspots(City.from_folder(spark, root).incidents)


# Whole runs ---------------------------------------------------------------

def full_run(spark: SparkSession, root: str) -> DataFrame:
    """Clean, profile, score and report; returns the zip report as written."""
    return PL.full_run(spark, FeedPaths.in_folder(root), run_folder(spark, "full_run", root))


def resume_from_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Clean once, then rebuild both reports from the written cleaned tables only."""
    out = run_folder(spark, "resume", root)
    PL.clean_all(spark, FeedPaths.in_folder(root), out)
    return PL.resume_scoring(spark, out)


# Streams ------------------------------------------------------------------

def incident_stream_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean the complaint feed as a stream; returns the incidents table so far."""
    out = run_folder(spark, "incident_stream", root)
    lines = SS.line_stream(spark, root, "complaint_lines.parquet")
    SS.run_until_idle(SS.start_incident_cleaning(
        lines, f"{out}/incidents", f"{out}/incident_rejects", f"{out}/checkpoint"))
    schema = ", ".join(f"{c} {'double' if c in ('lat', 'lon') else 'string'}" for c in C.INCIDENT_COLUMNS)
    return SS.read_batches(spark, f"{out}/incidents", schema).select(*C.INCIDENT_COLUMNS)


def crime_sums_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-block felony sums kept current from a stream of complaint lines."""
    out = run_folder(spark, "crime_sums_stream", root)
    city = City.from_folder(spark, root)
    lines = SS.line_stream(spark, root, "complaint_lines.parquet")
    SS.run_until_idle(SS.start_crime_sums(lines, city.blocks, city.block_rows,
                                          f"{out}/crime_sums", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/crime_sums").select("block_id", "points", "weight_sum")


def lookup_zip_stream(spark: SparkSession, root: str) -> DataFrame:
    """Zip lookups answered as a stream; returns the responses so far."""
    out = run_folder(spark, "zip_lookup_stream", root)
    city = City.from_folder(spark, root)
    matches, rows = L.bounded(L.zip_matches(city.zip_report()))
    requests = SS.zip_request_stream(spark, root, "zip_requests.parquet")
    SS.run_until_idle(SS.start_zip_lookups(requests, matches, rows, f"{out}/responses", f"{out}/checkpoint"))
    schema = ("request_id bigint, zipcode string, status int, avg_price double, crime_score double, "
              "subway_score double, education_score double, response string")
    return SS.read_batches(spark, f"{out}/responses", schema).select(*L.ZIP_ANSWER_COLUMNS)


def lookup_location_stream(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate lookups answered as a stream; returns the responses so far."""
    out = run_folder(spark, "location_lookup_stream", root)
    city = City.from_folder(spark, root)
    report, rows = L.bounded(city.block_report())
    requests = SS.location_request_stream(spark, root, "location_requests.parquet")
    SS.run_until_idle(SS.start_location_lookups(requests, report, rows, city.zips,
                                                f"{out}/responses", f"{out}/checkpoint",
                                                zip_lists=city.block_table.select("block_id", "zipcodes")))
    schema = ("request_id bigint, status int, block_id string, distance_km double, avg_price double, "
              "crime_score double, subway_score double, education_score double, zipcodes array<string>")
    return SS.read_batches(spark, f"{out}/responses", schema).select(*L.LOCATION_ANSWER_COLUMNS)
