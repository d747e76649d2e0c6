"""End to end on five blocks along one meridian, where every number is known.

Every point lies at longitude -74, so "within 1.5 km" means within about
0.01349 degrees of latitude. The case is built so that the easy mistakes
show: dropping non-felonies before the join, filling unscored blocks before
scaling, and scaling after the price join.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from lines import (
    COMPLAINT_HEADER,
    LOT_HEADER,
    STATION_HEADER,
    VALUATION_HEADER,
    complaint,
    lot,
    school,
    station,
    valuation,
    write_feeds,
)

from citylens import jobs

LON = -74.0


def _valuations():
    rows = []
    prices = {("1", "1"): [100, 300], ("1", "2"): [10, 11, 12, 13, 14, 15, 1000],
              ("3", "1"): [1, 2, 3, 1000], ("4", "1"): [5, 5, 5], ("3", "2"): [50]}
    for (boro, block), values in prices.items():
        for i, u in enumerate(values):
            rows.append(valuation(boro, block, int(u * 100), 100, parcel=f"{boro}{block}{i:08d}"))
    return rows


@pytest.fixture(scope="module")
def city_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    lots = [LOT_HEADER,
            lot(40.699, LON, "1", "1", "10001"), lot(40.701, LON, "1", "1", "10001"),
            lot(40.719, LON, "1", "2", "10001"), lot(40.721, LON, "1", "2", "10002"),
            lot(40.74, LON, "3", "1", "10002", abbr="BK"), lot(40.76, LON, "4", "1", "10003", abbr="QN"),
            lot(40.80, LON, "3", "2", "", abbr="BK")]
    incidents = [COMPLAINT_HEADER] + [complaint(40.70, LON, cid=str(i)) for i in range(3)] + [
        complaint(40.71, LON, cid="3"), complaint(40.72, LON, cid="4"), complaint(40.74, LON, cid="5"),
        complaint(40.76, LON, level="MISDEMEANOR", cid="6")]
    stations = [STATION_HEADER, station(40.71, LON, "A-C-E", "1"), station(40.72, LON, "L", "2"),
                station(40.74, LON, "", "3")]
    schools = [school(40.70, LON), school(40.73, LON), school(40.75, LON), school(40.76, LON),
               school(40.76, LON)]
    feeds = {
        "complaint_lines": incidents,
        "lot_lines": lots,
        "valuation_lines": [VALUATION_HEADER] + _valuations(),
        "station_lines": stations,
        "school_lines": schools,
        "population_lines": ['10001,"21,102"'],
    }
    write_feeds(spark, folder, feeds)
    when = dt.datetime(2021, 1, 1)
    spark.createDataFrame(
        [(1, when, 7, "10001"), (2, when, 7, "10003"), (3, when, 7, None)],
        "request_id bigint, requested_at timestamp, user_id bigint, zipcode string",
    ).write.mode("overwrite").parquet(f"{folder}/zip_requests.parquet")
    spark.createDataFrame(
        [(1, when, 7, "40.705", "-74.0"), (2, when, 7, " 40.811 ", "-74.0"), (3, when, 7, "40.76", "-74.0"),
         (4, when, 7, "abc", "-74.0"), (5, when, 7, None, None), (6, when, 7, "95", "-74.0")],
        "request_id bigint, requested_at timestamp, user_id bigint, lat string, lon string",
    ).write.mode("overwrite").parquet(f"{folder}/location_requests.parquet")
    return folder


def approx(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_proximity_sums(spark, city_folder):
    got = {(r.layer, r.block_id): r.weight_sum for r in jobs.proximity_sums(spark, city_folder).collect()}
    want = {
        ("crime", "1_1"): 4, ("crime", "1_2"): 2, ("crime", "3_1"): 1, ("crime", "4_1"): 0,
        ("subway", "1_1"): 4, ("subway", "1_2"): 6, ("subway", "3_1"): 2,
        ("education", "1_1"): 1, ("education", "1_2"): 1, ("education", "3_1"): 2, ("education", "4_1"): 3,
    }
    assert got == want


def test_block_report(spark, city_folder):
    got = {r.block_id: r for r in jobs.block_report(spark, city_folder).collect()}
    want = {"1_1": (10, 5, 0, 200, 40.70), "1_2": (5, 10, 0, 12.5, 40.72),
            "3_1": (2.5, 0, 5, 251.5, 40.74), "3_2": (0, 0, 0, 50, 40.80)}
    assert set(got) == set(want)
    for b, (c, s, e, p, lat) in want.items():
        r = got[b]
        assert approx(r.crime_score, c) and approx(r.subway_score, s) and approx(r.education_score, e)
        assert approx(r.avg_price, p) and approx(r.lat, lat) and approx(r.lon, LON)


def test_zip_report_sorted(spark, city_folder):
    rows = jobs.zip_report(spark, city_folder).collect()
    assert [r.zipcode for r in rows] == ["10002", "10001"]
    want = {"10002": (3.75, 5, 2.5, 132, 0), "10001": (7.5, 7.5, 0, 106.25, 21102)}
    for r in rows:
        got = (r.crime_score, r.subway_score, r.education_score, r.avg_price, r.population)
        assert all(approx(a, b) for a, b in zip(got, want[r.zipcode]))


def test_lookups(spark, city_folder):
    zips = {r.request_id: r for r in jobs.lookup_zip(spark, city_folder).collect()}
    assert zips[1].status == 200 and approx(zips[1].avg_price, 106.25)
    assert '"averagePropertyPrice":106.25' in zips[1].response
    assert zips[2].status == 400 and zips[2].avg_price is None
    assert zips[3].status == 400
    locs = {r.request_id: r for r in jobs.lookup_location(spark, city_folder).collect()}
    assert locs[1].status == 200 and locs[1].block_id == "1_1" and approx(locs[1].distance_km, 0.555975, 1e-6)
    assert locs[1].zipcodes == ["10001"]
    assert locs[2].status == 200 and locs[2].block_id == "3_2" and approx(locs[2].distance_km, 1.223144, 1e-6)
    assert locs[2].zipcodes == []
    for rid in (3, 4, 5, 6):
        assert locs[rid].status == 400 and locs[rid].block_id is None
    one_km = {r.request_id: r for r in jobs.lookup_location_1km(spark, city_folder).collect()}
    assert one_km[1].block_id == "1_1" and one_km[2].status == 400
    near = {r.request_id: r.block_id for r in jobs.nearest_block(spark, city_folder).collect()}
    assert near[3] == "4_1" and near[4] is None


def test_unpriced_and_quartiles(spark, city_folder):
    unpriced = {r.block_id: (r.valuations, r.reason) for r in jobs.unpriced_blocks(spark, city_folder).collect()}
    assert unpriced == {"4_1": (3, "fenced_out")}
    q = {r.block_id: r for r in jobs.block_price_quartiles(spark, city_folder).collect()}
    assert (q["3_1"].q1, q["3_1"].q3, q["3_1"].lower_fence, q["3_1"].upper_fence) == (2, 1000, -1495, 2497)
    assert q["1_2"].kept == 6


def test_full_run_and_resume(spark, city_folder):
    zips = {r.zipcode: r.avg_price for r in jobs.full_run(spark, city_folder).collect()}
    assert approx(zips["10001"], 106.25) and approx(zips["10002"], 132)
    again = {r.zipcode: r.avg_price for r in jobs.full_run(spark, city_folder).collect()}
    assert again == zips
    report = {r.block_id: r.avg_price for r in jobs.resume_from_cleaned(spark, city_folder).collect()}
    assert set(report) == {"1_1", "1_2", "3_1", "3_2"}
