"""Current complaints, completed prices, and answers and interest from request logs."""

from __future__ import annotations

from collections import defaultdict

from conftest import data_dir
from model import hav

from citylens import jobs


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_current_incidents_are_the_last_kept_lines(spark):
    root = data_dir("odd")
    last = {r[0]: tuple(r) for r in jobs.clean_incidents(spark, root).collect()}
    got = {r[0]: tuple(r) for r in jobs.current_incidents(spark, root).collect()}
    assert got == last and got


def test_completed_prices_equal_brute_force(spark):
    root = data_dir("sf0.001")
    places = {r.block_id: (r.lat, r.lon) for r in jobs.block_centroids(spark, root).collect()}
    prices = {r.block_id: r.avg_price for r in jobs.block_price(spark, root).collect() if r.block_id in places}
    got = {r.block_id: r for r in jobs.complete_block_prices(spark, root).collect()}
    assert got.keys() == places.keys()
    for block, place in places.items():
        near = [p for b, p in prices.items() if hav(*place, *places[b]) <= 1.5]
        want = ((prices[block], "own", 0) if block in prices
                else (sum(near) / len(near), "nearby", len(near)) if near else (None, "none", 0))
        assert (got[block].basis, got[block].neighbours) == want[1:]
        assert got[block].price == want[0] or abs(got[block].price - want[0]) < 1e-6 * want[0]


def test_written_reports_give_the_answers_of_the_lookups(spark):
    root = data_dir("sf0.001")
    got = jobs.lookup_written_reports(spark, root).cache()
    measures = ["request_id", "status", "round(avg_price, 4)", "round(crime_score, 6)", "round(education_score, 6)"]
    for source, job in (("zip", jobs.lookup_zip), ("location", jobs.lookup_location)):
        want = job(spark, root).selectExpr(*measures)
        assert rows(got.where(f"source = '{source}'").selectExpr(*measures)) == rows(want)
    assert got.where("(status = 200) != (place IS NOT NULL)").count() == 0 and got.where("status = 200").count() > 0


def test_zip_interest_equals_brute_force(spark):
    root = data_dir("sf0.001")
    zips = defaultdict(set)
    for r in jobs.block_zips(spark, root).collect():
        zips[r.block_id].add(r.zipcode)
    known = set().union(*zips.values())
    block = {r.request_id: r.block_id for r in jobs.nearest_block(spark, root).collect()}
    count, users = defaultdict(lambda: [0, 0]), defaultdict(set)
    for k, name in enumerate(["zip_requests", "location_requests"]):
        for r in spark.read.parquet(f"{root}/{name}.parquet").selectExpr("*", "date_format(requested_at, 'yyyy-MM') AS month").collect():
            about = zips[block[r.request_id]] if k else {z for z in known if z.lower() == (r.zipcode or "").strip(" ").lower()}
            for z in about:
                count[z, r.month][k] += 1
                users[z, r.month] |= {r.user_id} - {None}
    want = [(z, m, *n, len(users[z, m])) for (z, m), n in count.items()]
    assert want and rows(jobs.zip_interest(spark, root)) == sorted(want, key=repr)


def test_lookups_among_many_blocks_give_the_same_answers(spark, monkeypatch):
    from citylens.plans import lookup

    blocks = spark.createDataFrame([(f"b{i:03d}", 40.6 + i % 20 * 0.004, -73.9 + i // 20 * 0.004) for i in range(200)]
                                   + [("a_same_place", 40.6, -73.9)], "block_id string, lat double, lon double")
    places = [(f"{40.59 + i * 0.0023}", f"{-73.91 + i % 7 * 0.008}") for i in range(40)]
    requests = spark.createDataFrame([(i, *p) for i, p in enumerate([*places, ("40.6", "-73.9"), (None, "1"), ("x", "1"), ("0", "0")])],
                                     "request_id long, lat string, lon string")
    listed = sorted(map(tuple, lookup.nearest_blocks(requests, blocks).collect()))
    monkeypatch.setattr(lookup, "LISTED_BLOCKS", 0)
    assert sorted(map(tuple, lookup.nearest_blocks(requests, blocks).collect())) == listed
    assert {r[1] is None for r in listed} == {True, False}
