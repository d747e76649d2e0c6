"""Profiles, CSV runs, crime rates, best blocks and price forecasts, and the
operators behind them, against brute force."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import lines as L
from conftest import data_dir, lines_df
from model import Model, hav, jtrim, tokens, year_of

from citylens import jobs
from citylens.operators import radius, salting
from citylens.operators.nearest import nearest_of_many
from citylens.operators.skyline import skyline
from citylens.plans import cleaning, pipeline
from citylens.plans.forecast import forecast_prices
from citylens.sources.feeds import FeedPaths
from citylens.sources.sinks import read_table, write_table

TABLES = {"complaint_lines": "crime.csv", "station_lines": "subway.csv", "school_lines": "education.csv",
          "valuation_lines": "property.csv", "lot_lines": "pluto.csv", "population_lines": "zipcodePopulation.csv"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    root = data_dir(request.param)
    return root, {t: pq.read_table(f"{root}/{t}.parquet").column("line").to_pylist() for t in TABLES}


def expected_profiles(m: Model) -> Counter:
    """All five profiles as (dataset, metric, key) -> value."""
    out: Counter = Counter()

    def add(dataset, raw, count, rows, values):
        out[dataset, "originalCount", "Count"], out[dataset, count, "Count"] = len(raw), len(rows)
        for metric, value in values.items():
            out.update((dataset, metric, value(r).replace('"', "")) for r in rows)

    def opened(date):
        parts = date.split("/")
        year = jtrim(parts[2]) if len(parts) > 2 else ""
        return year[:4] if len(year) >= 4 else "UNKNOWN"

    field = lambda name: lambda r: r[name]
    add("crime", m.raw["complaint_lines"], "count", m.incidents, {
        "dates": lambda r: jtrim(r["report_date"])[6:], "boroughs": field("borough"), "offense_descs": field("offense"),
        "levels": field("level"), **{x: field(x) for x in ("suspect_age", "suspect_race", "suspect_sex")}})
    add("subway", m.raw["station_lines"], "count", m.stations, {})
    add("education", m.raw["school_lines"], "ats_code", m.schools, {
        "open_year": lambda r: opened(r["open_date"]), "bbl": field("bbl"), "zip_code": field("zipcode")})
    add("property", m.raw["valuation_lines"], "parid", m.valuations, {
        "year_built": field("year_built"), "borough": field("boro_code"), "zone": field("zoning"), "zipcode": field("zipcode")})
    add("pluto", m.raw["lot_lines"], "count", m.lots, {"boroughs": field("borough"), "zipcodes": field("zipcode")})
    served = Counter(("subway", "countOfSubwayLines", t) for r in m.stations for t in tokens(r["lines"]))
    out.update(served)
    out["subway", "distinctSubwayLines", "Distinct Subway Lines"] = len(served)
    for dataset, metric, numbers in [("subway", "stationNameRange", [len(r["name"]) for r in m.stations]),
                                     ("property", "max", [r["market_value"] for r in m.valuations]),
                                     ("pluto", "addressLengthRange", [len(r["address"]) for r in m.lots])]:
        out[dataset, metric, "min"], out[dataset, metric, "max"] = min(numbers), max(numbers)
    return out


def test_profiles_equal_brute_force_and_fill_31_folders(spark, dataset, tmp_path):
    root, raw = dataset
    want = expected_profiles(Model(raw))
    assert {(r.dataset, r.metric, r.key): r.value for r in jobs.profile_stage(spark, root).collect()} == want
    out = str(tmp_path / "run")
    pipeline.clean_all(spark, FeedPaths.in_folder(root), out)
    assert {(r.dataset, r.metric, r.key): r.value for r in pipeline.profile_all(spark, out).collect()} == want
    folders = {(d, f.removeprefix("metric=")) for d in ("crime", "subway", "education", "property", "pluto")
               for f in os.listdir(f"{out}/profiled/{d}") if f.startswith("metric=")}
    assert folders == {key[:2] for key in want} and len(folders) == 31


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_run_from_csv_files(spark, tmp_path, end):
    root = data_dir("sf0.001")
    for table, name in TABLES.items():
        text = pq.read_table(f"{root}/{table}.parquet").column("line").to_pylist()
        (tmp_path / name).write_bytes("".join(x + end for x in text).encode())
    want = {r.zipcode: tuple(r) for r in jobs.zip_report(spark, root).collect()}
    for _ in range(2 if end == "\n" else 1):  # a second run replaces the first
        got = pipeline.full_run_csv(spark, str(tmp_path)).collect()
        assert len(got) == len(want)
        assert all(tuple(r)[1:] == pytest.approx(want[r.zipcode][1:]) for r in got)
    out = tmp_path / "output"
    assert {"boroughBlock", "zipcode"} == set(os.listdir(out / "processed"))
    parts = sorted(p for p in (out / "processed/zipcode").iterdir() if p.suffix == ".csv")
    population = [float(line.rsplit(",", 1)[1]) for p in parts for line in p.read_text().splitlines()]
    assert population == sorted(population) and len(population) == len(want)
    assert all((out / "cleaned" / f).is_dir() and (out / "cleaned" / f"{f}_rejects").is_dir() for f in cleaning.CLEANERS)


def test_csv_tables_read_back_unchanged(spark, tmp_path):
    # Made-up texts with everything that CSV treats in a special way.
    texts = ["", None, " a ", '"', '""', "a,b", "\\", '\\"', "#x", "a\nb", "a\r\nb", "\r", "null", "\\N", "\t", "é漢", "'", ',"', "-"]
    rows = [(t, x, t) for t, x in zip(texts, [0.1, 1e300, -0.0, None, 5e-324, 1 / 3, math.inf] * 3)]
    schema = "a string, x double, b string"
    write_table(spark.createDataFrame(rows, schema).coalesce(2), str(tmp_path / "t"), "csv")
    got = read_table(spark, str(tmp_path / "t"), schema, "csv").collect()
    assert Counter(map(repr, map(tuple, got))) == Counter(map(repr, rows))


def test_line_break_at_the_end_of_a_value_is_rejected(spark):
    stations = [L.station(40.7, -74.0).replace("POINT (-74.0 40.7)", '"POINT (-74.0 40.7)\n"')]
    values = [L.valuation("1", "1", '"123\n"', 10)]
    assert cleaning.classify_stations(lines_df(spark, stations)).first()["reason"] == "bad_geometry"
    assert cleaning.classify_valuations(lines_df(spark, values)).first()["reason"] == "bad_value"


def test_crime_rates_equal_brute_force(spark, dataset):
    root, raw = dataset
    m = Model(raw)
    homes = {}
    for r in m.lots:
        if r["zipcode"] != "UNKNOWN":
            homes[r["lat"], r["lon"]] = min(r["zipcode"], homes.get((r["lat"], r["lon"]), r["zipcode"]))
    nearest, want = {}, defaultdict(lambda: [0, 0])
    for r in m.incidents:
        at = r["lat"], r["lon"]
        if at not in nearest:
            nearest[at] = min(((d, z) for p, z in homes.items() if (d := hav(*at, *p)) <= 1.5), default=(0, None))[1]
        if nearest[at]:
            want[nearest[at], year_of(r["report_date"])][0] += 1
            want[nearest[at], year_of(r["report_date"])][1] += r["level"] == "FELONY"
    got = {(r.zipcode, r.year): r for r in jobs.zip_crime_rate(spark, root).collect()}
    assert {k: [r.incidents, r.felonies] for k, r in got.items()} == dict(want)
    for (z, _), r in got.items():
        people = m.population.get(z, 0.0)
        assert r.population == people and r.felony_rate == (pytest.approx(1000 * r.felonies / people) if people > 0 else None)


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_nearest_of_many_equals_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(radius, "BROADCAST_ROW_LIMIT", limit)
    monkeypatch.setattr(salting, "HEAVY_ROWS", 5)
    rnd = random.Random(3)
    # A crowded spot, scattered targets, and points far from all of them.
    targets = [(f"t{k:03}", 40.7 + rnd.gauss(0, 1e-4), -74 + rnd.gauss(0, 1e-4)) for k in range(150)]
    targets += [(f"s{k:03}", 40.7 + rnd.uniform(-.03, .03), -74 + rnd.uniform(-.03, .03)) for k in range(60)]
    targets += [("a", *targets[0][1:]), ("none", None, -74.0)]
    probes = [(k, 40.7 + rnd.uniform(-.04, .04), -74 + rnd.uniform(-.04, .04)) for k in range(200)]
    probes += [(k, *targets[0][1:]) for k in range(200, 230)] + [(230, None, None), (231, 10.0, 10.0), (231, 10.0, 10.0)]
    found = nearest_of_many(spark.createDataFrame(probes, "id long, lat double, lon double"),
                            spark.createDataFrame(targets, "name string, lat double, lon double"), 1.5, target_key="name")
    assert found.columns == ["id", "lat", "lon", "name", "distance_km"]
    got = found.collect()
    want = Counter()
    for k, lat, lon in probes:
        near = [(hav(lat, lon, a, b), n) for n, a, b in targets if a is not None and lat is not None]
        want[k, min((x for x in near if x[0] <= 1.5), default=(0, None))[1]] += 1
    assert Counter((r.id, r.name) for r in got) == want
    assert len({n for _, n in want}) > 30 and any(n is None for k, n in want if k < 200)


def test_a_crowded_cell_is_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(radius, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(salting, "HEAVY_ROWS", 100)
    points = spark.sql("SELECT id, IF(id % 10 = 0, 40.7D, 40 + id / 4000D) lat, -74D lon FROM range(0, 10000, 1, 4)")
    blocks = spark.sql("SELECT concat('b', id) block_id, 40 + id / 50D lat, -74D lon FROM range(100)")
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        pairs = radius.radius_join(points, blocks, 1.5).selectExpr("id", "block_id", "spark_partition_id() task").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    hot = [r for r in pairs if r.id % 10 == 0]
    assert Counter((r.id, r.block_id) for r in hot) == Counter((k, "b35") for k in range(0, 10000, 10))
    assert len({r.task for r in hot}) > 3


def test_skyline_equals_brute_force(spark):
    rnd = random.Random(2)
    rows = [(k, *(round(rnd.random(), 1) + rnd.choice([0, 1e-9]) for _ in range(4))) for k in range(600)]
    rows += [(600, None, 0.0, 1.0, 1.0), (601, *rows[0][1:])]
    value = lambda r: (round(r[1], 6), round(r[2], 6), -round(r[3], 6), -round(r[4], 6))
    points = {r[0]: value(r) for r in rows if r[1] is not None}
    beats = lambda a, b: a != b and all(x <= y for x, y in zip(a, b))
    want = {k for k, b in points.items() if not any(beats(a, b) for a in points.values())}
    table = spark.createDataFrame(rows, "id long, a double, b double, c double, d double").repartition(7)
    found = skyline(table, lower=["a", "b"], higher=["c", "d"])
    assert found.columns == table.columns and sorted(r.id for r in found.collect()) == sorted(want)
    assert skyline(table.where("false"), ["a"], ["c"]).count() == 0


def test_best_value_blocks(spark, dataset):
    root, raw = dataset
    report = {b: (round(v[0], 6), -round(v[1], 6), -round(v[2], 6), round(v[3], 6)) for b, v in Model(raw).block_report().items()}
    want = {b for b, v in report.items() if not any(a != v and all(x <= y for x, y in zip(a, v)) for a in report.values())}
    assert {r.block_id for r in jobs.best_value_blocks(spark, root).collect()} == want


def test_forecasts_follow_the_blocks(spark):
    root = data_dir("sf0.01")
    prices = {(r.block_id, r.year): r.avg_price for r in jobs.valuation_year_prices(spark, root).collect()}
    got = {r.block_id: r.forecast_price for r in jobs.price_forecast(spark, root).collect()}
    assert set(got) == {b for b, y in prices if y in ("2018", "2019", "2020")}
    assert all(p > 0 and math.isfinite(p) for p in got.values())
    middle = lambda x: sorted(x)[len(x) // 2]
    usual = middle([p for (_, y), p in prices.items() if y == "2020"])
    later = {b: p for (b, y), p in prices.items() if y == "2021" and b in got}
    error = lambda forecast: middle([abs(forecast(b) - p) / p for b, p in later.items()])
    assert len(later) >= 100 and error(got.get) <= 0.75 * error(lambda _: usual)


def test_a_forecast_uses_earlier_years_only(spark):
    rows = [("2018", "a", 100.0), ("2019", "a", 110.0), ("2020", "a", 121.0), ("2019", "b", 10.0)]
    later = [("2021", "a", 1.0), ("2021", "b", 1.0), ("2017", "a", 1e9), ("2021", "c", 5.0), (" 2020", "a", 7.0)]
    got = [sorted((r.block_id, round(r.forecast_price, 6)) for r in forecast_prices(
        spark.createDataFrame(x, "year string, block_id string, avg_price double"), 2021).collect()) for x in (rows, rows + later)]
    assert got[0] == got[1] == [("a", 133.1), ("b", 12.1)]
