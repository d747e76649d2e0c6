"""Building blocks checked on rows the tests build."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from model import fenced, hav, split

import citylens.operators.fenced as fenced_module
import citylens.operators.radius as radius_module
from citylens.functions.geo import haversine_km
from citylens.functions.text import field, is_number, with_fields
from citylens.functions.weights import line_tokens, station_weight
from citylens.operators import fenced_means, minmax_scale, radius_join, share_of_total, spherical_centroids


def test_split_matches_character_scan(spark):
    cases = [
        'a,b,c', ',a,,', '"x, y",z', '"he said ""hi""",2', '', ',', '"open, never closed',
        'a"b,c', '"",x', 'no quotes at all', '1,"2,3",4,"5",,"6""7"',
    ]
    df = with_fields(lines_df(spark, cases)).select(
        "line", F.transform("fields", lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)).alias("f"))
    got = {r.line: r.f for r in df.collect()}
    for c in cases:
        assert got[c] == split(c), c


def test_field_past_the_end_is_null(spark):
    row = with_fields(lines_df(spark, ["a,b"])).select(field(F.col("fields"), 1).alias("b"),
                                                       field(F.col("fields"), 5).alias("z")).first()
    assert row.b == "b" and row.z is None


def test_numbers(spark):
    texts = ["40.7", "-73.9", "1e3", ".5", "5.", "NaN", "N/A", "", " 1", "Infinity", "0x10", "1,5"]
    got = {r.t: r.ok for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select("t", is_number(F.col("t")).alias("ok")).collect()}
    assert got == {"40.7": True, "-73.9": True, "1e3": True, ".5": True, "5.": True, "NaN": False,
                   "N/A": False, "": False, " 1": False, "Infinity": False, "0x10": False, "1,5": False}


def test_station_tokens(spark):
    df = spark.createDataFrame([("A-C-E",), ("L",), ("UNKNOWN",), ("-",), ("N-Q-",), ("4-6-6 Express",)], "l string")
    got = {r.l: (r.t, r.w) for r in df.select("l", line_tokens(F.col("l")).alias("t"),
                                               station_weight(F.col("l")).alias("w")).collect()}
    assert got["A-C-E"] == (["A", "C", "E"], 4.0)
    assert got["L"][1] == 2.0 and got["UNKNOWN"][1] == 2.0 and got["-"] == ([], 1.0)
    assert got["N-Q-"] == (["N", "Q"], 3.0) and got["4-6-6 Express"][1] == 4.0


def test_haversine_values(spark):
    row = spark.range(1).select(
        haversine_km(F.lit(40.0), F.lit(-74.0), F.lit(40.01), F.lit(-74.0)).alias("a"),
        haversine_km(F.lit(40.0), F.lit(-74.0), F.lit(40.02), F.lit(-74.0)).alias("b"),
        haversine_km(F.lit(10.0), F.lit(20.0), F.lit(10.0), F.lit(20.0)).alias("z"),
    ).first()
    assert round(row.a, 6) == 1.111949 and round(row.b, 6) == 2.223899 and row.z == 0.0


def test_spherical_centroid_cases(spark):
    pts = spark.createDataFrame(
        [("a", 0.0, 0.0), ("a", 0.0, 90.0), ("b", 0.0, 179.0), ("b", 0.0, -179.0),
         ("c", 45.0, 0.0), ("c", 45.0, 90.0)], "k string, lat double, lon double")
    got = {r.k: (r.lat, r.lon, r.points) for r in spherical_centroids(pts, "k").collect()}
    assert math.isclose(got["a"][0], 0.0, abs_tol=1e-9) and math.isclose(got["a"][1], 45.0)
    assert math.isclose(got["b"][0], 0.0, abs_tol=1e-9) and math.isclose(abs(got["b"][1]), 180.0)
    assert round(got["c"][0], 6) == 54.73561 and math.isclose(got["c"][1], 45.0)
    assert got["a"][2] == 2


def _random_points(rng, n, centre):
    out = []
    for _ in range(n):
        lat = max(-90.0, min(90.0, centre[0] + rng.uniform(-0.05, 0.05)))
        lon = centre[1] + rng.uniform(-0.05, 0.05)
        lon = (lon + 180.0) % 360.0 - 180.0
        out.append((round(lat, 6), round(lon, 6)))
    return out


@pytest.mark.parametrize("broadcast", [True, False])
def test_radius_join_equals_brute_force(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(radius_module, "BROADCAST_ROW_LIMIT", 0)
    rng = random.Random(7)
    centres = [(40.7, -74.0), (89.99, 10.0), (0.0, 179.99), (-33.9, 151.2)]
    points, blocks = [], []
    for c in centres:
        points += _random_points(rng, 150, c)
        blocks += _random_points(rng, 60, c)
    pdf = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(points)], "pid int, lat double, lon double")
    bdf = spark.createDataFrame([(f"b{i}", la, lo) for i, (la, lo) in enumerate(blocks)],
                                "block_id string, lat double, lon double")
    got = {(r.pid, r.block_id) for r in radius_join(pdf, bdf, 1.5).collect()}
    want = {(i, f"b{j}") for i, p in enumerate(points) for j, b in enumerate(blocks)
            if hav(p[0], p[1], b[0], b[1]) <= 1.5}
    assert got == want and len(want) > 100


@pytest.mark.parametrize("broadcast", [True, False])
def test_radius_join_left_has_one_row_per_match_or_one_without(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(radius_module, "BROADCAST_ROW_LIMIT", 0)
    pdf = spark.createDataFrame([(1, 40.7, -74.0), (2, None, None), (3, 10.0, 10.0), (4, 40.7, -74.018)],
                                "pid int, lat double, lon double")
    bdf = spark.createDataFrame([("b", 40.7001, -74.0), ("c", 40.701, -74.0)], "block_id string, lat double, lon double")
    rows = radius_join(pdf, bdf, 1.5, how="left").collect()
    assert sorted((r.pid, r.block_id or "") for r in rows) == [(1, "b"), (1, "c"), (2, ""), (3, ""), (4, "")]
    assert all((r.block_id is None) == (r.distance_km is None) == (r.t_lat is None) for r in rows)


FENCE_CASES = [
    ([100, 300], 200.0),
    ([5, 5], 5.0),
    ([1, 2, 3, 1000], 251.5),
    ([10, 11, 12, 13, 14, 15, 1000], 12.5),
    ([10, 11, 12, 13, 14, 15, 21], 12.5),
    ([5, 11, 12, 13, 14, 15, 16], 86 / 7),
    ([5, 5, 5], 0.0),
]


def test_fenced_mean_cases(spark):
    rows = [(f"g{i}", float(v)) for i, (vals, _) in enumerate(FENCE_CASES) for v in vals]
    got = {r.g: r for r in fenced_means(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    for i, (vals, mean) in enumerate(FENCE_CASES):
        assert math.isclose(got[f"g{i}"].fenced_mean, mean, abs_tol=1e-9), vals
        assert got[f"g{i}"].n == len(vals)
    assert (got["g2"].q1, got["g2"].q3, got["g2"].lower_fence, got["g2"].upper_fence) == (2, 1000, -1495, 2497)
    assert got["g6"].kept == 0 and got["g0"].q1 is None


def test_fenced_mean_hot_group_spans_partitions(spark, monkeypatch):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(-50, 5000))) for _ in range(3000)]
    rows += [("hot", 7.0)] * 500
    rows += [(f"g{k}", float(rng.randint(1, 100))) for k in range(40) for _ in range(rng.randint(1, 9))]
    df = spark.createDataFrame(rows, "g string, v double")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.g: r for r in fenced_means(df, ["g"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        want = fenced(vals)
        assert got[g].n == want["n"] and got[g].kept == want["kept"], g
        assert math.isclose(got[g].fenced_mean, want["mean"], rel_tol=1e-9, abs_tol=1e-9), g
        if want["q1"] is not None:
            assert (got[g].q1, got[g].q3) == (want["q1"], want["q3"])


def test_scaling(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 3.0), ("b", "x", 0.0), ("b", "y", 0.0)],
                               "layer string, k string, v double")
    scaled = {(r.layer, r.k): r.score for r in minmax_scale(df, "v", by=["layer"]).collect()}
    assert scaled == {("a", "x"): 0.0, ("a", "y"): 10.0, ("b", "x"): 0.0, ("b", "y"): 0.0}
    shares = {(r.layer, r.k): r.share for r in share_of_total(df, "v", by=["layer"]).collect()}
    assert shares == {("a", "x"): 0.25, ("a", "y"): 0.75, ("b", "x"): 0.0, ("b", "y"): 0.0}
    single = {r.k: r.score for r in minmax_scale(df.where("layer = 'a'"), "v").collect()}
    assert single == {"x": 0.0, "y": 10.0}


def test_fenced_partition_shift_matches_increasing_id():
    assert fenced_module._PARTITION_SHIFT == 33


def test_hot_location_sums_equal_brute_force(spark):
    from citylens.plans.scoring import proximity_sums
    rng = random.Random(11)
    blocks = [(f"b{i}", 40.7 + rng.uniform(-0.03, 0.03), -74.0 + rng.uniform(-0.03, 0.03)) for i in range(80)]
    spread = [(40.7 + rng.uniform(-0.04, 0.04), -74.0 + rng.uniform(-0.04, 0.04), float(rng.randint(0, 1)))
              for _ in range(1000)]
    hot = [(40.7001, -74.0002, 1.0)] * 500  # a third of all rows at one address
    points = spread + hot
    pdf = spark.createDataFrame([("crime", la, lo, w) for la, lo, w in points],
                                "layer string, lat double, lon double, weight double")
    bdf = spark.createDataFrame(blocks, "block_id string, lat double, lon double")
    got = {r.block_id: (r.points, r.weight_sum) for r in proximity_sums(pdf, bdf).collect()}
    want = {}
    for la, lo, w in points:
        for b, bla, blo in blocks:
            if hav(la, lo, bla, blo) <= 1.5:
                n, s = want.get(b, (0, 0.0))
                want[b] = (n + 1, s + w)
    assert got.keys() == want.keys()
    assert all(got[b][0] == want[b][0] and math.isclose(got[b][1], want[b][1]) for b in want)


@pytest.mark.parametrize("broadcast", [True, False])
def test_nearest_within_keeps_every_probe(spark, monkeypatch, broadcast):
    from citylens.operators import nearest_within
    if not broadcast:
        monkeypatch.setattr(radius_module, "BROADCAST_ROW_LIMIT", 0)
    probes = spark.createDataFrame([(1, 40.7, -74.0), (2, None, None), (3, 10.0, 10.0), (4, 40.705, -74.0)],
                                   "pid int, lat double, lon double")
    targets = spark.createDataFrame([("a", 40.7001, -74.0), ("b", 40.7001, -74.0), ("c", 40.71, -74.0)],
                                    "block_id string, lat double, lon double")
    got = {r.pid: r.block_id for r in nearest_within(probes, targets, 1.5).collect()}
    assert got == {1: "a", 2: None, 3: None, 4: "a"}


def test_sums_within_equal_those_of_all_pairs(spark):
    from citylens.operators import sums

    random.seed(11)

    def place():
        return 40.7 + random.uniform(-0.03, 0.03), -73.9 + random.uniform(-0.03, 0.03)

    points = spark.createDataFrame([(random.choice(["a", "b", None]), *place(), random.randint(1, 3), random.randint(0, 5) / 2)
                                    for _ in range(3000)], "kind string, lat double, lon double, n long, weight double")
    blocks = spark.createDataFrame([(f"b{i}", *place()) for i in range(60)], "block_id string, lat double, lon double")
    pairs = points.crossJoin(blocks.toDF("block_id", "t_lat", "t_lon")).withColumn(
        "km", haversine_km(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon"))).collect()
    radius = sorted(p.km for p in pairs)[len(pairs) // 3]  # the distance of one pair, which counts as within
    expected = {}
    for p in pairs:
        if p.km <= radius:
            n, weight = expected.get((p.kind, p.block_id), (0, 0.0))
            expected[p.kind, p.block_id] = (n + p.n, weight + p.weight)
    got = {(r.kind, r.block_id): (r.n, r.weight) for r in sums.sums_within(points, blocks, radius, by=("kind",)).collect()}
    assert got == expected


def test_sums_measure_only_points_near_the_border(monkeypatch):
    import numpy as np

    from citylens.operators import sums

    measured = []
    split = np.array_split
    monkeypatch.setattr(sums.np, "array_split", lambda near, n: measured.append(near.size) or split(near, n))
    side = np.linspace(-1.5, 1.5, 200)
    where = np.array([(x, y, 0.0) for x in side for y in side])
    total = np.zeros((1, 2))
    sums._add(where, np.ones((len(where), 2)), np.arange(len(where)), np.zeros((1, 3)), np.arange(1), 1.0, total, [])
    assert total[0, 0] == (np.hypot(where[:, 0], where[:, 1]) < 1).sum()
    assert sum(measured) * sums.FEW_POINTS < len(where) / 4


def test_sums_of_several_groups_measure_each_target_once(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from citylens.operators import sums

    measured = []
    split = np.array_split
    monkeypatch.setattr(sums.np, "array_split", lambda near, n: measured.append(near.size) or split(near, n))
    targets = pa.table({"block_id": ["b"], "lat": [40.7], "lon": [-74.0]})
    size = 40
    for groups in (1, 4):
        points = pa.table({"kind": [i % groups for i in range(size)], "lat": [40.7] * size, "n": [1] * size,
                           "lon": [-74.0 + 0.001 * i for i in range(size)], "weight": [0.5] * size})
        found = sums._cell_sums(points, targets, ["kind"], "block_id", 3e-4).select(["kind", "n", "weight"]).to_pylist()
        reached = [i for i in range(size) if hav(40.7, -74.0, 40.7, -74.0 + 0.001 * i) < 3e-4 * 6371]
        expected = {g: sum(i % groups == g for i in reached) for g in range(groups)}
        assert {r["kind"]: r["n"] for r in found} == expected
        assert {r["kind"]: 2 * r["weight"] for r in found} == expected
    assert measured == [1, 1]


def test_lines_without_quotes_need_no_regular_expression(spark, monkeypatch):
    import citylens.functions.text as text

    lines = ["", ",", "a,b,,", "a, b ,c\td", "no comma", 'a,"b,c",d', '"open,x', None]
    df = lines_df(spark, lines)
    assert [r[0] for r in df.select(text.raw_fields(F.col("line"))).collect()] == [
        [""], ["", ""], ["a", "b", "", ""], ["a", " b ", "c\td"], ["no comma"], ["a", '"b,c"', "d"], ['"open,x'], None]
    monkeypatch.setattr(text, "_FIELD_WITH_SEPARATOR", "(never)")
    plain = df.where("line NOT LIKE '%\"%'").select("line", text.raw_fields(F.col("line")).alias("fields")).collect()
    assert len(plain) == 5 and all(r.fields == r.line.split(",") for r in plain)


def test_fields_before_the_first_quote_need_no_regular_expression(spark, monkeypatch):
    import citylens.functions.text as text

    monkeypatch.setattr(text, "_FIELD_WITH_SEPARATOR", "(never)")
    df = with_fields(lines_df(spark, ['a,b,c"d,e",f', '"a,b",c', "a,b"]))
    assert [r.fields for r in df.collect()] == [["a", "b"], [], ["a", "b"]]


def test_fenced_means_compute_their_values_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def group(i):
        computed.add(1)
        return str(i % 3)

    found = fenced_means(spark.range(90).select(group("id").alias("g"), F.col("id").cast("double").alias("v")), ["g"], "v")
    assert sorted((r.g, r.n) for r in found.collect()) == [("0", 30), ("1", 30), ("2", 30)]
    assert computed.value == 90


def test_targets_are_copied_only_where_points_can_be(spark):
    from citylens.operators.radius import around

    copies, _ = around(spark.createDataFrame([("b", 40.7, -73.9)], "block_id string, lat double, lon double"), 1.5, 6371.0)
    assert copies.count() < 20
