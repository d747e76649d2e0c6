"""The search for the nearest of many targets, for points far from all of them."""

from __future__ import annotations

import random

from citylens.operators import nearest


def test_only_points_far_from_all_targets_are_searched_in_the_whole_radius(spark, monkeypatch):
    rng = random.Random(4)
    targets = spark.createDataFrame([(f"t{i:04}", 40.7 + rng.random() * 0.02, -73.99 + rng.random() * 0.02)
                                     for i in range(300)], "key string, lat double, lon double")
    places = [(i, 40.695 + rng.random() * 0.03, -73.995 + rng.random() * 0.03) for i in range(300)]
    probes = spark.createDataFrame(places + [(300, None, None), (301, 40.7, -74.3)], "id long, lat double, lon double")
    expected = {r["id"]: (r["key"], r["distance_km"]) for r in nearest.nearest_within(
        probes, targets, 1.5, target_key="key").collect()}

    searched = {}
    search = nearest._far

    def counted(rest, places, radius_km, *more):
        searched[radius_km] = {r["id"] for r in rest.select("id").collect()}
        return search(rest, places, radius_km, *more)

    monkeypatch.setattr(nearest, "_far", counted)
    found = nearest.nearest_of_many(probes, targets, 1.5, target_key="key").collect()
    assert len(found) == len(expected)
    assert {r["id"]: r["key"] for r in found} == {i: key for i, (key, _) in expected.items()}
    assert all(r["distance_km"] is None or abs(r["distance_km"] - expected[r["id"]][1]) < 1e-9 for r in found)
    assert searched[1.5] == {i for i, (_, km) in expected.items() if km is None or km > 1.5 / 4}
