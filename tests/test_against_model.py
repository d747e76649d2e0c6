"""Every job over real feed exports, compared with the brute-force model."""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from model import Model, block_prices, clean_valuations, sums

from citylens import jobs

DATASETS = ["sf0.001", "odd"]
TABLES = ["complaint_lines", "station_lines", "school_lines", "valuation_lines", "lot_lines",
          "population_lines"]


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    root = data_dir(request.param)
    raw = {t: pq.read_table(f"{root}/{t}.parquet").column("line").to_pylist() for t in TABLES}
    return root, Model(raw)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_cleaned_tables(spark, dataset):
    root, m = dataset
    for job, expected in [(jobs.clean_incidents, m.incidents), (jobs.clean_stations, m.stations),
                          (jobs.clean_schools, m.schools), (jobs.clean_lots, m.lots)]:
        got = Counter(tuple(sorted(r.items())) for r in rows(job(spark, root)))
        want = Counter(tuple(sorted(r.items())) for r in expected)
        assert got == want, job.__name__
    got = Counter(tuple(sorted(r.items())) for r in rows(jobs.clean_valuations(spark, root)))
    want = Counter(tuple(sorted((k, v) for k, v in r.items() if k != "year")) for r in m.valuations)
    assert got == want


def test_rejects_and_accounting(spark, dataset):
    root, m = dataset
    for job, expected in [(jobs.incident_rejects, m.inc_rej), (jobs.station_rejects, m.st_rej),
                          (jobs.school_rejects, m.sc_rej), (jobs.valuation_rejects, m.val_rej),
                          (jobs.lot_rejects, m.lot_rej)]:
        got = Counter((r["line"], r["reason"]) for r in rows(job(spark, root)))
        assert got == Counter(expected), job.__name__
    acc = {r["feed"]: r for r in rows(jobs.clean_stage(spark, root))}
    for feed, c, table in [("incidents", m.inc_c, "complaint_lines"), ("stations", m.st_c, "station_lines"),
                           ("schools", m.sc_c, "school_lines"), ("valuations", m.val_c, "valuation_lines"),
                           ("lots", m.lot_c, "lot_lines")]:
        a = acc[feed]
        assert a["raw_lines"] == len(m.raw[table])
        assert (a["header_lines"], a["kept"], a["filtered"], a["rejected"]) == \
            (c["header"], c["kept"], c["filtered"], c["rejected"])
        assert a["raw_lines"] == a["header_lines"] + a["kept"] + a["filtered"] + a["rejected"]


def test_population(spark, dataset):
    root, m = dataset
    got = {r["zipcode"]: r["population"] for r in rows(jobs.load_population(spark, root))}
    assert got == m.population


def test_blocks_and_zips(spark, dataset):
    root, m = dataset
    got = {r["block_id"]: r for r in rows(jobs.block_centroids(spark, root))}
    assert set(got) == set(m.blocks)
    for b, (la, lo, n) in m.blocks.items():
        assert close(got[b]["lat"], la) and got[b]["lots"] == n
        assert close(got[b]["lon"], lo) or close(abs(got[b]["lon"]), 180.0)
    got_z = sorted((r["block_id"], r["zipcode"]) for r in rows(jobs.block_zips(spark, root)))
    assert got_z == m.zips


def test_proximity_sums_and_scores(spark, dataset):
    root, m = dataset
    got = {(r["layer"], r["block_id"]): (r["points"], r["weight_sum"])
           for r in rows(jobs.proximity_sums(spark, root))}
    want = {(layer, b): v for layer, s in m.sums.items() for b, v in s.items()}
    assert got.keys() == want.keys()
    for k, (n, w) in want.items():
        assert got[k][0] == n and close(got[k][1], w)
    for job, layer, col in [(jobs.crime_score, "crime", "crime_score"),
                            (jobs.subway_score, "subway", "subway_score"),
                            (jobs.education_score, "education", "education_score")]:
        got = {r["block_id"]: r[col] for r in rows(job(spark, root))}
        assert set(got) == set(m.blocks)
        for b in m.blocks:
            assert close(got[b], m.scaled[layer].get(b, 0.0)), (layer, b)
            assert 0.0 <= got[b] <= 10.0
    shares = {(r["layer"], r["block_id"]): r["share"] for r in rows(jobs.layer_shares(spark, root))}
    for layer, s in m.sums.items():
        total = sum(v[1] for v in s.values())
        for b, v in s.items():
            assert close(shares[(layer, b)], 0.0 if total == 0 else v[1] / total)


def test_radius_pairs_and_levels(spark, dataset):
    root, m = dataset
    pairs = rows(jobs.radius_pairs(spark, root))
    want = Counter()
    levels = Counter()
    for r in m.incidents:
        for b, (la, lo, _) in m.blocks.items():
            from model import hav
            if hav(r["lat"], r["lon"], la, lo) <= 1.5:
                want[(r["complaint_id"], r["level"], b)] += 1
                levels[(b, r["level"])] += 1
    assert Counter((p["complaint_id"], p["level"], p["block_id"]) for p in pairs) == want
    got_levels = {(r["block_id"], r["level"]): r["incidents"] for r in rows(jobs.block_level_counts(spark, root))}
    assert got_levels == dict(levels)
    top = rows(jobs.top_felony_blocks(spark, root))
    fel = sorted(((-n, b) for (b, lvl), n in levels.items() if lvl == "FELONY"))[:20]
    assert [(r["rank"], r["block_id"], r["felonies"]) for r in top] == \
        [(i + 1, b, -n) for i, (n, b) in enumerate(fel)]


def test_prices(spark, dataset):
    root, m = dataset
    got = {r["block_id"]: r["avg_price"] for r in rows(jobs.block_price(spark, root))}
    want = {b: s["mean"] for b, s in m.price_stats.items() if s["mean"] > 0}
    assert got.keys() == want.keys()
    assert all(close(got[b], want[b]) for b in want)
    q = {r["block_id"]: r for r in rows(jobs.block_price_quartiles(spark, root))}
    wq = {b: s for b, s in m.price_stats.items() if s["n"] >= 3}
    assert q.keys() == wq.keys()
    for b, s in wq.items():
        assert q[b]["n"] == s["n"] and q[b]["kept"] == s["kept"]
        assert close(q[b]["q1"], s["q1"]) and close(q[b]["q3"], s["q3"])
        assert close(q[b]["lower_fence"], s["lo"]) and close(q[b]["upper_fence"], s["hi"])
    zp = {r["zipcode"]: (r["valuations"], r["avg_price"]) for r in rows(jobs.zip_fenced_price(spark, root))}
    wz = {z: s for z, s in block_prices(m.valuations, key=lambda r: r["zipcode"]).items() if s["mean"] > 0}
    assert zp.keys() == wz.keys()
    assert all(zp[z][0] == s["n"] and close(zp[z][1], s["mean"]) for z, s in wz.items())
    all_years, _, _ = clean_valuations(m.raw["valuation_lines"], year=None)
    yp = {(r["year"], r["block_id"]): r["avg_price"] for r in rows(jobs.valuation_year_prices(spark, root))}
    wy = {k: s["mean"] for k, s in block_prices(
        all_years, key=lambda r: (r["year"], r["boro_code"] + "_" + r["block"])).items() if s["mean"] > 0}
    assert yp.keys() == wy.keys() and all(close(yp[k], v) for k, v in wy.items())
    unpriced = {r["block_id"]: (r["valuations"], r["reason"]) for r in rows(jobs.unpriced_blocks(spark, root))}
    want_u = {}
    for b in m.blocks:
        s = m.price_stats.get(b)
        if s is None:
            want_u[b] = (0, "no_valuation")
        elif not s["mean"] > 0:
            want_u[b] = (s["n"], "fenced_out" if s["n"] > 2 and s["kept"] == 0 else "not_positive")
    assert unpriced == want_u
    orphans = {r["block_id"]: r["valuations"] for r in rows(jobs.orphan_valuation_blocks(spark, root))}
    assert orphans == {b: s["n"] for b, s in m.price_stats.items() if b not in m.blocks}


def test_reports(spark, dataset):
    root, m = dataset
    rep = {r["block_id"]: r for r in rows(jobs.block_report(spark, root))}
    want = m.block_report()
    assert rep.keys() == want.keys()
    for b, w in want.items():
        g = rep[b]
        got = (g["crime_score"], g["subway_score"], g["education_score"], g["avg_price"], g["lat"], g["lon"])
        assert all(close(x, y) for x, y in zip(got[:5], w[:5])), b
    zr = rows(jobs.zip_report(spark, root))
    wz = m.zip_report()
    assert {r["zipcode"] for r in zr} == set(wz)
    for r in zr:
        w = wz[r["zipcode"]]
        got = (r["crime_score"], r["subway_score"], r["education_score"], r["avg_price"], r["population"])
        assert all(close(x, y) for x, y in zip(got, w)), r["zipcode"]
    long = rows(jobs.zip_metric_table(spark, root))
    assert len(long) == 4 * len(wz)
    boro = {r["boro_code"]: r for r in rows(jobs.borough_report(spark, root))}
    for code in {b.split("_")[0] for b in want}:
        blocks = [w for b, w in want.items() if b.split("_")[0] == code]
        assert boro[code]["blocks"] == len(blocks)
        assert close(boro[code]["avg_price"], sum(w[3] for w in blocks) / len(blocks))


def test_one_km_reports(spark, dataset):
    root, _ = dataset
    m1 = Model(dataset[1].raw, radius=1.0)
    rep = {r["block_id"]: r for r in rows(jobs.block_report_1km(spark, root))}
    want = m1.block_report()
    assert rep.keys() == want.keys()
    for b, w in want.items():
        assert close(rep[b]["crime_score"], w[0]) and close(rep[b]["subway_score"], w[1])
        assert close(rep[b]["education_score"], w[2])
    zr = {r["zipcode"]: r for r in rows(jobs.zip_report_1km(spark, root))}
    assert zr.keys() == m1.zip_report().keys()


def test_crime_score_by_year(spark, dataset):
    root, m = dataset
    from model import scale, year_of
    years = sorted({year_of(r["report_date"]) for r in m.incidents})
    got = {(r["year"], r["block_id"]): r["crime_score"] for r in rows(jobs.crime_score_by_year(spark, root))}
    assert len(got) == len(years) * len(m.blocks)
    for y in years:
        pts = [(r["lat"], r["lon"], 1.0 if r["level"] == "FELONY" else 0.0)
               for r in m.incidents if year_of(r["report_date"]) == y]
        sc = scale(sums(pts, m.blocks))
        for b in m.blocks:
            assert close(got[(y, b)], sc.get(b, 0.0)), (y, b)


def test_lookups(spark, dataset):
    root, m = dataset
    zr = m.zip_report()
    reqs = pq.read_table(f"{root}/zip_requests.parquet").to_pylist()
    got = {r["request_id"]: r for r in rows(jobs.lookup_zip(spark, root))}
    assert len(got) == len(reqs)
    for q in reqs:
        g = got[q["request_id"]]
        z = q["zipcode"]
        hits = [k for k in zr if z is not None and k.lower() == z.lower()]
        if len(hits) == 1:
            assert g["status"] == 200 and close(g["avg_price"], zr[hits[0]][3])
            body = json.loads(g["response"])
            assert body["status"] == 200 and close(body["averagePropertyPrice"], zr[hits[0]][3])
        else:
            assert g["status"] == 400 and g["avg_price"] is None
            assert "averagePropertyPrice" not in json.loads(g["response"])
    rep = m.block_report()
    zips_of = {}
    for b, z in m.zips:
        zips_of.setdefault(b, []).append(z)
    locs = pq.read_table(f"{root}/location_requests.parquet").to_pylist()
    got = {r["request_id"]: r for r in rows(jobs.lookup_location(spark, root))}
    near = {r["request_id"]: r for r in rows(jobs.nearest_block(spark, root))}
    from model import NUM, hav
    for q in locs:
        lat = q["lat"].strip(" ") if q["lat"] is not None else None
        lon = q["lon"].strip(" ") if q["lon"] is not None else None
        ok = lat is not None and lon is not None and NUM.match(lat) and NUM.match(lon)
        if ok:
            la, lo = float(lat), float(lon)
            ok = math.isfinite(la) and math.isfinite(lo) and abs(la) <= 90 and abs(lo) <= 180
        best = None
        best_block = None
        if ok:
            cands = sorted((hav(la, lo, w[4], w[5]), b) for b, w in rep.items() if hav(la, lo, w[4], w[5]) <= 1.5)
            best = cands[0] if cands else None
            allc = sorted((hav(la, lo, v[0], v[1]), b) for b, v in m.blocks.items()
                          if hav(la, lo, v[0], v[1]) <= 1.5)
            best_block = allc[0] if allc else None
        g = got[q["request_id"]]
        if best is None:
            assert g["status"] == 400 and g["block_id"] is None
        else:
            assert g["status"] == 200 and g["block_id"] == best[1] and close(g["distance_km"], best[0])
            assert g["zipcodes"] == sorted(zips_of.get(best[1], []))
        n = near[q["request_id"]]
        assert (n["block_id"] is None) == (best_block is None)
        if best_block is not None:
            assert n["block_id"] == best_block[1]


def test_stats(spark, dataset):
    root, m = dataset
    rep = list(m.block_report().values())
    corr = {r["measure"]: r for r in rows(jobs.score_price_correlation(spark, root))}
    import numpy as np
    price = np.array([w[3] for w in rep])
    for i, name in enumerate(["crime_score", "subway_score", "education_score"]):
        x = np.array([w[i] for w in rep])
        assert corr[name]["n"] == len(rep)
        if len(rep) >= 2 and x.var() > 0 and price.var() > 0:
            assert close(corr[name]["correlation"], float(np.corrcoef(x, price)[0, 1]), 1e-6)
        else:
            assert corr[name]["correlation"] is None
    coef = {r["term"]: r["coefficient"] for r in rows(jobs.price_regression(spark, root))}
    X = np.column_stack([np.ones(len(rep))] + [[w[i] for w in rep] for i in range(3)]) if rep else None
    if rep and np.linalg.matrix_rank(X) == 4:
        beta = np.linalg.lstsq(X, price, rcond=None)[0]
        for t, b in zip(["intercept", "crime_score", "subway_score", "education_score"], beta):
            assert close(coef[t], float(b), 1e-5)
    else:
        assert all(v is None for v in coef.values())


def test_quality_views(spark, dataset):
    root, m = dataset
    hot = rows(jobs.incident_hotspots(spark, root))
    counts = Counter((r["lat"], r["lon"]) for r in m.incidents)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    assert [(r["lat"], r["lon"], r["incidents"]) for r in hot] == [(k[0], k[1], n) for k, n in want]
    est = {(r["dataset"], r["field"]): r["estimate"] for r in rows(jobs.approx_distinct_counts(spark, root))}
    exact = len({r["complaint_id"] for r in m.incidents})
    assert abs(est[("incidents", "complaint_id")] - exact) <= 0.05 * exact
    assert est[("lots", "borough")] == len({r["borough"] for r in m.lots})


def test_access_views(spark, dataset):
    root, m = dataset
    from model import hav, scale, sums as model_sums, year_of
    deserts = {r.block_id for r in jobs.school_deserts(spark, root).collect()}
    reached = {b for b, (la, lo, _) in m.blocks.items()
               if any(hav(s["lat"], s["lon"], la, lo) <= 1.5 for s in m.schools)}
    assert deserts == set(m.blocks) - reached
    catch = {(r.station_id, r.name, r.lines): (r.blocks, r.lots) for r in jobs.station_catchment(spark, root).collect()}
    for s in m.stations:
        near = [b for b, (la, lo, _) in m.blocks.items() if hav(s["lat"], s["lon"], la, lo) <= 1.5]
        assert catch[(s["station_id"], s["name"], s["lines"])] == (len(near), sum(m.blocks[b][2] for b in near))
    trend = {(r.zipcode, r.year): (r.blocks, r.crime_score) for r in jobs.zip_crime_trend(spark, root).collect()}
    years = sorted({year_of(r["report_date"]) for r in m.incidents})
    want = {}
    for y in years:
        pts = [(r["lat"], r["lon"], 1.0 if r["level"] == "FELONY" else 0.0)
               for r in m.incidents if year_of(r["report_date"]) == y]
        sc = scale(model_sums(pts, m.blocks))
        by_zip = {}
        for b, z in m.zips:
            by_zip.setdefault(z, []).append(sc.get(b, 0.0))
        for z, vals in by_zip.items():
            want[(z, y)] = (len(vals), sum(vals) / len(vals))
    assert trend.keys() == want.keys()
    assert all(trend[k][0] == v[0] and close(trend[k][1], v[1]) for k, v in want.items())


def test_nearest_school_distance(spark, dataset):
    root, m = dataset
    from model import hav
    got = {r.block_id: (r.lots, r.nearest_school_km) for r in jobs.nearest_school_distance(spark, root).collect()}
    assert got.keys() == m.blocks.keys()
    for b, (la, lo, n) in m.blocks.items():
        want = min((hav(s["lat"], s["lon"], la, lo) for s in m.schools), default=None)
        assert got[b][0] == n and close(got[b][1], want), b
