"""The jobs against their restatement in DuckDB SQL over the raw tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from conftest import data_dir

from citylens import jobs
from citylens.plans import duckdb_sql as Q

TABLES = ["complaint_lines", "lot_lines", "valuation_lines", "station_lines", "school_lines",
          "population_lines", "zip_requests", "location_requests"]

CASES = [
    ("block_centroids", jobs.block_centroids, Q.BLOCK_CENTROIDS_SQL, ["block_id"]),
    ("block_zips", jobs.block_zips, Q.BLOCK_ZIPS_SQL, ["block_id", "zipcode"]),
    ("load_population", jobs.load_population, Q.LOAD_POPULATION_SQL, ["zipcode"]),
    ("incident_hotspots", jobs.incident_hotspots, Q.INCIDENT_HOTSPOTS_SQL, ["rank"]),
    ("crime_score", jobs.crime_score, Q.CRIME_SCORE_SQL, ["block_id"]),
    ("block_price", jobs.block_price, Q.BLOCK_PRICE_SQL, ["block_id"]),
    ("block_report", jobs.block_report, Q.BLOCK_REPORT_SQL, ["block_id"]),
    ("zip_report", jobs.zip_report, Q.ZIP_REPORT_SQL, ["zipcode"]),
]


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if abs(abs(a) - 180.0) < 1e-9 and abs(abs(b) - 180.0) < 1e-9:
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def views(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, views, name, job, sql, key):
    root, con = views
    result = con.sql(sql)
    cols = result.columns
    want = {tuple(r[cols.index(k)] for k in key): r for r in result.fetchall()}
    got_df = job(spark, root)
    assert got_df.columns == cols, name
    got = {tuple(r[k] for k in key): tuple(r) for r in got_df.collect()}
    assert got.keys() == want.keys(), name
    for k, row in want.items():
        assert all(same(a, b) for a, b in zip(got[k], row)), (name, k, got[k], row)
