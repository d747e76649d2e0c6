"""Physical plans: built-in expressions only, hash joins on grid cells, no
cartesian products, and narrow scans."""

from __future__ import annotations

import pytest

from conftest import data_dir

from citylens import jobs
from citylens.plans.city import City
from citylens.plans import lookup as L
from citylens.plans import scoring as S
from citylens.sources.feeds import FeedPaths, read_location_requests


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def city(spark):
    return City.from_folder(spark, data_dir("sf0.001"))


def test_scores_use_hash_joins_and_no_python(city):
    sums = S.proximity_sums(city.points(), city.blocks, block_rows=city.block_rows)
    plan = plan_text(sums)
    assert "BroadcastHashJoin" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_plan_has_no_nested_loops(city):
    plan = plan_text(city.block_report())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_lookup_broadcasts_the_report_not_the_requests(spark, city):
    report, rows = L.bounded(city.block_report())
    requests = read_location_requests(spark, FeedPaths.in_folder(data_dir("sf0.001")).location_requests)
    plan = plan_text(L.lookup_location(requests, report, city.zips, report_rows=rows))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_request_scan_reads_only_needed_columns(spark):
    requests = read_location_requests(spark, FeedPaths.in_folder(data_dir("sf0.001")).location_requests)
    plan = plan_text(L.parse_location(requests))
    assert "ReadSchema: struct<request_id:bigint,lat:string,lon:string>" in plan


def test_shuffle_fallback_has_no_nested_loops(spark, city, monkeypatch):
    import citylens.operators.radius as radius_module
    monkeypatch.setattr(radius_module, "BROADCAST_ROW_LIMIT", 0)
    sums = S.proximity_sums(city.points(), city.blocks, block_rows=city.block_rows)
    plan = plan_text(sums)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_zip_lookup_is_a_broadcast_equi_join(spark):
    root = data_dir("sf0.001")
    plan = plan_text(jobs.lookup_zip(spark, root))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan
