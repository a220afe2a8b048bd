"""Physical plan checks: no pairwise products, Python only where intended, filters pushed down."""

from __future__ import annotations

import datetime as dt

from gridrisk.operators.overlay import exact_cell_coverage
from gridrisk.plans import forecast as fc_plans
from gridrisk.plans import places
from gridrisk.plans.forecast import Forecast


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_overlays_have_no_cartesian_or_nested_loop_join(spark, sf0001):
    fc = Forecast(spark, sf0001, (dt.date(2024, 7, 5),))
    for df in (exact_cell_coverage(fc.zone_vertices, fc.transform), places.county_zone_overlay(spark, sf0001)):
        plan = _plan(df)
        assert "Join" in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_cell_overlay_runs_without_python_after_decoding(spark, sf0001):
    fc = Forecast(spark, sf0001, (dt.date(2024, 7, 5),))
    cov_plan = _plan(fc.with_coverage(fc.cells()))
    # Coverage is persisted after the one-off boundary decode; the per-cell
    # join itself stays in the JVM.
    assert "BatchEvalPython" not in cov_plan and "ArrowEvalPython" not in cov_plan.split("InMemoryRelation")[0]


def test_issue_date_filter_reaches_the_scan(spark, sf0001):
    fc = Forecast(spark, sf0001, (dt.date(2024, 7, 5),))
    plan = _plan(fc.latest)
    assert "PushedFilters: [" in plan and "issue_date" in plan.split("PushedFilters: [")[1].split("]")[0]


def test_cells_of_tiles_delivered_once_are_not_shuffled(spark, sf0001):
    once = _plan(Forecast(spark, sf0001, (dt.date(2024, 7, 5),)).latest).split("LeftAnti")[1].split("LeftSemi")[0]
    tiles, repeated = once.split("BroadcastExchange")
    assert "Exchange" not in tiles and "values" not in repeated.split("ReadSchema: ")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(fc_plans.cell_lonlat(spark, sf0001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "landed_at" not in schema and "source_key" not in schema
