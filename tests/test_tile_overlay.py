"""Areas under the cells of tiles, summed tile by tile."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gridrisk.operators.labelling import RegionLabels, joined_parts
from gridrisk.operators.tile_overlay import covered_areas, place_coverage
from gridrisk.plans.forecast import Forecast

from helpers import TILE_SCHEMA, tiles_from_grid


def test_areas_equal_those_of_single_cells(spark):
    rng = np.random.default_rng(5)
    grid = rng.integers(0, 3, (70, 9)).astype(float)
    grid[rng.random(grid.shape) < 0.2] = 255.0
    tiles = spark.createDataFrame(tiles_from_grid(grid, tile=6, row_off=60, col_off=62, grid_width=1000), TILE_SCHEMA)
    # Zone b lies partly beyond the tiles.
    cover = [("a", r, c, 1.5) for r in range(60, 90) for c in range(62, 68)] + [("b", r, c, 2.0) for r in range(85, 140) for c in range(66, 80)]
    places = place_coverage(tiles, spark.createDataFrame(cover, "zone_id string, row int, col int, area double"))
    found = covered_areas(tiles.withColumn("size", F.size("values")), places, ["issue_date"]).select("zone_id", F.inline("sums"))
    want: dict[tuple, float] = {}
    for zone, r, c, area in cover:
        if r - 60 < 70 and c - 62 < 9 and grid[r - 60, c - 62] != 255.0:
            key = zone, grid[r - 60, c - 62]
            want[key] = want.get(key, 0.0) + area
    assert {(r[0], r[1]): r[2] for r in found.groupBy("zone_id", "value").agg(F.sum("area")).collect()} == want


def test_region_ids_reach_cells_without_a_shuffle(spark):
    tiles = spark.createDataFrame(tiles_from_grid(np.ones((5, 5)), tile=2, grid_width=1000), TILE_SCHEMA)
    plan = RegionLabels(tiles).labelled_cells()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_only_regions_of_several_tiles_are_summed_again(spark):
    day = dt.date(2024, 7, 1)
    parts = spark.createDataFrame(
        [(day, 1, 4, None, 10.0), (day, 1, 7, 5, 1.0), (day, 1, 5, 5, 2.0)],
        "issue_date date, lead_day int, comp long, root long, area double")
    found = joined_parts(parts, [], [F.sum("area").alias("area")])
    assert {(r["region_id"], r["area"]) for r in found.collect()} == {(4, 10.0), (5, 3.0)}


def test_cells_of_a_tile_are_handed_over_once_for_all_zones(spark):
    tiles = spark.createDataFrame(tiles_from_grid(np.array([[1.0, 1.0, 2.0]]), tile=3, grid_width=1000), TILE_SCHEMA)
    row, col = tiles.select("row0", "col0").first()
    cover = [("a", row, col, 1.0), ("b", row, col + 1, 2.0), ("b", row, col + 2, 4.0)]
    places = place_coverage(tiles, spark.createDataFrame(cover, "zone_id string, row int, col int, area double"))
    assert places.count() == 1
    found = covered_areas(tiles.withColumn("size", F.size("values")), places, ["issue_date"]).select("zone_id", F.inline("sums"))
    assert {tuple(r) for r in found.collect()} == {("a", 1.0, 1.0, False), ("b", 1.0, 2.0, False), ("b", 2.0, 4.0, True)}


def test_parts_are_counted_once_under_any_number_of_zones(spark):
    grid = np.array([[1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 4.0]])
    tiles = spark.createDataFrame(tiles_from_grid(grid, tile=6, grid_width=1000), TILE_SCHEMA)
    cover = [("a", 0, 0, 5.0), ("b", 0, 1, 6.0), ("b", 0, 2, 7.0)]
    fc = Forecast.__new__(Forecast)
    fc.labels = RegionLabels(tiles)
    fc.places = place_coverage(tiles, spark.createDataFrame(cover, "zone_id string, row int, col int, area double"))
    found = {(r["comp"], r["cell_count"], r["zone_id"], r["area"], r["alone"]) for r in fc.part_zones.collect()}
    # Level 4 lies in a tile beyond all zones.
    assert found == {(0, None, "a", 5.0, False), (0, None, "b", 6.0, False), (0, 2, None, None, False),
                     (2, 1, "b", 7.0, True), (3, 3, None, None, True), (6, 1, None, None, True)}
