"""Region labelling against a brute-force flood fill, on grids built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridrisk.operators.labelling import BLOCK, RegionLabels, label_tiles, near_stars
from gridrisk.sources.tiles import raster_cells_frame

from helpers import TILE_SCHEMA, flood_fill, tiles_from_grid

GW = 1000


def _labels(spark, rows):
    df = spark.createDataFrame(rows, TILE_SCHEMA)
    lab = RegionLabels(df).labelled_cells().collect()
    return {(r["row"], r["col"]): (r["raster_value"], r["region_id"]) for r in lab}


def _expected(grid, nodata=255.0, row_off=0, col_off=0):
    cells = {}
    for (r, c), v in np.ndenumerate(grid):
        if not np.isnan(v) and v != nodata:
            cells[(r + row_off, c + col_off)] = int(v)
    return cells, flood_fill(cells, GW)


@pytest.mark.parametrize("tile", [2, 3, 4, 7])
def test_random_grid_matches_flood_fill_for_any_tiling(spark, tile):
    rng = np.random.default_rng(7)
    grid = rng.integers(0, 3, size=(13, 11)).astype(float)
    grid[rng.random(grid.shape) < 0.1] = 255.0
    grid[0, 0] = np.nan
    got = _labels(spark, tiles_from_grid(grid, tile=tile, row_off=5, col_off=9, grid_width=GW))
    cells, want = _expected(grid, row_off=5, col_off=9)
    assert set(got) == set(cells)
    assert {k: v[1] for k, v in got.items()} == want
    assert {k: v[0] for k, v in got.items()} == cells


def test_one_cell_wide_serpentine_is_one_region(spark):
    n = 17
    grid = np.zeros((n, n))
    for r in range(0, n, 2):
        grid[r, :] = 1
        if r + 1 < n:
            grid[r + 1, n - 1 if (r // 2) % 2 == 0 else 0] = 1
    got = _labels(spark, tiles_from_grid(grid, tile=4, grid_width=GW))
    cells, want = _expected(grid)
    assert {k: v[1] for k, v in got.items()} == want
    assert len({v for k, v in want.items() if cells[k] == 1}) == 1


def test_single_valued_grid_is_one_region(spark):
    grid = np.full((9, 10), 2.0)
    got = _labels(spark, tiles_from_grid(grid, tile=3, grid_width=GW))
    assert {v[1] for v in got.values()} == {0}


def test_corner_contact_does_not_connect(spark):
    grid = np.array([[1, 2], [2, 1]], dtype=float)
    got = _labels(spark, tiles_from_grid(grid, tile=1, grid_width=GW))
    assert got[(0, 0)][1] == 0 and got[(1, 1)][1] == GW + 1


def test_latest_delivery_wins_and_repeats_add_nothing(spark):
    grid = np.array([[1, 1], [1, 1]], dtype=float)
    first = tiles_from_grid(grid, tile=2, landed=dt.datetime(2024, 7, 1, 6))
    corrected = tiles_from_grid(np.array([[1, 3], [3, 1]], dtype=float), tile=2,
                                landed=dt.datetime(2024, 7, 3, 6))
    rows = first + first + corrected
    got = _labels(spark, rows)
    assert got[(0, 1)] == (3, 1) and got[(0, 0)] == (1, 0) and got[(1, 1)] == (1, GW + 1)


def test_nodata_minus_9999_and_nan_cells_are_dropped(spark):
    grid = np.array([[1, -9999], [np.nan, 1]], dtype=float)
    rows = tiles_from_grid(grid, tile=2, nodata=-9999.0)
    cells = raster_cells_frame(spark.createDataFrame(rows, TILE_SCHEMA)).collect()
    assert sorted((r["row"], r["col"], r["raster_value"]) for r in cells) == [(0, 0, 1), (1, 1, 1)]


def test_landed_sample_matches_flood_fill(spark, sf0001):
    tiles = spark.read.parquet(f"{sf0001}/risk_tiles.parquet").filter(
        F.col("issue_date") == F.lit(dt.date(2024, 7, 5)))
    gw = tiles.select("grid_width").first()[0]
    lab = RegionLabels(tiles).labelled_cells().collect()
    by_snap: dict = {}
    for r in lab:
        by_snap.setdefault(r["lead_day"], {})[(r["row"], r["col"])] = (r["raster_value"], r["region_id"])
    assert by_snap
    for cells in by_snap.values():
        want = flood_fill({k: v[0] for k, v in cells.items()}, gw)
        assert {k: v[1] for k, v in cells.items()} == want


def test_chains_of_links_become_stars(spark):
    day, other, tile = dt.date(2024, 7, 1), dt.date(2024, 7, 2), (0, 0)
    links = spark.createDataFrame(
        [(day, 1, n, n + 1, tile, tile) for n in range(5, 40)] + [(day, 2, 7, 3, tile, tile), (other, 1, 6, 5, tile, tile)],
        "issue_date date, lead_day int, u long, v long, u_tile struct<row0:int,col0:int>, v_tile struct<row0:int,col0:int>")
    found = {tuple(r) for r in near_stars(links.coalesce(1)).collect()}
    assert found == {(day, 1, n, 5) for n in range(6, 41)} | {(day, 2, 7, 3), (other, 1, 6, 5)}


def test_only_borders_of_blocks_are_left_to_link(spark):
    rng = np.random.default_rng(3)
    grid = rng.integers(0, 2, size=(12, 12)).astype(float)
    off = BLOCK - 6
    tiles = tiles_from_grid(grid, tile=3, row_off=off, col_off=off, grid_width=GW)
    edges = label_tiles(spark.createDataFrame(tiles, TILE_SCHEMA)).select(F.inline("edges")).collect()
    # The grid's own rim and the two lines where its four blocks meet.
    assert {e["row"] - off for e in edges} | {e["col"] - off for e in edges} == set(range(12))
    assert all({e["row"] - off, e["col"] - off} & {0, 5, 6, 11} for e in edges)
    cells, want = _expected(grid, row_off=off, col_off=off)
    assert {k: v[1] for k, v in _labels(spark, tiles).items()} == want
    regions = RegionLabels(spark.createDataFrame(tiles, TILE_SCHEMA)).regions().collect()
    sizes = {r: list(want.values()).count(r) for r in want.values()}
    assert {r["region_id"]: r["cell_count"] for r in regions} == sizes and len(regions) == len(sizes)
