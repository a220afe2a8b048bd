"""Forecasts are compared tile by tile, however each is cut."""

from __future__ import annotations

import datetime as dt

import numpy as np

from gridrisk.operators.agreement import level_agreement

DAY = dt.date(2024, 7, 1)
SCHEMA = "valid_date date, lead_day int, row0 int, col0 int, width int, values array<double>, nodata double"


def cut(spark, grid: np.ndarray, lead_day: int, height: int, width: int):
    """Tiles of a grid that begins at row 5 and column 7; missing cells are null, NaN or nodata in turn."""
    missing = (None, float("nan"), -9.0)
    rows = []
    for r in range(0, grid.shape[0], height):
        for c in range(0, grid.shape[1], width):
            part = grid[r:r + height, c:c + width]
            values = [missing[k % 3] if v < 0 else float(v) for k, v in enumerate(part.ravel())]
            rows.append((DAY, lead_day, r + 5, c + 7, part.shape[1], values, -9.0))
    return spark.createDataFrame(rows, SCHEMA)


def test_tiles_of_different_cuts_are_compared_cell_by_cell(spark):
    rng = np.random.default_rng(3)
    base, later = rng.integers(-1, 4, (23, 31)), rng.integers(-1, 4, (23, 31))
    found = level_agreement(cut(spark, later, 3, 9, 5), cut(spark, base, 1, 4, 12), block=8)
    both = (base >= 0) & (later >= 0)
    expected = {(DAY, 3, k, int((both & (base == k)).sum()), int((both & (base == k) & (later == k)).sum()),
                 int((both & (base == k) & (later > k)).sum())) for k in range(4)}
    assert {tuple(r) for r in found.collect()} == expected


def test_whole_tiles_are_shuffled_not_their_cells(spark):
    tiles = cut(spark, np.ones((4, 4)), 2, 2, 2)
    plan = level_agreement(tiles, tiles)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan
    assert "explode(values" not in plan
