"""Landed raster tiles: latest delivery per tile position, and cells.

A daily risk raster arrives as tiles.  Each tile row carries its grid
position (``row0``, ``col0``), its width, the cell values in row-major
order, its nodata value and the grid's affine transform.  Tiles can be
repeated, land late, or be re-delivered with corrections; the latest
delivery of each position wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.session import materialize

SK = ["issue_date", "lead_day"]
TILE_POSITION = [*SK, "row0", "col0"]


def latest_tiles(tiles: DataFrame) -> DataFrame:
    """Keep the latest delivery of every tile position.

    Positions delivered more than once are found from the narrow columns.
    All other tiles pass straight through; only the few repeated ones are
    shuffled with their cells, where exact copies (same position and landing
    time) collapse with a combinable de-duplication.  The list of repeated
    positions is written first, so that Spark knows its size when it chooses
    the join.
    """
    repeated = materialize(tiles.groupBy(*TILE_POSITION).agg(
        F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("landed_at")).filter("n > 1").drop("n"))
    once = tiles.join(repeated, TILE_POSITION, "left_anti")
    newest = tiles.join(repeated, [*TILE_POSITION, "landed_at"], "left_semi").dropDuplicates(TILE_POSITION)
    return once.unionByName(newest)


def valid_value(value: Column, nodata: Column) -> Column:
    """A cell is valid unless its value is null, NaN or the tile's nodata."""
    return value.isNotNull() & ~F.isnan(value) & (value != nodata)


def tile_cells(tiles: DataFrame, extra: list[str] | None = None, keep_invalid: bool = False) -> DataFrame:
    """One row per cell of the given tiles: SK, row, col, value, valid.

    ``values[i]`` is cell ``(row0 + i div width, col0 + i mod width)``.
    """
    extra = extra or []
    exploded = tiles.select(
        *SK, "row0", "col0", "width", "nodata", *extra,
        F.posexplode("values").alias("pos", "value"),
    )
    cells = exploded.select(
        *SK,
        (F.col("row0") + F.floor(F.col("pos") / F.col("width")).cast("int")).alias("row"),
        (F.col("col0") + F.pmod(F.col("pos"), F.col("width"))).alias("col"),
        "value",
        valid_value(F.col("value"), F.col("nodata")).alias("valid"),
        *extra,
    )
    return cells if keep_invalid else cells.filter("valid")


def flat_values(batch: pa.RecordBatch, values: str = "values", nodata: str = "nodata") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All cells of a batch of tiles in one array, NaN where invalid; where each tile begins and ends; each cell's tile."""
    column = batch.column(values)
    offsets = column.offsets.to_numpy().astype(np.int64)
    at = offsets - offsets[0]
    tile = np.repeat(np.arange(len(column)), np.diff(at))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    missing = batch.column(nodata).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.where(flat == missing[tile], np.nan, flat), at, tile


def raster_cells_frame(tiles: DataFrame) -> DataFrame:
    """Valid cells of the latest tile deliveries with their top-left corner in EPSG:3857."""
    t = F.col("transform")
    cells = tile_cells(latest_tiles(tiles), extra=["transform"])
    return cells.select(
        *SK,
        "row",
        "col",
        F.col("value").cast("int").alias("raster_value"),
        (t[0] * F.col("col") + t[1] * F.col("row") + t[2]).alias("x"),
        (t[3] * F.col("col") + t[4] * F.col("row") + t[5]).alias("y"),
    )


def grid_transform(tiles: DataFrame) -> tuple[float, ...]:
    """The single affine transform shared by the tiles of one raster product.

    A job works on one grid; mixing grids is a data error, so it fails
    loudly rather than overlaying cells of different sizes.
    """
    row = tiles.agg(F.min("transform").alias("lo"), F.max("transform").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no raster tiles")
    if list(row["lo"]) != list(row["hi"]):
        raise ValueError("tiles come from more than one grid transform")
    return tuple(float(v) for v in row["lo"])
