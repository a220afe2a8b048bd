"""Spatial overlay of raster cells and zone polygons, computed relationally.

No polygon clipping library is involved.  The coverage of every grid cell
by every zone depends only on the grid and the zones, not on the forecast,
so it is computed once as a small table ``(zone_id, row, col, area)`` and
joined to any number of snapshots on ``(row, col)``.

Most cells that a zone covers lie wholly inside it.  They are found by
counting the zone's borders along each row of cells and take the whole
cell's area; only the cells that a border passes are clipped, each taken as
the quadrilateral of its four corners on the EPSG:5070 plane, with the
relational polygon overlay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.functions.projection import (
    MERCATOR_R,
    albers_to_mercator_points,
    lonlat_to_albers,
    mercator_to_albers_points,
)
from gridrisk.operators.polygon_overlay import pair_areas, polygon_edges, tile_side
from gridrisk.session import materialize, ship_package

# Sub-segment length used to follow straight EPSG:5070 edges, in pixels.
DENSIFY_PIXELS = 0.25
# About how many of their points are projected at a time.
POINTS = 100_000
# Exact clipping leaves about 1e-7 m2 of rounding on cells that only touch a
# zone; coverage below this many square metres is treated as touching only.
MIN_COVER_M2 = 1e-3


def _pixel(x: np.ndarray, y: np.ndarray, transform: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """EPSG:3857 metres to north-up pixel coordinates X = col, Y = -row."""
    a, b, c, d, e, f = transform
    det = a * e - b * d
    return (e * (x - c) - b * (y - f)) / det, (d * (x - c) - a * (y - f)) / det


def ring_segments(vertices: DataFrame, key: str) -> DataFrame:
    """Consecutive vertex pairs of each ring: key, part, ring, lon1, lat1, lon2, lat2."""
    w = Window.partitionBy(key, "part", "ring").orderBy("point")
    return (
        vertices.select(
            key, "part", "ring", "point",
            F.col("lon").alias("lon1"), F.col("lat").alias("lat1"),
            F.lead("lon").over(w).alias("lon2"), F.lead("lat").over(w).alias("lat2"),
        )
        .filter(F.col("lon2").isNotNull())
        .drop("point")
    )


def _pixel_subsegments(segments: DataFrame, key: str, transform) -> DataFrame:
    """key, X1, Y1, X2, Y2: sub-segments in north-up pixel coordinates."""
    ship_package(segments.sparkSession)
    step = abs(transform[0]) * DENSIFY_PIXELS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [np.radians(batch.column(c).to_numpy(zero_copy_only=False)) for c in ("lon1", "lat1", "lon2", "lat2")]
            mx1, mx2 = MERCATOR_R * ends[0], MERCATOR_R * ends[2]
            my1, my2 = (MERCATOR_R * np.log(np.tan(np.pi / 4 + lat / 2)) for lat in (ends[1], ends[3]))
            (ax1, ay1), (ax2, ay2) = mercator_to_albers_points(mx1, my1), mercator_to_albers_points(mx2, my2)
            n = np.maximum(1, np.ceil(np.hypot(ax2 - ax1, ay2 - ay1) / step)).astype(np.int64)
            stop = np.cumsum(n)
            # Long segments are cut in several turns, so that a turn's arrays stay small.
            for rows in np.split(np.arange(len(n)), np.flatnonzero(np.diff(stop // POINTS)) + 1):
                if not len(rows):
                    continue
                of = np.repeat(rows, n[rows] + 1)
                first = np.r_[0, np.cumsum(n[rows] + 1)[:-1]]
                t = (np.arange(len(of)) - np.repeat(first, n[rows] + 1)) / n[of]
                x, y = albers_to_mercator_points(ax1[of] + (ax2 - ax1)[of] * t, ay1[of] + (ay2 - ay1)[of] * t)
                # Ends are taken as they are, so that neighbouring segments meet exactly.
                last = first + n[rows]
                x[first], y[first], x[last], y[last] = mx1[rows], my1[rows], mx2[rows], my2[rows]
                px, py = _pixel(x, y, transform)
                begins = np.ones(len(of), dtype=bool)
                begins[last] = False
                at = np.flatnonzero(begins)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(of[at])), *map(pa.array, (px[at], py[at], px[at + 1], py[at + 1]))],
                    [key, "X1", "Y1", "X2", "Y2"])

    kind = segments.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), *(T.StructField(c, T.DoubleType()) for c in ("X1", "Y1", "X2", "Y2"))])
    return segments.select(key, "lon1", "lat1", "lon2", "lat2").mapInArrow(cut, schema)


def border_cells(borders: DataFrame, key: str) -> DataFrame:
    """key, row, col of all cells that a border may pass, from its sub-segments.

    Sub-segments are far shorter than a cell, so the cells within half a cell
    of their starts hold the whole border.
    """
    near = F.array(*[
        F.struct(F.floor(-F.col("Y1") + dr).cast("int").alias("row"), F.floor(F.col("X1") + dc).cast("int").alias("col"))
        for dr in (-0.5, 0.5) for dc in (-0.5, 0.5)])
    return borders.select(key, F.inline(near)).distinct()


def inner_cells(borders: DataFrame, key: str) -> DataFrame:
    """key, row, col of the cells whose centre lies in the zone.

    Along the line through a row's centres, each border crossed switches
    between outside and inside.
    """
    top, bottom = F.least(-F.col("Y1"), -F.col("Y2")), F.greatest(-F.col("Y1"), -F.col("Y2"))
    first, last = F.ceil(top - 0.5).cast("int"), (F.ceil(bottom - 0.5) - 1).cast("int")
    crossed = borders.select(key, "X1", "Y1", "X2", "Y2", F.explode(
        F.when(last >= first, F.sequence(first, last))).alias("row"))
    x = F.col("X1") + (-F.col("row") - F.lit(0.5) - F.col("Y1")) * (F.col("X2") - F.col("X1")) / (
        F.col("Y2") - F.col("Y1"))
    w = Window.partitionBy(key, "row").orderBy("x")
    runs = crossed.select(key, "row", x.alias("x")).select(
        key, "row", "x", F.lead("x").over(w).alias("next"), F.row_number().over(w).alias("n")).filter("n % 2 = 1")
    c0, c1 = F.ceil(F.col("x") - 0.5).cast("int"), F.floor(F.col("next") - 0.5).cast("int")
    return runs.select(key, "row", F.explode(F.when(c1 >= c0, F.sequence(c0, c1))).alias("col"))


def _with_corners(cells: DataFrame, transform: tuple[float, ...]) -> DataFrame:
    """``cells`` with cx0, cy0 ... cx3, cy3: each cell's corners on EPSG:5070 from its row and col.

    In order bottom-left, bottom-right, top-right, top-left, which is
    counter-clockwise for a north-up grid.
    """
    ship_package(cells.sparkSession)
    a, b, c, d, e, f = transform
    names = [f"c{axis}{i}" for i in range(4) for axis in "xy"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, col = (batch.column(k).to_numpy().astype(np.float64) for k in ("row", "col"))
            corners = []
            for down, right in ((1, 0), (1, 1), (0, 1), (0, 0)):
                r, k = row + down, col + right
                corners += map(pa.array, mercator_to_albers_points(a * k + b * r + c, d * k + e * r + f))
            yield pa.RecordBatch.from_arrays([*batch.columns, *corners], [*batch.schema.names, *names])

    return cells.mapInArrow(project, T.StructType([*cells.schema.fields, *(T.StructField(n, T.DoubleType()) for n in names)]))


def _corner_area() -> Column:
    """Area (m2) of the quadrilateral through a cell's corners."""
    # Half the cross product of the diagonals.
    return F.abs((F.col("cx2") - F.col("cx0")) * (F.col("cy3") - F.col("cy1"))
                 - (F.col("cx3") - F.col("cx1")) * (F.col("cy2") - F.col("cy0"))) / 2


def exact_cell_coverage(zone_vertices: DataFrame, transform: tuple[float, ...], key: str = "zone_id") -> DataFrame:
    """Coverage of grid cells by zones: key, row, col, fraction, area (m2 on EPSG:5070).

    ``zone_vertices`` holds valid polygonal zones as key, part, ring, point,
    lon, lat.  Ring 0 of each part is its shell; other rings are holes.
    """
    # Both kinds of cells read the borders, and the clipped cells are read twice.
    borders = materialize(_pixel_subsegments(ring_segments(zone_vertices, key), key, transform))
    passed = materialize(border_cells(borders, key))
    inner = inner_cells(borders, key).join(passed, [key, "row", "col"], "left_anti").withColumn(
        "part", F.lit(None).cast("double"))
    cover = inner.unionByName(_clipped_cells(passed, zone_vertices, transform, key))
    area = F.coalesce("part", _corner_area())
    return _with_corners(cover.select(key, "row", "col", "part"), transform).select(
        key, "row", "col", (area / _corner_area()).alias("fraction"), area.alias("area"))


def _clipped_cells(pairs: DataFrame, zone_vertices: DataFrame, transform: tuple[float, ...], key: str) -> DataFrame:
    """key, row, col and the area (``part``) of each given cell's intersection with its zone."""
    pairs = pairs.withColumn("cell", F.col("row").cast("long") * F.lit(1 << 32) + F.col("col"))
    cells = pairs.select("cell", "row", "col").distinct()

    # The sign of the determinant tells a north-up grid from a mirrored one.
    a, b, _, d, e, _ = transform
    orient = 1.0 if (a * e - b * d) < 0 else -1.0
    bottom = F.least(*[f"cy{i}" for i in range(4)])
    edges = F.array(*[
        F.struct(F.col(f"cx{i}").alias("x1"), F.col(f"cy{i}").alias("y1"),
                 F.col(f"cx{(i + 1) % 4}").alias("x2"), F.col(f"cy{(i + 1) % 4}").alias("y2"), bottom.alias("bottom"))
        for i in range(4)
    ])
    cells = _with_corners(cells, transform)
    cell_edges = cells.select("cell", F.inline(edges)).filter(F.col("x1") != F.col("x2")).withColumn(
        "s", -F.signum(F.col("x2") - F.col("x1")) * F.lit(orient))
    areas = pair_areas(cell_edges, "cell", polygon_edges(zone_vertices, key), key, tile_side(abs(transform[0])))
    return areas.filter(F.col("area") > MIN_COVER_M2).join(pairs, ["cell", key]).select(key, "row", "col", F.col("area").alias("part"))


def ring_areas(zone_vertices: DataFrame, key: str) -> DataFrame:
    """Area of each zone on the EPSG:5070 plane: shells minus holes, orientation ignored."""
    s = ring_segments(zone_vertices, key)
    ax1, ay1 = lonlat_to_albers(F.col("lon1"), F.col("lat1"))
    ax2, ay2 = lonlat_to_albers(F.col("lon2"), F.col("lat2"))
    rings = s.groupBy(key, "part", "ring").agg(F.sum(ax1 * ay2 - ax2 * ay1).alias("twice"))
    signed = F.abs(F.col("twice")) / 2 * F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    return rings.groupBy(key).agg(F.sum(signed).alias("area_m2"))
