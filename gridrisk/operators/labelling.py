"""Region labelling: connected sets of equal-level cells (4-connectivity).

The work is split the way a tiled raster is stored:

1. The tiles of one block of the grid (bounded size) come together.  Inside
   each tile, cells are labelled in an Arrow batch kernel: every valid cell
   gets the least grid id ``row * grid_width + col`` of its component within
   the tile (a *local component*).  Local components of equal level that
   touch within the block are joined there.
2. What touches across the borders of blocks is linked by an equi-join on
   the neighbouring cell key, using the blocks' border cells only.
3. The link graph is solved with the distributed large-star / small-star
   connected-components algorithm.

A region's id is the least grid id among its cells, so it does not depend
on tiling or partitioning.  Most regions lie in one tile; their figures are
complete there, and only those of regions that cross tile borders are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.operators.components import connected_components
from gridrisk.session import discard, materialize, ship_package
from gridrisk.sources.tiles import SK, TILE_POSITION, flat_values, latest_tiles


def least_linked(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The least item that each of ``n`` items is linked to, directly or through others, by the pairs ``u``, ``v``."""
    root = np.arange(n)
    while True:
        a, b = root[u], root[v]
        apart = a != b
        if not apart.any():
            return root
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Label local components of every tile in a batch at once.

    Runs of equal cells along the rows are linked where they touch in the next row, so the work follows the
    number of runs.  The first run of a component begins with its least grid id.
    """
    n = batch.num_rows
    number = lambda c: batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
    flat, offsets, tile_of = flat_values(batch)
    widths, row0, col0, gw = number("width"), number("row0"), number("col0"), number("grid_width")
    lengths = np.diff(offsets)
    w_of = widths[tile_of]
    pos = np.arange(flat.size, dtype=np.int64) - offsets[tile_of]
    r, c = pos // w_of, pos % w_of
    valid = ~np.isnan(flat)
    level = np.where(valid, flat, -np.inf)

    begins = c == 0
    begins[1:] |= level[1:] != level[:-1]
    run = np.cumsum(begins) - 1
    upper = np.flatnonzero(pos + w_of < lengths[tile_of])
    lower = upper + w_of[upper]
    touch = valid[upper] & (level[upper] == level[lower])
    u, v = run[upper[touch]], run[lower[touch]]
    once = np.ones(len(u), dtype=bool)
    once[1:] = (u[1:] != u[:-1]) | (v[1:] != v[:-1])
    first = np.flatnonzero(begins)
    root = least_linked(len(first), u[once], v[once])

    # Local components of each tile: id, level and size, in the order of their ids.
    leads = (root == np.arange(len(first))) & valid[first]
    part_first = first[leads]
    part_of = (np.cumsum(leads) - 1)[root[run]]
    part_tile = tile_of[part_first]
    part_comp = (row0[part_tile] + r[part_first]) * gw[part_tile] + col0[part_tile] + c[part_first]
    part_at = np.r_[0, np.cumsum(np.bincount(part_tile, minlength=n))].astype(np.int32)
    parts = pa.ListArray.from_arrays(pa.array(part_at), pa.StructArray.from_arrays(
        [pa.array(part_comp, pa.int64()), pa.array(level[part_first].astype(np.int32)),
         pa.array(np.bincount(part_of[valid], minlength=len(part_first)).astype(np.int64))],
        names=["comp", "level", "cells"]))
    part = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(
        (part_of - part_at[tile_of]).astype(np.int32), mask=~valid))

    # Valid cells on each side of their tile (a corner cell is on two sides).
    h_of = (lengths // np.maximum(widths, 1))[tile_of]
    sides = [(c == w_of - 1, 0), (c == 0, 1), (r == h_of - 1, 2), (r == 0, 3)]
    idx = np.concatenate([np.flatnonzero(m & valid) for m, _ in sides])
    code = np.concatenate([np.full(np.count_nonzero(m & valid), k, np.int8) for m, k in sides])
    order = np.argsort(tile_of[idx], kind="stable")
    idx, code = idx[order], code[order]
    edge_offsets = np.concatenate([[0], np.cumsum(np.bincount(tile_of[idx], minlength=n))]).astype(np.int32)
    edges = pa.ListArray.from_arrays(pa.array(edge_offsets), pa.StructArray.from_arrays(
        [pa.array(code.astype(np.int32)), pa.array((row0[tile_of] + r)[idx].astype(np.int32)),
         pa.array((col0[tile_of] + c)[idx].astype(np.int32)), pa.array(level[idx].astype(np.int32)),
         pa.array(part_comp[part_of[idx]], pa.int64())],
        names=["side", "row", "col", "level", "comp"]))
    comp = pa.ListArray.from_arrays(part.offsets, pa.array(part_comp).take(pa.array(part_of, mask=~valid)))
    return pa.RecordBatch.from_arrays(
        [*batch.columns, comp, part, parts, edges], [*batch.schema.names, "comp", "part", "parts", "edges"])


_TILE_COLS = [*SK, "row0", "col0", "width", "grid_width", "values", "nodata"]
# What a labelled tile keeps of them; levels are those of its parts.
_KEPT = [*SK, "row0", "col0", "width"]


_PARTS = T.ArrayType(T.StructType([
    T.StructField("comp", T.LongType()), T.StructField("level", T.IntegerType()),
    T.StructField("cells", T.LongType()), T.StructField("root", T.LongType()), T.StructField("open", T.BooleanType())]))
_EDGES = T.ArrayType(T.StructType([
    T.StructField("side", T.IntegerType()), T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()), T.StructField("level", T.IntegerType()),
    T.StructField("comp", T.LongType())]))
# Side codes of border cells: right, left, bottom, top.
RIGHT, LEFT, BOTTOM, TOP = 0, 1, 2, 3


#: Rows and columns of the blocks whose tiles are labelled together.
BLOCK = 512


def _touching(side: np.ndarray, row: np.ndarray, col: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of border cells that are neighbours across a tile border: places in the given arrays."""
    pairs = []
    for near, far, down, right in ((RIGHT, LEFT, 0, 1), (BOTTOM, TOP, 1, 0)):
        i, j = np.flatnonzero(side == near), np.flatnonzero(side == far)
        key = lambda r, c: r * (1 << 32) + c
        there = key(row[j], col[j])
        order = np.argsort(there, kind="stable")
        wanted = key(row[i] + down, col[i] + right)
        first, last = (np.searchsorted(there[order], wanted, s) for s in ("left", "right"))
        n = last - first
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pairs.append((np.repeat(i, n), j[order[np.repeat(first, n) + step]]))
    u, v = (np.concatenate(x) for x in zip(*pairs, strict=True))
    return u, v


def _join_tiles(labelled: pa.RecordBatch) -> pa.RecordBatch:
    """Labelled tiles of one block with their local components joined to each other.

    Each part gets ``root``, the least component that it is joined to (null if it is by itself), and ``open``, whether
    these may go on beyond the block.  Only border cells without a neighbour in the block stay, under their least component.
    """
    edges, parts = labelled.column("edges"), labelled.column("parts")
    border, held = edges.flatten(), parts.flatten()
    side, row, col, level, comp = (border.field(c).to_numpy().astype(np.int64) for c in ("side", "row", "col", "level", "comp"))
    own = held.field("comp").to_numpy()
    u, v = _touching(side, row, col)
    beyond = np.ones(len(side), dtype=bool)
    beyond[u] = beyond[v] = False
    alike = level[u] == level[v]

    nodes, of = np.unique(np.r_[comp[u[alike]], comp[v[alike]]], return_inverse=True)
    least = nodes[least_linked(len(nodes), *np.split(of, 2))]

    def joined(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least component joined to each, and whether there are others."""
        if not len(nodes):
            return x, np.zeros(len(x), dtype=bool)
        at = np.minimum(np.searchsorted(nodes, x), len(nodes) - 1)
        found = nodes[at] == x
        return np.where(found, least[at], x), found

    root, several = joined(own)
    out = joined(comp[beyond])[0]
    new_parts = pa.ListArray.from_arrays(parts.offsets, pa.StructArray.from_arrays(
        [*(held.field(c) for c in ("comp", "level", "cells")), pa.array(root, mask=~several), pa.array(np.isin(root, out))],
        names=["comp", "level", "cells", "root", "open"]))
    kept = border.filter(pa.array(beyond))
    new_edges = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(beyond)][edges.offsets.to_numpy()].astype(np.int32)),
        pa.StructArray.from_arrays([*(kept.field(c) for c in ("side", "row", "col", "level")), pa.array(out)],
                                   names=["side", "row", "col", "level", "comp"]))
    return pa.RecordBatch.from_arrays(
        [*(labelled.column(c) for c in (*_KEPT, "part")), new_parts, new_edges], [*_KEPT, "part", "parts", "edges"])


def _label_block(tiles: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_join_tiles(_label_batch(b)) for b in tiles.combine_chunks().to_batches()])


def label_tiles(tiles: DataFrame) -> DataFrame:
    """Tiles with their labelling, joined within blocks of the grid; tiles of a snapshot do not overlap.

    ``part``  -- each cell's place in ``parts`` (null if invalid);
    ``parts`` -- the tile's local components: comp, level, cells, root (the least component joined to it within the
    block, null if there is no other) and open (whether they touch the block's border);
    ``edges`` -- valid cells without a neighbour in the block: side, row, col, level, comp (the least joined component).
    """
    ship_package(tiles.sparkSession)
    t = tiles.select(*_TILE_COLS, *(F.floor(F.col(c) / BLOCK).alias(f"block_{c}") for c in ("row0", "col0")))
    schema = T.StructType([*t.select(*_KEPT).schema.fields, T.StructField("part", T.ArrayType(T.IntegerType())),
                           T.StructField("parts", _PARTS), T.StructField("edges", _EDGES)])
    return t.groupBy(*SK, "block_row0", "block_col0").applyInArrow(_label_block, schema)


def border_links(labelled: DataFrame) -> DataFrame:
    """Pairs of components of equal level that touch at their ``edges``, each with its tile: SK, u, v, u_tile, v_tile.

    Only border cells take part: a right-side cell meets the left-side
    cell one column on, a bottom-side cell the top-side cell one row down.
    """
    e = labelled.select(*SK, F.struct("row0", "col0").alias("tile"), F.inline("edges"))
    keys = [*SK, "row", "col", "level"]

    def side(code: int, node: str, down: int = 0, right: int = 0) -> DataFrame:
        return e.filter(F.col("side") == code).select(
            *SK, (F.col("row") + down).alias("row"), (F.col("col") + right).alias("col"), "level",
            F.col("comp").alias(node), F.col("tile").alias(f"{node}_tile"))

    across = side(RIGHT, "u", right=1).join(side(LEFT, "v").hint("merge"), keys)
    below = side(BOTTOM, "u", down=1).join(side(TOP, "v").hint("merge"), keys)
    links = across.unionByName(below).select(*SK, "u", "v", "u_tile", "v_tile")
    return links.filter(F.col("u") != F.col("v")).distinct()


# Rows and columns of the squares of the grid in which links are joined first.
_NEAR = 1024


def near_stars(links: DataFrame) -> DataFrame:
    """SK, u, v: links that join the same components as ``links``, with chains of neighbours drawn to their least component.

    Links of one square of the grid come together and are joined as arrays, a batch at a time, so that a region which
    winds through many tiles takes few rounds over the whole graph.
    """
    ship_package(links.sparkSession)
    near = [*SK, *(F.floor(F.col(f"u_tile.{c}") / _NEAR).alias(c) for c in ("row0", "col0"))]
    placed = links.select(*near, "u", "v").repartition(*SK, "row0", "col0").sortWithinPartitions(*SK, "row0", "col0")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            day, lead, u, v = (batch.column(c).to_numpy(zero_copy_only=False) for c in (*SK, "u", "v"))
            snapshot = np.cumsum(np.r_[False, (day[1:] != day[:-1]) | (lead[1:] != lead[:-1])])
            # Nodes in the order of their snapshots and numbers, so that the first of a component is its least.
            snapshot, comp = np.r_[snapshot, snapshot], np.r_[u, v]
            order = np.lexsort((comp, snapshot))
            new = np.r_[True, (np.diff(comp[order]) != 0) | (np.diff(snapshot[order]) != 0)]
            node = np.empty(len(order), dtype=np.int64)
            node[order] = np.cumsum(new) - 1
            first = order[new]
            root = least_linked(len(first), *np.split(node, 2))
            leaf = np.flatnonzero(root != np.arange(len(first)))
            row = pa.array(first[leaf] % len(u))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(row) for c in SK), pa.array(comp[first[leaf]]), pa.array(comp[first[root[leaf]]])],
                [*SK, "u", "v"])

    return placed.mapInArrow(join, links.select(*SK, "u", "v").schema)


class RegionLabels:
    """Regions of every snapshot in the given tiles.

    ``near``       -- SK, row0, col0, width, part, parts: tiles as ``label_tiles`` gives them, joined within blocks
    ``tiles``      -- SK, row0, col0, width, part, parts; each cell's ``part`` is a place in ``parts``, the tile's local
    components: comp, level, cells, and root, the region's id if it goes on in other tiles
    ``labelled_cells()`` -- SK, row, col, raster_value, region_id
    ``regions()``  -- SK, region_id, raster_value, cell_count
    """

    def __init__(self, tiles: DataFrame, latest: bool = True):
        t = latest_tiles(tiles) if latest else tiles
        # Written once, so that concurrent stages do not each run the Python kernel.
        labelled = materialize(label_tiles(t))
        links = materialize(border_links(labelled))
        self._roots = materialize(connected_components(near_stars(links), SK, "u", "v").select(
            *SK, F.col("node").alias("near"), F.col("root").alias("final")))
        discard(links)
        self.near = labelled.drop("edges")

    @cached_property
    def tiles(self) -> DataFrame:
        # Only components linked across the borders of blocks change id; every other one has its region's already.
        near = lambda p: F.coalesce(p["root"], p["comp"])
        linked = self.near.select(*TILE_POSITION, F.explode(F.array_distinct(F.transform(
            F.filter("parts", lambda p: p["open"]), near))).alias("near"))
        by_tile = linked.join(self._roots, [*SK, "near"]).groupBy(*TILE_POSITION).agg(
            F.map_from_entries(F.collect_list(F.struct("near", "final"))).alias("roots"))
        parts = F.transform("parts", lambda p: F.struct(
            p["comp"].alias("comp"), p["level"].alias("level"), p["cells"].alias("cells"),
            F.coalesce(F.when(p["open"], F.try_element_at("roots", near(p))), p["root"]).alias("root")))
        return materialize(self.near.join(by_tile.hint("merge"), TILE_POSITION, "left").select(
            *TILE_POSITION, "width", "part", parts.alias("parts")))

    def settled(self, parts: DataFrame) -> DataFrame:
        """Rows of local components (SK, comp, root, open and others) of ``near`` with their region's id as ``root``.

        Only rows of regions at the borders of blocks are looked up.
        """
        rest = [c for c in parts.columns if c not in ("root", "open")]
        inside = parts.filter("not open").select(*rest, "root")
        looked_up = parts.filter("open").withColumn("near", F.coalesce("root", "comp")).join(self._roots, [*SK, "near"], "left")
        return inside.unionByName(looked_up.select(*rest, F.coalesce("final", "root").alias("root")))

    def labelled_cells(self) -> DataFrame:
        cells = self.tiles.select(*SK, "row0", "col0", "width", "parts", F.posexplode("part").alias("pos", "part"))
        own = F.get("parts", "part")
        return cells.filter(F.col("part").isNotNull()).select(
            *SK, (F.col("row0") + F.floor(F.col("pos") / F.col("width")).cast("int")).alias("row"),
            (F.col("col0") + F.pmod(F.col("pos"), F.col("width"))).alias("col"),
            own["level"].alias("raster_value"), F.coalesce(own["root"], own["comp"]).alias("region_id"))

    def regions(self) -> DataFrame:
        parts = self.near.select(*SK, F.inline("parts"))
        return joined_parts(self.settled(parts.select(
            *SK, "comp", "root", "open", F.col("level").alias("raster_value"), F.col("cells").alias("cell_count"))),
            [], [F.first("raster_value").alias("raster_value"), F.sum("cell_count").alias("cell_count")])

    def spread_regions(self) -> DataFrame:
        """Those of ``regions()`` that cross tile borders."""
        return self.tiles.select(*SK, F.inline("parts")).filter(F.col("root").isNotNull()).groupBy(
            *SK, F.col("root").alias("region_id")).agg(
            F.first("level").alias("raster_value"), F.sum("cells").alias("cell_count"))


def joined_parts(parts: DataFrame, keys: list[str], sums: list[Column]) -> DataFrame:
    """Rows of local components (SK, comp, root, ``keys``) summed by region; SK, region_id, ``keys`` and the sums.

    Only those of regions that go on in other tiles are shuffled.
    """
    whole = parts.filter(F.col("root").isNull()).withColumnRenamed("comp", "region_id").drop("root")
    spread = parts.filter(F.col("root").isNotNull()).groupBy(*SK, F.col("root").alias("region_id"), *keys).agg(*sums)
    return whole.unionByName(spread)
