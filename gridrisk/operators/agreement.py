"""Compare the cells of two sets of tiles without taking the cells out of them.

Tiles that share ground are joined whole: each is listed under the blocks of the grid that it touches, and two
tiles meet in the block that holds the first corner of their common ground.  Tiles of the two sets may be cut
differently.  Their cells are then compared as arrays, so what is shuffled are tiles, which compress well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.session import ship_package
from gridrisk.sources.tiles import flat_values

#: Rows and columns of a block.
BLOCK = 256
_SHAPE = ["row0", "col0", "width", "values", "nodata"]


def _by_block(tiles: DataFrame, keys: list[str], prefix: str, block: int) -> DataFrame:
    """Tiles with cells, once for each block they touch; their own columns carry ``prefix``."""
    last_row = F.col("row0") + F.ceil(F.size("values") / F.col("width")).cast("int") - 1
    blocks = lambda first, last: F.explode(F.sequence(F.floor(first / block), F.floor(last / block)))
    held = tiles.filter((F.size("values") > 0) & F.col("nodata").isNotNull())
    return held.withColumn("last_row", last_row).withColumn("block_row", blocks(F.col("row0"), F.col("last_row"))).withColumn(
        "block_col", blocks(F.col("col0"), F.col("col0") + F.col("width") - 1)).select(
        *keys, "block_row", "block_col", *[F.col(c).alias(prefix + c) for c in (*_SHAPE, "last_row")])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of each pair of tiles by the base's level: how many are valid in both, equal, and higher in the other."""
    for batch in batches:
        number = lambda c, batch=batch: batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
        level, at, pair = flat_values(batch, "values", "nodata")
        base, base_at, _ = flat_values(batch, "base_values", "base_nodata")
        width, base_width = number("width"), number("base_width")
        down, right = number("row0") - number("base_row0"), number("col0") - number("base_col0")
        place = np.arange(len(level)) - at[pair]
        row, col = place // width[pair] + down[pair], place % width[pair] + right[pair]
        other = base_at[pair] + row * base_width[pair] + col
        shared = (row >= 0) & (col >= 0) & (col < base_width[pair]) & (other < base_at[pair + 1])
        level, base, pair = level[shared], base[other[shared]], pair[shared]
        both = ~np.isnan(level) & ~np.isnan(base)
        level, base, pair = (x[both].astype(np.int64) for x in (level, base, pair))
        levels, of = np.unique(base, return_inverse=True)
        group, of = np.unique(pair * max(len(levels), 1) + of, return_inverse=True)
        count = lambda which, of=of, group=group: pa.array(np.bincount(of[which], minlength=len(group)).astype(np.int64))
        keys = batch.select(["valid_date", "lead_day"]).take(pa.array(group // max(len(levels), 1)))
        yield pa.RecordBatch.from_arrays(
            [*keys.columns, pa.array(levels[group % max(len(levels), 1)].astype(np.int32)),
             count(slice(None)), count(level == base), count(level > base)],
            ["valid_date", "lead_day", "base_level", "cells", "agree", "higher"])


def level_agreement(tiles: DataFrame, base: DataFrame, block: int = BLOCK) -> DataFrame:
    """valid_date, lead_day, base_level, cells, agree, higher: how the cells of ``tiles`` compare with those of ``base``.

    Both hold valid_date, row0, col0, width, values and nodata, ``tiles`` also lead_day.
    """
    ship_package(tiles.sparkSession)
    keys = ["valid_date", "block_row", "block_col"]
    one, other = _by_block(tiles, ["valid_date", "lead_day"], "", block), _by_block(base, ["valid_date"], "base_", block)
    row, col = F.greatest("row0", "base_row0"), F.greatest("col0", "base_col0")
    meet = (
        (row <= F.least("last_row", "base_last_row"))
        & (col < F.least(F.col("col0") + F.col("width"), F.col("base_col0") + F.col("base_width")))
        & (F.floor(row / block) == F.col("block_row")) & (F.floor(col / block) == F.col("block_col")))
    # Tiles are far larger than their files, by which Spark would choose to send one side to every task.
    pairs = one.join(other.hint("merge"), keys).filter(meet).select(
        "valid_date", "lead_day", *_SHAPE, *["base_" + c for c in _SHAPE])
    counts = pairs.mapInArrow(
        _counts, "valid_date date, lead_day int, base_level int, cells long, agree long, higher long")
    return counts.groupBy("valid_date", "lead_day", "base_level").agg(*[F.sum(c).alias(c) for c in ("cells", "agree", "higher")])
