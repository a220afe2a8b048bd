"""Areas of zones under the cells of tiles, summed tile by tile.

Many tiles have the same place in the grid, one for each snapshot.  The coverage of each place is gathered once and
meets each of its tiles as a whole; cells are summed as arrays.  So neither cells nor their coverage are shuffled for each
snapshot, and a tile's cells are handed over once, however many zones lie under them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.session import ship_package
from gridrisk.sources.tiles import flat_values

PLACE = ["row0", "col0", "width", "size"]
#: Rows and columns of the blocks by which places and covered cells are joined.
BLOCK = 64
_SUMS = T.ArrayType(T.StructType([
    T.StructField("value", T.DoubleType()), T.StructField("area", T.DoubleType()), T.StructField("alone", T.BooleanType())]))


def place_coverage(tiles: DataFrame, coverage: DataFrame, key: str = "zone_id") -> DataFrame:
    """PLACE, zones (key, at, cover): for each place of a tile, the zones there with their covered cells' positions and areas (m2).

    ``tiles`` holds row0, col0, width and values, ``coverage`` key, row, col and area.
    """
    places = tiles.select("row0", "col0", "width", F.size("values").alias("size")).filter("size > 0").distinct()
    blocks = lambda first, cells: F.explode(F.sequence(
        F.floor(F.col(first) / BLOCK), F.floor((F.col(first) + cells - 1) / BLOCK)))
    places = places.withColumn("block_row", blocks("row0", F.ceil(F.col("size") / F.col("width")))).withColumn(
        "block_col", blocks("col0", F.col("width")))
    covered = coverage.select(key, "row", "col", "area", F.floor(F.col("row") / BLOCK).alias("block_row"),
                              F.floor(F.col("col") / BLOCK).alias("block_col"))
    down, right = F.col("row") - F.col("row0"), F.col("col") - F.col("col0")
    at = (down * F.col("width") + right).cast("int")
    inside = (down >= 0) & (right >= 0) & (right < F.col("width")) & (at < F.col("size"))
    cells = covered.join(places, ["block_row", "block_col"]).filter(inside).groupBy(*PLACE, key).agg(
        F.collect_list(F.struct(at.alias("at"), "area")).alias("cells"))
    return cells.groupBy(*PLACE).agg(F.collect_list(F.struct(
        F.col(key), F.col("cells.at").alias("at"), F.col("cells.area").alias("cover"))).alias("zones"))


def _numbered(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in the order of their first places, and each item's number among them."""
    coded = pa.array(x).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def _add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, begin, _ = flat_values(batch)
        tile = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("zones")).to_numpy())
        zones = batch.column("zones").flatten()
        keys, at, cover = (zones.field(i) for i in range(3))
        zone = np.repeat(np.arange(len(zones)), pc.list_value_length(at).to_numpy())
        value = values[begin[tile[zone]] + at.flatten().to_numpy()]
        valid = ~np.isnan(value)
        found, of = _numbered(value[valid])
        n = max(len(found), 1)
        # Cells come zone by zone, and so do the sums.
        group, of = _numbered(zone[valid] * n + of)
        area = np.bincount(of, cover.flatten().to_numpy()[valid], len(group))
        owner, which = np.divmod(group, n)
        _, same = _numbered(tile[owner] * n + which)
        offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(zones)))].astype(np.int32)
        sums = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
            [pa.array(found[which]), pa.array(area), pa.array(np.bincount(same)[same] == 1)], names=["value", "area", "alone"]))
        met = pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(np.bincount(tile, minlength=batch.num_rows))].astype(np.int32)),
            pa.StructArray.from_arrays([keys, sums], names=[zones.type.field(0).name, "sums"]))
        kept = [c for c in batch.schema.names if c not in ("values", "nodata", "zones")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), met], [*kept, "met"])


def tile_areas(tiles: DataFrame, places: DataFrame, keep: list[str], key: str = "zone_id") -> DataFrame:
    """``keep``, met: for every tile an array of (key, sums), where sums holds value, area and alone.

    They tell what each zone has under the cells of each value; ``alone``, that no other zone has cells of this value in the tile.
    Tiles beyond all zones have an empty array.

    ``tiles`` holds PLACE, values, nodata and the columns ``keep``; ``places`` comes from ``place_coverage``.
    """
    ship_package(tiles.sparkSession)
    # Places are few beside tiles, but not always few enough for every task to hold them all.
    met = tiles.select(*PLACE, *keep, "values", "nodata").join(places.hint("shuffle_hash"), PLACE, "left").select(
        *keep, "values", "nodata", F.coalesce("zones", F.array().cast(places.schema["zones"].dataType)).alias("zones"))
    zone = T.StructType([places.schema["zones"].dataType.elementType[key], T.StructField("sums", _SUMS)])
    schema = T.StructType([*met.select(*keep).schema.fields, T.StructField("met", T.ArrayType(zone))])
    return met.mapInArrow(_add_sums, schema)


def covered_areas(tiles: DataFrame, places: DataFrame, keep: list[str], key: str = "zone_id") -> DataFrame:
    """``keep``, key, sums: the rows of ``tile_areas`` with one row for each zone."""
    return tile_areas(tiles, places, keep, key).select(*keep, F.inline("met"))
