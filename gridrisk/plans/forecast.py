"""Shared inputs of the forecast jobs, and the raster/overlay queries.

``Forecast`` gathers, for one table root, what most forecast jobs need:
the latest tile deliveries, valid cells, region labels, valid zone
boundaries and the cell x zone coverage table.  Expensive intermediates
are computed once per session and root and kept -- written as tables in
the checkpoint folder or persisted when small -- the way a pipeline
materialises shared stages.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridrisk.functions.keys import zone_key_from_number
from gridrisk.functions.projection import mercator_to_lonlat, to_lonlat
from gridrisk.operators.agreement import level_agreement
from gridrisk.operators.labelling import RegionLabels, joined_parts
from gridrisk.operators.overlay import exact_cell_coverage, ring_areas
from gridrisk.operators.tile_overlay import covered_areas, place_coverage, tile_areas
from gridrisk.operators.tile_outlines import labelled_outlines
from gridrisk.session import materialize
from gridrisk.sources.geometry import vertices
from gridrisk.sources.tables import keep, read_table, session_key
from gridrisk.sources.tiles import SK, grid_transform, latest_tiles, raster_cells_frame, tile_cells

# Overlaps smaller than this (m2) are slivers from shared edges.
MIN_OVERLAP_M2 = 1.0


class Forecast:
    """Forecast inputs for one table root, optionally limited to some issue dates and lead days.

    The limits are filters on the tile scan, so Parquet skips what is not needed.
    """

    def __init__(self, spark: SparkSession, root: str, issue_dates: tuple | None = None,
                 lead_days: tuple | None = None):
        self.spark = spark
        self.root = root
        tiles = read_table(spark, root, "risk_tiles")
        if issue_dates:
            tiles = tiles.filter(F.col("issue_date").isin(*issue_dates))
        if lead_days:
            tiles = tiles.filter(F.col("lead_day").isin(*lead_days))
        self.tiles = tiles

    @cached_property
    def transform(self) -> tuple[float, ...]:
        return grid_transform(self.tiles)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_tiles(self.tiles)

    def cells(self) -> DataFrame:
        """Valid cells of the latest deliveries: SK, row, col, raster_value.

        Cells are taken out of their tiles in the stage that uses them, and
        filters on issue date and lead day reach the tile scan.
        """
        return tile_cells(self.latest).select(*SK, "row", "col", F.col("value").cast("int").alias("raster_value"))

    @cached_property
    def zone_levels(self) -> DataFrame:
        """SK, zone_id, raster_value, area: how much of each zone each level covers.

        Several reports read this table, which is far smaller than the cells.
        """
        return materialize(self.level_areas(self.places, "zone_id"))

    def level_areas(self, places: DataFrame, key: str) -> DataFrame:
        """SK, ``key``, raster_value, area: how much of each polygon every level covers; ``places`` holds their coverage."""
        tiles = self.latest.filter(F.col("nodata").isNotNull()).withColumn("size", F.size("values"))
        sums = covered_areas(tiles, places, SK, key).select(*SK, key, F.inline("sums"))
        return sums.groupBy(*SK, key, F.col("value").cast("int").alias("raster_value")).agg(F.sum("area").alias("area"))

    @cached_property
    def places(self) -> DataFrame:
        """The zones' coverage gathered by the places that tiles have in the grid."""
        return materialize(place_coverage(self.tiles, self.coverage))

    @cached_property
    def labels(self) -> RegionLabels:
        return RegionLabels(self.tiles)

    @property
    def zone_vertices(self) -> DataFrame:
        """Vertices of zones with valid Polygon/MultiPolygon geometry, keyed by zone_id."""
        return _zones(self.spark, self.root).vertices

    @property
    def zones_checked(self) -> dict[str, int]:
        """``rows`` of the zone table, and those ``rejected`` for their geometry, counted while it was read."""
        return _zones(self.spark, self.root).checked

    @property
    def zone_areas(self) -> DataFrame:
        return _zones(self.spark, self.root).areas

    @property
    def coverage(self) -> DataFrame:
        """zone_id, row, col, fraction, area: the grid's coverage by every zone."""
        return _zones(self.spark, self.root).coverage(self.transform)

    def with_coverage(self, cells: DataFrame) -> DataFrame:
        """Cells joined to the zones covering them (one row per cell and zone)."""
        return cells.join(self.coverage.select("zone_id", "row", "col", "area"), ["row", "col"])

    @cached_property
    def indicators(self) -> DataFrame:
        """Indicator rows keyed by five-digit zone_id (rows with unusable codes dropped)."""
        ind = read_table(self.spark, self.root, "zone_indicators")
        return ind.withColumn("zone_id", zone_key_from_number(F.col("ZCTA"))).filter(
            F.col("zone_id").isNotNull())

    @cached_property
    def zone_population(self) -> DataFrame:
        """zone_id, population: POP summed over a zone's indicator rows (nulls skipped)."""
        return self.indicators.groupBy("zone_id").agg(F.sum("POP").alias("population")).filter(
            F.col("population").isNotNull())

    @cached_property
    def part_zones(self) -> DataFrame:
        """SK, comp, root, raster_value, cell_count, zone_id, area, alone: zones under the parts that regions have in tiles.

        A part under one zone or none has one row, and is ``alone``.  Any other has a row with its ``cell_count`` and one for
        each of its zones.  ``root`` is the region's id if it may go on in other tiles.
        """
        part = lambda p: F.struct(*(p[c] for c in ("comp", "root", "open", "level", "cells")))
        tiles = self.labels.near.select(
            *SK, "row0", "col0", "width", F.size("part").alias("size"), F.col("part").alias("values"),
            F.lit(-1).alias("nodata"), F.transform("parts", part).alias("parts"))
        row = lambda value, zone, area, alone, counted: F.struct(
            value.cast("int").alias("at"), zone.cast("string").alias("zone_id"), area.cast("double").alias("area"),
            alone.alias("alone"), counted.alias("counted"))
        found = F.flatten(F.transform("met", lambda m: F.transform(m["sums"], lambda s: row(
            s["value"], m["zone_id"], s["area"], s["alone"], s["alone"]))))
        every = F.when(F.size("parts") > 0, F.sequence(F.lit(0), F.size("parts") - 1)).otherwise(F.array().cast("array<int>"))
        shared = F.array_distinct(F.transform(F.filter("found", lambda f: ~f["alone"]), lambda f: f["at"]))
        bare = lambda places, alone: F.transform(places, lambda at: row(at, F.lit(None), F.lit(None), F.lit(alone), F.lit(True)))
        rows = tile_areas(tiles, self.places, [*SK, "parts"]).select(*SK, "parts", found.alias("found")).select(
            *SK, "parts", F.inline(F.concat("found", bare(shared, False), bare(
                F.array_except(every, F.transform("found", lambda f: f["at"])), True))))
        own = F.get("parts", "at")
        return self.labels.settled(materialize(rows.select(
            *SK, *(own[c].alias(c) for c in ("comp", "root", "open")), own["level"].alias("raster_value"),
            F.when(F.col("counted"), own["cells"]).alias("cell_count"), "zone_id", "area", "alone")))

    @cached_property
    def overlaps(self) -> DataFrame:
        """SK, region_id, raster_value, zone_id, area, alone: region x zone intersections of at least 1 m2.

        Areas are summed tile by tile; only regions that cross tile borders are summed again.  ``alone`` marks regions
        known to have this overlap only, which need not be gathered from several rows.
        """
        return joined_parts(self.part_zones.filter(F.col("zone_id").isNotNull()).drop("cell_count"), ["zone_id"], [
            F.first("raster_value").alias("raster_value"), F.sum("area").alias("area"), F.min(F.lit(False)).alias("alone"),
        ]).filter(F.col("area") >= MIN_OVERLAP_M2)


class _Zones:
    """Zone boundaries and their grid coverage, which depend on zones and grid only."""

    def __init__(self, spark: SparkSession, root: str):
        z = read_table(spark, root, "zone_shapes").select(F.col("ZCTA5CE20").alias("zone_id"), "geometry", "srid")
        seen = Observation()
        v = vertices(z, ["zone_id", "srid"], seen=seen)
        lon, lat = to_lonlat(F.col("lon"), F.col("lat"), F.col("srid"))
        self.vertices = v.select("zone_id", "part", "ring", "point", lon.alias("lon"), lat.alias("lat")).persist()
        self.vertices.count()
        self.checked: dict[str, int] = seen.get
        self.areas = ring_areas(self.vertices, "zone_id").persist()
        self._coverage: dict[tuple, DataFrame] = {}

    def coverage(self, transform: tuple[float, ...]) -> DataFrame:
        if transform not in self._coverage:
            self._coverage[transform] = materialize(exact_cell_coverage(self.vertices, transform))
        return self._coverage[transform]


_ZONES: dict[tuple, _Zones] = {}


def _zones(spark: SparkSession, root: str) -> _Zones:
    key = session_key(spark, root)
    if key not in _ZONES:
        keep(_ZONES, key, _Zones(spark, root))
    return _ZONES[key]


_CACHE: dict[tuple, Forecast] = {}


def labelled_forecast(spark: SparkSession, root: str, issue_date) -> Forecast | None:
    """A session ``Forecast`` whose regions are already labelled and cover ``issue_date``."""
    own = session_key(spark, root)
    for key in ((*own, None, None), (*own, (issue_date,), None)):
        fc = _CACHE.get(key)
        if fc is not None and "labels" in fc.__dict__:
            return fc
    return None


def forecast(spark: SparkSession, root: str, issue_dates: tuple | None = None,
             lead_days: tuple | None = None) -> Forecast:
    """The session's shared ``Forecast`` for a root (and optional issue dates and lead days)."""
    key = (*session_key(spark, root), issue_dates, lead_days)
    if key not in _CACHE:
        keep(_CACHE, key, Forecast(spark, root, issue_dates, lead_days))
    return _CACHE[key]


# ---------------------------------------------------------------- raster queries


def raster_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every valid cell of the latest tile deliveries, georeferenced in EPSG:3857."""
    return raster_cells_frame(read_table(spark, root, "risk_tiles"))


def cell_lonlat(spark: SparkSession, root: str) -> DataFrame:
    """Top-left corner of every grid cell that any tile covers, in lon/lat.

    Tile footprints are made distinct before cells are generated, so the
    cost follows the grid size, not the number of deliveries.
    """
    return grid_corners(read_table(spark, root, "risk_tiles"))


def grid_corners(tiles: DataFrame) -> DataFrame:
    """row, col, lon, lat of the top-left corner of every cell in ``tiles``, each once.

    Where tiles overlap, their rows of cells are cut to what the ones before leave, so single cells are never compared.
    """
    shapes = tiles.select("row0", "col0", "width", F.size("values").alias("n"), "transform").distinct().filter("n > 0")
    down = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / F.col("width")).cast("int") - 1))
    runs = shapes.withColumn("down", down).select(
        "transform", (F.col("row0") + F.col("down")).alias("row"), F.col("col0").alias("first"),
        (F.col("col0") + F.least("width", F.col("n") - F.col("down") * F.col("width"))).alias("end"))
    before = Window.partitionBy("row").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    rest = runs.withColumn("first", F.greatest("first", F.max("end").over(before))).filter("first < end")
    cells = rest.select("transform", "row", F.explode(F.sequence("first", F.col("end") - 1)).alias("col"))
    t = F.col("transform")
    x = t[0] * F.col("col") + t[1] * F.col("row") + t[2]
    y = t[3] * F.col("col") + t[4] * F.col("row") + t[5]
    lon, lat = mercator_to_lonlat(x, y)
    return cells.select("row", "col", lon.alias("lon"), lat.alias("lat"))


def region_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every valid cell with the id of its connected equal-level region."""
    return forecast(spark, root).labels.labelled_cells()


def region_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and level: region count, cells, largest region and singletons."""
    regions = forecast(spark, root).labels.regions()
    return regions.groupBy(*SK, "raster_value").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("cell_count").alias("cells"),
        F.max("cell_count").alias("largest"),
        F.count_if(F.col("cell_count") == 1).alias("singletons"),
        F.min_by("region_id", F.struct(-F.col("cell_count"), F.col("region_id"))).alias("largest_region_id"),
    )


# ---------------------------------------------------------------- overlay queries


def cell_zone_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Area (m2, EPSG:5070) of every region x zone intersection of each snapshot."""
    return forecast(spark, root).overlaps.select(*SK, "region_id", "zone_id", "area")


def overlap_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each overlap's share of its region's covered area."""
    ov = forecast(spark, root).overlaps
    w = Window.partitionBy(*SK, "region_id")
    alone = ov.filter("alone").select(*SK, "region_id", "zone_id", F.lit(1.0).alias("weight"))
    return alone.unionByName(ov.filter("not alone").select(
        *SK, "region_id", "zone_id", (F.col("area") / F.sum("area").over(w)).alias("weight")))


def zone_level_cover(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each zone's area under each risk level, per snapshot."""
    fc = forecast(spark, root)
    cover = fc.zone_levels.filter(F.col("area") >= MIN_OVERLAP_M2)
    return cover.join(fc.zone_areas, "zone_id").select(
        *SK, "zone_id", "raster_value", (F.lit(100.0) * F.col("area") / F.col("area_m2")).alias("cover_pct"))


def _zone_level_share(fc: Forecast) -> DataFrame:
    """SK, zone_id, raster_value, share of the zone's area under that level."""
    return fc.zone_levels.join(fc.zone_areas, "zone_id").select(
        *SK, "zone_id", "raster_value", (F.col("area") / F.col("area_m2")).alias("share"))


def exposure_by_valid_date(spark: SparkSession, root: str) -> DataFrame:
    """Residents under each level per forecast valid date and lead day."""
    fc = forecast(spark, root)
    share = _zone_level_share(fc).join(fc.zone_population, "zone_id")
    return share.groupBy(
        F.date_add("issue_date", F.col("lead_day") - 1).alias("valid_date"), "lead_day", "raster_value"
    ).agg(F.sum(F.col("population") * F.col("share")).alias("population"))


def state_exposure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Residents of each state under each level per snapshot, apportioned by area."""
    fc = forecast(spark, root)
    rows = fc.indicators.join(fc.zone_areas.select("zone_id"), "zone_id", "left_semi").select(
        "zone_id", "STATE", F.coalesce("POP", F.lit(0)).alias("pop"))
    share = _zone_level_share(fc)
    out = share.join(rows, "zone_id").groupBy(*SK, "STATE", "raster_value").agg(
        F.sum(F.col("pop") * F.col("share")).alias("population"))
    return out.filter(F.col("population") > 0)


def zone_exposure_days(spark: SparkSession, root: str, min_level: int = 3) -> DataFrame:
    """Per zone: day-one issue dates at or above ``min_level``, highest level, first such date."""
    fc = forecast(spark, root)
    touched = fc.zone_levels.filter(F.col("lead_day") == 1).groupBy("zone_id", "issue_date").agg(
        F.max("raster_value").alias("level"))
    return touched.groupBy("zone_id").agg(
        F.count_distinct(F.when(F.col("level") >= min_level, F.col("issue_date"))).alias("days"),
        F.max("level").alias("max_level"),
        F.min(F.when(F.col("level") >= min_level, F.col("issue_date"))).alias("first_day"),
    )


def forecast_lead_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of lead-k forecasts with the day-one forecast of the same valid date."""
    tiles = forecast(spark, root).latest
    later = tiles.filter(F.col("lead_day") >= 2).withColumn("valid_date", F.date_add("issue_date", F.col("lead_day") - 1))
    day_one = tiles.filter(F.col("lead_day") == 1).withColumnRenamed("issue_date", "valid_date")
    return level_agreement(later, day_one).withColumnRenamed("base_level", "day_one_level").withColumn(
        "agree_share", F.col("agree") / F.col("cells"))


def region_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Outline polygon (WKB, lon/lat, holes included) of every region of every snapshot."""
    fc = forecast(spark, root)
    return labelled_outlines(fc.labels, fc.transform)
