"""Boundaries and gazetteers: decoding, projection, areas, lookups and viewports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrisk.functions.keys import strip_blanks, zone_key_from_number, zone_key_from_text
from gridrisk.functions.projection import lonlat_to_albers
from gridrisk.operators.overlay import ring_areas
from gridrisk.sources.geometry import POLYGONAL, all_vertices, decoded, vertices
from gridrisk.sources.tables import read_table

# Map width (pixels) that a place's extent is fitted into, and the zoom used for a point.
VIEWPORT_PIXELS = 860.0
POINT_ZOOM = 10.0


def display_order(name: Column) -> list[Column]:
    """Sort keys for names as a person expects: Unicode collation, then code point."""
    return [F.collate(name, "UNICODE"), name]


def _finite(values: str) -> Column:
    return F.filter(values, lambda v: ~F.isnan(v))


def zone_geometry_decode(spark: SparkSession, root: str) -> DataFrame:
    """Kind, validity, part/ring/point counts and box of every zone boundary."""
    z = decoded(read_table(spark, root, "zone_shapes").select("ZCTA5CE20", "geometry"))
    valid = F.col("g.kind").isin(*POLYGONAL)
    return z.select(
        "ZCTA5CE20", F.col("g.kind").alias("kind"), valid.alias("valid"),
        F.col("g.parts").alias("parts"), F.col("g.rings").alias("rings"), F.col("g.points").alias("points"),
        F.when(valid, F.array_min(_finite("g.x"))).alias("min_lon"),
        F.when(valid, F.array_min(_finite("g.y"))).alias("min_lat"),
        F.when(valid, F.array_max(_finite("g.x"))).alias("max_lon"),
        F.when(valid, F.array_max(_finite("g.y"))).alias("max_lat"),
    )


def zone_equal_area(spark: SparkSession, root: str) -> DataFrame:
    """Every zone vertex projected to the EPSG:5070 equal-area plane."""
    v = vertices(read_table(spark, root, "zone_shapes"), ["ZCTA5CE20"])
    x, y = lonlat_to_albers(F.col("lon"), F.col("lat"))
    return v.select("ZCTA5CE20", "part", "ring", "point", x.alias("x"), y.alias("y"))


def zone_areas(spark: SparkSession, root: str) -> DataFrame:
    """Zone area on the equal-area plane (holes subtracted) against the stated land + water area."""
    shapes = read_table(spark, root, "zone_shapes")
    v = vertices(shapes, ["ZCTA5CE20"])
    areas = ring_areas(v, "ZCTA5CE20")
    stated = shapes.select("ZCTA5CE20", (F.col("ALAND20") + F.col("AWATER20")).alias("stated_m2"))
    return areas.join(stated, "ZCTA5CE20").select(
        "ZCTA5CE20", "area_m2", "stated_m2",
        F.when(F.col("stated_m2") != 0, F.col("area_m2") / F.col("stated_m2")).alias("ratio"))


def _layers(spark: SparkSession, root: str) -> DataFrame:
    """All boundary layers as layer, name, state_name, geometry."""
    zones = read_table(spark, root, "zone_shapes").select(
        F.lit("zip").alias("layer"), F.col("ZCTA5CE20").alias("name"),
        F.lit(None).cast("string").alias("state_name"), "geometry")
    counties = read_table(spark, root, "county_shapes").select(
        F.lit("county").alias("layer"), "NAME", "STATE_NAME", "geometry")
    states = read_table(spark, root, "state_shapes").select(
        F.lit("state").alias("layer"), "NAME", F.lit(None).cast("string"), "geometry")
    return zones.unionAll(counties).unionAll(states)


def boundary_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Vertices of every zone, county and state boundary (malformed points skipped)."""
    layers = _layers(spark, root).withColumn("_row", F.xxhash64("layer", "name", "state_name", "geometry"))
    v = vertices(layers, ["layer", "name", "state_name", "_row"])
    return v.select("layer", "name", "state_name", "part", "ring", "point", "lon", "lat")


def place_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of every place row over all its points (null when it has none)."""
    layers = _layers(spark, root).withColumn("_row", F.xxhash64("layer", "name", "state_name", "geometry"))
    keys = ["layer", "name", "state_name", "_row"]
    v = all_vertices(layers, keys)
    boxes = v.groupBy("_row").agg(
        F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
        F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"))
    return layers.drop("geometry").join(boxes, "_row", "left")


def place_viewport(spark: SparkSession, root: str) -> DataFrame:
    """Box, centre and map zoom framing every state, county and zone."""
    b = place_boxes(spark, root)
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    zoom = F.when(extent.isNull(), F.lit(None)).when(extent == 0, F.lit(POINT_ZOOM)).otherwise(
        F.log2(F.lit(VIEWPORT_PIXELS) / extent) - 1)
    return b.select(
        F.col("layer").alias("place_type"), "name", "state_name", "min_lon", "min_lat", "max_lon", "max_lat",
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("centre_lon"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("centre_lat"),
        zoom.cast("double").alias("zoom"),
    )


def county_boxes(spark: SparkSession, root: str) -> DataFrame:
    """County rows with the minima of their vertices (their position key)."""
    return place_boxes(spark, root).filter(F.col("layer") == "county").select(
        F.col("name").alias("NAME"), F.col("state_name").alias("STATE_NAME"), "_row", "min_lon", "min_lat")


def zip_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Zone boundary of every typed zip code, by exact match on the trimmed text."""
    req = read_table(spark, root, "ems_activations").select(F.col("incident_zip").alias("request")).filter(
        F.col("request").isNotNull()).distinct()
    zones = read_table(spark, root, "zone_shapes").select(F.col("ZCTA5CE20").alias("zone_id")).distinct()
    coded = req.withColumn("code", strip_blanks(F.col("request")))
    return coded.join(zones, coded["code"] == zones["zone_id"], "left").select(
        "request", "code", F.col("zone_id").isNotNull().alias("found"), "zone_id")


def state_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each state named by indicator rows, looked up by exact name in the state gazetteer."""
    ind = read_table(spark, root, "zone_indicators")
    states = read_table(spark, root, "state_shapes").select(F.col("NAME").alias("STATE"), "STATEFP", "STUSPS")
    req = ind.groupBy("STATE").agg(F.collect_set("STATEFP10").alias("_fips"))
    j = req.join(states, "STATE", "left")
    found = F.col("STATEFP").isNotNull()
    agrees = found & F.forall("_fips", lambda f: f == F.col("STATEFP"))
    return j.select("STATE", found.alias("found"), "STATEFP", "STUSPS", agrees.alias("fips_agrees"))


def county_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every county name, alone and within each of its states, resolved to one boundary."""
    c = county_boxes(spark, root)
    choice = F.struct("STATE_NAME", "min_lon", "min_lat")
    pick = [F.count(F.lit(1)).alias("matches"),
            F.min_by(F.struct("STATE_NAME", "min_lon", "min_lat"), choice).alias("_c")]
    anywhere = c.groupBy("NAME").agg(*pick).withColumn("state", F.lit(None).cast("string"))
    within = c.groupBy("NAME", F.col("STATE_NAME").alias("state")).agg(*pick)
    both = anywhere.unionByName(within)
    return both.select(
        F.col("NAME").alias("name"), "state", "matches", F.col("_c.STATE_NAME").alias("state_name"),
        F.col("_c.min_lon").alias("min_lon"), F.col("_c.min_lat").alias("min_lat"))


def counties_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Counties of each state and of all states, numbered in display order."""
    c = read_table(spark, root, "county_shapes")
    per_state = c.groupBy(F.col("STATE_NAME").alias("state"), F.col("NAME").alias("name")).agg(
        F.count(F.lit(1)).alias("count"))
    every = c.groupBy(F.col("NAME").alias("name")).agg(F.count(F.lit(1)).alias("count")).withColumn(
        "state", F.lit(None).cast("string"))
    both = per_state.unionByName(every)
    w = Window.partitionBy("state").orderBy(*display_order(F.col("name")))
    return both.withColumn("position", F.row_number().over(w))


def sorted_place_names(spark: SparkSession, root: str) -> DataFrame:
    """State and county names numbered in the order a person expects."""
    states = read_table(spark, root, "state_shapes").select(F.lit("state").alias("kind"), F.col("NAME").alias("name"))
    counties = read_table(spark, root, "county_shapes").select(
        F.lit("county").alias("kind"), F.col("NAME").alias("name"))
    names = states.unionAll(counties).distinct()
    w = Window.partitionBy("kind").orderBy(*display_order(F.col("name")))
    return names.withColumn("position", F.row_number().over(w))


def zone_key_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Typed zone codes of indicator and ambulance rows normalised and matched to boundaries."""
    ind = read_table(spark, root, "zone_indicators").select(
        F.lit("indicators").alias("source"), F.col("ZCTA").cast("string").alias("raw"))
    ems = read_table(spark, root, "ems_activations").select(
        F.lit("ems").alias("source"), F.col("incident_zip").alias("raw"))
    rows = ind.unionAll(ems)
    counted = rows.groupBy("source", "raw").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "zone_id", zone_key_from_text(F.col("raw")))
    zones = read_table(spark, root, "zone_shapes").select(F.col("ZCTA5CE20").alias("_z")).distinct()
    return counted.join(zones, counted["zone_id"] == zones["_z"], "left").select(
        "source", "raw", "zone_id", F.col("_z").isNotNull().alias("matched"), "n")


def zone_attribute_join(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows attached to boundaries by five-digit code, unmatched codes on each side."""
    shapes = read_table(spark, root, "zone_shapes").select(F.col("ZCTA5CE20").alias("zone_id"),
                                                            F.lit(True).alias("_shape")).distinct()
    ind = read_table(spark, root, "zone_indicators").withColumn("zone_id", zone_key_from_number(F.col("ZCTA")))
    per_code = ind.groupBy("zone_id").agg(F.count(F.lit(1)).alias("indicator_rows"),
                                          F.sum("POP").alias("pop_total"))
    j = shapes.join(per_code, "zone_id", "full")
    status = F.when(F.col("_shape").isNotNull() & F.col("indicator_rows").isNotNull(), F.lit("matched")).when(
        F.col("_shape").isNotNull(), F.lit("no_indicators")).otherwise(F.lit("no_boundary"))
    return j.select("zone_id", status.alias("status"),
                    F.coalesce("indicator_rows", F.lit(0)).cast("long").alias("indicator_rows"),
                    F.col("pop_total").cast("long"))


def county_zone_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Area of every county x zone intersection and its share of the zone's area."""
    from gridrisk.operators.polygon_overlay import intersection_areas

    counties = read_table(spark, root, "county_shapes").withColumn(
        "_row", F.xxhash64(F.lit("county"), "NAME", "STATE_NAME", F.lit(None).cast("string"), "geometry"))
    cv = vertices(counties.select("_row", "geometry"), ["_row"])
    ident = cv.groupBy("_row").agg(F.min("lon").alias("county_min_lon"), F.min("lat").alias("county_min_lat"))
    ident = ident.join(counties.select("_row", "NAME", "STATE_NAME"), "_row")
    zv = vertices(read_table(spark, root, "zone_shapes").select(F.col("ZCTA5CE20").alias("zone_id"), "geometry"),
                  ["zone_id"])
    areas = intersection_areas(cv, "_row", zv, "zone_id").filter(F.col("area") >= 1.0)
    zone_area = ring_areas(zv, "zone_id")
    return areas.join(ident, "_row").join(zone_area, "zone_id").select(
        "NAME", "STATE_NAME", "county_min_lon", "county_min_lat", "zone_id", "area",
        (F.col("area") / F.col("area_m2")).alias("zone_share"))


def county_population(spark: SparkSession, root: str) -> DataFrame:
    """Zone populations apportioned to counties by shared area."""
    pairs = county_zone_overlay(spark, root)
    ind = read_table(spark, root, "zone_indicators").withColumn("zone_id", zone_key_from_number(F.col("ZCTA")))
    pop = ind.groupBy("zone_id").agg(F.coalesce(F.sum("POP"), F.lit(0)).alias("zone_pop"))
    j = pairs.join(pop, "zone_id", "left")
    key = ["NAME", "STATE_NAME", "county_min_lon", "county_min_lat"]
    return j.groupBy(*key).agg(
        F.sum(F.coalesce(F.col("zone_pop"), F.lit(0)) * F.col("zone_share")).alias("population"),
        F.count_distinct("zone_id").alias("zones"))


# Reference SQL (DuckDB) for the boundary / indicator join report, used to test it.
ZONE_ATTRIBUTE_JOIN_SQL = """
WITH shapes AS (SELECT DISTINCT ZCTA5CE20 AS zone_id FROM zone_shapes),
codes AS (
  SELECT CASE WHEN ZCTA BETWEEN 0 AND 99999 THEN lpad(CAST(ZCTA AS VARCHAR), 5, '0') END AS zone_id,
         count(*) AS indicator_rows, sum(POP) AS pop_total
  FROM zone_indicators GROUP BY 1
)
SELECT coalesce(s.zone_id, c.zone_id) AS zone_id,
       CASE WHEN s.zone_id IS NOT NULL AND c.zone_id IS NOT NULL THEN 'matched'
            WHEN s.zone_id IS NOT NULL THEN 'no_indicators' ELSE 'no_boundary' END AS status,
       coalesce(c.indicator_rows, 0) AS indicator_rows, CAST(c.pop_total AS BIGINT) AS pop_total
FROM shapes s FULL OUTER JOIN codes c ON s.zone_id = c.zone_id
"""


def county_level_cover(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each county's area under each risk level, for every snapshot.

    The grid's coverage by county polygons is computed once (exact cell
    clipping on the equal-area plane) and joined to the forecast cells, the
    same way zone cover is.
    """
    from gridrisk.operators.overlay import exact_cell_coverage
    from gridrisk.operators.tile_overlay import place_coverage
    from gridrisk.plans.forecast import MIN_OVERLAP_M2, forecast
    from gridrisk.sources.tiles import SK

    fc = forecast(spark, root)
    counties = read_table(spark, root, "county_shapes").withColumn(
        "county", F.xxhash64(F.lit("county"), "NAME", "STATE_NAME", F.lit(None).cast("string"), "geometry"))
    cv = vertices(counties.select("county", "geometry"), ["county"]).persist()
    ident = cv.groupBy("county").agg(F.min("lon").alias("county_min_lon"), F.min("lat").alias("county_min_lat"))
    ident = ident.join(counties.select("county", "NAME", "STATE_NAME"), "county")
    cov = exact_cell_coverage(cv, fc.transform, key="county").select("county", "row", "col", "area")
    county_area = ring_areas(cv, "county")
    cover = fc.level_areas(place_coverage(fc.tiles, cov, "county"), "county").filter(F.col("area") >= MIN_OVERLAP_M2)
    return cover.join(county_area, "county").join(ident, "county").select(
        *SK, "NAME", "STATE_NAME", "county_min_lon", "county_min_lat", "raster_value",
        (F.lit(100.0) * F.col("area") / F.col("area_m2")).alias("cover_pct"))
