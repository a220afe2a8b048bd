"""Snapshot build (areal interpolation onto regions) and the dashboard queries.

A snapshot is the set of regions of one (issue_date, lead_day), each
carrying ``weighted_<numeric>`` means and ``mode_<text>`` values of the
zones it overlaps.  The dashboard's questions -- percentile thresholds,
hotspots and per-level summaries -- are answered here for every snapshot
of the archive at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrisk.operators.interpolate import dominant_value_agg, weighted_mean_aggs
from gridrisk.operators.thresholds import approx_percentile_threshold, percentile_threshold, present
from gridrisk.plans.forecast import MIN_OVERLAP_M2, Forecast, forecast, labelled_forecast
from gridrisk.session import materialize, scratch_path
from gridrisk.sources.tables import keep, read_table, session_key
from gridrisk.sources.tiles import SK

# Numeric columns of the indicator sheet that snapshots carry as weighted means.
WEIGHTED = [
    "POP", "P_UNINSUR", "POV", "POV_UNIVERSE", "P_UNEMP", "P_NOHSDP", "ISO", "ISO_UNIVERSE",
    "P_ELP", "P_DISABL", "ODW", "ODW_UNIVERSE", "P_AGE65", "P_AGE5", "P_IMPERV", "P_TREEC",
    "P_NOVEH", "P_MOBILE", "RENT", "RENT_UNIVERSE",
]
# Text columns carried as the value on the largest overlap (ZCTA as its five-digit code).
MODES = ["STATEFP10", "STATE", "STATE_ABV", "GEOID10", "ZCTA"]

#: What the dashboard's charts show for the regions that it selects.
CHARTED = ["weighted_POP", "weighted_P_AGE65"]

SNAPSHOT_COLUMNS = [*SK, "region_id", "raster_value", "cell_count",
                    *[f"weighted_{c}" for c in WEIGHTED], *[f"mode_{c}" for c in MODES]]


def carried(overlaps: DataFrame, rows: DataFrame, aggs: list[Column]) -> DataFrame:
    """SK, region_id and ``aggs`` over each region's overlaps joined to ``rows``; each row of a zone counts as its own zone.

    A region with a single overlap takes what its zone's rows give by themselves, as the area weighs them all alike.
    So only regions on zone or tile borders are shuffled.
    """
    alone = overlaps.filter("alone").select(*SK, "region_id", "zone_id").join(by_zone(rows, aggs), "zone_id").drop("zone_id")
    return alone.unionByName(gathered(overlaps, rows, aggs))


def by_zone(rows: DataFrame, aggs: list[Column]) -> DataFrame:
    """zone_id and what ``aggs`` give for a region that lies in this zone only."""
    return rows.withColumn("area", F.lit(1.0)).groupBy("zone_id").agg(*aggs)


def gathered(overlaps: DataFrame, rows: DataFrame, aggs: list[Column]) -> DataFrame:
    """SK, region_id and ``aggs`` of the regions that may have several overlaps."""
    shared = overlaps.filter("not alone").select(*SK, "region_id", "zone_id", "area").join(rows, "zone_id")
    return shared.groupBy(*SK, "region_id").agg(*aggs)


def snapshot_rows(fc: Forecast, columns: Iterable[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Every region of every snapshot in ``fc`` with those of its weighted and dominant attributes that are in ``columns``."""
    weighted = [c for c in WEIGHTED if f"weighted_{c}" in columns]
    modes = [c for c in MODES if f"mode_{c}" in columns]
    ind = fc.indicators.select("zone_id", *WEIGHTED, *[c for c in MODES if c != "ZCTA"])
    aggs = weighted_mean_aggs(ind, weighted)
    if modes:
        order = [-F.round("area", 0), F.col("zone_id"), F.col("STATE"), F.col("GEOID10")]
        aggs.append(dominant_value_agg(["STATEFP10", "STATE", "STATE_ABV", "GEOID10", "zone_id"], order))
    if aggs:
        # A region in one tile and one zone takes its zone's values where it is; only the others are gathered.
        within = F.col("root").isNull() & F.col("alone")
        whole = fc.part_zones.filter(within).select(
            *SK, F.col("comp").alias("region_id"), "raster_value", "cell_count",
            F.when(F.col("area") >= MIN_OVERLAP_M2, F.col("zone_id")).alias("zone_id"))
        spread = fc.part_zones.filter(~within & F.col("cell_count").isNotNull()).groupBy(
            *SK, F.coalesce("root", "comp").alias("region_id")).agg(
            F.first("raster_value").alias("raster_value"), F.sum("cell_count").alias("cell_count"))
        regions = whole.join(by_zone(ind, aggs), "zone_id", "left").drop("zone_id").unionByName(
            spread.join(gathered(fc.overlaps, ind, aggs), [*SK, "region_id"], "left"))
    else:
        regions = fc.labels.regions()
    return regions.select(
        *SK, "region_id", "raster_value", "cell_count", *[f"weighted_{c}" for c in weighted],
        *[F.col("dominant.zone_id" if c == "ZCTA" else f"dominant.{c}").alias(f"mode_{c}") for c in modes])


def latest_issue_date(spark: SparkSession, root: str) -> dt.date:
    tiles = read_table(spark, root, "risk_tiles")
    return tiles.agg(F.max("issue_date")).first()[0]


def snapshots_for(spark: SparkSession, root: str, issue_date: dt.date, lead_day: int | None = None) -> DataFrame:
    """Snapshot rows of one issue date (and lead day).

    Rows or labels the session has already materialised are reused;
    otherwise only the requested date (and lead day) is read and labelled.
    """
    cond = F.col("issue_date") == F.lit(issue_date)
    if lead_day is not None:
        cond = cond & (F.col("lead_day") == lead_day)
    key = session_key(spark, root)
    if key in _SNAPSHOTS:
        return _SNAPSHOTS[key].filter(cond)
    fc = labelled_forecast(spark, root, issue_date)
    if fc is not None:
        return snapshot_rows(fc).filter(cond)
    return snapshot_rows(forecast(spark, root, (issue_date,), None if lead_day is None else (lead_day,)))


_SNAPSHOTS: dict[tuple, DataFrame] = {}


def all_snapshots(spark: SparkSession, root: str, indicator: str | None = None) -> DataFrame:
    """Snapshot rows of every issue date in the landed tiles.

    Several dashboard jobs read them, so they are built once per session
    and root and kept.  With an ``indicator``, only this column and those of
    the dashboard's charts are sure to be there, and only they are built.
    """
    key = session_key(spark, root)
    if key in _SNAPSHOTS:
        return _SNAPSHOTS[key]
    if indicator is None:
        keep(_SNAPSHOTS, key, materialize(snapshot_rows(forecast(spark, root))))
        return _SNAPSHOTS[key]
    columns = frozenset([*CHARTED, indicator])
    if (*key, columns) not in _SNAPSHOTS:
        keep(_SNAPSHOTS, (*key, columns), materialize(snapshot_rows(forecast(spark, root), columns)))
    return _SNAPSHOTS[(*key, columns)]


# ---------------------------------------------------------------- interpolation queries


def area_weighted_indicators(spark: SparkSession, root: str, renormalize: bool = False) -> DataFrame:
    """Area-weighted POP, P_AGE65 and poverty rate of every region with an overlap."""
    fc = forecast(spark, root)
    ind = fc.indicators.select(
        "zone_id", "POP", "P_AGE65",
        (F.try_divide(F.col("POV").cast("double"),
                      F.when(F.col("POV_UNIVERSE") != 0, F.col("POV_UNIVERSE")).cast("double"))
         * F.lit(100.0)).alias("P_POV_raw"),
    )
    return carried(fc.overlaps, ind, weighted_mean_aggs(ind, ["POP", "P_AGE65", "P_POV_raw"], renormalize=renormalize))


def dominant_zone_attribute(spark: SparkSession, root: str) -> DataFrame:
    """State and zone of each region's single largest overlap."""
    fc = forecast(spark, root)
    agg = carried(fc.overlaps, fc.indicators.select("zone_id", "STATE"), [
        dominant_value_agg(["zone_id", "STATE"], [-F.round("area", 0), F.col("zone_id"), F.col("STATE")])])
    return agg.select(*SK, "region_id", F.col("dominant.zone_id").alias("mode_ZCTA"),
                      F.col("dominant.STATE").alias("mode_STATE"))


def apportioned_population(spark: SparkSession, root: str) -> DataFrame:
    """Residents under each region: zone population times the share of the zone it covers."""
    fc = forecast(spark, root)
    zones = fc.zone_population.join(fc.zone_areas, "zone_id")
    part = fc.overlaps.join(zones, "zone_id").select(
        *SK, "region_id", "raster_value", (F.col("population") * F.col("area") / F.col("area_m2")).alias("population"), "alone")
    shared = part.filter("not alone").groupBy(*SK, "region_id").agg(
        F.first("raster_value").alias("raster_value"), F.sum("population").alias("population"))
    return part.filter("alone").drop("alone").unionByName(shared)


# ---------------------------------------------------------------- dashboard queries


def _check_column(df: DataFrame, name: str) -> None:
    if name not in df.columns:
        raise ValueError(f"unknown snapshot column: {name}")


def percentile_threshold_query(spark: SparkSession, root: str, indicator: str = "weighted_P_AGE65",
                               pct: float = 50) -> DataFrame:
    """Per snapshot, the indicator value at ``pct`` percent of its regions."""
    snaps = all_snapshots(spark, root, indicator)
    _check_column(snaps, indicator)
    return percentile_threshold(snaps, indicator, pct, SK)


def approx_percentile_threshold_query(spark: SparkSession, root: str, indicator: str = "weighted_P_AGE65",
                                      pct: float = 70) -> DataFrame:
    """Per snapshot, a sketch-based percentile threshold (rank error at most 0.1 %)."""
    snaps = all_snapshots(spark, root, indicator)
    _check_column(snaps, indicator)
    return approx_percentile_threshold(snaps, indicator, pct, SK)


def hotspots(snaps: DataFrame, levels=(2, 3, 4), indicator: str = "weighted_P_AGE65", pct: float = 70,
             by: list[str] = SK) -> DataFrame:
    """Regions at ``levels`` whose indicator reaches their snapshot's threshold.

    The threshold comes from all regions before the level filter; ties
    pass; a missing indicator never passes.
    """
    _check_column(snaps, indicator)
    th = percentile_threshold(snaps, indicator, pct, by)
    x = F.col(indicator)
    return (
        snaps.join(th, by)
        .filter(F.col("raster_value").isin(*levels) & present(x) & (x >= F.col("threshold")))
    )


def hotspot_regions(spark: SparkSession, root: str, levels=(2, 3, 4), indicator: str = "weighted_P_AGE65",
                    pct: float = 70) -> DataFrame:
    """Hotspot regions of every snapshot with their value and the snapshot's threshold."""
    hot = hotspots(all_snapshots(spark, root, indicator), levels, indicator, pct)
    return hot.select(*SK, "region_id", "raster_value", F.col(indicator).alias("value"), "threshold")


def indicator_filter(spark: SparkSession, root: str, indicator: str = "weighted_POP",
                     minimum: float = 5000) -> DataFrame:
    """Regions of every snapshot whose indicator is present and at least ``minimum``."""
    snaps = all_snapshots(spark, root, indicator)
    _check_column(snaps, indicator)
    x = F.col(indicator)
    return snaps.filter(present(x) & (x >= F.lit(float(minimum)))).select(
        *SK, "region_id", "raster_value", x.alias("value"))


def _zero(c: str):
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))


def level_population(spark: SparkSession, root: str) -> DataFrame:
    """Sum of area-weighted population per level per snapshot (the chart's figure)."""
    snaps = all_snapshots(spark, root, "weighted_POP")
    return snaps.groupBy(*SK, "raster_value").agg(F.sum(_zero("weighted_POP")).alias("population"))


def level_age65_mean(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of regions' weighted 65+ share per level, missing as 0, two decimals."""
    snaps = all_snapshots(spark, root, "weighted_P_AGE65")
    return snaps.groupBy(*SK, "raster_value").agg(
        F.round(F.avg(_zero("weighted_P_AGE65")), 2).alias("age65_mean"))


def summarise_levels(hot: DataFrame, by: list[str]) -> DataFrame:
    return hot.groupBy(*by, "raster_value").agg(
        F.sum(_zero("weighted_POP")).alias("population"),
        F.round(F.avg(_zero("weighted_P_AGE65")), 2).alias("age65_mean"),
        F.count(F.lit(1)).alias("regions"),
    )


def level_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hotspots' population and mean 65+ share per level, numbered by level, per snapshot."""
    hot = hotspots(all_snapshots(spark, root, "weighted_P_AGE65"))
    s = summarise_levels(hot, SK)
    w = Window.partitionBy(*SK).orderBy("raster_value")
    return s.withColumn("position", F.row_number().over(w))


def hotspot_summary(spark: SparkSession, root: str, issue_date: dt.date | str | None = None,
                    lead_day: int = 1, levels=(0, 1, 2, 3, 4), indicator: str = "weighted_P_AGE65",
                    pct: float = 0) -> DataFrame:
    """The dashboard query for one requested forecast day, with a one-day fallback.

    Defaults to the newest issue date and lead day 1.
    """
    d = issue_date or latest_issue_date(spark, root)
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    prev = d - dt.timedelta(days=1)
    tiles = read_table(spark, root, "risk_tiles").filter(
        F.col("issue_date").isin(d, prev) & (F.col("lead_day") == lead_day))
    have = {r[0] for r in tiles.select("issue_date").distinct().collect()}
    resolved = d if d in have else (prev if prev in have else None)
    if resolved is None:
        return _empty_summary(spark)
    snaps = snapshots_for(spark, root, resolved, lead_day)
    hot = hotspots(snaps, levels, indicator, pct)
    return summarise_levels(hot, SK).select(
        "raster_value", "population", "age65_mean", F.col("regions").alias("region_count"),
        F.col("issue_date").alias("resolved_issue_date"))


def _empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "raster_value int, population double, age65_mean double, region_count bigint, resolved_issue_date date")


# Level names and the default colour scheme of the dashboard legend.
LEVEL_NAMES = {0: "Little", 1: "Minor", 2: "Moderate", 3: "Major", 4: "Extreme"}
LEVEL_COLOURS = {
    "default": {
        0: "rgb(255, 255, 204)",
        1: "rgb(255, 237, 160)",
        2: "rgb(254, 178, 76)",
        3: "rgb(253, 141, 60)",
        4: "rgb(240, 59, 32)",
    }
}
# Colour of any level outside the scheme.
OTHER_LEVEL_COLOUR = "rgb(189, 0, 38)"


def legend(spark: SparkSession, scheme: str = "default") -> DataFrame:
    colours = LEVEL_COLOURS.get(scheme, LEVEL_COLOURS["default"])
    rows = [(lvl, LEVEL_NAMES[lvl], colours[lvl]) for lvl in sorted(LEVEL_NAMES)]
    return spark.createDataFrame(rows, "raster_value int, level_name string, colour string")


def level_legend(spark: SparkSession, root: str, scheme: str = "default") -> DataFrame:
    """Level population rows with each level's name and colour."""
    pop = level_population(spark, root)
    lg = F.broadcast(legend(spark, scheme))
    return pop.join(lg, "raster_value", "left").select(
        *SK, "raster_value", "population",
        F.coalesce("level_name", F.lit("Unknown")).alias("level_name"),
        F.coalesce("colour", F.lit(OTHER_LEVEL_COLOUR)).alias("colour"),
    )


def snapshot_features(spark: SparkSession, root: str, issue_date: dt.date | str | None = None,
                      lead_day: int = 1) -> DataFrame:
    """One GeoJSON Feature line per region of one snapshot (newest issue date, lead day 1 by default).

    Properties are every snapshot column, nulls written as null; the
    geometry is the region's outline in lon/lat.
    """
    from gridrisk.operators.outlines import region_outlines

    d = issue_date or latest_issue_date(spark, root)
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    fc = forecast(spark, root, (d,), (lead_day,))
    if fc.tiles.isEmpty():
        return spark.createDataFrame([], "issue_date date, lead_day int, region_id long, feature string")
    snaps = snapshot_rows(fc)
    cells = fc.labels.labelled_cells()
    shapes = region_outlines(cells, fc.transform).select(*SK, "region_id", "geojson")
    props = F.to_json(F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS]), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type": "Feature", "properties": '), props, F.lit(', "geometry": '),
                       F.col("geojson"), F.lit("}"))
    return snaps.join(shapes, [*SK, "region_id"]).select(*SK, "region_id", feature.alias("feature"))


def export_geojson(features: DataFrame, path: str) -> bool:
    """Write feature lines as text files at ``path``, in a folder for each snapshot; an empty export writes nothing.

    Returns whether anything was written.
    """
    if features.isEmpty():
        return False
    features.select(*SK, F.col("feature").alias("value")).write.mode("overwrite").partitionBy(*SK).text(path)
    return True


def snapshot_geojson_export(spark: SparkSession, root: str, issue_date: dt.date | str | None = None, lead_day: int = 1,
                            path: str | None = None) -> DataFrame:
    """Export one snapshot as GeoJSON text (in a fresh folder unless given) and read its features back."""
    path = path or scratch_path(spark)
    features = materialize(snapshot_features(spark, root, issue_date, lead_day))
    if not export_geojson(features, path):
        return features
    text = spark.read.schema("value string, issue_date date, lead_day int").text(path)
    return text.select(*SK, F.get_json_object("value", "$.properties.region_id").cast("long").alias("region_id"),
                       F.col("value").alias("feature"))
