"""Snapshot attributes, hotspot semantics, publishing and the refresh stream."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from gridrisk.operators.interpolate import dominant_value_agg, weighted_mean_aggs
from gridrisk.plans import  snapshots
from gridrisk.plans.forecast import Forecast
from gridrisk.plans.snapshots import carried, hotspots, snapshot_rows

OVERLAPS = "region long, zone string, state string, area double, pop bigint, p double"


def test_weighted_means_default_and_renormalized(spark):
    rows = [(1, "00001", "A", 2.0, 100, 10.0), (1, "00002", "A", 2.0, None, float("nan")),
            (2, "00003", "B", 1.0, None, None)]
    df = spark.createDataFrame(rows, OVERLAPS)
    plain = {r["region"]: r for r in df.groupBy("region").agg(*weighted_mean_aggs(df, ["pop", "p"])).collect()}
    assert plain[1]["weighted_pop"] == pytest.approx(50.0) and plain[1]["weighted_p"] == pytest.approx(5.0)
    assert plain[2]["weighted_pop"] == 0.0 and plain[2]["weighted_p"] == 0.0
    renorm = {r["region"]: r for r in df.groupBy("region").agg(
        *weighted_mean_aggs(df, ["pop", "p"], renormalize=True)).collect()}
    assert renorm[1]["weighted_pop"] == pytest.approx(100.0) and renorm[1]["weighted_p"] == pytest.approx(10.0)
    assert renorm[2]["weighted_pop"] is None and renorm[2]["weighted_p"] is None


def test_dominant_value_is_largest_overlap_with_ties_to_least_code(spark):
    rows = [(1, "00009", "Z", 5.0, 1, 1.0), (1, "00002", "A", 3.0, 1, 1.0), (1, "00003", "A", 3.0, 1, 1.0),
            (1, "00004", "A", 3.0, 1, 1.0), (2, "00007", "B", 4.0, 1, 1.0), (2, "00005", "C", 4.4, 1, 1.0)]
    df = spark.createDataFrame(rows, OVERLAPS)
    order = [-F.round("area", 0), F.col("zone"), F.col("state")]
    got = {r["region"]: r["dominant"]["zone"] for r in
           df.groupBy("region").agg(dominant_value_agg(["zone", "state"], order)).collect()}
    # Region 1: one overlap of 5 beats three of 3 (largest, not most frequent).
    # Region 2: 4.0 and 4.4 round to equal areas, so the least code wins.
    assert got == {1: "00009", 2: "00005"}


SNAP = "issue_date date, lead_day int, region_id long, raster_value int, weighted_P_AGE65 double, weighted_POP double"


def test_hotspot_threshold_is_taken_before_the_level_filter(spark):
    d = dt.date(2024, 7, 1)
    rows = [(d, 1, 0, 1, 15.0, 950.0), (d, 1, 2, 2, 14.117647, 1147.0), (d, 1, 8, 3, 14.285714, 871.0),
            (d, 1, 10, 1, 18.461538, 1407.0), (d, 1, 15, 4, None, None)]
    snaps = spark.createDataFrame(rows, SNAP)
    level3 = hotspots(snaps, levels=(3,), indicator="weighted_P_AGE65", pct=50).collect()
    assert level3 == []
    all_levels = {r["region_id"] for r in hotspots(snaps, levels=(0, 1, 2, 3, 4), pct=50).collect()}
    assert all_levels == {0, 10}
    at_zero = {r["region_id"] for r in hotspots(snaps, levels=(0, 1, 2, 3, 4), pct=0).collect()}
    assert 15 not in at_zero and len(at_zero) == 4


def test_higher_percentile_never_adds_rows(spark):
    d = dt.date(2024, 7, 1)
    rows = [(d, 1, i, i % 5, float(i % 7), 1.0) for i in range(60)]
    snaps = spark.createDataFrame(rows, SNAP)
    sizes = [hotspots(snaps, levels=(0, 1, 2, 3, 4), pct=p).count() for p in (0, 30, 60, 90, 100)]
    assert sizes == sorted(sizes, reverse=True)


def test_unknown_indicator_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        snapshots.indicator_filter(spark, sf0001, indicator="weighted_NOPE")


def landing_root(spark, scratch, tiles, zones_root):
    root = f"{scratch}/batchroot"
    tiles.write.parquet(f"{root}/risk_tiles.parquet")
    for name in ("zone_shapes", "zone_indicators"):
        spark.read.parquet(f"{zones_root}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_regions_with_one_overlap_take_their_zones_values(spark):
    day = dt.date(2024, 7, 1)
    overlaps = spark.createDataFrame(
        [(day, 1, 1, "a", 9.0, True), (day, 1, 2, "a", 3.0, False), (day, 1, 2, "b", 1.0, False), (day, 1, 3, "none", 5.0, True)],
        "issue_date date, lead_day int, region_id long, zone_id string, area double, alone boolean")
    rows = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("b", None)], "zone_id string, x double")
    found = carried(overlaps, rows, weighted_mean_aggs(rows, ["x"]))
    assert {(r.region_id, r.weighted_x) for r in found.collect()} == {(1, 15.0), (2, 90.0 / 7)}


def test_snapshots_hold_only_wanted_attributes(spark, sf0001):
    fc = Forecast(spark, sf0001, (dt.date(2024, 7, 5),), (1,))
    wanted = snapshot_rows(fc, ["weighted_POP"])
    assert wanted.columns == ["issue_date", "lead_day", "region_id", "raster_value", "cell_count", "weighted_POP"]
    whole = {r.region_id: r.weighted_POP for r in snapshot_rows(fc).collect()}
    assert {r.region_id: r.weighted_POP for r in wanted.collect()} == whole
