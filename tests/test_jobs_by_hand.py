"""Jobs on small tables made up for the tests, with results worked out by hand, and the index recomputed in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from functools import reduce
from operator import add

import pytest
from pyspark.sql import functions as F

from gridrisk.plans import archive, catalog, index, places, snapshots
from gridrisk.plans.forecast import forecast, overlap_weights
from gridrisk.sources.tables import SCHEMAS

from helpers import box, wkb_multipolygon, wkb_polygon

DAY = dt.date(2024, 7, 1)


def write(spark, root, name, rows):
    """Write dicts as a table; columns that they leave out are null."""
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")


def rows_of(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def gazetteer(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("gazetteer"))
    square = lambda x, y, w=1.0: bytearray(wkb_polygon([box(x, y, x + w, y + w)]))
    write(spark, root, "zone_shapes", [{"ZCTA5CE20": "00501", "geometry": square(0, 0)}, {"ZCTA5CE20": "00502"}])
    write(spark, root, "state_shapes", [
        {"NAME": "Québec", "STATEFP": "01", "STUSPS": "QC", "geometry": square(0, 0, 4.0)},
        {"NAME": "Ohio", "STATEFP": "02", "STUSPS": "OH", "geometry": bytearray(wkb_multipolygon([[box(0, 0, 1, 1)], [box(5, 7, 6, 9)]]))}])
    county = lambda name, state, x: {"NAME": name, "STATE_NAME": state, "geometry": square(x, x)}
    write(spark, root, "county_shapes", [
        county("Lake", "Ohio", 3), county("Lake", "Ohio", 2), county("Lake", "Québec", 1), county("De Soto", "Ohio", 0),
        county("DeKalb", "Ohio", 0), county("Decatur", "Ohio", 0), county("Doña Ana", "Ohio", 0), county("Douglas", "Ohio", 0)])
    write(spark, root, "zone_indicators", [
        {"STATE": "Ohio", "STATEFP10": "02", "ZCTA": 501, "GEOID10": "0200501", "POP": 10},
        {"STATE": "Québec", "STATEFP10": "01", "ZCTA": 501, "GEOID10": "0100501", "POP": 1, "P_ELP": float("nan")},
        {"STATE": "Québec", "STATEFP10": "03", "ZCTA": 7, "GEOID10": "0300007", "POP": 2},
        {"STATE": "ohio", "STATEFP10": "02", "ZCTA": 100000, "GEOID10": "x", "POP": 3},
        {"STATE": "ohio", "STATEFP10": "02", "ZCTA": -1, "GEOID10": "y", "POP": 3}])
    write(spark, root, "ems_activations", [{"activation_id": k, "incident_zip": z} for k, z in enumerate(
        ["  00501 ", "501", "00501-1234", "00502", None, "00502"])])
    return root


def test_lookups(spark, gazetteer):
    assert rows_of(places.zip_lookup(spark, gazetteer)) == {
        ("  00501 ", "00501", True, "00501"), ("501", "501", False, None), ("00501-1234", "00501-1234", False, None),
        ("00502", "00502", True, "00502")}
    assert rows_of(places.state_lookup(spark, gazetteer)) == {
        ("Ohio", True, "02", "OH", True), ("Québec", True, "01", "QC", False), ("ohio", False, None, None, False)}
    lakes = {r for r in rows_of(places.county_lookup(spark, gazetteer)) if r[0] == "Lake"}
    assert lakes == {("Lake", None, 3, "Ohio", 2.0, 2.0), ("Lake", "Ohio", 2, "Ohio", 2.0, 2.0), ("Lake", "Québec", 1, "Québec", 1.0, 1.0)}


def test_names_in_display_order(spark, gazetteer):
    order = ["De Soto", "Decatur", "DeKalb", "Doña Ana", "Douglas", "Lake"]
    rows = rows_of(places.sorted_place_names(spark, gazetteer))
    assert rows == {*((("county", n, k + 1)) for k, n in enumerate(order)), ("state", "Ohio", 1), ("state", "Québec", 2)}
    counties = {(r.state, r["name"], r["count"], r.position) for r in places.counties_in_state(spark, gazetteer).collect()}
    assert counties == {*((s, n, c if n == "Lake" else 1, k + 1) for s, c in (("Ohio", 2), (None, 3)) for k, n in enumerate(order)),
                        ("Québec", "Lake", 1, 1)}


def test_viewports(spark, gazetteer):
    rows = {(r.place_type, r["name"]): tuple(r)[3:] for r in places.place_viewport(spark, gazetteer).collect()}
    assert rows["state", "Ohio"] == pytest.approx((0, 0, 6, 9, 3, 4.5, math.log2(860 / 9) - 1))
    assert rows["zip", "00501"] == pytest.approx((0, 0, 1, 1, 0.5, 0.5, math.log2(860) - 1))
    assert rows["zip", "00502"] == (None,) * 7


def test_sheet_landing_writes_both_tables(spark, gazetteer, scratch):
    landed = catalog.indicator_sheet_landing(spark, gazetteer, f"{scratch}/landed", f"{scratch}/rejected")
    assert {(r.zone_id, r.state_fips, r.multi_state, r.POP, r.P_ELP) for r in landed.collect()} == {
        ("00501", "02", True, 10, None), ("00501", "01", True, 1, None), ("00007", "03", False, 2, None)}
    assert {r.GEOID10 for r in spark.read.parquet(f"{scratch}/rejected").collect()} == {"x", "y"}
    assert catalog.land_sheet_job(spark, gazetteer, f"{scratch}/landed", f"{scratch}/rejected") == {"landed": 3, "rejected": 2}


def test_dictionary_and_labels(spark, scratch):
    entry = lambda name, text: {"variable_name": name, "description": text, "module": "m", "weighted_variable_name": f"weighted_{name}"}
    write(spark, scratch, "variable_dictionary", [
        entry("POP", "People \n"), entry("P_AGE65", "NO VALUE"), entry("ODW", "Outdoor"), entry("RENT", "x")])
    write(spark, scratch, "indicator_labels", [
        {"variable": "weighted_POP", "label": "élan"}, {"variable": "weighted_ODW", "label": "Elk"},
        {"variable": "weighted_RENT", "label": "apple"}, {"variable": "weighted_NONE", "label": "none"}])
    assert [(r.variable, r.label) for r in catalog.labelled_indicators(spark, scratch).orderBy("position").collect()] == [
        ("RENT", "apple"), ("POP", "élan"), ("ODW", "Elk")]
    texts = {r.column_name: (r.description, r.described) for r in catalog.describe_indicator(spark, scratch).collect()}
    assert texts["weighted_POP"] == ("People", True)
    assert texts["weighted_P_AGE65"] == texts["mode_STATE"] == (catalog.NO_DESCRIPTION, False)
    assert len(texts) == 25


def test_archive_dates(spark, scratch):
    name = "heat_risk_analysis_Day {}_{}.geoparquet"
    write(spark, scratch, "archive_objects", [{"key": k} for k in [
        name.format(2, "20240701"), name.format(1, "20240701"), name.format(7, "20240705").replace(" ", "+"), "index.html",
        name.format(1, "20241399")]])
    assert {(str(r.issue_date), tuple(r.lead_days), r.object_count, str(r.first_date), str(r.last_date))
            for r in archive.archive_date_index(spark, scratch).collect()} == {
        ("2024-07-01", (1, 2), 2, "2024-07-01", "2024-07-05"), ("2024-07-05", (7,), 1, "2024-07-01", "2024-07-05")}


def test_low_counts_by_year(spark, scratch):
    write(spark, scratch, "zone_indicators", [{"ZCTA": z, "GEOID10": str(z), "POP": 100} for z in (1, 2, 3)])
    many = [(1, 2021, 11), (1, 2022, 11), (1, 2023, 10), (2, 2021, 11), (2, 2022, 10)]
    calls = [(z, dt.datetime(y, 6, 1)) for z, y, n in many for _ in range(n)]
    write(spark, scratch, "ems_activations", [
        {"activation_id": k, "incident_at": t, "reported_at": t, "incident_zip": str(z), "disposition": "x"} for k, (z, t) in enumerate(calls)])
    assert rows_of(index.low_ems_flag(spark, scratch)) == {("00001", 1, 0), ("00002", 2, 1), ("00003", 3, 1)}


SNAPS = "issue_date date, lead_day int, region_id long, raster_value int, weighted_POP double, weighted_P_AGE65 double"


def test_level_charts(spark, monkeypatch):
    nan = float("nan")
    snaps = spark.createDataFrame([
        (DAY, 1, 1, 2, 100.0, 10.0), (DAY, 1, 2, 2, None, None), (DAY, 1, 3, 2, nan, 20.005), (DAY, 1, 4, 3, 7.5, 30.0),
        (DAY, 1, 5, 0, 5000.0, 40.0), (DAY, 2, 6, 9, 1.0, 5.0)], SNAPS)
    monkeypatch.setattr(snapshots, "all_snapshots", lambda *_: snaps)
    people = {(r.lead_day, r.raster_value): r.population for r in snapshots.level_population(spark, "").collect()}
    assert people == {(1, 2): 100.0, (1, 3): 7.5, (1, 0): 5000.0, (2, 9): 1.0}
    share = {(r.lead_day, r.raster_value): r.age65_mean for r in snapshots.level_age65_mean(spark, "").collect()}
    assert share == {(1, 2): 10.0, (1, 3): 30.0, (1, 0): 40.0, (2, 9): 5.0}
    assert rows_of(snapshots.indicator_filter(spark, "").select("region_id", "value")) == {(5, 5000.0)}
    # Four present values on day 1: the one at place floor(0.7 * 4) = 2 is 30.
    assert rows_of(snapshots.level_summary(spark, "").drop("issue_date")) == {(1, 3, 7.5, 30.0, 1, 1)}
    names = {(r.raster_value, r.level_name, r.colour) for r in snapshots.level_legend(spark, "", "no such scheme").collect()}
    assert names == {(2, "Moderate", "rgb(254, 178, 76)"), (3, "Major", "rgb(253, 141, 60)"), (0, "Little", "rgb(255, 255, 204)"),
                     (9, "Unknown", "rgb(189, 0, 38)")}


def test_overlap_shares_and_head_counts(spark, sf0001):
    fc = forecast(spark, sf0001)
    overlaps = [tuple(r) for r in fc.overlaps.select("issue_date", "lead_day", "region_id", "zone_id", "area").collect()]
    covered = Counter()
    for *region, _, area in overlaps:
        covered[tuple(region)] += area
    weights = {tuple(r)[:4]: r.weight for r in overlap_weights(spark, sf0001).collect()}
    assert weights == pytest.approx({(*k, z): a / covered[tuple(k)] for *k, z, a in overlaps})
    people, areas = dict(fc.zone_population.collect()), {r.zone_id: r.area_m2 for r in fc.zone_areas.collect()}
    heads = Counter()
    for *region, zone, area in overlaps:
        if zone in people:
            heads[tuple(region)] += people[zone] * area / areas[zone]
    got = {tuple(r)[:3]: r.population for r in snapshots.apportioned_population(spark, sf0001).collect()}
    assert got == pytest.approx(heads)


def test_audit_writes_repeated_rows_and_absent_snapshots(spark, sf0001, scratch):
    audit = archive.tile_delivery_audit(spark, sf0001, f"{scratch}/repeated", f"{scratch}/absent")
    assert spark.read.parquet(f"{scratch}/repeated").count() == audit.agg(F.sum("repeats")).first()[0] > 0
    present = rows_of(audit.select("issue_date", "lead_day"))
    absent = rows_of(spark.read.parquet(f"{scratch}/absent"))
    days = {d for d, _ in present}
    every = {(min(days) + dt.timedelta(days=k), n) for k in range((max(days) - min(days)).days + 1) for n in range(1, 8)}
    assert absent == every - present and absent


def ranks(values: dict) -> dict:
    """Percent rank of each present value; null for others."""
    present = sorted(v for v in values.values() if v is not None and not math.isnan(v))
    place = {v: present.index(v) for v in set(present)}
    return {k: None if v is None or math.isnan(v) else place[v] / max(len(present) - 1, 1) for k, v in values.items()}


def mean(values) -> float | None:
    # Plain additions: sum() corrects rounding errors, and scores that tie must be rounded alike.
    kept = [v for v in values if v is not None]
    return reduce(add, kept, 0.0) / len(kept) if kept else None
