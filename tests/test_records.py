"""Zone keys, archive names, dates, ambulance records and index helpers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from gridrisk.functions.keys import zone_key_from_number, zone_key_from_text
from gridrisk.plans import archive, index
from gridrisk.sources.tables import EMS_ACTIVATIONS


def test_zone_keys_from_text(spark):
    raw = ["  00123 ", "123", "00123-4567", "501", "UNKNOWN", "", None, "123456", "１２３", "12a"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(zone_key_from_text(F.col("raw"))).collect()]
    assert got == ["00123", "00123", "00123", "00501", None, None, None, None, None, None]


def test_zone_keys_from_number(spark):
    df = spark.createDataFrame([(501,), (12345,), (-1,), (100000,), (None,)], "z bigint")
    assert [r[0] for r in df.select(zone_key_from_number(F.col("z"))).collect()] == [
        "00501", "12345", None, None, None]


def _archive_root(spark, tmp, keys):
    rows = [(k, 1, dt.datetime(2024, 8, 1), '"e"') for k in keys]
    spark.createDataFrame(rows, "key string, size bigint, last_modified timestamp_ntz, etag string").write.parquet(
        f"{tmp}/archive_objects.parquet")
    return tmp


def test_asof_falls_back_one_day(spark, scratch):
    root = _archive_root(spark, scratch, ["heat_risk_analysis_Day 1_20240801.geoparquet",
                                          "tmp/heat_risk_analysis_Day 1_20240805.geoparquet"])
    got = {(r["requested_date"], r["lead_day"]): (r["resolved_issue_date"], r["fallback"])
           for r in archive.snapshot_asof(spark, root, "2024-08-01", "2024-08-05").collect()}
    assert got[(dt.date(2024, 8, 1), 1)] == (dt.date(2024, 8, 1), False)
    assert got[(dt.date(2024, 8, 2), 1)] == (dt.date(2024, 8, 1), True)
    assert got[(dt.date(2024, 8, 3), 1)] == (None, False)
    assert got[(dt.date(2024, 8, 5), 1)] == (None, False)
    assert got[(dt.date(2024, 8, 1), 2)] == (None, False)


def _activations(spark, rows):
    return spark.createDataFrame(rows, EMS_ACTIVATIONS)


def _act(aid, incident, reported, zip_, disposition="Transported"):
    # Made-up ambulance records for the tests.
    return (aid, incident, reported, zip_, "AG1", "Heat stroke", 70, disposition, None)


T0 = dt.datetime(2022, 7, 1, 12)


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(0.2, None, 0.6), (None, None, None)], "a double, b double, c double")
    mean, n = index.row_mean([F.col("a"), F.col("b"), F.col("c")])
    got = df.select(mean, n).collect()
    assert got[0][0] == pytest.approx(0.4) and got[0][1] == 2 and got[1][0] is None and got[1][1] == 0


def test_release_backfill_prefers_newer_value(spark):
    rows = [("00001", 2022, 1.0, 2.0, None, None, None, None), ("00001", 2023, None, 3.0, None, None, None, None),
            ("00002", 2022, 5.0, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "zcta5 string, release_year int, CHD_CrudePrev double, "
                                     "OBESITY_CrudePrev double, DIABETES_CrudePrev double, COPD_CrudePrev double, "
                                     "CASTHMA_CrudePrev double, MHLTH_CrudePrev double")
    got = {r["zcta5"]: r for r in index.release_backfill_frame(df).collect()}
    assert got["00001"]["P_CHD"] == 1.0 and got["00001"]["CHD_year"] == 2022
    assert got["00001"]["P_OBS"] == 3.0 and got["00001"]["OBESITY_year"] == 2023
    assert got["00002"]["P_DIABETES"] is None and got["00002"]["DIABETES_year"] is None


def test_high_rank_cut_is_point_6666(spark):
    df = spark.createDataFrame([(0.6665,), (0.6666,), (None,)], "pr double")
    assert [r[0] for r in df.select(index.high_rank_flag(F.col("pr"))).collect()] == [0, 1, None]
