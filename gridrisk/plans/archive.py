"""The published snapshot archive: listing, dates, fallbacks and delivery audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrisk.functions.archive import (
    day_label,
    first_eight_digit_date,
    first_real_date,
    is_snapshot_name,
    issue_date_from_clock as ny_date,
    lead_day_of,
    snapshot_key,
    valid_date,
)
from gridrisk.operators.asof import last_known
from gridrisk.session import materialize, scratch_path
from gridrisk.sources.tables import read_table
from gridrisk.sources.tiles import SK

FORECAST_DAYS = 7


def date_requests(spark: SparkSession, start: str, end: str, with_lead_days: bool = False) -> DataFrame:
    """Every date from ``start`` to ``end`` (inclusive), optionally with lead days 1..7."""
    df = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
                               .alias("requested_date"))
    if with_lead_days:
        df = df.withColumn("lead_day", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS))))
    return df


def parsed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per archive key: key, issue_date, lead_day, is_snapshot."""
    objs = read_table(spark, root, "archive_objects")
    k = F.col("key")
    d = first_eight_digit_date(k)
    n = lead_day_of(k)
    return objs.select(
        "key", d.alias("issue_date"), n.alias("lead_day"),
        (d.isNotNull() & n.isNotNull() & k.endswith(".geoparquet") & ~k.contains("/")).alias("is_snapshot"),
    )


def snapshot_key_parse(spark: SparkSession, root: str) -> DataFrame:
    """Issue date and lead day of every archive key, and whether it names a snapshot."""
    return parsed_catalog(spark, root)


def available_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (issue_date, lead_day) with a well-formed top-level snapshot object."""
    objs = read_table(spark, root, "archive_objects").filter(is_snapshot_name(F.col("key")))
    return objs.select(
        first_eight_digit_date(F.col("key")).alias("issue_date"), lead_day_of(F.col("key")).alias("lead_day")
    ).filter(F.col("issue_date").isNotNull()).distinct()


def snapshot_asof(spark: SparkSession, root: str, start: str = "2024-06-20", end: str = "2024-08-05",
                  lookback: int = 1) -> DataFrame:
    """Resolve requested (date, lead day) to the newest archived snapshot at most ``lookback`` days older."""
    found = last_known(date_requests(spark, start, end, with_lead_days=True), available_snapshots(spark, root),
                       ["lead_day"], "requested_date", "issue_date", lookback)
    resolved = F.col("issue_date")
    return found.select(
        "requested_date", "lead_day", resolved.alias("resolved_issue_date"),
        valid_date(resolved, F.col("lead_day")).alias("valid_date"),
        F.coalesce(resolved < F.col("requested_date"), F.lit(False)).alias("fallback"))


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    """Issue dates with at least one archive key whose first eight-digit run is that date."""
    return parsed_catalog(spark, root).filter(F.col("issue_date").isNotNull()).select("issue_date").distinct()


def date_availability_check(spark: SparkSession, root: str, start: str = "2024-06-01",
                            end: str = "2024-08-31") -> DataFrame:
    """Requested dates split into available (some archived snapshot) and unavailable."""
    req = date_requests(spark, start, end).distinct()
    have = available_dates(spark, root).select(F.col("issue_date").alias("requested_date"),
                                               F.lit(True).alias("_have"))
    return req.join(have, "requested_date", "left").select(
        "requested_date", F.coalesce("_have", F.lit(False)).alias("available"))


def valid_date_labels(spark: SparkSession, root: str) -> DataFrame:
    """The seven forecast days of every available issue date, with valid dates and labels."""
    dates = available_dates(spark, root)
    days = dates.withColumn("lead_day", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS))))
    v = valid_date(F.col("issue_date"), F.col("lead_day"))
    return days.select("issue_date", "lead_day", v.alias("valid_date"),
                       day_label(F.col("lead_day"), v).alias("label"))


def archive_date_index(spark: SparkSession, root: str) -> DataFrame:
    """Available issue dates with their lead days and object counts, plus the archive's range."""
    objs = read_table(spark, root, "archive_objects")
    dated = objs.select(first_real_date(F.col("key")).alias("issue_date"), lead_day_of(F.col("key")).alias("n"))
    dated = dated.filter(F.col("issue_date").isNotNull())
    per_date = dated.groupBy("issue_date").agg(
        F.array_sort(F.collect_set("n")).alias("lead_days"), F.count(F.lit(1)).alias("object_count"))
    lo, hi = dated.agg(F.min("issue_date"), F.max("issue_date")).first()
    return per_date.select(
        "issue_date", F.col("lead_days").cast("array<int>"), "object_count",
        F.lit(lo).cast("date").alias("first_date"), F.lit(hi).cast("date").alias("last_date"))


def snapshot_key_format(spark: SparkSession, root: str) -> DataFrame:
    """Archive object name of every landed (issue date, lead day), and whether it is archived."""
    tiles = read_table(spark, root, "risk_tiles").select(*SK).distinct()
    keys = read_table(spark, root, "archive_objects").select(F.regexp_replace("key", r"(?<=_Day)\+", " ").alias("key"))
    named = tiles.select(*SK, snapshot_key(F.col("issue_date"), F.col("lead_day")).alias("key"))
    hit = keys.distinct().withColumn("archived", F.lit(True))
    return named.join(hit, "key", "left").select(*SK, "key", F.coalesce("archived", F.lit(False)).alias("archived"))


def issue_date_from_clock(spark: SparkSession, root: str) -> DataFrame:
    """New York calendar date of every landing time, and whether a tile carries it."""
    tiles = read_table(spark, root, "risk_tiles").select("landed_at", "issue_date")
    stamped = tiles.withColumn("ny_date", ny_date(F.col("landed_at")))
    return stamped.groupBy("landed_at", "ny_date").agg(
        F.max((F.col("issue_date") == F.col("ny_date")).cast("int")).cast("boolean").alias("matches"))


def tile_delivery_audit(spark: SparkSession, root: str, quarantine: str | None = None, absent: str | None = None) -> DataFrame:
    """Audit the deliveries; write repeated rows and the list of absent snapshots (to fresh folders unless given)."""
    repeated_tile_rows(spark, root).write.mode("overwrite").parquet(quarantine or scratch_path(spark))
    absent_snapshots(spark, root).write.mode("overwrite").parquet(absent or scratch_path(spark))
    return delivery_counts(spark, root)


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per issue date and lead day: tiles landed, positions, repeats, corrections, late, missing."""
    tiles = read_table(spark, root, "risk_tiles")
    pos = [*SK, "row0", "col0"]
    # Exact repeats share position and landing time (and so every value).  A hash stands for the cells; it
    # passes over missing ones, so their places are hashed too.
    digest = F.xxhash64("values", F.transform("values", F.isnull))
    deliveries = tiles.select(*pos, "landed_at", digest.alias("values")).groupBy(*pos, "landed_at").agg(
        F.count(F.lit(1)).alias("copies"), F.first("values").alias("values"))
    per_pos = deliveries.groupBy(*pos).agg(
        F.min_by("values", "landed_at").alias("first_values"),
        F.min("landed_at").alias("first_landed"),
    )
    later = deliveries.join(per_pos.select(*pos, "first_values", "first_landed"), pos).filter(
        (F.col("landed_at") > F.col("first_landed")) & (F.col("values") != F.col("first_values")))
    corrections = later.groupBy(*SK).agg(F.count(F.lit(1)).alias("corrections"))
    late_cut = F.to_timestamp(F.date_add("issue_date", 1)).cast("timestamp_ntz")
    positions = per_pos.groupBy(*SK).agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("first_landed") > late_cut).alias("late"),
    )
    landed = deliveries.groupBy(*SK).agg(
        F.sum("copies").alias("landed"), F.sum(F.col("copies") - 1).alias("repeats"))
    out = landed.join(positions, SK).join(corrections, SK, "left")
    expected = positions.agg(F.max("positions")).first()[0] or 0
    return out.withColumn("expected", F.lit(expected)).select(
        *SK, F.col("landed").cast("long"), F.col("positions").cast("long"),
        F.col("repeats").cast("long"), F.coalesce("corrections", F.lit(0)).cast("long").alias("corrections"),
        F.col("late").cast("long"), (F.col("expected") - F.col("positions")).cast("long").alias("missing"),
    )


def repeated_tile_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: tile rows that repeat an earlier identical row (all but one copy).

    Repeats are found from the narrow columns, so only their rows are shuffled with all cells.
    """
    tiles = read_table(spark, root, "risk_tiles")
    pos = [*SK, "row0", "col0", "landed_at"]
    repeated = materialize(tiles.groupBy(*pos).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    w = Window.partitionBy(*pos).orderBy("source_key")
    copies = tiles.join(repeated, pos, "left_semi").withColumn("_copy", F.row_number().over(w))
    return copies.filter(F.col("_copy") > 1).select(*tiles.columns)


def absent_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """(issue_date, lead_day) pairs within the landed date range that have no tile at all."""
    tiles = read_table(spark, root, "risk_tiles")
    span = tiles.agg(F.min("issue_date").alias("lo"), F.max("issue_date").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("issue_date")).withColumn(
        "lead_day", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS))))
    return grid.join(tiles.select(*SK).distinct(), SK, "left_anti")


def climate_daily_clean(spark: SparkSession, root: str, years=(2021, 2022, 2023)) -> DataFrame:
    """One row per zone and season day (May-September), repeats removed, gaps marked."""
    daily = read_table(spark, root, "zone_daily_climate").dropDuplicates(["ZCTA", "obs_date"])
    zones = daily.select("ZCTA").distinct()
    seasons = F.flatten(F.array(*[
        F.sequence(F.lit(dt.date(y, 5, 1)), F.lit(dt.date(y, 9, 30))) for y in years]))
    grid = zones.select("ZCTA", F.explode(seasons).alias("obs_date"))
    present_rows = daily.withColumn("present", F.lit(True))
    return grid.join(present_rows, ["ZCTA", "obs_date"], "left").select(
        "ZCTA", "obs_date", F.coalesce("present", F.lit(False)).alias("present"),
        "tmax_c", "ozone_8h_ppb", "pm25_24h_ugm3")


# Reference SQL (DuckDB) for the archive date jobs, used to test them.
_FIRST_DATE_SQL = (
    "try_strptime(nullif(regexp_extract(key, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''), '%Y%m%d')::DATE"
)

DATE_AVAILABILITY_SQL = f"""
WITH req AS (
  SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-08-31', INTERVAL 1 DAY)) AS DATE) AS d
), have AS (
  SELECT DISTINCT {_FIRST_DATE_SQL} AS d FROM archive_objects
)
SELECT req.d AS requested_date, have.d IS NOT NULL AS available
FROM req LEFT JOIN have ON have.d = req.d
"""

VALID_DATE_LABELS_SQL = f"""
WITH dates AS (
  SELECT DISTINCT {_FIRST_DATE_SQL} AS issue_date FROM archive_objects
), days AS (
  SELECT issue_date, CAST(unnest(range(1, 8)) AS INTEGER) AS lead_day FROM dates WHERE issue_date IS NOT NULL
)
SELECT issue_date, lead_day, CAST(issue_date + lead_day - 1 AS DATE) AS valid_date,
       'Day ' || lead_day || ' - ' || strftime(issue_date + lead_day - 1, '%Y-%m-%d') AS label
FROM days
"""
