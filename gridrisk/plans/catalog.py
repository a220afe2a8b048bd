"""The variable dictionary, display labels and the landed indicator sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.functions.keys import zone_key_from_number
from gridrisk.plans.snapshots import MODES, WEIGHTED
from gridrisk.session import scratch_path
from gridrisk.sources.tables import ZONE_INDICATORS, read_table

# Placeholder text the dictionary uses for a missing value.
MISSING_TEXT = "NO VALUE"
# Description shown for a column the dictionary does not describe.
NO_DESCRIPTION = "No description available."


def _missing_to_null(c: Column) -> Column:
    return F.when(F.regexp_replace(c, r"^\s+|\s+$", "") == MISSING_TEXT, F.lit(None)).otherwise(c)


def _rstrip(c: Column) -> Column:
    return F.regexp_replace(c, r"\s+$", "")


def dictionary_frame(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.trim(_missing_to_null(F.col("variable_name"))).alias("variable"),
        _rstrip(_missing_to_null(F.col("description"))).alias("description"),
        _missing_to_null(F.col("module")).alias("module"),
        _missing_to_null(F.col("data_source")).alias("source"),
        _missing_to_null(F.col("field_calculation")).alias("formula"),
        _missing_to_null(F.col("calculation_description")).alias("formula_note"),
        _missing_to_null(F.col("notes")).alias("notes"),
        F.trim(_missing_to_null(F.col("weighted_variable_name"))).alias("weighted_name"),
    )


def dictionary_scan(spark: SparkSession, root: str) -> DataFrame:
    """The variable dictionary as a typed table, placeholder text turned into nulls."""
    return dictionary_frame(read_table(spark, root, "variable_dictionary"))


def labelled_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Selectable indicators: dictionary variables with a display label, in label order."""
    d = read_table(spark, root, "variable_dictionary")
    labels = read_table(spark, root, "indicator_labels")
    j = d.join(F.broadcast(labels), d["weighted_variable_name"] == labels["variable"])
    w = Window.orderBy(F.collate(F.col("label"), "UNICODE_CI_AI"), F.col("weighted_name"))
    return j.select(
        F.col("weighted_variable_name").alias("weighted_name"), F.col("variable_name").alias("variable"),
        "label", "module",
    ).withColumn("position", F.row_number().over(w))


def snapshot_column_names() -> list[str]:
    """Attribute columns a snapshot carries, derived from the indicator sheet's schema."""
    numeric = [f.name for f in ZONE_INDICATORS.fields
               if isinstance(f.dataType, T.NumericType) and f.name != "ZCTA"]
    text = [f.name for f in ZONE_INDICATORS.fields if isinstance(f.dataType, T.StringType)]
    assert numeric == WEIGHTED and sorted([*text, "ZCTA"]) == sorted(MODES)
    return [f"weighted_{c}" for c in numeric] + [f"mode_{c}" for c in [*text, "ZCTA"]]


def describe_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Description of every snapshot column, or a default text when the dictionary has none."""
    cols = spark.createDataFrame([(c,) for c in snapshot_column_names()], "column_name string")
    d = read_table(spark, root, "variable_dictionary").select(
        F.col("weighted_variable_name").alias("column_name"),
        _rstrip(_missing_to_null(F.col("description"))).alias("_d"))
    j = cols.join(F.broadcast(d), "column_name", "left")
    return j.select("column_name", F.coalesce("_d", F.lit(NO_DESCRIPTION)).alias("description"),
                    F.col("_d").isNotNull().alias("described"))


def land_indicator_sheet(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the released sheet into (landed, quarantined) rows.

    Landed rows have a usable zone code (0-99999), keyed by five-digit
    ``zone_id`` and trimmed ``state_fips``; NaN measures become null and
    exact repeats collapse.  Rows without a usable code are quarantined.
    """
    ok = F.col("ZCTA").isNotNull() & (F.col("ZCTA") >= 0) & (F.col("ZCTA") <= 99999)
    measures = [f.name for f in sheet.schema.fields
                if f.name not in ("STATEFP10", "STATE", "STATE_ABV", "ZCTA", "GEOID10")]
    doubles = {f.name for f in sheet.schema.fields if isinstance(f.dataType, T.DoubleType)}
    landed = sheet.filter(ok).dropDuplicates().select(
        zone_key_from_number(F.col("ZCTA")).alias("zone_id"),
        F.trim("STATEFP10").alias("state_fips"), "STATE", "STATE_ABV", "GEOID10",
        *[(F.nanvl(F.col(m), F.lit(None)) if m in doubles else F.col(m)).alias(m) for m in measures],
    )
    w = Window.partitionBy("zone_id")
    landed = landed.withColumn("multi_state", F.size(F.collect_set("state_fips").over(w)) > 1)
    first = ["zone_id", "state_fips", "STATE", "STATE_ABV", "GEOID10", "multi_state", "POP", "P_AGE65"]
    landed = landed.select(*first, *[m for m in measures if m not in first])
    return landed, sheet.filter(~ok | F.col("ZCTA").isNull())


def land_sheet_job(spark: SparkSession, root: str, out: str, quarantine: str) -> dict[str, int]:
    """Write the landed sheet (no index column) and its quarantine; return row counts, taken while writing."""
    counts = {}
    for name, rows, path in zip(("landed", "rejected"), land_indicator_sheet(read_table(spark, root, "zone_indicators")),
                                (out, quarantine), strict=True):
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        counts[name] = seen.get["rows"]
    return counts


def indicator_sheet_landing(spark: SparkSession, root: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Land the indicator sheet (in fresh folders unless given) and read back the table keyed by zone code and state."""
    out, quarantine = out or scratch_path(spark), quarantine or scratch_path(spark)
    land_sheet_job(spark, root, out, quarantine)
    return spark.read.parquet(out)
