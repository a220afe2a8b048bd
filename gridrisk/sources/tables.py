"""Readers for the service's input tables, each with a declared schema.

Every table lives under one root folder as ``<name>.parquet``.  Declaring
the schema keeps a job independent of whatever a writer inferred, and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RISK_TILES = _schema(
    ("source_key", S),
    ("issue_date", T.DateType()),
    ("lead_day", I),
    ("row0", I),
    ("col0", I),
    ("width", I),
    ("grid_width", I),
    ("values", T.ArrayType(D)),
    ("nodata", D),
    ("transform", T.ArrayType(D)),
    ("srid", I),
    ("landed_at", T.TimestampNTZType()),
)

ZONE_SHAPES = _schema(
    ("ZCTA5CE20", S), ("GEOID20", S), ("ALAND20", L), ("AWATER20", L), ("geometry", B), ("srid", I)
)

# Percent measures of the released indicator sheet (0-100).
PERCENT_MEASURES = [
    "P_UNINSUR", "P_UNEMP", "P_NOHSDP", "P_ELP", "P_DISABL", "P_AGE65",
    "P_AGE5", "P_IMPERV", "P_TREEC", "P_NOVEH", "P_MOBILE",
]
# Count pairs of the sheet: numerator and its universe.
COUNT_PAIRS = [("POV", "POV_UNIVERSE"), ("ISO", "ISO_UNIVERSE"), ("ODW", "ODW_UNIVERSE"), ("RENT", "RENT_UNIVERSE")]

ZONE_INDICATORS = _schema(
    ("STATEFP10", S), ("STATE", S), ("STATE_ABV", S), ("ZCTA", L), ("GEOID10", S), ("POP", L),
    ("P_UNINSUR", D), ("POV", L), ("POV_UNIVERSE", L), ("P_UNEMP", D), ("P_NOHSDP", D),
    ("ISO", L), ("ISO_UNIVERSE", L), ("P_ELP", D), ("P_DISABL", D), ("ODW", L), ("ODW_UNIVERSE", L),
    ("P_AGE65", D), ("P_AGE5", D), ("P_IMPERV", D), ("P_TREEC", D), ("P_NOVEH", D), ("P_MOBILE", D),
    ("RENT", L), ("RENT_UNIVERSE", L),
)

HEALTH_MEASURES = ["CHD", "OBESITY", "DIABETES", "COPD", "CASTHMA", "MHLTH"]
HEALTH_PREVALENCE = _schema(
    ("zcta5", S), ("release_year", I), *[(f"{m}_CrudePrev", D) for m in HEALTH_MEASURES]
)

ZONE_DAILY_CLIMATE = _schema(
    ("ZCTA", S), ("obs_date", T.DateType()), ("tmax_c", D), ("ozone_8h_ppb", D), ("pm25_24h_ugm3", D)
)

EMS_ACTIVATIONS = _schema(
    ("activation_id", L), ("incident_at", T.TimestampNTZType()), ("reported_at", T.TimestampNTZType()),
    ("incident_zip", S), ("agency_code", S), ("primary_impression", S), ("patient_age", I),
    ("disposition", S), ("narrative", S),
)

COUNTY_SHAPES = _schema(("NAME", S), ("STATE_NAME", S), ("geometry", B))
STATE_SHAPES = _schema(("NAME", S), ("STATEFP", S), ("STUSPS", S), ("geometry", B))
ARCHIVE_OBJECTS = _schema(("key", S), ("size", L), ("last_modified", T.TimestampNTZType()), ("etag", S))
VARIABLE_DICTIONARY = _schema(
    ("variable_name", S), ("description", S), ("module", S), ("data_source", S),
    ("field_calculation", S), ("calculation_description", S), ("notes", S), ("weighted_variable_name", S),
)
INDICATOR_LABELS = _schema(("variable", S), ("label", S))

SCHEMAS: dict[str, T.StructType] = {
    "risk_tiles": RISK_TILES,
    "zone_shapes": ZONE_SHAPES,
    "zone_indicators": ZONE_INDICATORS,
    "health_prevalence": HEALTH_PREVALENCE,
    "zone_daily_climate": ZONE_DAILY_CLIMATE,
    "ems_activations": EMS_ACTIVATIONS,
    "county_shapes": COUNTY_SHAPES,
    "state_shapes": STATE_SHAPES,
    "archive_objects": ARCHIVE_OBJECTS,
    "variable_dictionary": VARIABLE_DICTIONARY,
    "indicator_labels": INDICATOR_LABELS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def session_key(spark: SparkSession, root: str) -> tuple:
    """Names a root's tables as they are now, so that what a session keeps is not used once new files land."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole = fs.getContentSummary(folder)
    newest = max((s.getModificationTime() for s in fs.listStatus(folder)), default=0)
    return spark.sparkContext.applicationId, root.rstrip("/"), whole.getLength(), whole.getFileCount(), newest


def keep(cache: dict[tuple, object], key: tuple, value: object) -> object:
    """Keep ``value`` for the session, and let go of what was kept for the same root before files landed."""
    for old in [k for k in cache if k[:2] == key[:2] and k[2:5] != key[2:5]]:
        del cache[old]
    cache[key] = value
    return value


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
