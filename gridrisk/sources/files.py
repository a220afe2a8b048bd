"""File-format readers for inputs that arrive outside the landed tables.

* line-delimited GeoJSON boundary layers (states, counties, zip codes);
* the indicator sheet and the variable dictionary as CSV;
* a listing of a published archive folder (names, sizes, times; no bytes read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.sources.tables import VARIABLE_DICTIONARY, ZONE_INDICATORS

_RING = T.ArrayType(T.ArrayType(T.DoubleType()))
_POLYGON = T.ArrayType(_RING)
_MULTI = T.ArrayType(_POLYGON)


def geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per GeoJSON Feature line: properties (map of text), kind, parts.

    ``parts`` is the geometry as MultiPolygon coordinates (a Polygon becomes
    one part); other geometry types give null parts.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    kind = F.get_json_object("value", "$.geometry.type")
    coords = F.get_json_object("value", "$.geometry.coordinates")
    parts = (F.when(kind == "Polygon", F.array(F.from_json(coords, _POLYGON)))
             .when(kind == "MultiPolygon", F.from_json(coords, _MULTI)))
    props = F.from_json(F.get_json_object("value", "$.properties"), T.MapType(T.StringType(), T.StringType()))
    return lines.select(props.alias("properties"), kind.alias("kind"), parts.alias("parts"))


def geojson_vertices(features: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Vertices (keys, part, ring, point, lon, lat) of polygonal features.

    ``keys`` maps output column names to property names.
    """
    named = features.select(*[F.col("properties")[p].alias(k) for k, p in keys.items()], "parts")
    parts = named.select(*keys, F.posexplode("parts").alias("part", "rings"))
    rings = parts.select(*keys, "part", F.posexplode("rings").alias("ring", "pts"))
    pts = rings.select(*keys, "part", "ring", F.posexplode("pts").alias("point", "xy"))
    return pts.select(*keys, "part", "ring", "point",
                      F.col("xy")[0].alias("lon"), F.col("xy")[1].alias("lat")).filter(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat"))


def read_indicator_csv(spark: SparkSession, path: str) -> DataFrame:
    """The released indicator sheet from CSV, typed by the declared schema (columns in sheet order)."""
    return spark.read.csv(path, header=True, schema=ZONE_INDICATORS, enforceSchema=True)


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The variable dictionary from CSV: quoted fields may hold line breaks; blank lines are skipped."""
    df = spark.read.csv(path, header=True, schema=VARIABLE_DICTIONARY, multiLine=True, escape='"',
                        enforceSchema=True)
    return df.filter(F.col("variable_name").isNotNull() & (F.trim("variable_name") != ""))


def list_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive folder as key, size, last_modified (file contents are never read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    base = "file:" + os.path.abspath(folder) if "://" not in folder and not folder.startswith("file:") else folder
    key = F.regexp_replace(F.col("path"), "^" + _escape(base.rstrip("/")) + "/", "")
    return files.select(key.alias("key"), F.col("length").alias("size"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
