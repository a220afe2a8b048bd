"""WKB boundary decoding at the file boundary.

Boundaries arrive as WKB in either byte order.  A vectorised (Arrow) UDF
parses each geometry once into flat vertex arrays; everything after that
(projection, areas, boxes, overlay) is DataFrame column work.  Bad bytes
never fail a job: they are classified so they can be counted and kept out
of overlays.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.session import ship_package

DECODED = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("parts", T.IntegerType()),
    T.StructField("rings", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("part", T.ArrayType(T.IntegerType())),
    T.StructField("ring", T.ArrayType(T.IntegerType())),
    T.StructField("point", T.ArrayType(T.IntegerType())),
    T.StructField("x", T.ArrayType(T.DoubleType())),
    T.StructField("y", T.ArrayType(T.DoubleType())),
    T.StructField("all_x", T.ArrayType(T.DoubleType())),
    T.StructField("all_y", T.ArrayType(T.DoubleType())),
])

POLYGONAL = ("Polygon", "MultiPolygon")


class _Truncated(Exception):
    pass


def _header(buf: bytes, off: int) -> tuple[str, int, int, int]:
    if off + 5 > len(buf):
        raise _Truncated
    order = buf[off]
    if order not in (0, 1):
        raise _Truncated
    end = "<" if order == 1 else ">"
    (code,) = struct.unpack_from(end + "I", buf, off + 1)
    off += 5
    dims = 2
    if code & 0x20000000:  # EWKB SRID
        if off + 4 > len(buf):
            raise _Truncated
        off += 4
    if code & 0x80000000:
        dims += 1
    if code & 0x40000000:
        dims += 1
    code &= 0x0FFFFFFF
    if code >= 1000:
        dims = 2 + {1: 1, 2: 1, 3: 2}.get(code // 1000, 0)
        code %= 1000
    return end, code, dims, off


def _count(buf: bytes, off: int, end: str) -> tuple[int, int]:
    if off + 4 > len(buf):
        raise _Truncated
    return struct.unpack_from(end + "I", buf, off)[0], off + 4


def _coords(buf: bytes, off: int, end: str, n: int, dims: int) -> tuple[np.ndarray, int]:
    size = n * dims * 8
    if off + size > len(buf):
        raise _Truncated
    arr = np.frombuffer(buf, dtype=np.dtype(end + "f8"), count=n * dims, offset=off).reshape(n, dims)
    return arr[:, :2], off + size


def _polygon_body(buf, off, end, dims):
    nrings, off = _count(buf, off, end)
    rings = []
    for _ in range(nrings):
        npts, off = _count(buf, off, end)
        xy, off = _coords(buf, off, end, npts, dims)
        rings.append(xy)
    return rings, off


def _skip_geometry(buf: bytes, off: int, points: list | None = None) -> int:
    """Offset after one geometry of any type; its coordinates go to ``points``."""
    end, code, dims, off = _header(buf, off)
    if code == 1:
        xy, off = _coords(buf, off, end, 1, dims)
    elif code == 2:
        n, off = _count(buf, off, end)
        xy, off = _coords(buf, off, end, n, dims)
    elif code == 3:
        rings, off = _polygon_body(buf, off, end, dims)
        xy = np.vstack(rings) if rings else np.zeros((0, 2))
    elif code in (4, 5, 6, 7):
        n, off = _count(buf, off, end)
        for _ in range(n):
            off = _skip_geometry(buf, off, points)
        return off
    else:
        raise _Truncated
    if points is not None:
        points.append(xy)
    return off


def all_points(buf: bytes | None) -> np.ndarray | None:
    """Every coordinate of a completely decodable geometry of any type, else None."""
    if buf is None:
        return None
    buf = bytes(buf)
    points: list = []
    try:
        off = _skip_geometry(buf, 0, points)
    except (_Truncated, struct.error, ValueError):
        return None
    if off != len(buf):
        return None
    return np.vstack(points) if points else np.zeros((0, 2))


def parse_wkb(buf: bytes | None) -> tuple[str, list[list[np.ndarray]]]:
    """Classify WKB and return polygon parts as lists of (n, 2) rings.

    kind is ``Polygon``/``MultiPolygon`` only when the bytes decode
    completely and every ring is closed with at least four points;
    ``other`` for any other complete geometry; ``invalid`` for bytes that
    end early, carry trailing bytes or hold open rings; ``null`` for null.
    """
    if buf is None:
        return "null", []
    buf = bytes(buf)
    try:
        end, code, dims, off = _header(buf, 0)
        if code == 3:
            rings, off = _polygon_body(buf, off, end, dims)
            parts, kind = [rings], "Polygon"
        elif code == 6:
            n, off = _count(buf, off, end)
            parts = []
            for _ in range(n):
                pend, pcode, pdims, off = _header(buf, off)
                if pcode != 3:
                    raise _Truncated
                rings, off = _polygon_body(buf, off, pend, pdims)
                parts.append(rings)
            kind = "MultiPolygon"
        else:
            off = _skip_geometry(buf, 0)
            parts, kind = [], "other"
    except (_Truncated, struct.error, ValueError):
        return "invalid", []
    if off != len(buf):
        return "invalid", []
    for rings in parts:
        for ring in rings:
            if len(ring) < 4 or not np.array_equal(ring[0], ring[-1]):
                return "invalid", []
    return kind, parts


def _decode_one(buf):
    kind, parts = parse_wkb(buf)
    pts = all_points(buf) if kind == "other" else None
    if kind not in POLYGONAL:
        ax = None if pts is None else pts[:, 0].astype(np.float64)
        ay = None if pts is None else pts[:, 1].astype(np.float64)
        return (kind, None, None, None, None, None, None, None, None, ax, ay)
    pi, ri, qi, xs, ys = [], [], [], [], []
    nr = npt = 0
    for p, rings in enumerate(parts):
        for r, ring in enumerate(rings):
            n = len(ring)
            pi.append(np.full(n, p, np.int32))
            ri.append(np.full(n, r, np.int32))
            qi.append(np.arange(n, dtype=np.int32))
            xs.append(ring[:, 0])
            ys.append(ring[:, 1])
            nr += 1
            npt += n
    cat = (lambda a, t: np.concatenate(a).astype(t) if a else np.zeros(0, t))
    x, y = cat(xs, np.float64), cat(ys, np.float64)
    return (kind, len(parts), nr, npt, cat(pi, np.int32), cat(ri, np.int32), cat(qi, np.int32), x, y, x, y)


@F.pandas_udf(DECODED)
def _decode_wkb(geom: pd.Series) -> pd.DataFrame:
    rows = [_decode_one(g) for g in geom]
    return pd.DataFrame(rows, columns=[f.name for f in DECODED.fields])


def decode_wkb(geometry: Column, spark) -> Column:
    """Struct column: kind, parts, rings, points and flat vertex arrays."""
    ship_package(spark)
    return _decode_wkb(geometry)


def decoded(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """``df`` with a ``g`` struct holding its decoded geometry (geometry column dropped)."""
    return df.withColumn("g", decode_wkb(F.col(geometry), df.sparkSession)).drop(geometry)


def all_vertices(df: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """keys, lon, lat of every finite point of any completely decodable geometry (points included)."""
    d = decoded(df.select(*keys, geometry), geometry)
    v = d.select(*keys, F.inline(F.arrays_zip(F.col("g.all_x").alias("lon"), F.col("g.all_y").alias("lat"))))
    finite = ~F.isnan("lon") & ~F.isnan("lat") & (F.abs("lon") != F.lit(float("inf"))) & (
        F.abs("lat") != F.lit(float("inf")))
    return v.filter(finite)


def vertices(df: DataFrame, keys: list[str], geometry: str = "geometry", seen: Observation | None = None) -> DataFrame:
    """One row per stored vertex of polygonal geometry: keys, part, ring, point, lon, lat.

    Null, malformed and non-polygon geometry yields no rows; points with
    non-finite coordinates are skipped.  ``seen`` gets the number of ``rows`` and of ``rejected`` ones while a job runs.
    """
    # Only polygonal kinds carry vertex arrays, so others yield no rows; not
    # filtering on the kind keeps the decoder to one evaluation per row.
    d = decoded(df.select(*keys, geometry), geometry)
    if seen is not None:
        polygonal = F.coalesce(F.col("g.kind").isin("Polygon", "MultiPolygon"), F.lit(False))
        d = d.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(~polygonal).alias("rejected"))
    v = d.select(*keys, F.inline_outer(F.arrays_zip("g.part", "g.ring", "g.point", "g.x", "g.y")))
    v = v.filter(F.col("x").isNotNull())
    v = v.select(*keys, "part", "ring", "point", F.col("x").alias("lon"), F.col("y").alias("lat"))
    finite = ~F.isnan("lon") & ~F.isnan("lat") & (F.abs("lon") != F.lit(float("inf"))) & (
        F.abs("lat") != F.lit(float("inf")))
    return v.filter(finite)
