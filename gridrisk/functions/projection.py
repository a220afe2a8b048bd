"""Map projections as Spark column expressions, and on arrays for tasks that project many points.

Supported: EPSG:4326/4269 lon/lat (degrees), EPSG:3857 spherical Web
Mercator and EPSG:5070 CONUS Albers equal-area conic (GRS80, standard
parallels 29.5 and 45.5 N, origin 23 N 96 W, no false offsets).  Formulas
follow Snyder, "Map Projections: A Working Manual" (USGS, 1987).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator sphere radius (m).
MERCATOR_R = 6378137.0

# GRS80 ellipsoid and the EPSG:5070 parameters.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
ALBERS_LAT1, ALBERS_LAT2, ALBERS_LAT0, ALBERS_LON0 = 29.5, 45.5, 23.0, -96.0

_E2 = 2 * GRS80_F - GRS80_F**2
_E = math.sqrt(_E2)


def _q(phi: float) -> float:
    s = math.sin(phi)
    return (1 - _E2) * (s / (1 - _E2 * s * s) - (1 / (2 * _E)) * math.log((1 - _E * s) / (1 + _E * s)))


def _m(phi: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - _E2 * s * s)


_P1, _P2, _P0 = (math.radians(v) for v in (ALBERS_LAT1, ALBERS_LAT2, ALBERS_LAT0))
_N = (_m(_P1) ** 2 - _m(_P2) ** 2) / (_q(_P2) - _q(_P1))
_C = _m(_P1) ** 2 + _N * _q(_P1)
_RHO0 = GRS80_A * math.sqrt(_C - _N * _q(_P0)) / _N
_QP = _q(math.pi / 2)
# Series coefficients from authalic latitude back to geodetic latitude.
_B2 = _E2 / 3 + 31 * _E2**2 / 180 + 517 * _E2**3 / 5040
_B4 = 23 * _E2**2 / 360 + 251 * _E2**3 / 3780
_B6 = 761 * _E2**3 / 45360


def mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    lon = F.degrees(x / F.lit(MERCATOR_R))
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(MERCATOR_R))) - F.lit(math.pi / 2))
    return lon, lat


def lonlat_to_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    x = F.radians(lon) * F.lit(MERCATOR_R)
    y = F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / F.lit(2.0))) * F.lit(MERCATOR_R)
    return x, y


def lonlat_to_albers(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Forward EPSG:5070."""
    s = F.sin(F.radians(lat))
    e = F.lit(_E)
    q = F.lit(1 - _E2) * (
        s / (F.lit(1.0) - F.lit(_E2) * s * s)
        - F.lit(1 / (2 * _E)) * F.log((F.lit(1.0) - e * s) / (F.lit(1.0) + e * s))
    )
    rho = F.lit(GRS80_A) * F.sqrt(F.lit(_C) - F.lit(_N) * q) / F.lit(_N)
    theta = F.lit(_N) * F.radians(lon - F.lit(ALBERS_LON0))
    return rho * F.sin(theta), F.lit(_RHO0) - rho * F.cos(theta)


def albers_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Inverse EPSG:5070 via the authalic-latitude series."""
    dy = F.lit(_RHO0) - y
    rho = F.sqrt(x * x + dy * dy)
    theta = F.atan2(x, dy)
    q = (F.lit(_C) - rho * rho * F.lit(_N * _N / GRS80_A**2)) / F.lit(_N)
    beta = F.asin(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), q / F.lit(_QP))))
    phi = (
        beta
        + F.lit(_B2) * F.sin(F.lit(2.0) * beta)
        + F.lit(_B4) * F.sin(F.lit(4.0) * beta)
        + F.lit(_B6) * F.sin(F.lit(6.0) * beta)
    )
    return F.lit(ALBERS_LON0) + F.degrees(theta / F.lit(_N)), F.degrees(phi)


def albers_point(lon: float, lat: float) -> tuple[float, float]:
    """Forward EPSG:5070 for one point, in plain Python (for tests and checks)."""
    q = _q(math.radians(lat))
    rho = GRS80_A * math.sqrt(_C - _N * q) / _N
    theta = _N * math.radians(lon - ALBERS_LON0)
    return rho * math.sin(theta), _RHO0 - rho * math.cos(theta)


def mercator_to_albers_points(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EPSG:3857 to EPSG:5070."""
    s = np.tanh(y / MERCATOR_R)  # the sine of the latitude
    q = (1 - _E2) * (s / (1 - _E2 * s * s) - np.log((1 - _E * s) / (1 + _E * s)) / (2 * _E))
    rho = GRS80_A * np.sqrt(_C - _N * q) / _N
    theta = _N * (x / MERCATOR_R - math.radians(ALBERS_LON0))
    return rho * np.sin(theta), _RHO0 - rho * np.cos(theta)


def albers_to_mercator_points(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EPSG:5070 to EPSG:3857."""
    dy = _RHO0 - y
    q = (_C - (x * x + dy * dy) * (_N / GRS80_A) ** 2) / _N
    beta = np.arcsin(np.clip(q / _QP, -1.0, 1.0))
    phi = beta + _B2 * np.sin(2 * beta) + _B4 * np.sin(4 * beta) + _B6 * np.sin(6 * beta)
    lon = math.radians(ALBERS_LON0) + np.arctan2(x, dy) / _N
    return MERCATOR_R * lon, MERCATOR_R * np.log(np.tan(math.pi / 4 + phi / 2))


# Spatial reference ids understood by the jobs; 4269 (NAD83) is read as 4326.
LONLAT_SRIDS = (4326, 4269)
MERCATOR_SRID = 3857
ALBERS_SRID = 5070


def to_lonlat(x: Column, y: Column, srid: Column) -> tuple[Column, Column]:
    """Bring coordinates of any supported SRID to lon/lat; an unknown SRID is an error."""
    mlon, mlat = mercator_to_lonlat(x, y)
    alon, alat = albers_to_lonlat(x, y)
    err = F.raise_error(F.concat(F.lit("unsupported SRID: "), srid.cast("string")))
    lon = (F.when(srid.isin(*LONLAT_SRIDS), x).when(srid == MERCATOR_SRID, mlon)
           .when(srid == ALBERS_SRID, alon).otherwise(err.cast("double")))
    lat = (F.when(srid.isin(*LONLAT_SRIDS), y).when(srid == MERCATOR_SRID, mlat)
           .when(srid == ALBERS_SRID, alat).otherwise(err.cast("double")))
    return lon, lat
