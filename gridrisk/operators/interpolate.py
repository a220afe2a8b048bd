"""Areal interpolation: carry zone attributes onto raster regions.

Numeric attributes become area-weighted means over a region's overlaps;
other attributes take the value of the single largest overlap (not the
most frequent value).  Everything is one grouped aggregation with partial
(map-side) aggregation, so a giant region is summed in pieces rather than
held in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _present(c: Column, dtype: T.DataType) -> Column:
    """A value that counts: not null and, for floating columns, not NaN."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _zero_missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))
    return F.coalesce(c.cast("double"), F.lit(0.0))


def weighted_mean_aggs(df: DataFrame, cols: list[str], area: str = "area",
                       renormalize: bool = False, prefix: str = "weighted_") -> list[Column]:
    """Aggregations ``weighted_X = sum(X * area) / sum(area)``.

    Missing (null or NaN) values add 0.  With ``renormalize`` the
    denominator counts only the area whose value is present, and the
    result is null when none is.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    a = F.col(area)
    out = []
    for c in cols:
        x = F.col(c)
        num = F.sum(_zero_missing(x, types[c]) * a)
        if renormalize:
            den = F.sum(F.when(_present(x, types[c]), a))
            out.append(F.try_divide(num, den).alias(prefix + c))
        else:
            out.append((num / F.sum(a)).alias(prefix + c))
    return out


def dominant_value_agg(cols: list[str], order: list[Column], alias: str = "dominant") -> Column:
    """Struct of ``cols`` from the row that sorts first by ``order``.

    ``order`` typically is ``[-round(area), zone_id, ...]``: the largest
    overlap, ties to the least zone code.
    """
    return F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias(alias)


def numeric_columns(df: DataFrame, exclude: set[str] = frozenset()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: set[str] = frozenset()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]
