"""Running totals within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups are cut into 2**12 ranges of the order hash.
RANGE_BITS = 12


def running_totals(rows: DataFrame, group: str, order: list[str], value: Column, before: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that precede a row in its group.

    Rows of a group are taken in the order of a hash of the ``order`` columns
    (ties by the columns themselves).  The hash range is cut into equal parts,
    each part is summed, and only the short list of sums is accumulated per
    group; the rows themselves are accumulated within their part.  ``rows`` is
    read twice, so pass a written table.  A null group is a group of its own.
    """
    keyed = rows.withColumns({"_h": F.xxhash64(*order), "_v": value.cast("long")})
    keyed = keyed.withColumn("_part", F.shiftrightunsigned("_h", 64 - RANGE_BITS))
    sums = keyed.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p")).agg(F.sum("_v").alias("_s"))
    earlier = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_g", "_p", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy("_h", *order).rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_within", F.coalesce(F.sum("_v").over(within), F.lit(0)))
    joined = placed.join(sums, placed[group].eqNullSafe(sums["_g"]) & (placed["_part"] == sums["_p"]))
    return joined.select(*rows.columns, (F.col("_start") + F.col("_within")).alias(before))
