"""As-of joins: the newest known row at or before each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(requests: DataFrame, known: DataFrame, by: list[str], request_date: str, known_date: str,
               lookback: int) -> DataFrame:
    """``requests`` with the newest ``known_date`` among known rows of the same ``by`` values, at most ``lookback`` days back.

    Both tables are put into one order of dates, and each request takes the last known date before it, so the plan is the
    same for any ``lookback``.  The date is null where there is none; requests that occur twice stay so.
    """
    order = Window.partitionBy(*by).orderBy("_at", F.col("_asked").asc())
    both = requests.select(*by, F.col(request_date).alias("_at"), F.lit(True).alias("_asked"), F.lit(None).cast("date").alias("_known"))
    both = both.unionByName(known.select(*by, F.col(known_date).alias("_at"), F.lit(False).alias("_asked"),
                                         F.col(known_date).alias("_known")).distinct())
    last = both.withColumn("_last", F.last("_known", ignorenulls=True).over(order)).filter("_asked")
    near = F.datediff("_at", "_last") <= lookback
    return last.select(*by, F.col("_at").alias(request_date), F.when(near, F.col("_last")).alias(known_date))
