"""Stable shards by weighted rendezvous hashing.

Every shard draws a number from the hash of a record's key and its own; the record goes to the
shard with the best draw, scaled by the shard's weight.  Draws of other shards don't change when one is added
or removed, so a record moves only into a new shard or out of a removed one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.running import running_totals
from gridrisk.session import materialize


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that ``key`` belongs to; a null key has a shard like any other."""
    if not weights or min(weights) <= 0 or not all(map(math.isfinite, weights)):
        raise ValueError("weights must be positive numbers, one for each shard")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11) + 0.5) / 2.0**53
        return F.struct((-F.log(uniform) / weight).alias("cost"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[draw(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the record's place in its shard (from 0, without gaps).

    The shard depends on the key and the weights alone, so rows with equal or null keys share a shard.
    Columns named ``shard`` and ``slot`` are replaced.  An empty table stays empty.
    """
    placed = materialize(rows.drop("slot").withColumn("shard", shard_of(F.col(key), weights)))
    return running_totals(placed, "shard", [key], F.lit(1), "slot")


def write_shards(rows: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write ``rows`` to ``path``, one folder ``shard=N`` for each shard, at once and without ordering them."""
    placed = rows.withColumn("shard", shard_of(F.col(key), weights))
    placed.write.partitionBy("shard").parquet(path)
