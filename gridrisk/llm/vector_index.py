"""Near-duplicate embeddings through an inverted multi-index.

Unit vectors are cut in half, and each half has its own codebook; the pairs of codes form a grid of cells.  Every
vector is stored in the cell of its nearest codes and looks for neighbours in the cells nearest to it, taken by
the sum of both distances.  How many cells are visited is measured on the sample that the codebooks are
fitted on: as many as find the target share of neighbours that lie just at the similarity limit.  All candidates
are then compared exactly, in double precision.

Equal vectors of a label are searched for once and count as often as they occur.  Each length of vectors has an
index of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.forest import Forest
from gridrisk.operators.components import connected_components
from gridrisk.session import materialize, ship_package

#: Vectors that the codebooks are fitted on, at most: those with the least hash of their id.
FIT_ROWS = 10_000
TARGET_RECALL = 0.99
#: Vectors for each cell that the size of the grid aims at, and codes of a half at most.
CELL_ROWS, MOST_CODES = 1000, 256
#: Stored vectors of one cell, and vectors that search it, compared at a time.
TASK_ROWS = 4000


class Index(NamedTuple):
    """Codebooks of both halves, and how many cells a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int


def _distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(1)[:, None] - 2 * rows @ codes.T + (codes * codes).sum(1)


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    codes = rows[rng.choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(12):
        nearest = _distances(rows, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, rows)
        count = np.bincount(nearest, minlength=len(codes))[:, None]
        codes = np.where(count > 0, sums / np.maximum(count, 1), codes)
    return codes


def fit_index(sample: np.ndarray, codes: int, threshold: float, recall: float = TARGET_RECALL) -> Index:
    """Fit codebooks to unit vectors and find how many cells reach ``recall`` at the similarity ``threshold``."""
    rng, half = np.random.default_rng(0), sample.shape[1] // 2
    index = Index(_codebook(sample[:, :half], codes, rng), _codebook(sample[:, half:], codes, rng), 1)
    rows = sample[:2000]
    away = rng.normal(size=rows.shape)
    away -= (away * rows).sum(1)[:, None] * rows
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    near = cells(threshold * rows + math.sqrt(1 - threshold**2) * away, index)[:, 0]
    a, b = _distances(rows[:, :half], index.first), _distances(rows[:, half:], index.second)
    every = np.arange(len(rows))
    own = a[every, near // len(index.second)] + b[every, near % len(index.second)]
    # How many cells are nearer, for a few vectors at a time: the grid may have very many cells.
    rank = np.concatenate([(a[k:k + 32, :, None] + b[k:k + 32, None] < own[k:k + 32, None, None]).sum((1, 2)) + 1
                           for k in range(0, len(rows), 32)])
    return index._replace(visits=int(np.quantile(rank, recall, method="higher")))


def cells(rows: np.ndarray, index: Index) -> np.ndarray:
    """The ``visits`` nearest cells of each vector, nearest first.

    With the codes of each half sorted by distance, all ``i * j`` pairs of at least the same ranks come before the pair
    of ranks ``i, j``: only pairs with ``i * j <= visits`` can be among the first.
    """
    half = index.first.shape[1]
    a, b = _distances(rows[:, :half], index.first), _distances(rows[:, half:], index.second)
    near_a, near_b = a.argsort(1, kind="stable"), b.argsort(1, kind="stable")
    i, j = np.divmod(np.arange(a.shape[1] * b.shape[1]), b.shape[1])
    i, j = (x[(i + 1) * (j + 1) <= index.visits] for x in (i, j))
    a, b = np.take_along_axis(a, near_a, 1), np.take_along_axis(b, near_b, 1)
    first = (a[:, i] + b[:, j]).argsort(1, kind="stable")[:, :index.visits]
    return np.take_along_axis(near_a, i[first], 1) * len(index.second) + np.take_along_axis(near_b, j[first], 1)


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", recall: float = TARGET_RECALL, task_rows: int = TASK_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors with equal labels and lengths and a cosine of at least ``threshold`` are linked.  ``component_id`` is the least id that
    links lead to, and ``kept`` marks the row that has it.  Rows without a label, and vectors that are null or zero, or hold null or
    non-finite values, are linked with nothing.
    Repeated rows are linked like other equal vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_col)
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sound = F.coalesce((size > 0) & (size < float("inf")) & F.col(label_col).isNotNull(), F.lit(False))  # a NaN is above infinity
    kind = dict(vectors.dtypes)[vector_col]
    # Vectors of one number differ in sign alone.
    direction = F.when(F.size(vector) == 1, F.transform(vector, F.signum).cast(kind)).otherwise(vector)
    rows = materialize(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"),
        F.when(sound, F.xxhash64(F.col(label_col), F.size(vector))).alias("label"), F.when(sound, direction).alias("vector")))
    usable = materialize(rows.filter(F.col("vector").isNotNull()).groupBy("label", "vector").agg(
        F.min("row").alias("row"), F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    indexes = {}
    for width, count in usable.groupBy(F.size("vector")).count().collect():
        sample = usable.filter(F.size("vector") == width).orderBy(F.xxhash64("vec_id"), "row").limit(FIT_ROWS)
        fitted = np.array(sample.select("vector").toPandas()["vector"].tolist(), np.float64)
        codes = min(MOST_CODES, math.ceil(math.sqrt(count / CELL_ROWS)))
        indexes[width] = fit_index(fitted / np.linalg.norm(fitted, axis=1)[:, None], codes, threshold, recall)

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column(3)).to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                some = batch.filter(pa.array(widths == width))
                found = pa.array(cells(_unit(some.column(3)), indexes[width]).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*some.columns, found], ["row", "label", "copies", "vector", "cells"])

    placed = materialize(usable.select("row", "label", "copies", "vector").mapInArrow(
        visited, f"row long, label long, copies long, vector {kind}, cells array<long>"))
    # A cell with many vectors is stored in parts, and what searches it comes in blocks: each part meets each block.
    sizes = placed.select("label", F.posexplode("cells").alias("rank", "cell")).groupBy("label", "cell").agg(
        F.ceil(F.count_if(F.col("rank") == 0) / task_rows).cast("int").alias("parts"),
        F.ceil(F.count("*") / task_rows).cast("int").alias("blocks")).filter("parts > 0")
    one = lambda n: F.pmod(F.xxhash64("row"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "cell", "row", "copies", "vector"]
    stored = placed.withColumn("cell", F.get("cells", F.lit(0))).select(*columns).join(sizes, ["label", "cell"]).select(
        *columns, one("parts").alias("part"), every("blocks").alias("block"), F.lit(True).alias("held"))
    searches = placed.withColumn("cell", F.explode("cells")).select(*columns).join(sizes, ["label", "cell"]).select(
        *columns, every("parts").alias("part"), one("blocks").alias("block"), F.lit(False).alias("held"))
    both = stored.unionAll(searches)

    def compared(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        row, held = task["row"].to_numpy(), task["held"].to_numpy(zero_copy_only=False)
        unit = _unit(task["vector"].combine_chunks())
        numbers, first, place = np.unique(row, return_index=True, return_inverse=True)
        forest, links, copies = Forest(len(numbers)), np.zeros(len(numbers)), task["copies"].to_numpy()[first]
        here, there = np.flatnonzero(held), np.flatnonzero(~held)
        for start in range(0, len(there), 512):
            some = there[start:start + 512]
            # Each pair is compared where the later row looks for the earlier, so it counts once.
            a, b = np.nonzero((unit[some] @ unit[here].T >= threshold) & (row[some][:, None] > row[here]))
            a, b = place[some[a]], place[here[b]]
            links += np.bincount(a, copies[b], len(links)) + np.bincount(b, copies[a], len(links))
            forest.link(a, b)
        found = np.flatnonzero(links)
        return pa.table({"row": numbers[found], "links": links[found].astype(np.int64), "root": numbers[forest.root[found]]})

    found = materialize(both.groupBy("label", "cell", "part", "block").applyInArrow(
        compared, "row long, links long, root long"))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    roots = connected_components(found.filter("row != root"), [], "row", "root").withColumnRenamed("node", "row")
    members = materialize(usable.join(links, "row", "left").join(roots, "row", "left").select(
        "label", "vector", "vec_id", F.coalesce("root", "row").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = members.groupBy("root").agg(F.min("vec_id").alias("component"))
    owned = members.join(component, "root").select("label", "vector", "links", "component")
    own = F.coalesce("component", "vec_id")
    return rows.join(owned, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        own.eqNullSafe(F.col("vec_id")).alias("kept"))
