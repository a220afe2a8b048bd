"""Hard negatives: rows of other labels that come close to an anchor, but not as close as its positives.

All rows are compared with the anchors in blocks, each task one block of rows with one of anchors.  Within a
task, every vector is described by the mean and deviation of its segments.  For two vectors, the products of the
means plus or minus those of the deviations bound their score.  Rows whose bounds cannot reach what is
looked for are dropped, first by one segment, then by shorter ones; what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.session import materialize, ship_package

#: Rows and anchors compared by one task.
BLOCK_ROWS, BLOCK_ANCHORS = 50_000, 16_000
#: Anchors compared at a time within a task, and segments of each step of the filter.
ANCHORS_AT_ONCE, SEGMENTS = 64, (1, 4, 16)


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled mean and deviation of each segment: their products are shares of an inner product and its bounds."""
    cuts = np.unique(np.arange(segments) * vectors.shape[1] // segments)
    sizes = np.diff(np.r_[cuts, vectors.shape[1]])
    mean = np.add.reduceat(vectors, cuts, axis=1) / sizes
    away = np.add.reduceat((vectors - np.repeat(mean, sizes, axis=1)) ** 2, cuts, axis=1)
    return mean * np.sqrt(sizes), np.sqrt(away)


def within_reach(anchors: list, rows: list, low: np.ndarray, high: np.ndarray, most: int | None = None,
                 allowed: np.ndarray | None = None) -> np.ndarray:
    """Rows whose score with some anchor may lie from ``low`` to ``high``, by summaries from coarse to fine.

    With ``most``, only the ``most`` best scores of each anchor among the rows ``allowed`` count, so ``low`` rises to what
    these reach for certain.
    """
    left = np.arange(len(rows[0][0]))
    for (mean, away), (row_mean, row_away) in zip(anchors, rows, strict=True):
        centre, spread = mean @ row_mean[left].T, away @ row_away[left].T
        if most and len(left) > most:
            sure = np.where(allowed[:, left], centre - spread, -np.inf)
            low = np.maximum(low, np.partition(sure, -most, axis=1)[:, -most])
        # Scores are whole numbers: half of one is more than any rounding.
        near = (centre + spread + 0.5 >= low[:, None]) & (centre - spread - 0.5 <= high[:, None])
        left = left[near.any(0)]
    return left


def best(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and row of the ``most`` highest finite scores of each anchor; ties go to earlier rows."""
    least = np.partition(scores, -most, axis=1)[:, -most] if scores.shape[1] > most else np.full(len(scores), -np.inf)
    anchor, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((row, -scores[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[rank < most], row[rank < most]


def _numbers(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = column.combine_chunks()
    return np.floor(scale * flat.flatten().to_numpy().astype(np.float64)).reshape(len(flat), -1)


def _chunks(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple]:
    """Both tables' ids, labels, whole-number vectors and summaries, for some anchors at a time."""
    rows = rows.sort_by("vec_id")
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _numbers(rows["vector"], scale)
    described = [summaries(vectors, n) for n in SEGMENTS]
    anchors = anchors.sort_by("label")
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.slice(start, ANCHORS_AT_ONCE)
        own = _numbers(some["vector"], scale)
        yield some, own, [summaries(own, n) for n in SEGMENTS], ids, labels, vectors, described


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchors`` marks.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each, the ``negatives`` best rows of other labels follow whose score is
    ``low`` to ``high`` percent of the positive's.  Equal scores go by the smaller id.

    Rows without an id or a label, and vectors that are null or empty or hold null or non-finite values, take no part.  Of rows
    with one id, the one with the least label and vector does.  Only vectors of one length are compared.
    Scores are exact below 2**53.  Anchors without a positive or a negative give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_col)
    sound = F.size(vector) > 0
    sound &= F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))  # a NaN is above infinity
    used = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
    one = used.withColumn("_anchor", anchors).groupBy(F.col(id_col).alias("vec_id")).agg(
        F.min(F.struct(F.col(label_col).alias("label"), vector.alias("vector"), F.col("_anchor").alias("anchor"))).alias("r"))
    rows = materialize(one.select("vec_id", F.xxhash64("r.label").alias("label"), F.size("r.vector").alias("width"), "r.vector", "r.anchor"))
    count, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, parts = -(-count // block_rows), -(-asked // BLOCK_ANCHORS)
    if not asked:
        blocks = parts = 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    task = ["width", "block", "part"]
    dealt = rows.select("vec_id", "label", "width", "vector", deal(blocks).alias("block"), every(parts).alias("part"))
    own = rows.filter("anchor").select("vec_id", "label", "width", "vector", deal(parts).alias("part"))
    asking = own.withColumn("block", every(blocks))

    def nearest(some: pa.Table, all_rows: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(all_rows):
            for anchor, own, about, ids, labels, whole, described in _chunks(some, all_rows, scale):
                same = (anchor["label"].to_numpy()[:, None] == labels) & (anchor["vec_id"].to_numpy()[:, None] != ids)
                free = np.full(len(anchor), np.inf)
                left = within_reach(about, described, -free, free, positives, same)
                scores = np.where(same[:, left], own @ whole[left].T, -np.inf)
                a, r = best(scores, positives)
                found.append((anchor["vec_id"].to_numpy()[a], ids[left[r]], scores[a, r].astype(np.int64)))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    first = dealt.groupBy(*task).cogroup(asking.groupBy(*task)).applyInArrow(
        lambda all_rows, some: nearest(some, all_rows), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = first.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("chosen"))
    asking = materialize(own.join(chosen, "vec_id").select(
        *own.columns, F.col("chosen.positive_id").alias("positive_ids"), F.col("chosen.positive_score").alias("positive_scores")))
    asking = asking.withColumn("block", every(blocks))

    def between(some: pa.Table, all_rows: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(all_rows):
            for anchor, own, about, ids, labels, whole, described in _chunks(some, all_rows, scale):
                own_ids, of = anchor["positive_ids"].to_pylist(), anchor["positive_scores"].to_pylist()
                # Without a positive of its own a place asks for nothing: no score is from 1 to 0 percent of it.
                score = np.array([x + [-1] * (positives - len(x)) for x in of], np.float64)
                least, most = np.where(score < 0, np.inf, low * score / 100), np.where(score < 0, -np.inf, high * score / 100)
                left = within_reach(about, described, least.min(1), most.max(1))
                scores = np.where(anchor["label"].to_numpy()[:, None] != labels[left], own @ whole[left].T, np.nan)
                for k in range(positives):
                    top = score[:, k, None]
                    fits = (top >= 0) & (low * top <= 100 * scores) & (100 * scores <= high * top)
                    a, r = best(np.where(fits, scores, -np.inf), negatives)
                    found.append((anchor["vec_id"].to_numpy()[a], np.array([own_ids[i][k] for i in a], np.int64), ids[left[r]],
                                  score[a, k].astype(np.int64), scores[a, r].astype(np.int64)))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    second = dealt.groupBy(*task).cogroup(asking.groupBy(*task)).applyInArrow(
        lambda all_rows, some: between(some, all_rows),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return second.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*parts, strict=True) if parts else [[np.empty(0, np.int64)]] * len(names)
    return pa.table({name: pa.array(np.concatenate(c), pa.int64()) for name, c in zip(names, columns, strict=True)})
