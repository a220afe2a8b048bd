"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The model is trained online by FTRL-proximal: every feature has its own learning rate, and features without
enough evidence keep the weight zero.  The few weights that remain are sent to all tasks, which score whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.session import ship_package

#: Features are numbered by the high bits of their hash.
FEATURE_BITS = 22
#: Labelled documents of each class that the model is fitted on, at most: those with the least hash of their id.
FIT_ROWS = 6000
#: Documents learned from, counting repeated passes; at least four passes are made.
FIT_STEPS = 40_000
#: Labelled documents that must hold a feature before it is learned.
LEAST_ROWS = 3
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 5.0, 0.1
#: A-Z lower-cased, other ASCII signs than letters and digits blanked; bytes of other scripts stay.
WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def features(text: str | None) -> np.ndarray:
    """Numbers, with repeats, of the words, neighbours and pairs around one word that a text holds."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORDS).split()
    h = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    around = h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + (h[2:] ^ np.uint64(0x165667B19E3779F9))
    return (np.concatenate([h, pairs, around]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def chance(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -35, 35))))


def fit_ftrl(rows: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Features (sorted, the first is -1 for the intercept) and weights other than zero, learned row by row."""
    held, count = np.unique(np.concatenate([np.unique(x) for x in rows] or [np.zeros(0, np.int32)]), return_counts=True)
    held = held[count >= LEAST_ROWS]
    place = np.zeros(1 << FEATURE_BITS, np.int32)
    place[held] = np.arange(1, len(held) + 1)
    known = [np.r_[0, found[found > 0]] for found in (place[np.unique(x)] for x in rows)]
    z, n, l1 = np.zeros(len(held) + 1), np.zeros(len(held) + 1), np.r_[0, np.full(len(held), L1)]

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1[at], 0,
                        (np.sign(z[at]) * l1[at] - z[at]) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2))

    for _ in range(max(4, FIT_STEPS // max(1, len(rows)))):
        for at, label in zip(known, labels, strict=True):
            w = weights(at)
            error = chance(w.sum()) - label
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
            n[at] = grown
    w = weights(slice(None))
    w[0] = w[0] if rows else -1.0
    used = np.flatnonzero((w != 0) | (np.arange(len(w)) == 0))
    return np.r_[-1, held][used], w[used]


def fit(labelled: DataFrame, docs: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        fit_rows: int = FIT_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Learn from at most ``fit_rows`` documents of each class; null labels and ids are left out.

    Where that changes the classes' shares, the intercept is moved back by the log ratio of true to learned odds, so that a text
    scores alike however many labels there are.
    """
    ship_package(docs.sparkSession)
    known = labelled.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).dropna()
    chosen = [known.filter(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(fit_rows) for k in (0, 1)]
    rows = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("_text")).join(
        F.broadcast(chosen[0].unionAll(chosen[1])), F.col("_doc") == F.col("_id")).select("_id", "_label", "_text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(x.as_py())).tobytes() for x in batch.column(2)]
            keys = pa.array([xxhash.xxh64_intdigest(str(x)) >> 1 for x in batch.column(0)], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, batch.column(1), pa.array(found, pa.binary())], ["key", "label", "found"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((k, y, x) for b in batches for k, y, x in zip(*(c.to_pylist() for c in b.columns), strict=True))
        feature, weight = fit_ftrl([np.frombuffer(x, np.int32) for *_, x in rows], [y for _, y, _ in rows])
        yield pa.RecordBatch.from_arrays([pa.array(feature, pa.int32()), pa.array(weight, pa.float64())], ["feature", "weight"])

    small = rows.mapInArrow(hashed, "key long, label int, found binary").repartition(1)
    model = small.mapInArrow(learn, "feature int, weight double").toPandas()  # at most 2**FEATURE_BITS rows
    weight = model["weight"].to_numpy(copy=True)
    plain, toxic = known.agg(F.count_if(F.col("_label") == 0), F.count_if(F.col("_label") == 1)).first()
    if plain and toxic:
        weight[0] += math.log(toxic / plain) - math.log(min(toxic, fit_rows) / min(plain, fit_rows))
    return model["feature"].to_numpy(), weight


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the chance, from 0 to 1, that the whole text is labelled 1.

    Null and empty texts get the score of a text without features.  Repeated rows and null ids are
    scored like others.
    """
    ship_package(docs.sparkSession)
    feature, weight = model[0][1:], model[1][1:]
    start = float(model[1][0])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << FEATURE_BITS, bool)
        known[feature] = True
        for batch in batches:
            found = (features(x.as_py()) for x in batch.column(1))
            hits = (np.unique(x[known[x]]) for x in found)
            values = [chance(start + weight[np.searchsorted(feature, x)].sum()) for x in hits]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], ["doc_id", "score"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(scored, "doc_id long, score double")
