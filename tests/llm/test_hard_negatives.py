"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridrisk.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows: list[tuple], anchor, positives: int = 5, negatives: int = 3) -> set[tuple]:
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (v, label) in whole.items():
        if not anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in whole.items()
                        if i != a and len(w) == len(v))
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            fits = [x for x in scores if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:negatives]
            out |= {(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(fits)}
    return out


def made_up_rows(rng: np.random.Generator, n: int, width: int, clusters: int) -> list[tuple]:
    centres = rng.normal(size=(clusters, width))
    vectors = centres[rng.integers(0, clusters, n)] + 0.3 * rng.normal(size=(n, width))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, v.tolist(), int(rng.integers(0, 4)), None) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block_rows", [70, 50_000])
def test_equals_plain_search(spark, block_rows):
    rng = np.random.default_rng(2)
    rows = made_up_rows(rng, 400, 24, 6)
    rows += [(1000 + i, rows[8][1], i % 3, None) for i in range(30)]  # ties
    rows += [(2000, None, 1, None), (2001, [], 1, None), (2002, [float("nan")] * 24, 1, None), (2003, [None] + [0.1] * 23, 1, None),
             (2004, [0.0] * 24, 1, None), (2005, [0.0] * 24, 2, None), (2006, [0.5] * 24, None, None), (None, [0.5] * 24, 1, None),
             (2010, [1.0, 2.0], 1, None), (2011, [1.0, 2.0], 1, None), (2012, [1.0, 1.0], 3, None),
             (2013, [float("inf")] + [0.1] * 23, 2, None), (2020, [-0.2] * 24, 9, None)]
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    got = hn.hard_negatives(docs, F.col("vec_id") % 4 == 0, block_rows=block_rows).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain(rows, lambda i: i % 4 == 0)


def test_bounds_hold_and_close_in():
    rng = np.random.default_rng(3)
    a, b = (np.floor(256 * rng.normal(size=(40, 30))) for _ in range(2))
    gaps = []
    for n in (1, 4, 16, 30):
        (mean, away), (other_mean, other_away) = hn.summaries(a, n), hn.summaries(b, n)
        centre, spread = mean @ other_mean.T, away @ other_away.T
        assert (np.abs(a @ b.T - centre) <= spread + 0.5).all()
        gaps.append(spread.mean())
    assert gaps == sorted(gaps, reverse=True) and gaps[-1] < 0.5


def test_filter_drops_far_rows():
    rows = np.repeat(np.eye(16) * 256, 20, axis=0)
    about = lambda v: [hn.summaries(v, n) for n in hn.SEGMENTS]
    left = hn.within_reach(about(rows[:1]), about(rows), np.array([256 * 250.0]), np.array([np.inf]))
    assert left.tolist() == list(range(20))


def test_empty_table_and_no_anchor(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    docs = spark.createDataFrame([(1, [1.0], 1, None), (2, [1.0], 2, None)], SCHEMA)
    assert hn.hard_negatives(docs, F.lit(False)).collect() == []
