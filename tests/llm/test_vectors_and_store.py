"""Near vectors against all pairs; a token store's exact round trip; the corpus pipeline on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from gridrisk.llm import token_store, vector_index
from gridrisk.llm.tokens import Encoder, read_spec


def all_pairs(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    sound = [(i, np.array(v, float), y) for i, v, y in rows
             if v is not None and y is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, v, y in sound:
        for j, w, z in sound:
            if i != j and y == z and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = len(links[i]), min(seen)
    return out


@pytest.mark.parametrize("task_rows", [4000, 40])
def test_links_match_all_pairs(spark, task_rows, monkeypatch):
    monkeypatch.setattr(vector_index, "CELL_ROWS", 40)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(700):
        base = rows[rng.integers(len(rows))][1] if rows and rng.random() < 0.5 else rng.normal(size=16).tolist()
        rows.append((i, (np.array(base) + rng.normal(size=16) * 0.15).tolist(), int(rng.integers(3))))
    rows += [(1000 + i, v, y) for i, (v, y) in enumerate([
        (None, 1), ([0.0] * 16, 1), ([None] + [1.0] * 15, 1), ([float("nan")] * 16, 1), ([float("inf")] * 16, 1),
        (rows[0][1], None), (rows[0][1], rows[0][2]), (rows[0][1], rows[0][2])])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_index.near_vectors(vectors, task_rows=task_rows).collect()}
    want = all_pairs(rows, 0.93)
    assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert np.mean([got[i] == want[i] for i in want]) > 0.9
    assert all(got[1000 + i] == (0, 1000 + i) for i in range(6))


def test_tasks_stay_small_for_common_vectors(spark, monkeypatch):
    """Copies are compared once, and a crowded cell is searched in blocks."""
    rng, most = np.random.default_rng(4), 60
    crowd = (rng.normal(size=8) + rng.normal(size=(400, 8)) * 0.01).tolist()
    rows = [(i, v) for i, v in enumerate(crowd + [crowd[7]] * 600)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    unit = vector_index._unit

    def bounded(column):
        assert len(column) < 4 * most, "too many vectors in one task"
        return unit(column)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", most)
    try:
        monkeypatch.setattr(vector_index, "_unit", bounded)
        got = vector_index.near_vectors(vectors, task_rows=most).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 1000
    assert {(r.n_links, r.component_id) for r in got} == {(999, 0)}
    assert [r.vec_id for r in got if r.kept] == [0]


def test_every_length_is_linked(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(30)] + [(50, [1.0, 2.0, 3.0]), (51, [1.0, 2.0, 3.1]), (52, [3.0, -1.0, 0.0])]
    rows += [(60, [2.0]), (61, [0.5]), (62, [-3.0]), (63, [-1.0]), (64, [7.0]), (65, [0.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_index.near_vectors(vectors).collect()}
    assert [got[i] for i in (50, 51, 52)] == [(1, 50), (1, 50), (0, 52)]
    assert [got[i] for i in range(60, 66)] == [(2, 60), (2, 60), (1, 62), (1, 62), (2, 60), (0, 65)]


def test_empty_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_index.near_vectors(none).count() == 0


def test_tokens_return_from_the_store(spark, scratch, monkeypatch):
    rng = random.Random(1)
    texts = [None, ""] + [" ".join(rng.choices(["tree", "lake", "Über", "9", "unfold"], k=rng.randint(0, 80))) for _ in range(300)]
    ids = rng.sample(range(5000), len(texts))
    rows = [*zip(ids, texts, strict=True), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    own = Encoder(read_spec())
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 500)
    token_store.write_tokens(docs, f"{scratch}/store", read_spec())
    got = sorted(token_store.read_tokens(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    start = 0
    for r, (doc, text) in zip(got, sorted(rows, key=lambda x: -1 if x[0] is None else x[0]), strict=True):
        ids_of = own.encode(text) + b"\1\0\0\0"
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (doc, start, len(ids_of) // 4, ids_of)
        start += r.n_tokens
    one = token_store.read_tokens(spark, f"{scratch}/store", ids[7]).collect()
    assert [r for r in got if r.doc_id == ids[7]] == one
    token_store.write_tokens(docs.limit(0), f"{scratch}/none", read_spec())
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


def test_pipeline_keeps_one_of_each_group(spark, scratch):
    rng = random.Random(2)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    texts = [line() for _ in range(20)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], "en", "s0", 1) for i in range(5)] + [rows[3], (200, "too short", "en", "s0", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(range(20))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
    assert all(stage(spark, docs.limit(0), scratch).count() == 0 for _, stage in corpus_pipeline.STAGES)
