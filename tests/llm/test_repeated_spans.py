"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from gridrisk.llm import repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string"


def plain(rows: list[tuple], width: int) -> dict[tuple, tuple[int, int, str]]:
    """Words, removed words and text left of each row, by comparing every window with all documents."""
    held = defaultdict(set)
    cut = {(i, t): WORD.findall(t or "") for i, t, *_ in rows}
    for (i, _), words in cut.items():
        if i is not None:
            for k in range(len(words) - width + 1):
                held[tuple(words[k:k + width])].add(i)
    out = {}
    for (i, t), words in cut.items():
        gone = set()
        for k in range(len(words) - width + 1):
            if i is not None and min(held[tuple(words[k:k + width])]) < i:
                gone |= set(range(k, k + width))
        out[i, t] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def made_up_texts(rng: random.Random, n: int) -> list[str]:
    """Texts made up for the test from a few words, so that windows repeat, branch and overlap."""
    passages = [[rng.choice("abcdefghij") for _ in range(rng.randint(3, 40))] for _ in range(6)]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            words += p[rng.randint(0, 3):] if rng.random() < 0.6 else [rng.choice("ABCDEFGH") for _ in range(rng.randint(1, 20))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


@pytest.mark.parametrize("width", [1, 3, 6, 13])
@pytest.mark.parametrize("words_at_once", [40, 1 << 20])
def test_equals_plain_search(spark, width, words_at_once):
    rng = random.Random(width)
    texts = made_up_texts(rng, 120)
    rows = [(i, t, None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [(500, None, None), (501, "", None), (502, "\xa0é ß", None), (7, texts[7], None), (9, "a b c d e f g h", None),
             (None, texts[3], None), (None, None, None)]
    expected = plain(rows, width)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = repeated_spans.without_repeats(docs, width, words_at_once=words_at_once).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in got) == sorted(
        (i is None, i or 0, *expected[i, t]) for i, t, _ in rows)


def test_spans_stand_in_their_source(spark):
    rng = random.Random(1)
    texts = made_up_texts(rng, 80)
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    spans = repeated_spans.repeated_spans(docs, 6).collect()
    assert spans
    for s in spans:
        own, source = texts[s.doc_id].split(), texts[s.source_id].split()
        assert s.source_id < s.doc_id and s.n_words >= 6
        assert own[s.start:s.start + s.n_words] == source[s.source_start:s.source_start + s.n_words]


def test_one_long_copy_is_one_span(spark):
    words = [f"w{i}" for i in range(30_000)]
    docs = spark.createDataFrame([(1, " ".join(words), None), (2, " ".join(["x", *words[100:29_000], "y"]), None)], SCHEMA)
    spans = repeated_spans.repeated_spans(docs.repartition(2, "doc_id")).collect()
    assert [(s.doc_id, s.start, s.n_words, s.source_id, s.source_start) for s in spans] == [(2, 1, 28_900, 1, 100)]


def test_empty_table(spark):
    assert repeated_spans.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_edges_kept_between_batches():
    """An edge meets its first document in an earlier batch of the same task, however many batches lie between."""
    import pyarrow as pa

    names = ["deal", "doc_id", "text_hash", "start", "edges", "source_id", "source_start", "hashes"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
    row = lambda deal, doc, start, *edges: [deal, doc, doc, start, len(edges), None, None, np.array(edges, np.uint64).tobytes()]
    rows = [row(1, 1, 5, 10, 11), row(1, 2, 0, 12), row(1, 3, 7, 10, 11, 13), row(2, 1, 0, 14), row(2, 4, 2, 12, 14)]
    batches = [pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(r, kinds, strict=True)], names) for r in rows]
    found = [tuple(r.values()) for b in repeated_spans._compared(iter(batches)) for r in b.to_pylist()]
    assert found == [(3, 3, 7, 2, 1, 5), (4, 4, 3, 1, 1, 0)]
