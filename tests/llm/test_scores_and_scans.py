"""Toxicity on held-out rows, licence scans against plain search.  Insults and notices are made up for the test."""

from __future__ import annotations

import random
import re

from gridrisk.llm import toxicity
from gridrisk.llm.license_scan import PHRASES, license_scan, scan


def made_up_documents(n: int) -> list[tuple[int, str, int]]:
    rng = random.Random(1)
    plain, rude = [f"word{i}" for i in range(400)], ["numbskull", "Dimwit!", "blockhead,"]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(5, 150))
        label = int(i % 4 == 0)
        for _ in range(3 * label):
            words.insert(rng.randint(0, len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), label))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up_documents(600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, None), (900, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(901, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(labels, docs)
    assert len(model[0]) < 2000
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = [(got[i] >= 0.5) == bool(y) for i, _, y in rows[400:]]
    assert sum(right) >= 0.97 * len(right)
    assert got[None] == got[900] < 0.5
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_scores_keep_the_share_of_labels(spark):
    """With few rows learned of many plain ones, an ordinary text still scores low."""
    rows = made_up_documents(800)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    whole, part = (toxicity.score(docs, toxicity.fit(labels, docs, fit_rows=n)).collect() for n in (6000, 150))
    mean = lambda scored: sum(r.score for r in scored) / len(scored)
    assert abs(mean(whole) - 0.25) < 0.06 and abs(mean(part) - mean(whole)) < 0.06


def test_a_model_without_labels_scores_low(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = toxicity.fit(spark.createDataFrame([], "doc_id long, toxic int"), docs)
    assert 0 < toxicity.score(docs, model).first().score < 0.5


def test_phrases_stand_where_plain_search_finds_them():
    rng = random.Random(2)
    signs = ["Under", "the", "MIT", "license", "apache", "License,", "version", "2.0", "cc", "BY-NC", "ünder", "\n", "2"]
    for _ in range(400):
        text = " ".join(rng.choices(signs, k=rng.randint(0, 60)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                      if words[i:i + len(phrase.split())] == phrase.decode().split())
        assert scan(text)[:2] == (len(words), want)


def test_detections_resolve_overlaps(spark):
    texts = ["Licensed under the Apache License, Version 2.0 (the \"License\")", "GNU Lesser General Public License v2.1 or later",
             "CC BY-NC-SA 4.0, see the MIT licence", "Permission is hereby granted, free of charge, to any person obtaining a "
             "copy of this software and associated documentation files", "a license to smile", None, "",
             "the license " * 30_000, "Licensed under the MIT license", "Licensed under the Harbour Town licence",
             "All rights reserved by the hotel"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [d.label for d in r.detections] for r in license_scan(docs).collect()}
    assert got == {0: ["apache-2"], 1: ["lgpl-2.1"], 2: ["cc-by-nc-sa", "mit"], 3: ["mit"], 4: [], 5: [], 6: [],
                   7: [], 8: ["mit"], 9: ["other"], 10: []}
    assert license_scan(docs.limit(0)).count() == 0
