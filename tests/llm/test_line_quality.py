"""Text statistics and line frequency against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from gridrisk.llm import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(inside))


def test_statistics_match_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a", "a a a", "a a a a", "a b c a b c", "é ß ##|  <x>\r\nline\r\nline\n\n",
             " ".join(f"w{i % 90}" for i in range(400))]
    texts += ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "ñ#", "\t"]) for _ in range(rng.randint(1, 300)))
              for _ in range(150)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_words string")
    rows = line_quality.line_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain(texts[r.doc_id])
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])


def line(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def made_up_site(rng: random.Random) -> list[tuple[int, str, str]]:
    """Documents made up for the test: templates, a copied text, edited copies, and a template line elsewhere."""
    menu, notice = line(rng, 30), line(rng, 30)
    copied, edited = ([line(rng, 12) for _ in range(8)] for _ in range(2))
    rows = [(i, "\n".join([menu.upper() + f" {i}", line(rng, 40), line(rng, 40)]), "site") for i in range(30)]
    rows += [(100 + i, "\n".join([menu, notice + "!", line(rng, 10)]), "site") for i in range(30)]
    rows += [(200 + i, "\n".join(copied), "site") for i in range(60)]
    rows += [(300 + i, "\n".join([*edited[:i % 8], line(rng, 12), *edited[i % 8 + 1:]]), "site") for i in range(60)]
    rows += [(400 + i, "\n".join([menu, line(rng, 40)]), f"other{i}") for i in range(30)]
    return rows


def plain_verdicts(rows: list[tuple[int, str, str]], max_percent: float) -> dict[int, tuple[int, bool]]:
    """Removed words and verdict of each document, by counting every line's distinct texts on its host."""
    key = lambda x: re.sub("[^a-z]+", " ", x.lower()).strip()
    held, texts = Counter(), Counter(host for _, host in {(t, h) for _, t, h in rows})
    for text, host in {(t, h) for _, t, h in rows}:
        held.update({(host, key(x)) for x in text.split("\n")})
    out = {}
    for i, text, host in rows:
        gone = sum(len(x.split()) for x in text.split("\n")
                   if held[host, key(x)] > 20 and 100 * held[host, key(x)] > max_percent * texts[host])
        stats = plain(text)
        out[i] = gone, stats[0] >= 50 and 2 * stats[4] <= stats[0] and 100 * (stats[0] - gone) >= 30 * stats[0]
    return out


def test_verdicts_match_plain_counts(spark):
    rows = made_up_site(random.Random(2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    for max_percent in (45, 5):
        got = {r.doc_id: (r.removed_words, r.kept) for r in line_quality.line_quality(docs, max_percent=max_percent).collect()}
        assert got == plain_verdicts(rows, max_percent)
    assert {kept for _, kept in got.values()} == {True, False}
    left = {r.doc_id: r.text for r in line_quality.keep_good(docs).collect()}
    verdicts = plain_verdicts(rows, 5)
    assert sorted(left) == sorted(i for i in verdicts if verdicts[i][1])
    text = {i: t for i, t, _ in rows}
    assert all(left[i] == text[i].split("\n", 1)[1] for i in range(30))
    assert all(left[i] == text[i] for i in left if i >= 200)


def test_templates_that_vary_from_page_to_page_go(spark):
    """Sites made up for the test: each page shows some of the twelve template lines and one line of its own."""
    rng = random.Random(11)
    rows = []
    for shown in (12, 11, 10, 6):
        template = [line(rng, 10) for _ in range(12)]
        rows += [(len(rows) + i, "\n".join([*rng.sample(template, shown), line(rng, 8)]), f"shows {shown}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = line_quality.line_quality(docs).collect()
    assert len(got) == 1600
    assert not any(r.kept or r.base_failed for r in got)
    assert all(r.n_words - r.removed_words == 8 for r in got)


def test_templates_of_any_size_go(spark):
    """Sites made up for the test, each with a template of some lines around a few lines of its own on every page."""
    rng = random.Random(7)
    rows, sizes = [], [(2, 1), (3, 1), (5, 1), (10, 1), (10, 3)]
    for site in range(100):
        shared, own = sizes[site % len(sizes)]
        template = [line(rng, 60 // shared) for _ in range(shared)]
        rows += [(len(rows) + i, "\n".join([*template[1:], *(line(rng, 9 // own) for _ in range(own)), template[0]]), f"site{site}")
                 for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = line_quality.line_quality(docs).collect()
    assert len(got) == len(rows)
    assert not any(r.kept or r.base_failed for r in got)
    assert all(r.n_words - r.removed_words == 9 for r in got)


def test_empty_repeated_and_null_rows(spark):
    schema = "doc_id long, text string, source string, n_chars long"
    assert line_quality.line_quality(spark.createDataFrame([], schema)).count() == 0
    assert line_quality.keep_good(spark.createDataFrame([], schema)).columns == ["doc_id", "text", "source", "n_chars"]
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, None, None), (1, text, None, None), (None, text, "a", 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    assert sorted(r.kept for r in line_quality.line_quality(docs).collect()) == [False, True, True, True]
    assert line_quality.keep_good(docs).count() == 3
