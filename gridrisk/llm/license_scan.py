"""Find licences named or quoted in texts, by ordered signature rules.

A text's words are lower-cased and joined by single spaces.  Rules whose keywords the text holds are matched in
the order of their priority, and a match inside one already accepted is dropped: "apache license" within "apache
license version 2 0" says nothing new.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.license_rules import OTHER, Rule, rules
from gridrisk.session import ship_package

#: Phrases that name a licence wherever their words stand together.
PHRASES = {b"under the mit license": "mit", b"apache license version 2": "apache-2", b"cc by nc": "cc-by-nc"}
#: A-Z lower-cased; ASCII signs other than letters and digits end a word, all other characters belong to words.
SIGNS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


@cache
def _ordered() -> tuple[list[Rule], frozenset[bytes]]:
    found = rules()
    return found, frozenset().union(*(r.keywords for r in found), *(p.split() for p in PHRASES))


def detections(text: bytes, present: frozenset[bytes]) -> list[tuple[int, int, Rule]]:
    """Accepted matches ``start, end, rule`` in a text of single-spaced words that holds the keywords ``present``."""
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []
    furthest: list[int] = []
    for rule in _ordered()[0]:
        if rule.keywords <= present:
            new = [(m.start(), m.end(), rule) for m in rule.pattern.finditer(text)]
            new = [x for x in new if not (k := bisect_right(starts, x[0])) or furthest[k - 1] < x[1]]
            if rule.label == OTHER:  # says nothing where a named licence stands
                new = [x for x in new if not (k := bisect_left(starts, x[1])) or furthest[k - 1] <= x[0]]
            if new:
                kept = sorted(kept + new, key=lambda x: x[:2])
                starts, furthest = [x[0] for x in kept], list(accumulate((x[1] for x in kept), max))
    return kept


def scan(text: str | None) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, float]]]:
    """Number of words; places ``word, label`` of phrases; detections ``first word, end word, label, confidence``."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(SIGNS).split(b" ")
    words = [w for w in words if w]
    present = _ordered()[1].intersection(words)
    if not present:
        return len(words), [], []
    joined = b" ".join(words)
    bounded = b" " + joined + b" "
    places, found = [], detections(joined, present)
    for phrase, label in PHRASES.items():
        at = bounded.find(b" " + phrase + b" ")
        while at >= 0:
            places.append((at, label))
            at = bounded.find(b" " + phrase + b" ", at + 1)
    begins = [0, *accumulate(len(w) + 1 for w in words)] if places or found else []
    return (len(words), sorted((bisect_right(begins, at) - 1, label) for at, label in places),
            [(bisect_right(begins, a) - 1, bisect_right(begins, b - 1), r.label, r.confidence) for a, b, r in found])


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, places, detections`` of every row.

    ``places`` (``word, label``) are where a fixed phrase begins, ``detections`` (``word, end, label, confidence``) the
    matches of signature rules; both count words from 0 and are sorted.  Null and empty texts have none.
    """
    ship_package(docs.sparkSession)
    place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    match = pa.list_(pa.struct([("word", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("confidence", pa.float64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n for n, _, _ in rows], pa.int64()),
                pa.array([[dict(zip(("word", "label"), x, strict=True)) for x in p] for _, p, _ in rows], place),
                pa.array([[dict(zip(("word", "end", "label", "confidence"), x, strict=True)) for x in d] for *_, d in rows],
                         match)], ["doc_id", "n_words", "places", "detections"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(scanned, "doc_id long, n_words long, places array<struct<word: long, label: string>>, "
                             "detections array<struct<word: long, end: long, label: string, confidence: double>>")
