"""Find and cut passages that an earlier document already holds, through a de Bruijn graph of words.

Each window of ``width`` consecutive words is an edge of the graph: it leads from its first words to its last.  An edge
is repeated in a document when a document with a smaller id holds it too.  Long passages are long
chains of such edges, so they are never handled edge by edge beyond the task that finds them:

* Edges are dealt to tasks by the least hash of the short shingles in them.  Equal edges have equal shingles and meet;
  neighbouring edges mostly share the least one and travel as one row.
* Repeated edges that follow each other both in the document and in its source form a piece of a path.
* Pieces are joined where one ends and the next begins, if the path goes on without branching: the
  coordinates in the document and in the source must both continue.  So a path is one span that really stands in
  the source, not a chain of edges from many places.

A task first compares the documents it reads with each other.  What they repeat among themselves is known at once, so a
passage that very many documents share is sent on once by each task, not once by each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.session import materialize, ship_package

WIDTH = 13
#: Words in the shingles that deal edges to tasks.
SHINGLE = 5
#: Words compared at a time within a task.
WORDS_AT_ONCE = 1 << 20
#: Odd multiplier of the rolling hash.
BASE = 0x9E3779B97F4A7C15

PIECE = "doc_id long, text_hash long, start int, edges int, source_id long, source_start int"


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive items, from runs of doubling length."""
    result, done, run, size = None, 0, hashes, 1
    while True:
        if width & size:
            if result is None:
                result, done = run, size
            else:
                n = len(hashes) - done - size + 1
                result = result[:n] * np.uint64(pow(BASE, size, 1 << 64)) + run[done:done + n]
                done += size
        if done == width:
            return result
        run = run[:len(run) - size] * np.uint64(pow(BASE, size, 1 << 64)) + run[size:]
        size *= 2


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def repeats(edge: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For edges in ascending order of ``doc``: whether an earlier document holds each, and where it first stands."""
    _, first, which = np.unique(edge, return_index=True, return_inverse=True)
    source = first[which]
    return doc[source] < doc, doc[source], place[source]


def pieces_of(repeated: np.ndarray, row: np.ndarray, place: np.ndarray, source: np.ndarray,
              source_place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and length of each run of repeated edges that go on both in their row and in their source."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return at, at
    goes_on = ((np.diff(at) == 1) & (np.diff(row[at]) == 0) & (np.diff(place[at]) == 1) & (np.diff(source[at]) == 0)
               & (np.diff(source_place[at]) == 1))
    head = np.flatnonzero(np.r_[True, ~goes_on])
    return at[head], np.diff(np.r_[head, len(at)])


def _edges(texts: list[bytes], width: int, shingle: int) -> tuple[np.ndarray, ...]:
    """Each window of the texts: its hash, the least shingle hash in it, its text and its place there."""
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    total = int(sizes.sum())
    if total < width:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total)
    text = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mixed = rolled(hashes, shingle)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(BASE)
    least = least_of(mixed ^ mixed >> np.uint64(29), width - shingle + 1)
    whole = np.flatnonzero(text[:total - width + 1] == text[width - 1:])
    return rolled(hashes, width)[whole], least[whole], text[whole], place[whole]


def _slices(texts: list[bytes], words: int) -> Iterator[slice]:
    """Cut a list of texts into parts of about so many words."""
    ends = np.cumsum([len(t) // 6 + 1 for t in texts])
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + words)))
        yield slice(start, stop)
        start = stop


def _dealt(docs: DataFrame, width: int, shingle: int, words_at_once: int) -> DataFrame:
    """Pieces known within a task (with their source), and rows of edges to compare with other tasks' (``hashes``)."""
    fields = pa.schema([("deal", pa.int32()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()),
                        ("edges", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32()),
                        ("hashes", pa.binary())])

    def found(ids: np.ndarray, marks: np.ndarray, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((marks, ids))
        ids, marks = ids[order], marks[order]
        edge, least, text, place = _edges([texts[i] for i in order], width, shingle)
        if not len(edge):
            return
        repeated, source, source_place = repeats(edge, ids[text], place)
        at, length = pieces_of(repeated, text, place, source, source_place)
        if len(at):
            # These need no comparison any more, so any task will do.
            deal = (marks[text[at]] ^ place[at]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(x) for x in (deal, ids[text[at]], marks[text[at]], place[at].astype(np.int32), length.astype(np.int32),
                                      source[at], source_place[at].astype(np.int32))] + [pa.nulls(len(at), pa.binary())],
                schema=fields)
        open_ = np.flatnonzero(~repeated)
        if not len(open_):
            return
        least, text, place = least[open_], text[open_], place[open_]
        head = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(place) != 1) | (least[1:] != least[:-1])])
        length = np.diff(np.r_[head, len(open_)]).astype(np.int32)
        ends = pa.py_buffer(np.r_[0, 8 * np.cumsum(length)].astype(np.int32))
        hashes = pa.Array.from_buffers(pa.binary(), len(head), [None, ends, pa.py_buffer(edge[open_])])
        deal = (least[head] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(deal), pa.array(ids[text[head]]), pa.array(marks[text[head]]), pa.array(place[head].astype(np.int32)),
            pa.array(length), pa.nulls(len(head), pa.int64()), pa.nulls(len(head), pa.int32()), hashes], schema=fields)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(k).to_numpy() for k in (0, 1))
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for part in _slices(texts, words_at_once):
                yield from found(ids[part], marks[part], texts[part])

    return docs.mapInArrow(dealt, "deal int, doc_id long, text_hash long, start int, edges int, source_id long, "
                                  "source_start int, hashes binary")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces that documents of different tasks share, from rows in the order of ``deal, doc_id``.

    Of the last ``deal`` value seen, each edge is kept with its first place, for the rows that may follow.
    """
    kept, kept_deal = [np.empty(0, t) for t in (np.uint64, np.int64, np.int64)], None
    names = ["doc_id", "text_hash", "start", "edges", "source_id", "source_start"]
    for batch in batches:
        known = batch.filter(batch["source_id"].is_valid())
        if len(known):
            yield known.select(names)
        rows = batch.filter(batch["source_id"].is_null())
        if not len(rows):
            continue
        length = rows["edges"].to_numpy().astype(np.int64)
        edge = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)
        row = np.repeat(np.arange(len(rows)), length)
        place = rows["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        doc = rows["doc_id"].to_numpy()[row]
        n = len(kept[0])
        edge, doc, place = (np.r_[a, b] for a, b in zip(kept, (edge, doc, place), strict=True))
        row = np.r_[np.full(n, -1), row]
        repeated, source, source_place = repeats(edge, doc, place)
        repeated[:n] = False
        at, edges = pieces_of(repeated, row, place, source, source_place)
        if len(at):
            own = rows.take(pa.array(row[at]))
            yield pa.RecordBatch.from_arrays([
                own["doc_id"], own["text_hash"], pa.array(place[at].astype(np.int32)), pa.array(edges.astype(np.int32)),
                pa.array(source[at]), pa.array(source_place[at].astype(np.int32))], names)
        deal = rows["deal"].to_numpy()
        last = np.r_[np.full(n, kept_deal == deal[-1]), deal[row[n:]] == deal[-1]]
        _, first = np.unique(edge[last], return_index=True)
        first.sort()
        kept, kept_deal = [x[last][first] for x in (edge, doc, place)], deal[-1]


def repeated_spans(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = SHINGLE, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """Spans of each document that stand in a document with a smaller id.

    ``doc_id, text_hash`` name the document, ``start`` and ``n_words`` the span (words from 0), ``source_id`` and
    ``source_start`` a place where the same words stand earlier.  Every window of ``width`` words that a document with a
    smaller id holds lies in a span.  Spans of one document may overlap, and where several earlier
    documents hold the words, any of them may be the source.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    dealt = _dealt(narrow, width, min(shingle, width), words_at_once)
    pieces = materialize(dealt.repartition("deal").sortWithinPartitions("deal", "doc_id").mapInArrow(_compared, PIECE))
    keys = ["doc_id", "text_hash", "source_id", "start", "source_start"]
    ends = pieces.select("doc_id", "text_hash", "source_id", (F.col("start") + F.col("edges")).alias("start"),
                         (F.col("source_start") + F.col("edges")).alias("source_start")).distinct()
    # A piece that begins where another ends goes on with its path; the path's number is the count of heads before.
    linked = pieces.join(ends.withColumn("goes_on", F.lit(1)), keys, "left")
    line = F.expr("sum(if(goes_on is null, 1, 0)) over (partition by doc_id, text_hash order by start, source_id, source_start)")
    paths = linked.withColumn("path", line).groupBy("doc_id", "text_hash", "path").agg(
        F.min("start").alias("start"), (F.max(F.col("start") + F.col("edges")) - F.min("start") + width - 1).alias("n_words"),
        F.min_by("source_id", "start").alias("source_id"), F.min_by("source_start", "start").alias("source_start"))
    return paths.drop("path")


def without_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text",
                    words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """Each document without the words that repeat an earlier one: ``doc_id, n_words, n_removed, text``.

    A word goes if it lies in a window of ``width`` words that a document with a smaller id holds; all
    windows are judged on the texts as given.  ``text`` has the words that stay, joined by one space.

    Null and empty texts, and those shorter than a window, lose nothing.  Repeated rows and rows with one id don't take
    words from each other.  Rows without an id neither take nor lose words.  Texts of any length are
    compared whole, and an empty table gives an empty result.
    """
    cuts = repeated_spans(docs, width, id_col, text_col, words_at_once=words_at_once).groupBy("doc_id", "text_hash").agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("n_words")).alias("ends"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = docs.select(F.col(id_col).alias("own_id"), F.xxhash64(text).alias("own_hash"), text.alias("text"))
    joined = own.join(cuts, (F.col("own_id").cast("long") == F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts, ends in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3), strict=True):
                words, gone = text.as_py().split(), 0
                counts.append(len(words))
                if starts.is_valid:
                    left, at = [], 0
                    for start, end in sorted(zip(starts.as_py(), ends.as_py(), strict=True)):
                        if end > at:
                            left += words[at:max(at, start)]
                            gone, at = gone + end - max(at, start), end
                    words = left + words[at:]
                removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    kind = dict(docs.dtypes)[id_col]
    return joined.select(F.col("own_id").alias("doc_id"), "text", "starts", "ends").mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, text string")
