"""Pack documents into as few training sequences as possible by minimum bin slack.

Texts become token ids, and only documents longer than a sequence are cut.  A sequence starts with the longest
piece left; a subset-sum search over bitsets then finds the combination of the lengths still available that
fills the rest best.  Equal lengths are interchangeable, so the search runs on how many pieces there are
of each length - a table no longer than a sequence - and each combination is used as often as
its lengths last.  Pieces of a length are numbered by the task that cuts them, and the numbers of all tasks
are put end to end, so that each piece takes its planned place without a sort of the pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.tokens import END_ID, encoder
from gridrisk.session import materialize, ship_package

SEQUENCE_TOKENS = 4096


def fullest(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many of each length, at most ``counts``, fill ``space`` best; longer lengths are tried first."""
    sums, steps = 1, []
    for length in sorted((x for x, n in counts.items() if n and x <= space), reverse=True):
        left, times = min(counts[length], space // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << length * times & (1 << space + 1) - 1
            left, times = left - times, 2 * times
        if sums >> space:
            break
    total, used = sums.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return used


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows ``length, first rank, pieces a sequence, first sequence, offset``.

    Rows are sorted by length and rank.  The piece with rank ``r`` of its length belongs to the
    last row that starts at or before ``r``.
    """
    counts, taken, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        first = max(counts)
        counts[first] -= 1
        used = fullest(counts, capacity - first)
        counts[first] += 1
        used[first] = used.get(first, 0) + 1
        times, offset = min(counts[x] // n for x, n in used.items()), 0
        for length, n in used.items():
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
           text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece, and its ``ids`` (32-bit little-endian) if wanted.

    ``spec`` is the text of a tokenizer file.  Each document ends with the id 1.  ``task`` and ``nth`` number the
    pieces of one length within the task that cut them; they hold once the rows are written.
    """
    ship_package(docs.sparkSession)
    end = END_ID.to_bytes(4, "little")
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64()), ("ids", pa.binary())][:8 if with_ids else 7]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, seen = encoder(spec), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = own.encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, k, at // 4, length, zlib.crc32(part), task, seen[length], part))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=False)],
                                             schema=pa.schema(fields))

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
                             + ", ids binary" * with_ids)


def pack(parts: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of ``pieces``.

    Offsets in a sequence start at 0 and leave no gaps.  Repeated rows and null ids are packed like
    others; an empty table gives an empty result.
    """
    ship_package(parts.sparkSession)
    per_task = parts.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows its size and moves the pieces only if it is too large to send to all of them.
    first = materialize(per_task.select("length", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first")))
    counts = {r["length"]: r["n"] for r in first.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    rows = plan(counts, capacity)
    kept = [c for c in parts.columns if c not in ("task", "nth")]
    ranked = parts.join(first.drop("n"), ["length", "task"]).select(*kept, (F.col("_first") + F.col("nth")).alias("_rank"))
    starts = rows[:, 0] << 44 | rows[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.names.index(x)).to_numpy() for x in ("length", "_rank"))
            row = rows[np.searchsorted(starts, length << 44 | rank, "right") - 1]
            nth = rank - row[:, 1]
            found = [pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.select(*kept).schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed(docs: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
           text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` with their places.  Null and empty texts are documents of one token."""
    return pack(materialize(pieces(docs, spec, capacity, id_col, text_col, with_ids)), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids`` (32-bit little-endian) of each whole sequence, from places that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, p: F.concat(whole, p["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
