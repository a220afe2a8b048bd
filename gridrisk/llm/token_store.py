"""Token ids of documents in compressed blocks that single documents can be read from.

Each document's ids are compressed on their own with a zstandard dictionary trained on a sample of id arrays, so
short documents compress well and any of them opens without its neighbours.  A block is a row of a Parquet
table: the compressed documents of a range of ids, an index of their offsets, and the dictionary's hash, which
must match the dictionary stored beside them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm.tokens import END_ID, encoder
from gridrisk.session import ship_package

#: Documents that the dictionary is trained on, at most (those with the least hash of their id), and ids of each.
SAMPLE_ROWS, SAMPLE_IDS = 2000, 4000
DICTIONARY_BYTES = 112_640
#: Compressed bytes from which a block is closed.
BLOCK_BYTES = 1 << 20
BLOCKS = ("part int, block int, first_doc long, last_doc long, dictionary string, docs array<long>, offsets array<long>, "
          "n_tokens array<long>, start_in_part long, payload binary")


def train(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> bytes:
    """A dictionary for the ids of ``docs``; empty if the sample is too small to train on."""
    chosen = docs.select(F.col(id_col).alias("_id")).dropna().orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS)
    rows = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("_text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_id", "_text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(spec)
        for batch in batches:
            ids = [_narrow(own.encode(x.as_py()))[:2 * SAMPLE_IDS] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    found = rows.mapInArrow(encoded, "id long, ids binary").limit(SAMPLE_ROWS).collect()  # at most 16 MB
    samples = [bytes(r.ids) for r in sorted(found) if r.ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 50 else b""
    except zstandard.ZstdError:
        return b""


def _narrow(ids: bytes) -> bytes:
    """32-bit ids as 16-bit numbers."""
    wide = np.frombuffer(ids, "<u4")
    if wide.max(initial=0) > 0xFFFF:
        raise ValueError(f"token id {wide.max()} does not fit in 16 bits")
    return wide.astype("<u2").tobytes()


def write_tokens(docs: DataFrame, path: str, spec: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all ``docs``, each ended by the id 1, to a new store at ``path`` in ascending order of id.

    ``spec`` is the text of a tokenizer file with at most 65,536 ids.  Null texts are empty; null ids come first, and rows with equal
    ids follow each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    dictionary = train(docs, spec, id_col, text_col)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(spec), END_ID.to_bytes(4, "little")
        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary), write_content_size=True)
        part, block, start, held = TaskContext.get().partitionId(), 0, 0, []
        size = 0

        def row() -> pa.RecordBatch:
            ids, counts, frames = zip(*held, strict=True)
            known = [x for x in ids if x is not None]
            values = (part, block, min(known, default=None), max(known, default=None), name, ids,
                      [0, *accumulate(map(len, frames))], counts, start, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = own.encode(text.as_py()) + end
                held.append((doc, len(ids) // 4, press.compress(_narrow(ids))))
                size += len(held[-1][2])
                if size >= BLOCK_BYTES:
                    yield row()
                    block, start, held, size = block + 1, start + sum(x[1] for x in held), [], 0
        if held:
            yield row()

    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), longs, longs, longs, pa.int64(), pa.binary()]
    names = [x.split()[0] for x in BLOCKS.split(", ")]
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def read_tokens(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` (32-bit little-endian) of all documents, or of one.

    ``start`` counts the ids of all documents before.  For one document, only blocks whose range holds it are
    read, and only its own frame is opened.
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    name, content = spark.read.parquet(f"{path}/dictionary").first()
    content = bytes(content)
    if hashlib.sha256(content).hexdigest() != name:
        raise ValueError(f"the dictionary in {path} is damaged")
    # One row for each file written.
    sums = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda s, x: s + x))).collect()
    parts = sorted(tuple(r) for r in sums)
    before = dict(zip([p for p, _ in parts], accumulate((n for _, n in parts), initial=0), strict=False))
    if doc_id is not None:
        blocks = blocks.filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary"] != name:
                    raise ValueError("a block was written with another dictionary")
                starts = accumulate(block["n_tokens"], initial=before[block["part"]] + block["start_in_part"])
                rows = [(d, s, n, np.frombuffer(press.decompress(block["payload"][a:b]), "<u2").astype("<u4").tobytes())
                        for d, s, n, a, b in zip(block["docs"], starts, block["n_tokens"], block["offsets"],
                                                 block["offsets"][1:], strict=False) if doc_id in (None, d)]
                columns = list(zip(*rows, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return blocks.mapInArrow(opened, "doc_id long, start long, n_tokens long, ids binary")
