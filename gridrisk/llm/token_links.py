"""Align the tokens of two tokenizers over the same bytes.

Each tokenizer's tokens of a text form an incidence matrix: a row for each token, a column for each byte.  The matrices
are kept in compressed sparse rows and multiplied row by row (Gustavson): the product of one with the other's
transpose has an entry for each pair of tokens that overlap, worth the bytes they share.  Where tokens of both end at one
byte, a group ends; the product of the token-group matrices links all pairs within a group.

Texts are encoded once and kept as token ids.  How often a pair of ids is linked in the whole corpus is
summed by tasks first.  Of two tokens that end together the shorter one is the end of the longer, so the pairs are no
more than the ends of all vocabulary entries, and their table fits every task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.session import materialize, ship_package

#: Bytes of text aligned at a time.
BYTES_AT_ONCE = 1 << 18
#: How a text is cut before its parts are encoded by the byte-level vocabulary.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Rows(NamedTuple):
    """A matrix of ones in compressed sparse rows: row ``i`` has the columns ``column[start[i]:start[i + 1]]``."""

    start: np.ndarray
    column: np.ndarray


class Links(NamedTuple):
    """Pairs of tokens, by their places in both lists, and what they share."""

    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray


def starts(sizes: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes)]


def product(left: Rows, right: Rows) -> Links:
    """Entries of ``left`` times the transpose of ``right``, row by row."""
    columns = int(max(left.column.max(initial=-1), right.column.max(initial=-1))) + 1
    order = np.argsort(right.column, kind="stable")
    across = np.repeat(np.arange(len(right.start) - 1), np.diff(right.start))[order]
    begin = starts(np.bincount(right.column, minlength=columns))
    met = np.diff(begin)[left.column]
    row = np.repeat(np.repeat(np.arange(len(left.start) - 1), np.diff(left.start)), met)
    found = across[np.arange(len(row)) + np.repeat(begin[left.column] - starts(met)[:-1], met)]
    if ((row[1:] == row[:-1]) & (found[1:] < found[:-1])).any():
        order = np.lexsort((found, row))
        row, found = row[order], found[order]
    head = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (found[1:] != found[:-1])][:len(row)])
    return Links(row[head], found[head], np.diff(np.r_[head, len(row)]))


def overlap_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
    """All pairs of tokens that share bytes, with their number; sizes are the tokens' bytes in order."""
    a, b = starts(a_sizes), starts(b_sizes)
    return product(Rows(a, np.arange(a[-1])), Rows(b, np.arange(b[-1])))


def joint_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
    """Those overlapping pairs whose bytes end together: the last tokens of each group."""
    links = overlap_links(a_sizes, b_sizes)
    together = np.cumsum(a_sizes)[links.a] == np.cumsum(b_sizes)[links.b]
    return Links(*(x[together] for x in links))


def group_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
    """All pairs of tokens within one group."""
    last = joint_ends(a_sizes, b_sizes)
    groups = [np.searchsorted(end, np.arange(len(sizes))) for end, sizes in ((last.a, a_sizes), (last.b, b_sizes))]
    return product(*(Rows(np.arange(len(g) + 1), g) for g in groups))


class Vocabularies(NamedTuple):
    """Bytes of every entry of both vocabularies."""

    a: list[bytes]
    b: list[bytes]


class Encoders:
    """A byte-level vocabulary (a tokenizer file's text) and a piece vocabulary (a model's bytes)."""

    def __init__(self, spec: str, model: bytes):
        import sentencepiece
        import tiktoken

        rules = json.loads(spec)
        # Printable Latin-1 characters stand for their own byte, and those from 256 on for the others in turn.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted({*range(256)} - {*plain})
        byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(others)}
        special = {t["content"] for t in rules["added_tokens"]}
        entries = {i: t.encode() if t in special else bytes(map(byte_of.__getitem__, t)) for t, i in rules["model"]["vocab"].items()}
        ranks = {t: i for i, t in entries.items() if t.decode(errors="replace") not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes = Vocabularies(
            [entries.get(i, b"") for i in range(max(entries) + 1)],
            [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Both lists of ids (little-endian, 32 bits) of a text after a space; both empty if either does not give back its bytes."""
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
        whole = (" " + text).encode()
        if not text or self.a.decode_bytes(a) != whole or b"".join(map(self.bytes.b.__getitem__, b)) != whole:
            return b"", b""
        return np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoders(spec: str, model: bytes) -> Encoders:
    """The worker's encoders, kept from task to task."""
    return Encoders(spec, model)


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """Byte-level and piece vocabulary files of a folder, by default the one in TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as spec, open(
            os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return spec.read(), model.read()


def _parts(column: pa.Array, most: int) -> Iterator[slice]:
    """Cut a column into parts of at most so many bytes, or of a single item."""
    start = total = 0
    for k, size in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if total and total + size > most:
            yield slice(start, k)
            start, total = k, 0
        total += size
    if start < len(column):
        yield slice(start, len(column))


def encoded(docs: DataFrame, spec: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
            at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """``doc_id, a, b``: the ids of each text by both vocabularies, as little-endian unsigned 32-bit integers.

    Texts are encoded after a space.  Null and empty texts, and those that a vocabulary does not give back byte by byte, have no ids.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((spec, model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = encoders(*files.value)
        for batch in batches:
            for part in _parts(batch.column(1), at_once):
                a, b = zip(*(both.encode(t.as_py() or "") for t in batch.column(1)[part]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["doc_id", "a", "b"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        rows, f"doc_id {kind}, a binary, b binary")


def _aligned(batches: Iterator[pa.RecordBatch], a_sizes: np.ndarray, b_sizes: np.ndarray, at_once: int) -> Iterator[tuple]:
    """Parts of encoded rows: the rows, their token ids end to end, how many each row has, and the pairs that end together."""
    for batch in batches:
        for part in _parts(batch.column(1), at_once):
            columns = [batch.column(k)[part] for k in (1, 2)]
            a, b = (np.frombuffer(b"".join(c.to_pylist()), "<u4") for c in columns)
            counts = [pc.binary_length(c).to_numpy().astype(np.int64) // 4 for c in columns]
            # Both lists of a row cover the same bytes, so no link leads from one row to another.
            yield batch.slice(part.start, part.stop - part.start), a, b, *counts, joint_ends(a_sizes[a], b_sizes[b])


def pair_counts(ids: DataFrame, vocabularies: Vocabularies, at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """``a, b, links``: how often tokens of these ids end together in all ``encoded`` rows."""
    a_sizes, b_sizes = (np.array([len(x) for x in v]) for v in vocabularies)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, a, b, _, _, ends in _aligned(batches, a_sizes, b_sizes, at_once):
            pairs, links = np.unique(a[ends.a].astype(np.int64) << 32 | b[ends.b], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])

    summed = ids.select("doc_id", "a", "b").mapInArrow(counted, "pair long, links long").groupBy("pair").agg(
        F.sum("links").alias("links"))
    return summed.select(F.shiftright("pair", 32).cast("int").alias("a"),
                         F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b"), "links")


def _writer(vocabularies: Vocabularies) -> Callable:
    """Writes token ids in groups as ``a1,a2|b1;a3|b2,b3``; gives the text's pieces and their ends for each row."""
    n, m = map(len, vocabularies)
    signs = [f"{i}{s}".encode() for s in (",", "|") for i in range(n)] + [
        f"{i}{s}".encode() for s in (",", ";", "") for i in range(m)]
    lengths = np.array([len(s) for s in signs])

    def write(a: np.ndarray, b: np.ndarray, a_count: np.ndarray, b_count: np.ndarray, ends: Links) -> pa.Array:
        left, right = a.astype(np.int64), b.astype(np.int64) + 2 * n
        left[ends.a] += n
        right[ends.b] += m
        right[np.cumsum(b_count)[b_count > 0] - 1] += m
        codes = np.empty(len(a) + len(b), np.int64)
        # A token follows the tokens before it in its list, and those of the other list in groups already written.
        before = np.r_[0, ends.b + 1][np.searchsorted(ends.a, np.arange(len(a)))]
        codes[np.arange(len(a)) + before] = left
        codes[np.arange(len(b)) + (ends.a + 1)[np.searchsorted(ends.b, np.arange(len(b)))]] = right
        text = b"".join(map(signs.__getitem__, codes.tolist()))
        stops = starts(lengths[codes])[starts(a_count + b_count)].astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(a_count), [None, pa.py_buffer(stops), pa.py_buffer(text)]).cast(pa.string())

    return write


def alignments(docs: DataFrame, spec: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
               at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """How the tokens of both vocabularies line up in each text.

    ``n_a, n_b``: its tokens.  ``groups``: their ids, cut wherever tokens of both end together, as ``a1,a2|b1;a3|b2,b3``;
    ``n_groups``: how many.  ``n_links``: pairs of tokens that end together.  ``count_sum``: how often the ids of these pairs
    are linked in the whole corpus, summed; ``n_best``: pairs that no other partner of their second id outnumbers.

    Null and empty texts, and those that a vocabulary does not give back byte by byte, have zeros and no groups.  Repeated rows count
    as often as they occur; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    vocabularies = Encoders(spec, model).bytes
    a_sizes, b_sizes = (np.array([len(x) for x in v]) for v in vocabularies)
    ids = materialize(encoded(docs, spec, model, id_col, text_col, at_once))
    table = pair_counts(ids, vocabularies, at_once).toPandas()
    order = np.lexsort((table["b"], table["a"]))
    pair = (table["a"].to_numpy().astype(np.int64) << 32 | table["b"])[order]
    most = table.groupby("b")["links"].transform("max")
    known = spark.sparkContext.broadcast((
        np.asarray(pair, np.int64), table["links"].to_numpy(np.int64)[order], (table["links"] == most).to_numpy(bool)[order]))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = known.value
        write = _writer(vocabularies)
        for rows, a, b, a_count, b_count, ends in _aligned(batches, a_sizes, b_sizes, at_once):
            at = np.searchsorted(pairs, a[ends.a].astype(np.int64) << 32 | b[ends.b])
            # Running sums over all links, read where each row's tokens begin and end.
            bounds = np.searchsorted(ends.a, starts(a_count))
            per_row = [np.diff(starts(x)[bounds]) for x in (np.ones(len(at), np.int64), best[at].astype(np.int64), links[at])]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(a_count), pa.array(b_count), pa.array(per_row[0]), *map(pa.array, per_row),
                 write(a, b, a_count, b_count, ends)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    kind = dict(docs.dtypes)[id_col]
    return ids.mapInArrow(described, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                     "count_sum long, groups string")
