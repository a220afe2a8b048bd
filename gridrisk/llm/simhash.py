"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints that differ in at most ``max_distance`` bits are linked.  Cut into
``max_distance + 1`` blocks of bits, two linked fingerprints agree in at least
one block.  For each block, the fingerprints are rotated so that it leads; the
trie over the rotated bits then spends no error on its first levels, and each
subtree below them is joined with itself: pairs of nodes are walked down
together, differing bits add up, and a pair is dropped when it has used more
than ``max_distance``.  Subtrees with very many fingerprints are divided further
into pairs of their own subtrees, so that no task has to hold one whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.forest import Forest
from gridrisk.operators.components import connected_components
from gridrisk.session import discard, materialize, ship_package

BITS = 64
#: Shingles hashed at a time, so that a very long text needs no more memory than this.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints of a subtree from which it is divided.
SUBTREE_ROWS = 50_000
#: Node pairs walked at a time.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - width + 1
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``doc_id, text_hash, fp`` (signed longs) for each row of ``docs``."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), width) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], ["doc_id", "text_hash", "fp"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return narrow.mapInArrow(hashed, "doc_id long, text_hash long, fp long")


def trie_forest(bits: np.ndarray, task: np.ndarray, side: np.ndarray, depth: np.ndarray,
                max_distance: int) -> np.ndarray:
    """Join tries by walking node pairs down together; gives each row the least row connected to it.

    Rows are sorted by ``task, side, bits`` and agree within a task and side in their first
    ``depth`` bits.  Side 0 is joined with itself, side 1 with side 2 of the same task.
    """
    forest = Forest(len(bits))
    run = np.flatnonzero(np.r_[True, (task[1:] != task[:-1]) | (side[1:] != side[:-1])][:len(bits)])
    end = np.r_[run[1:], len(bits)]
    right = np.flatnonzero(side[run] == 2)
    right = right[(right > 0) & (task[run[right - 1]] == task[run[right]])]
    own = np.flatnonzero(side[run] == 0)
    a, b = np.r_[own, right - 1], np.r_[own, right]
    level = depth[run[a]].astype(np.int64)
    above = np.uint64(BITS) - np.maximum(level, 1).astype(np.uint64)
    spent = np.bitwise_count((bits[run[a]] ^ bits[run[b]]) >> above).astype(np.int64)
    stack = [(run[a], end[a], run[b], end[b], level, spent)]
    while stack:
        pairs = stack.pop()
        if len(pairs[0]) > PAIRS_AT_ONCE:
            half = len(pairs[0]) // 2
            stack += [tuple(x[:half] for x in pairs), tuple(x[half:] for x in pairs)]
            continue
        # Two single fingerprints have only one way down: count their remaining bits at once.
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = pairs[0][single], pairs[2][single]
        near = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        forest.link(left[near], right[near])
        a0, a1, b0, b1, level, spent = (x[~single] for x in pairs)
        if not len(a0):
            continue
        am, bm = _middle(bits, a0, a1, level), _middle(bits, b0, b1, level)
        two = a0 != b0  # a node paired with itself has one mixed pair of children, not two
        ways = [(a0, am, b0, bm, level + 1, spent), (am, a1, bm, b1, level + 1, spent),
                (a0, am, bm, b1, level + 1, spent + 1),
                (am[two], a1[two], b0[two], bm[two], level[two] + 1, spent[two] + 1)]
        a0, a1, b0, b1, level, spent = (np.concatenate(x) for x in zip(*ways, strict=True))
        live = (a1 > a0) & (b1 > b0) & (spent <= max_distance) & ((a0 != b0) | (a1 - a0 > 1))
        stack.append(tuple(x[live] for x in (a0, a1, b0, b1, level, spent)))
    return forest.root


def _middle(bits: np.ndarray, start: np.ndarray, end: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Where each node's rows with bit ``level`` set begin, by bisection of all nodes at once."""
    shift = (BITS - 1 - level).astype(np.uint64)
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        one = (bits[np.minimum(mid, len(bits) - 1)] >> shift) & np.uint64(1) == 1
        high = np.where(open_ & one, mid, high)
        low = np.where(open_ & ~one, mid + 1, low)
    return low


def trie_links(distinct: DataFrame, max_distance: int = 3, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Rows ``a, b`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` is a written table with one row ``fp`` for each fingerprint.  The rows are a
    forest, not all pairs: two fingerprints are connected exactly when linked pairs lead
    from one to the other.
    """
    ship_package(distinct.sparkSession)
    n = max_distance + 1
    sizes = [BITS // n + (k < BITS % n) for k in range(n)]
    turns = [sum(sizes[:k]) for k in range(n)]
    rotated = distinct.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("turn"), F.lit(size).alias("depth"),
                 F.shiftleft("fp", t).bitwiseOR(F.shiftrightunsigned("fp", BITS - t)).alias("bits"))
        for t, size in zip(turns, sizes, strict=True)])).alias("r")).select("r.*")
    rotated = rotated.withColumn("subtree", F.expr("shiftrightunsigned(bits, 64 - depth)"))
    # A large subtree is divided by as many more levels as make its parts small if its bits are even.
    large = rotated.groupBy("turn", "subtree").count().filter(F.col("count") > subtree_rows).select(
        "turn", "subtree", F.least(F.ceil(F.log2(F.col("count") / subtree_rows)), F.lit(8)).cast("int").alias("more"))
    rotated = rotated.join(large, ["turn", "subtree"], "left").withColumn("more", F.coalesce("more", F.lit(0)))
    part = F.expr("if(more = 0, 0L, shiftrightunsigned(shiftleft(bits, depth), 64 - more))")
    met = F.expr(f"filter(sequence(0L, shiftleft(1L, more) - 1), x -> bit_count(x ^ part) <= {max_distance})")
    tasks = rotated.withColumn("part", part).withColumn("met", F.explode(met)).select(
        F.xxhash64("turn", "subtree", F.least("part", "met"), F.greatest("part", "met")).alias("task"),
        F.expr("case when part = met then 0 when part < met then 1 else 2 end").alias("side"),
        (F.col("depth") + F.col("more")).alias("depth"), "turn", "bits")
    columns = pa.schema([("task", pa.int64()), ("side", pa.int32()), ("depth", pa.int32()), ("turn", pa.int32()),
                         ("bits", pa.int64())])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([b.cast(columns) for b in batches], columns)
        task, side, depth, turn, bits = (c.to_numpy() for c in rows.columns)
        order = np.lexsort((bits.view(np.uint64), side, task))
        task, side, depth, turn, bits = (x[order] for x in (task, side, depth, turn, bits.view(np.uint64)))
        root = trie_forest(bits, task, side, depth, max_distance)
        moved = np.flatnonzero(root != np.arange(len(root)))
        back = turn[moved].astype(np.uint64)
        ends = [bits[moved], bits[root[moved]]]
        ends = [pa.array((x >> back | x << (np.uint64(BITS) - back) % np.uint64(BITS)).view(np.int64)) for x in ends]
        yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return tasks.repartition("task").mapInArrow(joined, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text", subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) ``, component_id``.

    A text's A-Z are lower-cased, its words (runs of other characters than ASCII white
    space) form shingles of ``width`` words, repeats included, and a fingerprint bit is 1 if set
    in over half of the shingles' hashes.  ``component_id`` is the least document id that links
    within ``max_distance`` bits lead to; ``text_hash`` tells rows with one id apart.

    Texts without a word, and null texts, have fingerprint zero and link like others.
    Repeated rows stay as they are; a null id is kept and never becomes a
    component's id unless all its documents lack one.  An empty table gives an empty result.
    """
    return _grouped(docs, width, max_distance, id_col, text_col, subtree_rows).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def _grouped(docs: DataFrame, width: int, max_distance: int, id_col: str, text_col: str, subtree_rows: int,
             *more: str) -> DataFrame:
    """``doc_id, text_hash, fp, component_id`` of each document; ``more`` may name ``root``, a fingerprint for each component."""
    hashed = materialize(fingerprints(docs, width, id_col, text_col))
    distinct = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("least")))
    roots = connected_components(trie_links(distinct, max_distance, subtree_rows), [], "a", "b")
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = placed.filter(F.col("fp") != F.col("root")).groupBy("root").agg(F.min("least").alias("other"))
    centres = placed.filter(F.col("fp") == F.col("root")).select(F.col("root"), "least")
    component = least.join(centres, "root").select("root", F.least("least", "other").alias("component"))
    # Only fingerprints with a link need the component table; the others' own documents suffice.
    classes = materialize(placed.join(component, "root", "left").select(
        "fp", F.coalesce("component", "least").alias("component_id"), *more))
    discard(distinct)
    return hashed.join(classes, "fp")


def without_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 3, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with only one document of each component; columns stay as they are.

    The least id stays, and among equal ids, or where no document has one, the least text hash.
    Of repeated rows one stays.
    """
    found = _grouped(docs, width, max_distance, id_col, text_col, SUBTREE_ROWS, "root")
    first = materialize(found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(
        "root", F.col("doc_id").alias("_kept_id")).agg(F.min("text_hash").alias("_kept_hash"), F.count("*").alias("count")))
    keyed = docs.withColumn("_own_hash", F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_own_hash") == F.col("_kept_hash"))
    kept = keyed.join(first.filter("count = 1"), same, "left_semi")
    repeated = first.filter("count > 1")
    if not repeated.isEmpty():
        kept = kept.unionAll(keyed.join(repeated, same, "left_semi").dropDuplicates([id_col, "_own_hash"]))
    return kept.select(*docs.columns)
