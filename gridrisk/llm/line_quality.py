"""Quality rules: word statistics of each text, and lines repeated across a host's documents.

Navigation bars, notices and templates repeat from page to page.  Each line is normalised and
hashed, the distinct documents that hold it are counted per host, lines above the limit are taken
out, and a document left with too little of its own is rejected.  Exact copies of a text count as one document;
edited copies count as documents of their own, so many of them make their common lines frequent.

A line is above the limit if more than ``max_documents`` documents of its host hold it, and more than ``max_percent`` of all
the host's documents: headings and quotations that recur on a large host are no template.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DOCUMENTS = 20
MAX_PERCENT = 5
MIN_OWN_PERCENT = 30


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, computing ``value`` once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words inside a three-word window that the array holds more than once."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def repeated(h: Column) -> Column:
        return F.array_distinct(_let(F.sort_array(h), lambda s: F.filter(s, lambda x, k: x == F.get(s, k - 1))))

    def starts(h: Column, twice: Column) -> Column:
        """Places of the windows found again: looked up in a short list, else found by sorting."""
        placed = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        alike = _let(F.sort_array(placed), lambda s: F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])))
        looked_up = F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(twice, x), i)), F.isnotnull)
        return F.when(F.size(twice) <= 32, looked_up).otherwise(F.sort_array(F.transform(alike, lambda x: x["i"])))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def count(h: Column) -> Column:
        return _let(repeated(h), lambda twice: F.when(F.size(twice) == 0, F.lit(0)).otherwise(
            _let(starts(h, twice), covered)))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(_let(words, windows), count))


def _measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Statistics of each text and the hashes and word counts of its lines."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       F.col(host_col).cast("string").alias("host"), text.alias("text"), words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    kinds = base.withColumn("lines", lines).select(
        "doc_id", "text_hash", F.xxhash64("host").alias("site"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(
            F.xxhash64("host", normalised(x)).alias("line"), F.size(words_of(x)).alias("words"))).alias("lines"))
    return kinds


def normalised(line: Column) -> Column:
    """Lower case, each run of anything but letters as one space; a line without letters stays as it is."""
    letters = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}]+", " "))
    return F.when(letters == "", line).otherwise(letters)


def frequent_lines(measured: DataFrame, max_documents: int, max_percent: float) -> DataFrame:
    """``row, line, words`` for each line above the limit in the written table of ``_measured``.

    The list of frequent lines is written first: where it is short, Spark sends it to all tasks, and no
    row is moved for a line that many rows hold.
    """
    each = measured.select("site", "text_hash", F.explode(F.array_distinct(F.col("lines.line"))).alias("line")).distinct()
    often = each.groupBy("line").agg(F.count("*").alias("holders"), F.min("site").alias("site")).filter(F.col("holders") > max_documents)
    sites = measured.select("site", "text_hash").distinct().groupBy("site").agg(F.count("*").alias("documents"))
    often = materialize(often.join(sites, "site").filter(
        100 * F.col("holders") > max_percent * F.col("documents")).select("line"))
    return measured.select("row", F.explode("lines").alias("l")).select("row", "l.*").join(often, "line")


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                 max_documents: int = MAX_DOCUMENTS, min_own_percent: int = MIN_OWN_PERCENT,
                 max_percent: float = MAX_PERCENT) -> DataFrame:
    """One row per row of ``docs`` with its statistics and verdict.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` describe the text.
    ``base_failed``: under 50 words, or over half of them in repeated three-word windows.
    ``removed_lines``: hashes of its lines above the limit; ``removed_words``: the words in them.
    ``kept``: not ``base_failed``, and at least ``min_own_percent`` of the words are outside such lines.
    ``text_hash`` tells rows with one id apart.

    A null text counts as empty and fails.  Rows without a host form one host.  Repeated
    rows get a row each, with the same verdict.  Texts are measured whole, however long; an empty table gives an empty result.
    """
    measured = materialize(_measured(docs, id_col, text_col, host_col).withColumn(
        "row", F.monotonically_increasing_id()))
    removed = frequent_lines(measured, max_documents, max_percent).groupBy("row").agg(
        F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))
    joined = measured.drop("lines", "site").join(removed, "row", "left").drop("row")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return joined.withColumn("removed_words", F.col("n_words") - own).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (100 * own >= min_own_percent * F.col("n_words")))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
              max_documents: int = MAX_DOCUMENTS, min_own_percent: int = MIN_OWN_PERCENT,
              max_percent: float = MAX_PERCENT) -> DataFrame:
    """``docs`` without rejected documents and without lines above the limit; columns stay as they are."""
    verdicts = line_quality(docs, id_col, text_col, host_col, max_documents, min_own_percent, max_percent)
    marks = verdicts.filter(~F.col("kept") | F.col("removed_lines").isNotNull()).select(
        F.col("doc_id").alias("_mark_id"), F.col("text_hash").alias("_mark_hash"), F.xxhash64("doc_id").alias("_x"),
        F.col("kept").alias("_mark_kept"), F.col("removed_lines").alias("_mark_lines")).drop("_x")
    marks = marks.dropDuplicates(["_mark_id", "_mark_hash"])
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    joined = docs.withColumn("_own_hash", F.xxhash64(text)).join(
        marks, (F.col("_own_hash") == F.col("_mark_hash")) & F.col(id_col).eqNullSafe(F.col("_mark_id")), "left")
    kept = joined.filter(F.coalesce("_mark_kept", F.lit(True)))
    host = F.col(host_col).cast("string")
    own = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(
        F.col("_mark_lines"), F.xxhash64(host, normalised(x)))), "\n")
    return kept.withColumn(text_col, F.when(F.col("_mark_lines").isNull(), F.col(text_col)).otherwise(own)).select(
        *docs.columns)
