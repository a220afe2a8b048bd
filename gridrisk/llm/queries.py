"""Jobs that apply the operators of this package to the tables of a folder, with production settings."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm import (license_scan, line_quality, mixing, packing, pseudonyms, rendezvous, repeated_spans, simhash,
                          token_links, token_store, toxicity, vector_index)
from gridrisk.llm.tokens import read_spec
from gridrisk.session import scratch_path

SHARDS = 40
PSEUDONYM_KEY = "spark.gridrisk.pseudonymKey"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from the setting ``spark.gridrisk.pseudonymKey``.

    Without it, each session draws a key of its own: its pseudonyms can neither be turned back later nor be linked to
    those of other sessions.
    """
    if spark.conf.get(PSEUDONYM_KEY, None) is None:
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def _crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and the component of near-duplicates that it belongs to."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; one in five ids is held out of the training to measure the model."""
    docs = table(spark, root, "documents")
    held_out = lambda c: F.crc32(c.cast("string").cast("binary")) % 5 == 0
    labels = table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(labels, docs))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of each document, and whether it keeps enough text outside its host's repeated lines."""
    return line_quality.line_quality(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def license_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names, by fixed phrases and by signature rules."""
    found = license_scan.license_scan(table(spark, root, "documents"))
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    best = F.array_max(F.concat(F.array(F.lit(0.0)), F.col("detections.confidence"),
                                F.transform("places", lambda _: F.lit(0.8))))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "detections.label")).alias("labels"), best.alias("score"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same form."""
    return pseudonyms.pseudonymise(table(spark, root, "documents"), pseudonym_key(spark))


def stable_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of each document by its id, its place there, and the shard it would have if one were added."""
    text = F.col("text")
    sizes = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        _crc32(text).alias("text_crc32"))
    placed = rendezvous.assign_shards(sizes, "doc_id", [1.0] * SHARDS)
    grown = rendezvous.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of each embedding among those of its label."""
    return vector_index.near_vectors(table(spark, root, "embeddings"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a token store and describe what is read back from it."""
    path = scratch_path(spark)
    token_store.write_tokens(table(spark, root, "documents"), path, read_spec())
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Reading order of all documents that flattens the weights of their sources."""
    return mixing.mixed_order(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document in training sequences of 4096 tokens."""
    return packing.packed(table(spark, root, "documents"), read_spec())


def linked_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    found = token_links.alignments(table(spark, root, "documents"), *token_links.read_vocabularies())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat an earlier one, and a digest of the text without them."""
    found = repeated_spans.without_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
