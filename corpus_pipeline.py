"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's result to the
checkpoint folder, so that a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridrisk.llm import line_quality, mixing, packing, pseudonyms, simhash
from gridrisk.llm.queries import pseudonym_key, table
from gridrisk.llm.tokens import read_spec
from gridrisk.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and lines that a host repeats across its documents."""
    return line_quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    return simhash.without_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources up to their target weights."""
    return mixing.mixed(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences; each row is a piece with its token ids."""
    return packing.packed(docs, read_spec(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("PII", personal_data),
    ("mixing sources", source_mixture),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
