"""From raw documents to training sequences: five stages, each over all that the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes each result as
Parquet and reads it back as the next stage's documents, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, packing, quality_rules, queries, secret_scan, simhash_dedup
from ledgerlens.session import materialised
from ledgerlens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good_texts(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets masked and their lengths, if they have any, brought up to date."""
    masked = secret_scan.mask_secrets(docs)
    kinds = dict(docs.dtypes)
    return masked.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])) if "n_chars" in kinds else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents in ``folder``; returns the packed sequences."""
    docs = read_table(spark, folder, queries.DOCUMENTS)
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
