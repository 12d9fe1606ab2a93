"""Corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    cotraining,
    domain_scoring,
    exact_dedup,
    filter_audit,
    packing,
    pseudonyms,
    quality_rules,
    secret_scan,
    segment_sampling,
    simhash_dedup,
    token_store,
    vector_search,
)
from ledgerlens.session import passing_folder
from ledgerlens.sources.tables import read_table

DOCUMENTS = "documents"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(read_table(spark, folder, DOCUMENTS))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, DOCUMENTS))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts of the known forms, and all spans as text.

    ``base_sha256`` is the digest of the spans of known forms, for comparing two scans.
    """
    found = secret_scan.scan(read_table(spark, folder, DOCUMENTS))
    known = F.filter("spans", lambda s: s["rank"] < 3)
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(secret_scan.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.describe(known), 256).alias("base_sha256"), secret_scan.describe(F.col("spans")).alias("spans")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of up to 2048 tokens, one row per piece."""
    return describe_pieces(packing.pack_documents(read_table(spark, folder, DOCUMENTS), tokenizer_file()))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with their length and a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "group_id"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, DOCUMENTS))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to a compact store and read back: places and checksums."""
    store = passing_folder(spark, "token-store")
    token_store.write_tokens(read_table(spark, folder, DOCUMENTS), tokenizer_file(), store)
    ids = token_store.read_tokens(spark, store)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled as good, by the difference of two language models."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return domain_scoring.domain_scores(read_table(spark, folder, DOCUMENTS), good, tokenizer_file())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that every document is good, by its text and by what is recorded about it."""
    return cotraining.quality_scores(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "labels"))


def pseudonymised_texts(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms under ``key``, by default that in PSEUDONYM_KEY."""
    return pseudonyms.pseudonymise(read_table(spark, folder, DOCUMENTS), key or os.environ["PSEUDONYM_KEY"])


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Different ways to cut every document into pieces, with their scores and a checksum of the text they decode to.

    ``ids_crc32`` stands for the ids; ``text_crc32`` is that of the document's text in UTF-8.
    """
    docs, model = read_table(spark, folder, DOCUMENTS), tokenizer_file(PIECE_MODEL)
    drawn = segment_sampling.sample_segmentations(docs, model)
    digests = drawn.withColumn("n_pieces", (F.length("ids") / 2).cast("long")).withColumn("ids_crc32", F.crc32("ids"))
    return segment_sampling.decode(digests, model).select(
        "doc_id", "sample", "n_pieces", "ids_crc32", "log_prob", "log_inclusion", F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source, at each step of every order they can run in."""
    return filter_audit.audit_filters(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of each one whose id ``every`` divides."""
    index = vector_search.Index(read_table(spark, folder, "embeddings"))
    return vector_search.search(index, index.vectors.where(F.col("vec_id") % every == 0))
