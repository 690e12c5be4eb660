"""Queries that run each corpus operator on a dataset folder and return one summary row per document or page.

The folder contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id,
quality) and ``pages.parquet`` (page_id, url, html). Tokenizer files are loaded from ``tokenizer_dir``,
which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.bpe import ByteBpe
from tallymill.llm.exact_dedup import duplicate_groups
from tallymill.llm.jaccard import JaccardJoin
from tallymill.llm.language import train_language_profiles
from tallymill.llm.mixing import MixPlan, cycling_weights, mix_sources
from tallymill.llm.pii import detect_pii
from tallymill.llm.pii_rules import BASE_RULES
from tallymill.llm.quality import QualityModel, train_quality_model
from tallymill.llm.token_records import (
    LibraryTokenizer,
    read_token_records,
    write_token_records,
)
from tallymill.llm.warc import read_warc, write_warc
from tallymill.llm.winnowing import Winnowing, digest
from tallymill.sources.scratch import Scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and ``token_ids``."""
    bpe = ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return documents.select(
        "doc_id", bpe.round_trip(F.col("text")).alias("trip")
    ).select(
        "doc_id",
        F.size("trip.token_ids").cast("long").alias("n_tokens"),
        F.sha2(
            F.array_join(F.col("trip.token_ids").cast("array<string>"), ","), 256
        ).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text with the byte-level vocabulary."""
    return tokenize_documents(read_table(spark, sf_dir), tokenizer_dir).drop(
        "token_ids"
    )


def token_record_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write every document's token ids as binary records, then read them back and summarise them."""
    tokenizer = LibraryTokenizer.from_file(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_words=True
    )
    folder = Scratch(spark).new_path()
    write_token_records(read_table(spark, sf_dir), tokenizer, folder, END_OF_DOCUMENT)
    return read_token_records(spark, folder, packed=True).select(
        "doc_id",
        "start",
        F.shiftright(F.length("token_ids"), 2).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC files, then read the records back and summarise them."""
    folder = Scratch(spark).new_path()
    write_warc(read_table(spark, sf_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with a word budget equal to the corpus size and at most three epochs per source."""
    return mix_sources(
        documents, cycling_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    return build_standard_mix(read_table(spark, sf_dir)).taken()


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's winnowed hashes, their positions in the text, and their digest."""
    df = read_table(spark, sf_dir).select(
        "doc_id", Winnowing().fingerprint(F.col("text")).alias("marks")
    )
    return df.select("doc_id", digest(F.col("marks")).alias("fingerprint"), "marks.*")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII count per base rule, a digest of its base spans, and all its spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return (
        detect_pii(read_table(spark, sf_dir))
        .per_document()
        .select(
            "doc_id",
            *(count_spans(rule.name) for rule in BASE_RULES),
            F.sha2(
                format_spans(F.filter("spans", lambda span: span.is_base)), 256
            ).alias("base_sha256"),
            format_spans("spans").alias("spans"),
        )
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return (
        JaccardJoin(width=3, percent=90).classes(read_table(spark, sf_dir)).drop("key")
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on three quarters of the documents."""
    documents = read_table(spark, sf_dir)
    held_out = in_fold(2, 4)
    prediction = train_language_profiles(documents.filter(~held_out)).identify(
        F.col("text")
    )
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id", "held_out", F.col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


def train_default_quality_model(documents: DataFrame, sf_dir: str) -> QualityModel:
    """Train a quality classifier on four fifths of the dataset's labels."""
    labels = read_table(documents.sparkSession, sf_dir, "labels")
    return train_quality_model(documents, labels.filter(~in_fold(0, 5)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``QUALITY_THRESHOLD``."""
    documents = read_table(spark, sf_dir)
    score = train_default_quality_model(documents, sf_dir).score(F.col("text"))
    scored = documents.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its group of exact duplicates."""
    return duplicate_groups(read_table(spark, sf_dir)).drop("key")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
       doc_id = min(doc_id) OVER alike AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
      FROM documents)
WINDOW alike AS (PARTITION BY normalised)
"""
