"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return unmodified rows of ``docs`` and preserve its schema. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.exact_dedup import drop_exact_duplicates
from tallymill.llm.jaccard import JaccardJoin
from tallymill.llm.stages import run_stages
from tallymill.session import build_session
from tallymill.sources.scratch import Scratch, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labels.

    Without labels, all rows are kept. Duplicate rows get the same score, and null IDs are scored normally.
    """
    return docs.filter(
        queries.train_default_quality_model(docs, sf_dir).score(F.col("text"))
        >= queries.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of texts that differ only in white space: the smallest id, null ids last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of documents that are linked by sharing 80% of their five-word shingles.

    Blank texts and null ids are linked with nothing and stay. A repeated row stays at most once.
    """
    return JaccardJoin(width=5, percent=80).drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to three times) to match the target source weights.

    Null is treated as a separate source, duplicate rows count as one document, and blank texts are dropped.
    """
    return queries.build_standard_mix(docs).whole_documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, with digests of the token IDs and the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, saving each result as Parquet on shared storage."""
    docs = queries.read_table(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages that have no saved output yet, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--dataset",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder that keeps each stage's result"
    )
    args = parser.parse_args(argv)
    for name, stage_df in run_stages(
        build_session(args.master), STAGES, args.dataset, args.output
    ).items():
        print(f"{name}: {stage_df.count()} rows")


if __name__ == "__main__":
    main()
