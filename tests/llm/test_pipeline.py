"""Tests for the corpus pipeline stages, in isolation and end to end. All texts are synthetic."""

import random
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tallymill.session import create_local_df, run_concurrently
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset


def generate_prose(seed):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['the', 'of', 'and'])} word{rng.randrange(500)}"
        for _ in range(100)
    )


CLEAN_ROWS = [(n, generate_prose(n), "en", "ab"[n % 2]) for n in range(100, 160)]
LOW_QUALITY_ROWS = [
    (n, generate_prose(n).upper().replace(" ", "!! "), "en", "a")
    for n in range(200, 230)
]
DUPLICATE_ROWS = [
    (300, generate_prose(100).replace(" ", "\n"), "en", "a"),
    (301, generate_prose(102) + " and more", "en", "a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_dir):
    dataset_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS).write.parquet(
        f"{dataset_dir}/documents.parquet"
    )
    labels = [(row[0], 1) for row in CLEAN_ROWS[:40]] + [
        (row[0], 0) for row in LOW_QUALITY_ROWS[:20]
    ]
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{dataset_dir}/labels.parquet"
    )
    return str(dataset_dir)


def run_each_stage(spark, docs_df, dataset_dir):
    def run_stage(stage):
        return stage(spark, docs_df, dataset_dir).toArrow()

    return run_concurrently(
        spark, [partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES]
    )


def test_pipeline_filters_deduplicates_and_upsamples_by_source_weight(spark, folder):
    actual = corpus_pipeline.run(spark, folder).collect()
    doc_counts = Counter(row.doc_id for row in actual)
    assert (
        set(range(100, 160, 2)) <= doc_counts.keys() <= {row[0] for row in CLEAN_ROWS}
    )
    assert sum(
        count for doc_id, count in doc_counts.items() if doc_id % 2 == 0
    ) == pytest.approx(60 * 5 / 7, abs=3)
    assert all(row.n_tokens == len(row.token_ids) >= 200 for row in actual)


def test_every_stage_handles_edge_case_rows(spark, folder):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    *filtered, encoded = run_each_stage(spark, docs_df, folder)
    for table in filtered:
        assert (
            table.schema.names == docs_df.columns
            and to_multiset(table).keys() <= to_multiset(docs_df).keys()
        )
    quality_filtered, exact_deduped, near_deduped, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in filtered
    )
    assert (
        quality_filtered
        == Counter(encoded["doc_id"].to_pylist())
        == Counter(row[0] for row in EDGE_CASE_ROWS)
    )
    assert exact_deduped == Counter([1, 2, 4, 5, 6, 6, -(2**63)])
    assert near_deduped == Counter([1, 2, 3, 4, 5, 6, 6, None, -(2**63)])
    assert (mixed[1], mixed[None], mixed[6], mixed[2], mixed[3], mixed[4]) == (
        3,
        3,
        6,
        0,
        0,
        0,
    )


def test_every_stage_handles_empty_input(spark, folder):
    assert [
        len(table) for table in run_each_stage(spark, documents(spark, []), folder)
    ] == [0] * 5


def test_cli_writes_stage_outputs_and_prints_row_counts(
    spark, folder, tmp_path, capsys
):
    corpus_pipeline.main(["--dataset", folder, "--output", str(tmp_path)])
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[:3] == [
        "quality_classifier: 62 rows",
        "exact_dedup: 61 rows",
        "jaccard_join: 60 rows",
    ]
    mixed_df, encoded_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("4_source_mixing", "5_bpe_encoding")
    )
    assert (
        to_multiset(encoded_df.select("doc_id"))
        == to_multiset(mixed_df.select("doc_id"))
        and not encoded_df.isEmpty()
    )
