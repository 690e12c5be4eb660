"""Tests for resuming an interrupted multi-stage run."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.llm.stages import run_stages
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset


def with_text(spark, docs_df, dataset_dir):
    return docs_df.filter("text IS NOT NULL")


def nothing(spark, docs_df, dataset_dir):
    return docs_df.filter("false")


def failing(spark, docs_df, dataset_dir):
    return docs_df.withColumn(
        "text",
        F.when(F.col("doc_id") == 5, F.raise_error("stopped")).otherwise(F.col("text")),
    )


def not_again(spark, docs_df, dataset_dir):
    pytest.fail("a finished stage ran again")


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("stages")
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{dataset_dir}/documents.parquet")
    return str(dataset_dir)


def list_visible_names(directory):
    return {path.name for path in directory.iterdir() if not path.name.startswith(".")}


def test_run_resumes_from_stage_that_failed_mid_write(spark, dataset, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark, [("first", with_text), ("second", failing)], dataset, str(tmp_path)
        )
    assert list_visible_names(tmp_path) == {"_dataset", "1_first"}

    stages = [
        ("first", not_again),
        ("second", with_text),
        ("third", nothing),
        ("fourth", with_text),
    ]
    results = run_stages(spark, stages, dataset, str(tmp_path))
    assert to_multiset(results["second"]) == to_multiset(
        documents(spark, [row for row in EDGE_CASE_ROWS if row[1] is not None])
    )
    assert (
        results["fourth"].columns == results["first"].columns
        and results["fourth"].isEmpty()
    )


def test_rejects_checkpoints_from_different_input(spark, dataset, tmp_path):
    run_stages(
        spark, [("first", with_text), ("second", with_text)], dataset, str(tmp_path)
    )
    with pytest.raises(ValueError, match="holds the results of"):
        run_stages(spark, [("first", not_again)], f"{dataset}-other", str(tmp_path))
    with pytest.raises(ValueError, match="which is gone"):
        run_stages(
            spark,
            [("another", not_again), ("second", not_again)],
            dataset,
            str(tmp_path),
        )
    assert list_visible_names(tmp_path) == {"_dataset", "1_first", "2_second"}
