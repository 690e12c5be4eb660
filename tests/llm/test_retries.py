"""Tests that writers produce identical files when tasks fail mid-write and are retried."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from tallymill.llm import queries, shards
from tallymill.llm.token_records import LibraryTokenizer, write_token_records
from tallymill.llm.warc import write_warc
from tests.llm.corpus import read_files, documents
from tests.support import to_multiset

ROWS = [
    (number, f"made up text {number % 70} " * 20, f"http://example.org/{number}")
    for number in range(200)
]
SHARDING = {"max_file_bytes": 4_000, "shard_count": 2}


@pytest.fixture(params=["archives", "token records"])
def write(request, spark):
    docs_df = documents(spark, ROWS)
    if request.param == "archives":
        pages_df = docs_df.select(docs_df.columns[:3]).toDF("page_id", "html", "url")
        return lambda output_dir: write_warc(pages_df, str(output_dir), **SHARDING)
    path = queries.tokenizer_path(
        queries.WORD_TOKENIZER, request.getfixturevalue("tokenizer_dir")
    )
    return lambda output_dir: write_token_records(
        docs_df, LibraryTokenizer.from_file(path), str(output_dir), 1, **SHARDING
    )


def test_task_retries_produce_identical_output(write, tmp_path, monkeypatch):
    baseline_dir = tmp_path / "calm"
    retry_dir = tmp_path / "disturbed"
    original_new_file = shards.new_file

    @contextmanager
    def flaky_new_file(folder, name):
        with original_new_file(folder, name) as file:
            yield file
            if "-000001." in name and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made up loss of a task")

    manifest = to_multiset(write(baseline_dir))
    monkeypatch.setattr(shards, "new_file", flaky_new_file)
    assert to_multiset(write(retry_dir)) == manifest
    assert len(read_files(retry_dir, "_*.open")) == SHARDING["shard_count"]
    assert read_files(retry_dir, "[!_]*.*") == read_files(baseline_dir, "[!_]*.*") != {}
