import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> list[tuple]:
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return sorted(tuple(row.values()) for row in table.to_pylist())
