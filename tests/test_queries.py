"""Test each query against its reference SQL on delivered, edge-case and empty datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.queries.catalog import QUERIES
from tests.support import to_multiset, run_sql, write_dataset

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
DATASETS = (
    ["delivered", "awkward", "empty"]
    if "TEST_DATA_DIR" in os.environ
    else ["awkward", "empty"]
)


@pytest.fixture(scope="module")
def folders(awkward_dataset, tmp_path_factory):
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"))
    return {
        "delivered": f"{os.environ.get('TEST_DATA_DIR')}/sf0.001",
        "awkward": awkward_dataset,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name].run(spark, folders[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, dataset):
    actual = results[name, dataset].result()
    expected = run_sql(folders[dataset], QUERIES[name].sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    assert actual.num_rows > 0 or dataset != "awkward"


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_no_rows(results, name, dataset):
    assert results[name, dataset].result().num_rows == 0
