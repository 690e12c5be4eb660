"""Test physical plan properties that affect job scalability."""

import pytest

from tallymill.operators.metrics import global_metrics
from tallymill.operators.validation import valid_records
from tallymill.plans.tables import bulk_load
from tallymill.queries.catalog import QUERIES
from tallymill.schemas import TRANSACTIONS
from tallymill.sources.csv_files import CsvFiles
from tallymill.sources.dataset import Dataset
from tests.support import TRANSACTION_HEADER, october, tx, write_lines

REPORT_MODULES = ("mart", "turnover", "operations")
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.run.__module__.endswith(REPORT_MODULES)
]
REPORTS += [
    "top_senders",
    "rolling_active_senders",
    "suspected_double_payments",
    "sender_velocity",
]


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_scalar_python_udfs(
    spark, awkward_dataset, plan, name
):
    plan_text = plan(QUERIES[name].run(spark, awkward_dataset))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan_text
    ]


def test_daily_mart_prunes_partitions_and_columns(spark, store, awkward_dataset, plan):
    dataset = Dataset(spark, awkward_dataset)
    day_df = (
        bulk_load(store, {TRANSACTIONS: dataset.transactions})
        .table(TRANSACTIONS)
        .read([october(15)])
    )
    assert all("transaction_date=2022-10-15" in path for path in day_df.inputFiles())

    plan_text = plan(global_metrics(day_df, dataset.rates))
    assert (
        "EqualTo(status,done)" in plan_text
        and "GreaterThan(account_number_from,0)" in plan_text
    )
    assert (
        "operation_id" not in plan_text
        and "country" not in plan_text
        and "Window" not in plan_text
    )


@pytest.mark.parametrize(
    "name", ["top_senders", "audit_sample", "approx_heavy_accounts"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, awkward_dataset, plan, name
):
    plan_text = plan(QUERIES[name].run(spark, awkward_dataset))
    assert "WindowGroupLimit" in plan_text and ", Partial" in plan_text


def test_filters_do_not_reparse_csv_lines(spark, tmp_path, plan):
    files = CsvFiles.open(
        spark,
        write_lines(tmp_path / "batch.csv", TRANSACTION_HEADER, tx()),
        TRANSACTIONS,
    )
    plan_text = plan(valid_records(files.records(), TRANSACTIONS).filter("amount > 0"))
    assert plan_text.count("from_csv") == 1 and plan_text.count("{XDigit}{8}") == 1
    assert plan_text.count(") Scan text") == 1
