"""Test sketch-based estimates and samples against exact results."""

import math

import numpy as np
import pytest

from tallymill.queries import estimates, operations, tables
from tallymill.queries.sql_parts import PAYMENTS
from tallymill.queries.turnover import PERIOD_METRICS_SQL
from tallymill.reports.operations import audit_sample
from tallymill.reports.sketches import (
    active_senders,
    amount_quantiles,
    currency_overlap,
    daily_sender_sketches,
)
from tallymill.sources.dataset import Dataset
from tests.support import to_multiset, run_sql


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def dataset(request, data_dir, awkward_dataset):
    return (
        awkward_dataset if request.param == "awkward" else str(data_dir / request.param)
    )


@pytest.fixture(scope="module")
def paid(dataset):
    return run_sql(dataset, f"WITH {PAYMENTS} FROM payments").to_pandas()


def test_active_senders(spark, dataset):
    exact = {
        tuple(row.values())[:3]: row
        for row in run_sql(dataset, PERIOD_METRICS_SQL).to_pylist()
    }
    actual = estimates.approx_active_senders(spark, dataset).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(exact)
    for row in actual:
        assert row.cnt_transactions == exact[row[:3]]["cnt_transactions"]
        assert row.senders_estimate == pytest.approx(
            exact[row[:3]]["cnt_senders"], rel=0.05, abs=2
        )


def test_amount_quantiles(spark, dataset, paid):
    groups = {
        key: np.sort(group.amount)
        for key, group in paid.groupby(["currency_code", "transaction_type"])
    }
    actual = estimates.approx_amount_quantiles(spark, dataset).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*key, pct) for key in groups for pct in (50, 90, 99)
    )
    for row in actual:
        amounts = groups[row[:2]]
        ranks = np.flatnonzero(amounts == row.amount_estimate) + 1
        assert row.cnt_transactions == len(amounts)
        assert abs(ranks - len(amounts) * row.pct / 100).min() <= len(amounts) / 500 + 1


def test_heavy_accounts(spark, dataset, paid):
    expected = [
        (currency, side, rank, account, count, len(group))
        for currency, group in paid.groupby("currency_code")
        for side, accounts in [
            ("sender", group.account_number_from),
            ("recipient", group.account_number_to),
        ]
        for rank, (account, count) in enumerate(
            sorted(
                accounts.value_counts().items(), key=lambda entry: (-entry[1], entry[0])
            )[:10],
            1,
        )
    ]
    assert to_multiset(estimates.approx_heavy_accounts(spark, dataset)) == to_multiset(
        expected
    )


def test_currency_overlap(spark, dataset, paid):
    senders = paid.groupby("currency_code").account_number_from.agg(set).to_dict()
    actual = estimates.approx_currency_overlap(spark, dataset).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (a, b) for a in senders for b in senders if a < b
    )
    for a, b, union_estimate, intersection_estimate in actual:
        tolerance = max(2, 0.03 * len(senders[a] | senders[b]))
        assert abs(union_estimate - len(senders[a] | senders[b])) <= tolerance
        assert abs(intersection_estimate - len(senders[a] & senders[b])) <= tolerance


def test_saturated_sketches_stay_within_error_bounds(spark):
    df = spark.range(1_000_000).selectExpr(
        "'done' AS status",
        "1 + id - if(id < 500000, 0, 100000) AS account_number_from",
        "1L AS account_number_to",
        "if(id < 500000, 420L, 430L) AS currency_code",
        "'payout' AS transaction_type",
        f"{2**62} + id % 500000 AS amount",
        "TIMESTAMP_NTZ '2022-10-01' AS transaction_dt",
    )
    for row in active_senders(daily_sender_sketches(df)).collect():
        assert row.senders_estimate == pytest.approx(
            500_000 if row.currency_from else 900_000, rel=0.05
        )
    assert currency_overlap(df).first()[2:] == pytest.approx(
        (900_000, 100_000), abs=27_000
    )
    for row in amount_quantiles(df).collect():
        assert abs(row.amount_estimate - 2**62 - 5_000 * row.pct) <= 1_000


def test_audit_sample_has_expected_size_and_is_unbiased(spark, dataset, paid):
    strata_cols = ["date_update", "currency_from"]
    sorted_payments = paid.sort_values(["transaction_dt", "operation_id"])
    strata = {
        key: list(group.operation_id.unique())
        for key, group in sorted_payments.groupby(strata_cols)
    }
    sample = (
        operations.audit_sample(spark, dataset)
        .toArrow()
        .to_pandas()
        .sort_values("draw_no")
        .groupby(strata_cols)
    )
    assert set(sample.groups) == set(strata)

    in_first_half = []
    for key, stratum_sample in sample:
        stratum, ids = strata[key], list(stratum_sample.operation_id)
        assert list(stratum_sample.draw_no) == list(range(1, min(20, len(stratum)) + 1))
        assert ids == sorted(set(ids) & set(stratum)) and set(
            stratum_sample.stratum_size
        ) == {len(stratum)}
        if len(stratum) >= 40:
            in_first_half += [
                stratum.index(sampled_id) < len(stratum) / 2 for sampled_id in ids
            ]
    num_draws = len(in_first_half)
    assert abs(sum(in_first_half) - num_draws / 2) <= 0.02 * num_draws + 2 * math.sqrt(
        num_draws
    )


def test_audit_sample_ignores_row_order_and_duplicates(spark, awkward_dataset):
    df = Dataset(spark, awkward_dataset).transactions
    assert to_multiset(audit_sample(df.union(df).repartition(5))) == to_multiset(
        audit_sample(df)
    )
    assert to_multiset(audit_sample(df, seed=1)) != to_multiset(audit_sample(df))


def test_clustered_write_preserves_daily_aggregates(spark, dataset):
    audit_df = tables.clustered_write(spark, dataset)
    expected_sql = """
        SELECT transaction_dt::DATE, count(*), sum(amount)::BIGINT, min(transaction_dt),
               max(transaction_dt), 0 AS unsorted_files, 0 AS split_keys
        FROM transaction_history GROUP BY 1"""
    assert to_multiset(
        audit_df.where("file_count >= 1").drop("file_count")
    ) == to_multiset(run_sql(dataset, expected_sql))
