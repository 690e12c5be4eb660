"""Evaluate models on held-out days and check for leakage of future data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.models.behaviour import unusual_account_days
from tallymill.models.blocking import BlockingModel, label_operations
from tallymill.models.forecast import volume_forecast
from tallymill.models.segments import SegmentModel, sender_profiles
from tallymill.models.settlement import SettlementModel, settled_operations
from tallymill.queries import estimates
from tallymill.queries.sql_parts import BASE_RATES, IS_PAYMENT, PAYMENTS
from tallymill.sources.dataset import Dataset
from tests.support import (
    at,
    to_multiset,
    october,
    rates,
    run_sql,
    transactions,
    tx,
    write_dataset,
)

OPERATIONS_SQL = """
    SELECT operation_id, min(transaction_dt) AS start, bool_or(status = 'blocked') AS was_blocked,
           min(transaction_dt) FILTER (status = 'queued') AS queued,
           min(transaction_dt) FILTER (status = 'done') AS done,
           epoch_ms(done) - epoch_ms(queued) AS actual_ms
    FROM transaction_history GROUP BY 1 HAVING was_blocked OR done IS NOT NULL"""


@pytest.fixture(scope="module")
def dataset(data_dir):
    return str(data_dir / "sf0.1")


def query_operations(dataset, columns, condition):
    return run_sql(
        dataset, f"SELECT {columns} FROM ({OPERATIONS_SQL}) WHERE {condition}"
    )


def test_blocking_model_auc_and_calibration(spark, dataset):
    scored = estimates.blocked_operation_model(spark, dataset).toArrow()
    expected = query_operations(
        dataset, "operation_id, was_blocked", "start >= '2022-10-25'"
    )
    assert to_multiset(scored.select([0, 1])) == to_multiset(expected)

    scored = scored.to_pandas()
    is_blocked = scored.was_blocked
    ranks = scored.blocked_probability.rank()
    roc_auc = (ranks[is_blocked].mean() - (is_blocked.sum() + 1) / 2) / (
        ~is_blocked
    ).sum()
    assert roc_auc > 0.8
    assert scored.blocked_probability.mean() == pytest.approx(
        is_blocked.mean(), abs=0.01
    )


def test_settlement_model_beats_median_baseline(spark, dataset):
    scored = estimates.settlement_time_model(spark, dataset).toArrow()
    expected = query_operations(
        dataset, "operation_id, actual_ms", "queued >= '2022-10-25' AND actual_ms > 0"
    )
    assert to_multiset(scored.select([0, 1])) == to_multiset(expected)

    training_ms = query_operations(
        dataset, "actual_ms", "done < '2022-10-25' AND actual_ms > 0"
    )["actual_ms"]
    log_actual = np.log(scored["actual_ms"])
    log_mae = abs(log_actual - np.log(scored["predicted_ms"])).mean()
    assert log_mae < 0.35 * abs(log_actual - np.log(np.median(training_ms))).mean()


def make_history(holdout_status, holdout_ms):
    """Build a history with fixed training rows and start events, and configurable holdout outcomes."""
    rows = []
    for i in range(120):
        day, is_slow = 20 + i % 8, i % 3 == 0
        queued_row = tx(
            i,
            at(day),
            sender=i % 5,
            status="queued",
            transaction_type=f"type {is_slow}",
        )
        status = "blocked" if i % 6 == 0 else "done"
        delay_ms = 90_000 if is_slow else 900
        if day >= 25:
            status = holdout_status if i % 2 else "done"
            delay_ms = holdout_ms
        rows += [
            queued_row,
            queued_row._replace(
                status=status, amount=delay_ms, transaction_dt=at(day, ms=delay_ms)
            ),
        ]
    boundary_row = tx(999, at(24, "23:59:59"), status="queued")
    return [
        *rows,
        boundary_row,
        boundary_row._replace(
            status=holdout_status, transaction_dt=at(25, ms=holdout_ms)
        ),
    ]


@pytest.mark.parametrize(
    "query", [estimates.blocked_operation_model, estimates.settlement_time_model]
)
def test_predictions_have_no_future_data_leakage(spark, tmp_path_factory, query):
    def get_predictions(*holdout_args):
        dataset = write_dataset(
            tmp_path_factory.mktemp("future"),
            transaction_history=make_history(*holdout_args),
        )
        return {row[0]: row[2] for row in query(spark, dataset).collect()}

    baseline = get_predictions("done", 5)
    perturbed = get_predictions("blocked", 5_000_000)
    assert perturbed and perturbed == pytest.approx(
        {op_id: baseline[op_id] for op_id in perturbed}
    )


def test_saved_models_score_unseen_values(spark, tmp_path):
    train_df = transactions(spark, make_history("done", 900))
    empty_rates_df = rates(spark, [])
    unseen_row = tx(
        sender=77, currency=1, amount=-(2**63), country="?", transaction_type="?"
    )
    unseen_df = transactions(spark, [unseen_row])

    BlockingModel.train(label_operations(train_df), f"{tmp_path}/blocking")
    scored_df = BlockingModel.load(spark, f"{tmp_path}/blocking").score(unseen_df)
    assert 0 <= scored_df.first().blocked_probability <= 1

    SettlementModel.train(settled_operations(train_df), f"{tmp_path}/settlement")
    assert (
        0
        < SettlementModel.load(f"{tmp_path}/settlement")
        .predict(unseen_df)
        .first()
        .predicted_ms
        < np.inf
    )

    SegmentModel.train(
        sender_profiles(train_df, empty_rates_df), f"{tmp_path}/segments"
    )
    segments_df = SegmentModel.load(spark, f"{tmp_path}/segments").assign(
        sender_profiles(unseen_df, empty_rates_df)
    )
    assert segments_df.first().segment in range(5)


def test_models_handle_cold_start(spark, tmp_path):
    dataset = write_dataset(
        tmp_path, transaction_history=[tx(1, at(28), status="queued"), tx(1, at(29))]
    )
    assert estimates.blocked_operation_model(
        spark, dataset
    ).first().blocked_probability == pytest.approx(0.5)
    assert estimates.settlement_time_model(spark, dataset).first().predicted_ms > 0
    assert estimates.sender_segments(spark, dataset).first().segment == 0


def test_forecast_beats_mean_baseline_without_leakage(spark, dataset):
    forecast_df = estimates.volume_forecast(spark, dataset)
    hourly_sql = f"""WITH {PAYMENTS} SELECT currency_code, date_trunc('hour', transaction_dt), count(*)
                FROM payments WHERE date_update BETWEEN '2022-10-26' AND '2022-11-01' GROUP BY ALL"""
    assert to_multiset(
        forecast_df.where("actual_count > 0").drop("forecast_count")
    ) == to_multiset(run_sql(dataset, hourly_sql))

    baseline_sql = f"""WITH {PAYMENTS} SELECT currency_code, count(*) / 600
                 FROM payments WHERE date_update < '2022-10-26' GROUP BY ALL"""
    baseline = dict(list(to_multiset(run_sql(dataset, baseline_sql))))
    forecast_pdf = forecast_df.toArrow().to_pandas()
    assert (
        len(forecast_pdf) == 168 * len(baseline)
        and forecast_pdf.forecast_count.min() >= 0
    )
    error = abs(forecast_pdf.actual_count - forecast_pdf.forecast_count).sum()
    assert (
        error
        < 0.5
        * abs(
            forecast_pdf.actual_count - forecast_pdf.currency_code.map(baseline)
        ).sum()
    )

    train_df = Dataset(spark, dataset).transactions.where(
        F.col("transaction_dt") < october(26)
    )
    assert to_multiset(
        volume_forecast(train_df, october(26)).drop("actual_count")
    ) == to_multiset(forecast_df.drop("actual_count"))


def test_forecast_is_robust_to_missing_days_sparse_days_and_spikes(spark):
    normal_rows = [
        tx(0, at(day, f"{hour:02}:30:00"))
        for day in range(5, 26)
        if day != 12
        for hour in range(24)
    ]
    sparse_rows = [tx(0, at(day).replace(month=9)) for day in range(1, 31)]
    forecast_df = volume_forecast(
        transactions(spark, normal_rows + sparse_rows + [tx(0, at(20))] * 1_000),
        october(26),
    )
    assert [row.forecast_count for row in forecast_df.collect()] == pytest.approx(
        [1.0] * 168, rel=0.01
    )


def test_forecast_has_no_lookback_limit(spark):
    old_rows = [
        tx(0, at(day, f"{hour:02}:30:00").replace(year=2020))
        for day in range(1, 8)
        for hour in range(24)
    ]
    forecast_df = volume_forecast(transactions(spark, old_rows), october(26))
    assert to_multiset(forecast_df.select("forecast_count")) == {(1.0,): 168}


def test_segments_have_low_within_cluster_variance(spark, dataset):
    segments_pdf = (
        estimates.sender_segments(spark, dataset)
        .toArrow()
        .to_pandas()
        .set_index("account_number_from")
    )
    profiles_sql = f"""
        WITH {PAYMENTS}, {BASE_RATES}
        SELECT count(*), count(DISTINCT account_number_to), avg(abs(amount::DOUBLE * coalesce(rate, 1)))
        FROM payments LEFT JOIN base_rates USING (date_update, currency_from)
        GROUP BY account_number_from ORDER BY account_number_from"""
    features = segments_pdf.drop(columns="segment").sort_index()
    np.testing.assert_allclose(features, run_sql(dataset, profiles_sql).to_pandas())

    scaled = np.log1p(features)
    scaled = (scaled - scaled.mean()) / scaled.std(ddof=0)
    inertia = (
        (scaled - scaled.groupby(segments_pdf.segment).transform("mean")) ** 2
    ).values.sum()
    assert (
        set(segments_pdf.segment) == set(range(5))
        and inertia < 0.33 * (scaled**2).values.sum()
    )


def test_account_takeover_ranks_first_for_its_day(spark):
    rng = random.Random(2)
    rows = [
        tx(
            0,
            at(day, f"{rng.randrange(9, 18):02}:00:00"),
            sender,
            recipient,
            amount=rng.randrange(50, 500),
        )
        for day in range(1, 29)
        for sender, recipients in [
            (1, [7, 8]),
            (2, [7, 9]),
            (3, rng.sample(range(100, 10**6), 20)),
        ]
        for recipient in recipients
    ]
    rows += [
        tx(0, at(20, "03:00:00"), 2, 50 + n, amount=10**7, country="elsewhere")
        for n in range(5)
    ]
    rows += [tx(0, at(21, "03:00:00"), 1, 7), tx(0, at(22), sender=4)]
    anomalies_df = unusual_account_days(transactions(spark, rows)).where("unusual")
    assert to_multiset(
        anomalies_df.select("account_number", "transaction_date", "day_rank")
    ) == to_multiset([(2, october(20), 1)])


def test_all_account_days_are_ranked_and_short_history_account_can_rank_first(spark):
    rows = [tx(0, at(day), sender) for day in range(1, 21) for sender in (1, 2, 3)]
    rows += [tx(0, at(day), sender=4) for day in range(1, 5)] + [
        tx(0, at(20), sender=5)
    ]
    rows += [
        tx(0, at(20, "03:00:00"), 4, 50 + n, amount=10**9, country="elsewhere")
        for n in range(500)
    ]
    actual = unusual_account_days(transactions(spark, rows)).collect()
    ranking = sorted(
        (r.day_rank, r.account_number, r.unusual)
        for r in actual
        if r.transaction_date == october(20)
    )
    assert len(actual) == 66 and [rank for rank, _, _ in ranking] == [1, 2, 3, 4, 5]
    assert [entry for entry in ranking if entry[2]] == [(1, 4, True)]


def test_takeover_review_prioritizes_disputed_account_days(spark, dataset):
    actual = estimates.takeover_review(spark, dataset).toArrow()
    claims_sql = f"""
        SELECT account_number_from, transaction_dt::DATE, count(DISTINCT operation_id) FILTER (
            operation_id IN (SELECT operation_id FROM payment_disputes WHERE lower(reason) = 'unauthorised'))
        FROM recent_transactions WHERE {IS_PAYMENT} GROUP BY 1, 2"""
    claim_counts = actual.select(
        ["account_number", "transaction_date", "claimed_operations"]
    )
    assert to_multiset(claim_counts) == to_multiset(run_sql(dataset, claims_sql))

    account_days_pdf = actual.to_pandas()
    has_claim = account_days_pdf.claimed_operations > 0
    assert has_claim.mean() < 0.05 and has_claim[account_days_pdf.unusual].mean() > 0.5
    assert (
        account_days_pdf.day_rank[has_claim].median()
        < 0.2 * account_days_pdf.day_rank.median()
    )
