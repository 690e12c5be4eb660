"""Test mart metrics and currency conversion against hand-calculated values."""

from tallymill.operators.metrics import global_metrics
from tallymill.reports.conversion import convert_at_last_known_rate, cross_rate_fill
from tests.support import at, to_multiset, october, rate, rates, transactions, tx

RATE_ROWS = [
    rate(430, 1, "0.950"),
    rate(420, 1, "1.050", base=430),
    rate(450, 1, "0.500"),
    rate(460, 1, "0.000"),
    rate(410, 2, "2.000"),
]

TRANSACTION_ROWS = [
    tx(1, at(1, "00:00:00"), currency=430, amount=100),
    tx(2, currency=430, amount=200),
    tx(3, at(1, "23:59:59", 999), sender=2, currency=430, amount=10),
    tx(4, sender=3, amount=500),
    tx(5, sender=3, amount=-200),
    tx(6, sender=4, currency=410, amount=70),
    tx(7, sender=5, currency=450, amount=-5),
    tx(8, sender=6, currency=460, amount=123),
    tx(9, sender=-1, currency=430),
    tx(10, recipient=0, currency=430),
    tx(2, at(1, "11:59:00"), currency=430, status="queued"),
    tx(11, currency=430, status="Done"),
    tx(12, at(2, "00:00:00"), currency=410, amount=40),
]


def test_global_metrics_returns_expected_rows(spark):
    mart_df = global_metrics(
        transactions(spark, TRANSACTION_ROWS).repartition(3), rates(spark, RATE_ROWS)
    )
    assert to_multiset(mart_df) == to_multiset(
        [
            (october(1), 410, 70, 1, 1, 1),
            (october(1), 420, 300, 2, 2, 1),
            (october(1), 430, 295, 3, 2, 2),
            (october(1), 450, -3, 1, 1, 1),
            (october(1), 460, 0, 1, 1, 1),
            (october(2), 410, 80, 1, 1, 1),
        ]
    )


def test_totals_are_exact_beyond_double_precision(spark):
    mart_df = global_metrics(
        transactions(spark, [tx(amount=2**62 + 1)]),
        rates(spark, [rate(420, 1, "0.500")]),
    )
    assert mart_df.first().amount_total == 2**61 + 1


def test_base_currency_is_configurable(spark):
    mart_df = global_metrics(
        transactions(spark, [tx(amount=1000)]), rates(spark, RATE_ROWS), base=430
    )
    assert mart_df.first().amount_total == 1050


def test_last_known_rate_ignores_future_rates(spark):
    transactions_df = transactions(
        spark, [tx(day, at(day), currency=410) for day in (1, 2, 30)]
    )
    actual = sorted(
        convert_at_last_known_rate(transactions_df, rates(spark, RATE_ROWS)).collect()
    )
    assert [row.rate_date for row in actual] == [None, october(2), october(2)]
    assert [row.amount_total for row in actual] == [100, 200, 200]


def test_cross_rate_uses_shortest_path_and_breaks_ties_numerically(spark):
    currency_pairs = [
        (420, 1000),
        (420, 90),
        (1000, 1),
        (90, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 420),
        (7, 4),
    ]
    rate_rows = [rate(target, 1, "2.000", base) for base, target in currency_pairs] + [
        rate(4, 1, "0.000")
    ]
    transactions_df = transactions(spark, [tx(currency=code) for code in (420, 4, 7)])
    actual_df = cross_rate_fill(transactions_df, rates(spark, rate_rows)).select(
        "hops", "route", "amount_converted"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(0, "420", 100.0), (5, "420>90>1>2>3>4", 3200.0), (None, None, None)]
    )
