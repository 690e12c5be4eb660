"""Test reports on small edge-case inputs against manually calculated results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pytest

from tallymill.operators.validation import valid_records
from tallymill.plans.mart import refresh_mart
from tallymill.plans.merge import merge_into
from tallymill.plans.tables import bulk_load
from tallymill.queries.catalog import QUERIES
from tallymill.reports.feed import is_late, mart_revisions
from tallymill.schemas import MART, RATES, TRANSACTIONS
from tallymill.sources.dataset import Dataset
from tests.support import (
    TRANSACTION_HEADER,
    at,
    to_multiset,
    line,
    october,
    make_operation_id,
    rate,
    tx,
    write_dataset,
)

HOUR_MS = 3_600_000
FIRST, SECOND = october(1), october(2)
IMPORT_OF_FIRST = at(2, "12:05:00")
JUST_TOO_LATE = at(2, "12:05:00", 1)


@dataclass(frozen=True)
class Case:
    exports: dict
    expected: list
    where: str = "true"


def make_history_exports(*rows, rates=(), **extra_exports):
    return {"transaction_history": rows, "rate_history": rates, **extra_exports}


def feed(*deliveries):
    return {
        "transaction_feed": [
            (n, received_at, *map(str, row))
            for n, (received_at, row) in enumerate(deliveries)
        ]
    }


def make_batch_lines(*files):
    return [
        (batch, n, text)
        for batch, lines in enumerate(files, 1)
        for n, text in enumerate(lines)
    ]


CASES = {
    "eligibility_funnel": Case(
        make_history_exports(
            tx(),
            tx(status=" DONE "),
            tx(status="\tdone", sender=0),
            tx(sender=0, recipient=0),
            tx(recipient=-1),
        ),
        [(FIRST, 420, 5, 2, 1, 1, 1, 1)],
    ),
    "period_metrics": Case(
        # Sunday and Monday fall in different weeks, and each daily total of 0.5 is rounded before summing.
        make_history_exports(
            tx(1, at(2), amount=1),
            tx(2, at(3), amount=1),
            rates=[rate(420, 2, "0.5"), rate(420, 3, "0.5")],
        ),
        [
            ("week", date(2022, 9, 26), None, 1, 1, 1, 1.0),
            ("week", october(3), None, 1, 1, 1, 1.0),
            ("month", FIRST, None, 2, 2, 1, 2.0),
        ],
        "grain <> 'day' AND currency_from IS NULL",
    ),
    "turnover_trend": Case(
        make_history_exports(
            tx(1, at(30).replace(month=9), amount=10), tx(2, at(6), amount=5)
        ),
        [
            (FIRST, 420, 0, -10, 10, 10),
            (october(6), 420, 5, 5, 15, 15),
            (october(7), 420, 0, -5, 5, 15),
        ],
        "date_update IN ('2022-10-01', '2022-10-06', '2022-10-07')",
    ),
    "country_type_breakdown": Case(
        make_history_exports(
            tx(country="a", amount=1),
            tx(country="A", amount=2),
            rates=[rate(420, 1, "0.333")],
        ),
        [
            ("country", "a", None, Decimal("0.333"), 1, 1),
            ("country", "A", None, Decimal("0.666"), 1, 1),
            ("all", None, None, Decimal("0.999"), 2, 1),
        ],
        "transaction_type IS NULL",
    ),
    "reversal_exposure": Case(
        make_history_exports(
            tx(1),
            tx(1, at(2), status="reversed"),
            tx(2, amount=7),
            tx(2, at(1, ms=-1), status="reversed"),
        ),
        [(FIRST, 420, 2, 1, 107, 7)],
    ),
    "top_senders": Case(
        make_history_exports(
            *(tx(sender=n) for n in range(1, 12)), tx(sender=12, amount=101)
        ),
        [(FIRST, 420, 1, 12, 101, 1, 1201), (FIRST, 420, 10, 9, 100, 1, 1201)],
        "sender_rank NOT BETWEEN 2 AND 9",
    ),
    "rolling_active_senders": Case(
        make_history_exports(tx(1, at(1)), tx(1, at(1)), tx(2, at(7), sender=2)),
        [
            (october(7), 420, 1, 2, 2, 1),
            (october(8), 420, 0, 1, 2, 0),
            (october(28), 420, 0, 0, 2, 0),
            (october(29), 420, 0, 0, 1, 0),
        ],
        "day(date_update) IN (7, 8, 28, 29)",
    ),
    "sender_retention": Case(
        make_history_exports(tx(1, at(3)), tx(2, at(9), sender=2), tx(3, at(17))),
        [
            (october(3), 0, 2, 2, 1.0),
            (october(3), 1, 2, 0, 0.0),
            (october(3), 2, 2, 1, 0.5),
        ],
    ),
    "account_net_flow": Case(
        make_history_exports(tx(1, at(1)), tx(2, at(2), sender=9, amount=5)),
        [
            (1, 420, FIRST, 0, 100, -100),
            (9, 420, FIRST, 100, 0, 100),
            (9, 420, SECOND, 5, 5, 100),
        ],
    ),
    "suspected_double_payments": Case(
        make_history_exports(
            tx(2),
            tx(2),
            tx(1),
            tx(3, at(1, ms=60_000)),
            tx(3, at(1, ms=60_001)),
            tx(4, at(1, ms=120_001)),
        ),
        [
            (make_operation_id(2), at(1), 1, 9, 420, 100, 1, 0),
            (make_operation_id(3), at(1, ms=60_000), 1, 9, 420, 100, 2, 60_000),
            (make_operation_id(4), at(1, ms=120_001), 1, 9, 420, 100, 1, 60_000),
        ],
    ),
    "sender_velocity": Case(
        make_history_exports(
            *(
                tx(0, at(1, "23:30:00", ms))
                for ms in (0, 1, HOUR_MS, HOUR_MS, 3 * HOUR_MS)
            )
        ),
        [(1, FIRST, 2, 2, at(1, "23:30:00", 1)), (1, SECOND, 3, 3, at(2, "00:30:00"))],
    ),
    "amount_outliers": Case(
        make_history_exports(
            *(
                tx(n, amount=amount)
                for n, amount in enumerate([2, 2, 2, 2, -2, 9, 9, 9, 100, -101])
            )
        ),
        [(make_operation_id(9), at(1), 1, 420, -101, 2, 10)],
    ),
    "feed_quality_profile": Case(
        feed(*((at(2), tx(currency=code)) for code in ["420", "+420.0", "NA", "é"])),
        [(SECOND, "currency_code", 4, 1, 1, 0, 1, 6)],
        "column_name = 'currency_code'",
    ),
    "late_arrival_report": Case(
        feed(
            (IMPORT_OF_FIRST, tx(1)),
            (JUST_TOO_LATE, tx(1, amount=5)),
            (JUST_TOO_LATE, tx(2)),
        ),
        [(FIRST, 3, 2, 1, 1, JUST_TOO_LATE, True)],
    ),
    "mart_revisions": Case(
        feed(
            (at(2), tx(1)),
            (IMPORT_OF_FIRST, tx(1, amount=5)),
            (at(2), tx(2)),
            (JUST_TOO_LATE, tx(2, amount=7)),
        ),
        [(FIRST, 420, 1, 2, 100, 12)],
    ),
    "transaction_versions": Case(
        feed((at(2), tx()), (at(3), tx()), (at(4), tx(amount=5)), (at(4), tx())),
        [
            (*tx(), 1, at(2), at(4)),
            (*tx(amount=5), 2, at(4), at(4)),
            (*tx(), 3, at(4), None),
        ],
    ),
    "operation_latest_status": Case(
        make_history_exports(
            tx(1, at(1)),
            tx(1, at(2), status="processing", amount=1),
            tx(1, at(2)),
            tx(1, at(2), amount=101),
        ),
        [(*tx(1, at(2)), at(1), 4)],
    ),
    "double_counted_operations": Case(
        make_history_exports(tx(1), tx(1, amount=7), tx(1, at(2), currency=410), tx(2)),
        [(make_operation_id(1), 3, 2, 2, at(1), at(2), 420, 100)],
    ),
    "operation_lifecycle_audit": Case(
        make_history_exports(
            tx(1, status="queued"),
            tx(2),
            tx(2, at(2), status="blocked", amount=1),
            tx(3, status="queued"),
            tx(3),
        ),
        [(FIRST, 3, 1, 1, 1, 1)],
    ),
    "status_transitions": Case(
        make_history_exports(
            *(
                row
                for n in (0, 5, 9, 20)
                for row in (tx(n, status="processing"), tx(n, at(1, ms=n))) * 2
            )
        ),
        [(FIRST, "processing", "done", 4, 5, 20, 20)],
    ),
    "conversion_audit": Case(
        make_history_exports(
            *(tx(sender=n, amount=-1) for n in (1, 1, 2)),
            tx(currency=430),
            rates=[rate(420, 1, "0.5")],
        ),
        [
            (FIRST, 420, -3, Decimal("0.5"), False, Decimal("-1.5"), -2, 1.5, 2),
            (FIRST, 430, 100, None, True, 100, 100, 1.0, 1),
        ],
    ),
    "metrics_every_base": Case(
        make_history_exports(
            tx(),
            tx(currency=430, amount=10),
            rates=[rate(430, 1, "0"), rate(420, 2, "2", base=430)],
        ),
        [(FIRST, 420, 100, 0, 0), (FIRST, 430, 110, 1, 1)],
    ),
    "suspect_rate_exposure": Case(
        make_history_exports(
            tx(currency=430),
            tx(currency=440),
            rates=[
                rate(430, 1, "1.1"),
                rate(440, 1, "1.101"),
                *(rate(420, 1, "1", base) for base in (430, 440)),
            ],
        ),
        [(FIRST, 440, Decimal("1.101"), 1, 1, 100, 110)],
    ),
    "upsert_change_log": Case(
        make_history_exports(
            tx(1),
            tx(1),
            tx(2),
            transaction_increment=[
                tx(1, amount=-5),
                tx(2, amount=1),
                tx(2, amount=2),
                tx(3),
            ],
        ),
        [(make_operation_id(1), at(1), "amount", "100", "-5")],
    ),
    "restatement_impact": Case(
        make_history_exports(
            *(tx(day, at(day)) for day in (1, 2, 3)),
            transaction_increment=[
                tx(1, at(1), amount=5),
                tx(2, at(2), status="blocked"),
            ],
            rate_increment=[rate(420, 1, "2")],
        ),
        [(FIRST, 420, 100, 5, 10, 1, 1), (SECOND, 420, 100, None, None, 1, 0)],
    ),
    "bind_columns": Case(
        {
            "transaction_lines": make_batch_lines(
                ["a,b", "1,2", "NA,2", "1"], ["A,b,a,a", "1,2,3,"], ["b", "1"]
            )
        },
        [
            (1, "operation_id", "a", 1, 1),
            (2, "operation_id", "a", 3, 1),
            (3, "operation_id", "a", None, 0),
        ],
        "target_column = 'operation_id'",
    ),
    "file_history_reconciliation": Case(
        make_history_exports(
            *map(tx, (1, 3, 4, 5)),
            tx(4, amount=1),
            transaction_lines=make_batch_lines(
                [
                    TRANSACTION_HEADER,
                    *map(line, [tx(1, amount=1), *map(tx, (1, 2, 4, 5, 5))]),
                ]
            ),
        ),
        [(FIRST, 1, 1, 1, 1, 1, True)],
    ),
    "currency_txn_count": Case(
        make_history_exports(tx(), tx(), tx(status="Done"), tx(2, at(2), amount=0)),
        [(make_operation_id(1), at(1), FIRST, 420, 1, 100, 2)] * 2
        + [(make_operation_id(2), at(2), SECOND, 420, 1, 0, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_case(name, dataset_dir):
        return to_multiset(
            QUERIES[name]
            .run(spark, write_dataset(dataset_dir, **CASES[name].exports))
            .filter(CASES[name].where)
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == to_multiset(CASES[name].expected)


def test_mart_revisions_baseline_matches_published_mart(spark, store, awkward_dataset):
    dataset = Dataset(spark, awkward_dataset)
    summary = merge_into(
        store,
        TRANSACTIONS,
        valid_records(dataset.feed, TRANSACTIONS).filter(~is_late()),
    )
    refresh_mart(bulk_load(store, {RATES: dataset.rates}), summary.days())
    baseline_df = mart_revisions(dataset.feed, dataset.rates).filter(
        "cnt_at_import > 0"
    )
    published_df = (
        store.table(MART).read().select(*MART.key, "cnt_transactions", "amount_total")
    )
    assert summary.key_count("withheld") > 0
    assert to_multiset(
        baseline_df.select(*MART.key, "cnt_at_import", "total_at_import")
    ) == to_multiset(published_df)
