"""End-to-end tests for the batch jobs. The invalid records are synthetic test data."""

import pytest

from tallymill.plans import daily, mart
from tallymill.plans.feed import replay_rejects, split_feed
from tallymill.plans.staging import (
    Delivery,
    ImportReport,
    import_source,
    import_strictly,
)
from tallymill.plans.tables import bulk_load, init_tables
from tallymill.schemas import (
    CORE_TABLES,
    FEED,
    FEED_QUARANTINE,
    FINISHED_DAYS,
    MART,
    RATES,
    TRANSACTIONS,
)
from tallymill.session import create_local_df
from tallymill.sources.store import Store
from tests.support import (
    RATE_HEADER,
    TRANSACTION_HEADER,
    Stop,
    at,
    to_multiset,
    list_data_files,
    line,
    october,
    rate,
    rates,
    stop_before_move,
    transactions,
    tx,
    write_lines,
)

VALID_ROWS = [tx(day, at(day), currency=430) for day in (1, 2, 3)]
CONFLICTING_ROWS = [tx(8, at(2), amount=1), tx(8, at(2), amount=2)]
BAD_AMOUNT = tx(9, at(2), amount="abc")
UNDATED = tx(10, "soon")
RATE_ROWS = [rate(430, 1, "2.000"), rate(430, 3, "0.500")]


def make_delivery(
    spark,
    input_dir,
    records=(*VALID_ROWS, *CONFLICTING_ROWS, BAD_AMOUNT, UNDATED),
    rate_rows=RATE_ROWS,
):
    return Delivery.open(
        spark,
        write_lines(
            input_dir / "transactions_batch_1.csv", TRANSACTION_HEADER, *records
        ),
        write_lines(input_dir / "currencies_history.csv", RATE_HEADER, *rate_rows),
    )


def snapshot_tables(store):
    tables = [*map(store.table, CORE_TABLES), store.withheld(TRANSACTIONS)]
    return [to_multiset(table.read()) for table in tables]


def read_daily_totals(store):
    return {
        row.date_update.day: row.amount_total
        for row in store.table(MART).read().collect()
    }


@pytest.fixture(scope="module")
def backfilled(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("backfill")
    store = Store(spark, base_dir / "store")
    daily.backfill(store, make_delivery(spark, base_dir), october(1), october(3))
    return store


def test_import_accounts_for_every_record(spark, store, tmp_path):
    report = import_source(
        store, make_delivery(spark, tmp_path).transactions, [october(2)]
    )
    assert report == ImportReport("transactions", 7, 2, 3, 2, 1, 1, 0, 0)
    assert to_multiset(store.table(TRANSACTIONS).read()) == to_multiset([VALID_ROWS[1]])
    assert to_multiset(store.increment(TRANSACTIONS).read()) == to_multiset(
        [VALID_ROWS[1], *CONFLICTING_ROWS]
    )
    assert to_multiset(store.withheld(TRANSACTIONS).read()) == to_multiset(
        CONFLICTING_ROWS
    )
    assert to_multiset(store.rejects(TRANSACTIONS).read()) == to_multiset(
        [
            (
                "transactions_batch_1.csv",
                line(BAD_AMOUNT),
                "malformed",
                "amount",
                october(2),
            ),
            (
                "transactions_batch_1.csv",
                line(UNDATED),
                "malformed",
                "transaction_dt",
                october(2),
            ),
        ]
    )


def test_import_reads_valid_and_rejected_partitions_separately(
    spark, store, tmp_path, folder_filters
):
    import_source(
        store, make_delivery(spark, tmp_path).transactions, [october(1), october(2)]
    )
    assert folder_filters["transactions_rej"] == ["isnotnull(reason)"]
    assert folder_filters["transactions_inc"] == ["isnull(reason)"]


def test_fully_rejected_import_preserves_reasons_and_duplicates(spark, store, tmp_path):
    error_cases = [
        ("a,b", "ragged", None),
        (",,,,,,,,", "missing", "operation_id"),
        (line(tx(status="x" * 16)), "oversize", "status"),
        (line(UNDATED), "malformed", "transaction_dt"),
    ] * 2
    files = make_delivery(
        spark, tmp_path, ["", *(raw_line for raw_line, *_ in error_cases)]
    ).transactions
    assert import_source(store, files, [october(1)]) == ImportReport(
        "transactions", 8, 0, 0, 8, 0, 0, 0, 0
    )
    expected = [
        ("transactions_batch_1.csv", *error_case, october(1))
        for error_case in error_cases
    ]
    assert to_multiset(store.rejects(TRANSACTIONS).read()) == to_multiset(expected)
    assert (
        store.table(TRANSACTIONS).days() == store.increment(TRANSACTIONS).days() == []
    )


def test_rerun_with_corrected_files_clears_rejects_for_that_day_only(
    spark, store, tmp_path
):
    import_source(
        store, make_delivery(spark, tmp_path).transactions, [october(1), october(2)]
    )
    import_source(
        store,
        make_delivery(spark, tmp_path / "mended", VALID_ROWS).transactions,
        [october(2)],
    )
    assert store.rejects(TRANSACTIONS).days() == [october(1)]
    assert store.withheld(TRANSACTIONS).read().isEmpty()


def test_header_only_file_clears_increment_and_preserves_history(
    spark, store, tmp_path
):
    import_source(store, make_delivery(spark, tmp_path).transactions, [october(1)])
    report = import_source(
        store, make_delivery(spark, tmp_path / "empty", []).transactions, [october(1)]
    )
    assert report.records_read == 0 and store.increment(TRANSACTIONS).read().isEmpty()
    assert to_multiset(store.table(TRANSACTIONS).read()) == to_multiset(VALID_ROWS[:1])


def test_strict_import_loads_only_sources_that_pass_validation(spark, store, tmp_path):
    validation_df, reports = import_strictly(
        store, make_delivery(spark, tmp_path, [*VALID_ROWS, BAD_AMOUNT]), [october(1)]
    )
    passed_by_source = dict(
        validation_df.select("source_name", "source_passes").collect()
    )
    assert passed_by_source == {"transactions": False, "currencies": True}
    assert [report.source_name for report in reports] == ["currencies"]
    assert (
        store.table(TRANSACTIONS).days() == store.increment(TRANSACTIONS).days() == []
    )


def test_backfill_matches_out_of_order_daily_runs(spark, store, tmp_path, backfilled):
    delivery = make_delivery(spark, tmp_path)
    for day in (3, 1, 2):
        daily.run_day(store, delivery, october(day))
    assert snapshot_tables(store) == snapshot_tables(backfilled)
    assert read_daily_totals(store) == {1: 200, 2: 100, 3: 50}

    files_before = [list_data_files(store.table(spec)) for spec in CORE_TABLES]
    daily.backfill(store, delivery, october(1), october(3))
    assert [list_data_files(store.table(spec)) for spec in CORE_TABLES] == files_before


@pytest.mark.parametrize("table", ["currencies", "transactions", "global_metrics"])
def test_catch_up_resumes_after_failure(
    spark, store, tmp_path, monkeypatch, backfilled, table
):
    delivery = make_delivery(spark, tmp_path)
    date_range = (october(1), october(3))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_before_move(
            patch,
            lambda _, dst: f"store/{table}/" in dst and dst.endswith("2022-10-03"),
        )
        daily.catch_up(store, delivery, *date_range, days_per_step=2)
    assert (
        store.table(FINISHED_DAYS).days()
        == store.table(MART).days()
        == [october(1), october(2)]
    )
    committed_files = list_data_files(store.table(TRANSACTIONS)) | list_data_files(
        store.table(MART)
    )

    assert daily.catch_up(store, delivery, *date_range) == [october(3)]
    assert daily.catch_up(store, delivery, *date_range) == []
    assert snapshot_tables(store) == snapshot_tables(backfilled)
    assert to_multiset(store.rejects(TRANSACTIONS).read()) == to_multiset(
        backfilled.rejects(TRANSACTIONS).read()
    )
    assert committed_files <= list_data_files(
        store.table(TRANSACTIONS)
    ) | list_data_files(store.table(MART))

    init_tables(store, reset=True)
    assert store.table(FINISHED_DAYS).days() == []


def test_load_status_counts_history_with_aggregate_pushdown(backfilled, capsys):
    status_df = daily.load_status(backfilled, october(2), october(4))
    status_df.explain()
    plan = capsys.readouterr().out
    assert "PushedAggregation: [COUNT(*)]" in plan and "transaction_dt" not in plan
    assert to_multiset(status_df) == to_multiset(
        [
            (october(2), 1, 1, 0, 1, 1, 1),
            (october(3), 1, 1, 1, 1, 1, 0),
            (october(4), None, 0, 0, 0, 0, 0),
        ]
    )


def test_load_status_includes_nulls_and_duplicates_and_counts_split_files_once(
    spark, store, request
):
    def get_row_counts():
        return dict(
            daily.load_status(store, october(1), october(2))
            .select("load_date", "transaction_rows")
            .collect()
        )

    assert get_row_counts() == {october(1): 0, october(2): 0}

    rows = [
        tx(),
        tx(),
        tx(operation_id=None, amount=None),
        tx(transaction_dt=None),
        tx(3, at(3)),
    ]
    history = bulk_load(store, {TRANSACTIONS: transactions(spark, rows)}).table(
        TRANSACTIONS
    )
    history.replace_days(transactions(spark, [tx()]), [], add_to=[october(1)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    assert get_row_counts() == {october(1): 4, october(2): 0}


def test_refresh_does_not_delete_mart_rows(spark, store):
    bulk_load(store, {TRANSACTIONS: transactions(spark, VALID_ROWS)})
    mart.refresh_mart(store, [october(1)])
    blocked_df = transactions(spark, [VALID_ROWS[0]._replace(status="blocked")])
    assert mart.apply_corrections(store, blocked_df, rates(spark, [])) == [october(1)]
    assert (
        read_daily_totals(store) == {1: 100} and store.increment(MART).read().isEmpty()
    )


def test_stale_days_persist_when_interrupted_before_refresh(spark, store):
    bulk_load(
        store,
        {TRANSACTIONS: transactions(spark, VALID_ROWS), RATES: rates(spark, RATE_ROWS)},
    )
    late_df = transactions(spark, [tx(7, at(1), currency=430), VALID_ROWS[1]])
    rates_df = rates(spark, [rate(430, 3, "3.000"), rate(420, 2, "9.000", base=430)])
    mart.merge_corrections(store, late_df, rates_df)

    assert mart.apply_corrections(store, late_df, rates_df) == [october(1), october(3)]
    assert read_daily_totals(store) == {1: 400, 3: 300}
    assert mart.apply_corrections(store, late_df, rates_df) == []


def test_replay_recovers_padded_records_idempotently(spark, store):
    padded_ts = f" {at(1)} "
    records = [
        tx(1),
        tx(2, padded_ts),
        tx(3, padded_ts, amount=1),
        tx(3, padded_ts, amount=2),
        tx(4, amount="\t1"),
    ]
    feed_rows = [(n, at(5), *map(str, record)) for n, record in enumerate(records)]
    split_feed(store, create_local_df(spark, feed_rows, FEED.ddl))
    quarantine = store.table(FEED_QUARANTINE)
    history = store.table(TRANSACTIONS)

    outcomes = dict(replay_rejects(store).select("record_id", "outcome").collect())
    assert outcomes == {1: "insert", 2: "withheld", 3: "withheld", 4: "rejected"}
    assert to_multiset(history.read()) == to_multiset([tx(2)])
    assert to_multiset(quarantine.read().select(FEED.columns)) == to_multiset(
        feed_rows[2:]
    )
    assert mart.refresh_stale_days(store) == [october(1)] and read_daily_totals(
        store
    ) == {1: 100}

    files_before = list_data_files(quarantine), list_data_files(history)
    replay_rejects(store)
    assert (list_data_files(quarantine), list_data_files(history)) == files_before
