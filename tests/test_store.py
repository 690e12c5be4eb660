"""Test which data table writes modify and how tables recover from interrupted writes."""

import threading
from contextlib import suppress
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallymill.operators import skew
from tallymill.operators.upsert import DuplicateKeyError, upsert
from tallymill.plans.merge import MergePlan, load_increment, merge_into
from tallymill.plans.tables import bulk_load, compact, init_tables
from tallymill.reports.increments import find_duplicate_keys
from tallymill.reports.storage import layout_audit, replaced_files
from tallymill.schemas import LINE_REJECTS, TRANSACTIONS
from tallymill.session import create_local_df
from tallymill.sources.scratch import Scratch, with_unsorted_partition_writes
from tallymill.sources.store import Store, UnfinishedWriteError
from tests.support import (
    Stop,
    at,
    to_multiset,
    list_data_files,
    october,
    stop_before_move,
    transactions,
    tx,
)

STORED_ROWS = [
    tx(1, at(1)),
    tx(2, at(2)),
    tx(2, at(2)),
    tx(2, at(2), amount=5),
    tx(3, at(3)),
]


@pytest.fixture
def history(spark, store):
    return bulk_load(store, {TRANSACTIONS: transactions(spark, STORED_ROWS)}).table(
        TRANSACTIONS
    )


def merge(store, *rows):
    return merge_into(store, TRANSACTIONS, transactions(store.spark, rows))


def test_init_keeps_rows_and_reset_keeps_only_rejects(spark, store, history):
    rejected_row = ("a.csv", "x", "ragged", None, october(1))
    store.rejects(TRANSACTIONS).replace_all(
        create_local_df(spark, [rejected_row], LINE_REJECTS.ddl)
    )
    init_tables(store)
    assert to_multiset(history.read()) == to_multiset(STORED_ROWS)

    for _ in range(2):
        tables = init_tables(store, reset=True)
        assert len(tables) == 6
        assert all(table.read().isEmpty() for table in tables)
    assert to_multiset(store.rejects(TRANSACTIONS).read()) == to_multiset(
        [rejected_row]
    )


def test_empty_load_leaves_empty_table_readable_as_parquet(spark, store):
    load_increment(store, TRANSACTIONS, transactions(spark, STORED_ROWS))
    empty_df = transactions(spark, [])
    assert load_increment(store, TRANSACTIONS, empty_df).isEmpty()
    parquet_df = spark.read.parquet(store.increment(TRANSACTIONS).path)
    assert parquet_df.dtypes == empty_df.dtypes and parquet_df.isEmpty()


def test_replace_days_rejects_rows_outside_target_partitions(spark, history):
    with pytest.raises(ValueError, match="outside the days"):
        history.replace_days(
            transactions(spark, [tx(7, at(1)), tx(8, at(2))]), [october(1)]
        )
    assert to_multiset(history.read()) == to_multiset(STORED_ROWS)


@pytest.mark.parametrize("broadcast_rows", [0, 1, 100])
def test_merge_rewrites_only_changed_partitions(
    store, history, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    files_before = list_data_files(history)
    corrected_row = tx(2, at(2), amount=5)
    new_row = tx(2, at(2, ms=1))
    increment = [
        tx(1, at(1)),
        corrected_row,
        new_row,
        new_row,
        tx(3, at(3), amount=1),
        tx(3, at(3), amount=2),
    ]

    summary = merge(store, *increment)
    assert [
        summary.key_count(action)
        for action in ("insert", "update", "unchanged", "withheld")
    ] == [1] * 4
    assert to_multiset(history.read()) == to_multiset(
        [
            STORED_ROWS[0],
            corrected_row,
            corrected_row,
            corrected_row,
            new_row,
            STORED_ROWS[-1],
        ]
    )
    assert to_multiset(store.withheld(TRANSACTIONS).read()) == to_multiset(
        increment[-2:]
    )
    assert {name.split("/")[0] for name in files_before - list_data_files(history)} == {
        "transaction_date=2022-10-02"
    }

    files_after = list_data_files(history)
    assert merge(store, *increment).days("insert", "update") == []
    assert list_data_files(history) == files_after


def test_insert_only_merge_does_not_rewrite_files(store, history):
    files_before = list_data_files(history)
    new_rows = [tx(7, at(1)), tx(8, at(9))]
    merge(store, *new_rows)
    assert files_before < list_data_files(history) and to_multiset(
        history.read()
    ) == to_multiset(STORED_ROWS + new_rows)


def test_merge_writes_prune_key_partitions_by_action(store, history, folder_filters):
    merge(
        store,
        tx(1, at(1)),
        tx(2, at(2), amount=7),
        tx(7),
        tx(8, amount=1),
        tx(8, amount=2),
    )

    def get_scanned_actions(table_name):
        filters = " ".join(folder_filters[table_name])
        return {
            action
            for action in ("insert", "update", "unchanged", "withheld")
            if action in filters
        }

    assert get_scanned_actions("transactions") == {"insert", "update"}
    assert get_scanned_actions("transactions_withheld") == {"withheld"}


def test_merge_handles_nulls_duplicates_and_empty_input(store, history):
    null_id_row = tx(operation_id=None)
    blank_row = tx(7, country="", amount=None)
    null_status_row = tx(3, at(3), status=None)
    summary = merge(
        store, null_id_row, null_id_row, blank_row, blank_row, null_status_row
    )
    assert (
        summary.key_count("insert"),
        summary.key_count("update"),
        summary.row_count,
    ) == (2, 1, 5)
    assert merge(store).key_count() == 0
    assert to_multiset(history.read()) == to_multiset(
        [*STORED_ROWS[:-1], null_status_row, null_id_row, blank_row]
    )


@pytest.mark.parametrize(
    "labels", [[], ["a", None, "b", "a", None], [f"label {n}" for n in range(50)]]
)
def test_partitioned_scratch_write_round_trips_rows(spark, labels):
    df = create_local_df(
        spark, [(label, 1) for label in labels], "label string, number bigint"
    )
    original_conf = spark.conf.getAll
    with Scratch(spark) as scratch:
        saved_df = scratch.save_divided(with_unsorted_partition_writes(df), "label")
        assert saved_df.dtypes == df.dtypes and to_multiset(saved_df) == to_multiset(df)
    assert saved_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_merge_handles_partition_with_mistyped_year(spark, store, history):
    mistyped_year_row = tx(7, at(1).replace(year=202))
    with Scratch(spark) as scratch:
        merge_plan = MergePlan(
            store, TRANSACTIONS, transactions(spark, [mistyped_year_row]), scratch
        )
        merge_plan.write()
        actions_df = merge_plan.labelled(transactions(spark, STORED_ROWS)).select(
            "action"
        )
        assert to_multiset(actions_df) == {("retained",): 5, ("insert",): 1}
    assert to_multiset(
        history.read([mistyped_year_row.transaction_dt.date()])
    ) == to_multiset([mistyped_year_row])


def test_upsert_assigns_action_per_stored_row_for_duplicate_keys(spark):
    merged_df = upsert(
        transactions(spark, STORED_ROWS),
        transactions(spark, [tx(2, at(2), amount=5)]),
        TRANSACTIONS,
    )
    assert to_multiset(merged_df.select("action")) == {
        ("retained",): 2,
        ("update",): 2,
        ("unchanged",): 1,
    }


def test_withheld_rows_are_retained_until_key_is_redelivered(store, history):
    first_conflict = [tx(7, amount=1), tx(7, amount=2)]
    second_conflict = [tx(8, amount=1), tx(8, amount=2)]
    merge(store, *first_conflict)
    merge(store, *second_conflict)
    assert to_multiset(store.withheld(TRANSACTIONS).read()) == to_multiset(
        first_conflict + second_conflict
    )
    merge(store, first_conflict[0])
    assert to_multiset(store.withheld(TRANSACTIONS).read()) == to_multiset(
        second_conflict
    )


def test_strict_mode_rejects_exact_duplicates(spark, store, history):
    duplicates_df = transactions(spark, [tx(7), tx(7)])
    files_before = list_data_files(history)
    with pytest.raises(DuplicateKeyError), Scratch(spark) as scratch:
        MergePlan(store, TRANSACTIONS, duplicates_df, scratch, strict=True)
    with pytest.raises(DuplicateKeyError):
        find_duplicate_keys(duplicates_df, history.read(), TRANSACTIONS, strict=True)
    assert list_data_files(history) == files_before


def test_merge_interrupted_at_any_move_loses_no_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymill.sources.store.PATIENCE_SECONDS", 0)
    increment = [tx(7, at(1)), tx(3, at(3), amount=1)]
    for allowed_moves in count():
        store = bulk_load(
            Store(spark, tmp_path / str(allowed_moves)),
            {TRANSACTIONS: transactions(spark, STORED_ROWS)},
        )
        move_counter = count()
        with monkeypatch.context() as patch:
            stop_before_move(
                patch, lambda source, target: next(move_counter) >= allowed_moves
            )
            try:
                merge(store, *increment)
                break
            except Stop:
                pass
        with suppress(UnfinishedWriteError):
            assert to_multiset(store.table(TRANSACTIONS).read()) == to_multiset(
                STORED_ROWS
            )
            assert allowed_moves == 0
        merge(store, *increment)
        assert to_multiset(store.table(TRANSACTIONS).read()) == to_multiset(
            STORED_ROWS[:-1] + increment
        )
    assert allowed_moves == 5


def test_staging_failure_leaves_table_unchanged(history):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        df = history.read()
        history.replace_all(
            df.withColumn("amount", (1 / (df.amount - 5)).cast("bigint"))
        )
    assert to_multiset(history.read()) == to_multiset(STORED_ROWS)


def test_replayed_batch_overwrites_previous_attempt(spark, store):
    log = store.log(TRANSACTIONS)
    log.append(transactions(spark, STORED_ROWS[:2]), 0)
    for _ in range(2):
        assert log.append(transactions(spark, STORED_ROWS[2:]), 1) == [
            october(2),
            october(3),
        ]
    assert to_multiset(log.read()) == to_multiset(STORED_ROWS)
    assert to_multiset(log.read_before(1, [october(2)])) == to_multiset(
        STORED_ROWS[1:2]
    )


def test_partition_of_duplicate_rows_is_written_by_multiple_tasks(
    spark, store, tiny_tasks
):
    table = bulk_load(store, {TRANSACTIONS: transactions(spark, [tx()] * 2_000)}).table(
        TRANSACTIONS
    )
    assert len(list_data_files(table)) > 1


def test_compaction_sorts_files_and_colocates_keys(spark, store, tiny_tasks):
    rows = [tx(n % 500, at(1, ms=n * 7 % 500)) for n in range(2_000)]
    table = bulk_load(store, {TRANSACTIONS: transactions(spark, rows)}).table(
        TRANSACTIONS
    )
    assert layout_audit(table).first().split_keys > 0

    assert compact(table, target_bytes=8_000) == [october(1)]
    audit = layout_audit(table).first()
    assert (audit.row_count, audit.unsorted_files, audit.split_keys) == (2_000, 0, 0)
    assert audit.file_count == len(list_data_files(table)) > 1
    assert to_multiset(table.read()) == to_multiset(rows)
    assert compact(table, target_bytes=8_000) == []
    assert compact(table) == [october(1)] and len(list_data_files(table)) == 1


def test_expire_removes_only_replaced_files_written_by_same_run(spark, store, history):
    merge(store, tx(1, at(1), amount=7))
    rows_before = to_multiset(history.read())
    assert history.expire(keep=timedelta(1)) == ([], [])

    later_run_result = (
        Store(spark, store.root).table(TRANSACTIONS).expire(keep=timedelta(0))
    )
    assert not later_run_result.removed and to_multiset(
        replaced_files(history)
    ) == to_multiset([(october(1), 1)])
    assert history.expire(keep=timedelta(0)).removed == later_run_result.due
    assert (
        replaced_files(history).isEmpty() and to_multiset(history.read()) == rows_before
    )


def test_reader_retries_when_merge_replaces_its_files(spark, store, history):
    reader = Store(spark, store.root).table(TRANSACTIONS)
    increment = [tx(1, at(1), amount=7), tx(3, at(3), amount=7)]
    attempts = count()

    def read_with_interleaved_merge():
        df = reader.read()
        if next(attempts) == 0:
            merge(store, *increment)
        return to_multiset(df)

    assert reader.consistently(read_with_interleaved_merge) == to_multiset(
        STORED_ROWS[1:-1] + increment
    )


def test_reader_waits_for_partition_swap_to_complete(store, history, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_before_move(patch, lambda source, _: "/new/" in source)
        merge(store, tx(1, at(1), amount=7))
    threading.Timer(0.5, history.recover).start()
    assert to_multiset(history.read()) == to_multiset(
        [tx(1, at(1), amount=7), *STORED_ROWS[1:]]
    )


def test_labelled_merge_rows_match_stored_rows(spark, store, history):
    increment_df = transactions(
        spark, [tx(2, at(2), amount=5), tx(7), tx(8, amount=1), tx(8, amount=2)]
    )
    with Scratch(spark) as scratch:
        merge_plan = MergePlan(store, TRANSACTIONS, increment_df, scratch)
        merge_plan.write()
        labelled_df = merge_plan.labelled(transactions(spark, STORED_ROWS))
        assert to_multiset(labelled_df.drop("action")) == to_multiset(history.read())
        assert to_multiset(labelled_df.select("action")) == {
            ("retained",): 2,
            ("update",): 2,
            ("unchanged",): 1,
            ("insert",): 1,
        }

        history.clear([october(1), october(3)])
        assert to_multiset(
            merge_plan.labelled(transactions(spark, STORED_ROWS)).drop("action")
        ) == to_multiset(history.read())


def test_layout_audit_detects_unsorted_file(spark, history):
    unsorted_table = transactions(
        spark, [tx(7, at(1, ms=2)), tx(8, at(1, ms=1))]
    ).toArrow()
    pq.write_table(
        unsorted_table, f"{history.path}/transaction_date=2022-10-01/extra.parquet"
    )
    audit_df = layout_audit(history).select(
        "transaction_date", "file_count", "unsorted_files"
    )
    assert to_multiset(audit_df) == to_multiset(
        [(october(1), 2, 1), (october(2), 1, 0), (october(3), 1, 0)]
    )
