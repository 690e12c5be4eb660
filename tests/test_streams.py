"""Test that streaming results match batch results regardless of arrival order, batch size and restarts."""

import os
import random
import time
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.plans.tables import bulk_load, init_tables
from tallymill.queries.catalog import QUERIES
from tallymill.schemas import MART, RATES, TRANSACTIONS
from tallymill.sources.dataset import Dataset
from tallymill.sources.scratch import Scratch
from tallymill.streaming import feed, files, mart, monitors, sessions, settlement
from tallymill.streaming.runner import LandingSource
from tests.support import (
    Stop,
    at,
    to_multiset,
    list_data_files,
    run_sql,
    stop_before_move,
    tx,
    write_export,
    write_lines,
)


@dataclass(frozen=True)
class Job:
    export: str
    start: Callable
    result: Callable


def table(spec):
    return lambda store: store.table(spec).read()


def log(spec):
    return lambda store: store.log(spec).read()


HISTORY = "transaction_history"
FEED = "transaction_feed"
YEAR_SECONDS = 365 * 86_400

JOBS = {
    "stream_file_import": Job(
        "transaction_lines", files.start_file_import, files.landed_totals
    ),
    "stream_deduplicate": Job(FEED, feed.start_deduplication, log(feed.DISTINCT_ROWS)),
    "stream_upsert_history": Job(FEED, feed.start_history_upsert, table(TRANSACTIONS)),
    "stream_feed_to_mart": Job(FEED, mart.start_feed_to_mart, table(MART)),
    "stream_feed_monitor": Job(
        FEED, monitors.start_feed_monitor, table(monitors.FEED_HOURS)
    ),
    "stream_global_metrics": Job(HISTORY, mart.start_mart_updates, table(MART)),
    "stream_status_windows": Job(
        HISTORY, monitors.start_status_windows, table(monitors.STATUS_WINDOWS)
    ),
    "stream_settlement_match": Job(
        HISTORY, settlement.start_settlement_match, log(settlement.SETTLEMENTS)
    ),
    "stream_stuck_operations": Job(
        HISTORY, settlement.start_stuck_watch, settlement.stuck_operations
    ),
    "stream_sender_sessions": Job(
        HISTORY, sessions.start_sessions, sessions.current_sessions
    ),
}


class StreamHarness:
    """Write test input files to a landing directory and run a streaming job on them."""

    def __init__(self, store, base_dir, name):
        self.store = store
        self.folder = base_dir / "landing"
        self.job = JOBS[name]
        self.folder.mkdir()

    def drop(self, rows):
        """Move a new file into the landing directory, backdated one more year each time to simulate late delivery."""
        staging_path = self.folder.parent / "draft"
        file_count = len(list(self.folder.iterdir()))
        if self.job.export == "transaction_lines":
            batch_numbers, _, lines = zip(*sorted(rows))
            name = f"transactions [é]_batch_{batch_numbers[0]}.csv"
            write_lines(staging_path, *lines)
        else:
            name = f"{file_count}.parquet"
            write_export(staging_path, self.job.export, rows)
        os.utime(staging_path, (time.time() - file_count * YEAR_SECONDS,) * 2)
        staging_path.rename(self.folder / name)

    def run(self, *batches):
        for rows in batches:
            self.drop(rows)
        self.job.start(
            self.store, LandingSource(str(self.folder), files_per_batch=1)
        ).awaitTermination()
        return self.job.result(self.store)


def shuffled_deliveries(dataset_dir, export_name):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{dataset_dir}/{export_name}.parquet").to_pylist()
    ]
    random.Random(1).shuffle(rows)
    if export_name == "transaction_lines":
        return [[row for row in rows if row[0] == batch] for batch in (10, 3, 2, 11, 4)]
    return [rows[n::3] for n in range(3)]


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_input_and_two_crashes(
    spark, store, tmp_path, monkeypatch, awkward_dataset, name
):
    dataset = Dataset(spark, awkward_dataset)
    harness = StreamHarness(store, tmp_path, name)
    bulk_load(store, {TRANSACTIONS: dataset.transactions, RATES: dataset.rates})
    first_batch, second_batch, *remaining_batches = shuffled_deliveries(
        awkward_dataset, harness.job.export
    )
    harness.run(first_batch)

    with monkeypatch.context() as mid_swap_patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        stop_before_move(
            mid_swap_patch,
            lambda source, _: "/new/" in source and "=2022-10-15" in source,
        )
        harness.run(second_batch)

    def simulate_crash(*_):
        raise Stop

    with monkeypatch.context() as post_write_patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        post_write_patch.setattr(Scratch, "__exit__", simulate_crash)
        harness.run()

    assert to_multiset(harness.run(*remaining_batches)) == to_multiset(
        run_sql(awkward_dataset, QUERIES[name].sql)
    )


def make_feed_record(record_id, received_at, row):
    return record_id, received_at, *map(str, row)


def test_correction_retracts_mart_row(store, tmp_path):
    harness = StreamHarness(store, tmp_path, "stream_feed_to_mart")
    malformed_record = make_feed_record(3, at(3), tx(amount="made up"))
    assert (
        harness.run([make_feed_record(1, at(2), tx()), malformed_record]).count() == 1
    )
    assert harness.run([make_feed_record(2, at(3), tx(status="reversed"))]).isEmpty()
    assert harness.run([make_feed_record(0, at(3), tx())]).isEmpty()
    assert to_multiset(
        store.log(feed.get_rejects_spec(mart.FEED_STREAM)).read()
    ) == to_multiset([(*malformed_record, "malformed", "amount")])


@pytest.mark.parametrize(
    "name", ["stream_global_metrics", "stream_feed_to_mart", "stream_upsert_history"]
)
def test_reset_clears_stream_state(store, tmp_path, name):
    harness, rows = StreamHarness(store, tmp_path, name), [tx(1), tx(2)]
    if harness.job.export == FEED:
        rows = [
            make_feed_record(record_id, at(2), row)
            for record_id, row in enumerate(rows)
        ]
    harness.run(rows)
    init_tables(store, reset=True)
    expected = (
        tx(1) if name == "stream_upsert_history" else (at(1).date(), 420, 100, 1, 1, 1)
    )
    assert to_multiset(harness.run(rows[:1])) == to_multiset([expected])


def test_upsert_does_not_rewrite_other_partitions(store, tmp_path):
    harness = StreamHarness(store, tmp_path, "stream_upsert_history")
    harness.run([make_feed_record(1, at(5), tx(1, at(1)))])
    files_before = list_data_files(store.table(TRANSACTIONS))
    harness.run([make_feed_record(2, at(5), tx(2, at(2)))])
    assert files_before < list_data_files(store.table(TRANSACTIONS))


def test_upsert_writes_rejects_without_scanning_valid_records(
    store, tmp_path, folder_filters
):
    harness = StreamHarness(store, tmp_path, "stream_upsert_history")
    # Synthetic invalid records.
    malformed_record = make_feed_record(3, at(5), tx(amount="abc"))
    null_record = (4, at(5), *[None] * len(TRANSACTIONS.columns))
    valid_records = [
        make_feed_record(1, at(5), tx()),
        make_feed_record(1, at(5), tx()),
        make_feed_record(2, at(5), tx(amount=7)),
    ]
    assert to_multiset(
        harness.run(
            [null_record], [], [*valid_records, malformed_record, malformed_record]
        )
    ) == to_multiset([tx(amount=7)])
    assert to_multiset(
        store.log(feed.get_rejects_spec("history_upsert")).read()
    ) == to_multiset(
        [
            (*malformed_record, "malformed", "amount"),
            (*null_record, "missing", "operation_id"),
        ]
    )
    assert folder_filters["history_upsert_rejects"] == ["isnotnull(reason)"]


def test_overdue_operation_is_flagged_then_retracted_by_late_outcome(store, tmp_path):
    harness = StreamHarness(store, tmp_path, "stream_stuck_operations")
    assert harness.run(
        [tx(1, at(1, "10:00:00"), status="queued"), tx(2, at(1, "11:00:00"))]
    ).isEmpty()
    assert harness.run([tx(3, at(1, "11:00:00", 1))]).first().overdue_ms == 1
    assert harness.run([tx(1, at(1, "11:00:00"))]).isEmpty()


def test_earlier_queued_event_moves_stuck_operation_to_earlier_day(store, tmp_path):
    harness = StreamHarness(store, tmp_path, "stream_stuck_operations")
    stuck_df = harness.run(
        [tx(1, at(3), status="queued"), tx(2, at(9))], [tx(1, at(2), status="queued")]
    )
    assert [row.queued_dt for row in stuck_df.collect()] == [at(2)]


def test_running_stream_processes_files_on_arrival(store, tmp_path):
    harness = StreamHarness(store, tmp_path, "stream_global_metrics")
    query = harness.job.start(
        store, LandingSource(str(harness.folder), interval="1 second")
    )
    try:
        for payment_count in (1, 2):
            harness.drop([tx(payment_count)])
            # The first call may return after a trigger that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert harness.job.result(store).first()[2:] == (
                100 * payment_count,
                payment_count,
                payment_count,
                1,
            )
    finally:
        query.stop()


def test_late_payment_merges_two_sessions_across_midnight(store, tmp_path):
    harness = StreamHarness(store, tmp_path, "stream_sender_sessions")
    session_start = at(1, "23:30:00")
    session_end = at(2, "00:30:00")
    assert (
        harness.run([tx(1, session_start), tx(2, session_end), tx(3, at(9))]).count()
        == 3
    )
    unaffected_files = {
        name
        for name in list_data_files(store.table(sessions.SESSIONS))
        if "10-09" in name
    }

    sessions_df = harness.run([tx(4, at(2, "00:00:00"), recipient=8)])
    assert to_multiset(sessions_df) == to_multiset(
        [(1, session_start, session_end, 3, 2), (1, at(9), at(9), 1, 1)]
    )
    assert unaffected_files < list_data_files(store.table(sessions.SESSIONS))


def test_multi_day_session_merges_events_inside_and_at_both_ends(store, tmp_path):
    harness = StreamHarness(store, tmp_path, "stream_sender_sessions")
    periodic_rows = [
        tx(n, at(1, ms=n * sessions.GAP_MS), recipient=1 + n % 3) for n in range(200)
    ]
    mid_session_row = tx(0, at(3, ms=7), recipient=4)
    sessions_df = harness.run(
        periodic_rows[50:150],
        [mid_session_row],
        [],
        periodic_rows[150:] + periodic_rows[:50],
        [mid_session_row],
    )
    assert to_multiset(sessions_df) == to_multiset(
        [(1, at(1), periodic_rows[-1].transaction_dt, 202, 4)]
    )
    assert store.log(sessions.SESSION_RECIPIENTS).read().count() <= 8
