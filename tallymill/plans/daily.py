"""End-to-end daily pipeline, from delivered files to the published mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import union_all
from tallymill.plans.mart import refresh_mart
from tallymill.plans.staging import Delivery, ImportReport, import_to_staging
from tallymill.schedule import days_between
from tallymill.schemas import FINISHED_DAYS, MART, RATES, TRANSACTIONS
from tallymill.session import create_local_df
from tallymill.sources.store import Store, Table


def run_day(store: Store, delivery: Delivery, day: date) -> list[ImportReport]:
    """Import one day of both sources and, if both succeed, refresh its mart rows."""
    return backfill(store, delivery, day, day)


def backfill(
    store: Store, delivery: Delivery, first: date, last: date
) -> list[ImportReport]:
    """Load a date range in a single pass over the files, with the same result as loading day by day."""
    return _load_and_mark_complete(
        store, delivery, days_between(first, last), first, _next_run_number(store)
    )


def catch_up(
    store: Store,
    delivery: Delivery,
    first: date,
    last: date,
    days_per_step: int | None = None,
) -> list[date]:
    """Load and return the days in the range that are not yet marked as finished.

    Each batch of ``days_per_step`` days scans the files once. Smaller batches lose less work if the
    run is interrupted.
    """
    run_number = _next_run_number(store)
    finished_days = set(store.table(FINISHED_DAYS).days())
    pending_days = [
        day for day in days_between(first, last) if day not in finished_days
    ]
    batch_size = days_per_step or max(len(pending_days), 1)
    for start in range(0, len(pending_days), batch_size):
        _load_and_mark_complete(
            store, delivery, pending_days[start : start + batch_size], first, run_number
        )
    return pending_days


def load_status(store: Store, first: date, last: date) -> DataFrame:
    """Return each day in the range with the run that finished it and its row counts per table."""
    days = days_between(first, last)

    def select_metrics(table: Table, **metrics) -> DataFrame:
        load_date = F.col(table.spec.time_column).cast("date").alias("load_date")
        return table.read(days).select(
            load_date, *(c.alias(name) for name, c in metrics.items())
        )

    one = F.lit(1)
    metrics_df = union_all(
        [
            create_local_df(store.spark, [(day,) for day in days], "load_date date"),
            store.table(FINISHED_DAYS).read(days),
            store.table(TRANSACTIONS)
            .row_counts(days)
            .toDF("load_date", "transaction_rows"),
            select_metrics(store.table(RATES), rate_rows=one),
            select_metrics(
                store.table(MART),
                mart_rows=one,
                mart_transactions=F.col("cnt_transactions"),
            ),
            select_metrics(store.rejects(TRANSACTIONS), reject_rows=one),
            select_metrics(store.rejects(RATES), reject_rows=one),
        ]
    )
    counts = [F.zeroifnull(F.sum(name)).alias(name) for name in metrics_df.columns[2:]]
    return metrics_df.groupBy("load_date").agg(
        F.max("finished_by").alias("finished_by"), *counts
    )


def _load_and_mark_complete(
    store: Store,
    delivery: Delivery,
    days: Sequence[date],
    undated_day: date,
    run_number: int,
) -> list[ImportReport]:
    reports = import_to_staging(store, delivery, days, undated_day)
    refresh_mart(store, days)
    finished_df = create_local_df(
        store.spark, [(day, run_number) for day in days], FINISHED_DAYS.ddl
    )
    store.table(FINISHED_DAYS).replace_days(finished_df, days)
    return reports


def _next_run_number(store: Store) -> int:
    last_run_number = (
        store.table(FINISHED_DAYS)
        .read_for_update()
        .agg(F.max("finished_by"))
        .first()[0]
    )
    return (last_run_number or 0) + 1
