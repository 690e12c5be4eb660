"""Refresh the mart from the history tables, on schedule or after corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import BASE_CURRENCY
from tallymill.operators.layout import count_rows_per_day
from tallymill.operators.metrics import global_metrics
from tallymill.operators.upsert import CHANGES
from tallymill.plans.merge import (
    IncrementStats,
    MergePlan,
    MergeSummary,
    load_increment,
    merge_into,
)
from tallymill.schemas import MART, RATES, STALE_DAYS, TRANSACTIONS
from tallymill.session import create_local_df, run_concurrently
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import Store


def refresh_mart(store: Store, days: Sequence[date]) -> MergeSummary:
    """Compute metrics for ``days`` from history, stage them as the mart's increment and merge it.

    Nothing is deleted: a currency that no longer has payments on a day keeps its published row.
    """
    transactions = store.table(TRANSACTIONS)
    rates = store.table(RATES)

    def stage_metrics() -> DataFrame:
        return load_increment(
            store, MART, global_metrics(transactions.read(days), rates.read(days))
        )

    increment = transactions.consistently(partial(rates.consistently, stage_metrics))
    return merge_into(
        store, MART, increment, extent=IncrementStats(store.increment(MART).days())
    )


def apply_corrections(
    store: Store, transactions: DataFrame, rates: DataFrame, strict: bool = False
) -> list[date]:
    """Merge late-arriving and corrected rows, then refresh and return the days whose metrics may change."""
    merge_corrections(store, transactions, rates, strict)
    return refresh_stale_days(store)


def merge_corrections(
    store: Store, transactions: DataFrame, rates: DataFrame, strict: bool = False
) -> None:
    """Mark the affected days as stale, then merge both increments.

    Once history is merged, a rerun detects no changes. Recording the stale days first ensures that
    it still refreshes them.
    """
    with Scratch(store.spark) as scratch:
        transactions_plan, rates_plan = run_concurrently(
            store.spark,
            [
                partial(MergePlan, store, TRANSACTIONS, transactions, scratch, strict),
                partial(MergePlan, store, RATES, rates, scratch, strict),
            ],
        )
        changed_base_rates = rates_plan.keys.filter(
            F.col("action").isin(*CHANGES) & (F.col("currency_code") == BASE_CURRENCY)
        )
        stale_days = [
            (day, TRANSACTIONS.name) for day in transactions_plan.summary.days(*CHANGES)
        ]
        stale_days += [
            (day, RATES.name) for day in count_rows_per_day(changed_base_rates, RATES)
        ]
        record_stale_days(store, stale_days)
        run_concurrently(store.spark, [transactions_plan.write, rates_plan.write])


def record_stale_days(store: Store, changes: Sequence[tuple[date, str]]) -> None:
    """Mark days as stale before their history changes. ``changes`` holds (day, table name) pairs."""
    store.table(STALE_DAYS).replace_days(
        create_local_df(store.spark, changes, STALE_DAYS.ddl),
        [day for day, _ in changes],
    )


def refresh_stale_days(store: Store) -> list[date]:
    """Refresh and return the days marked as stale by this run or an earlier one."""
    stale_days_table = store.table(STALE_DAYS)
    stale_days_table.recover()
    days = stale_days_table.days()
    refresh_mart(store, days)
    stale_days_table.clear(days)
    return days
