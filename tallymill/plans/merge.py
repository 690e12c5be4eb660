"""Merge an increment into a stored table, reading and rewriting as few daily partitions as possible."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.operators.columns import union_all
from tallymill.operators.layout import balanced, on_days, count_rows_per_day
from tallymill.operators.skew import broadcast_if_small, prefilter_by_join_keys
from tallymill.operators.upsert import (
    INSERT,
    RETAINED,
    UNCHANGED,
    UPDATE,
    WITHHELD,
    DuplicateKeyError,
    classify_changes,
    apply_changes,
)
from tallymill.schemas import TableSpec
from tallymill.session import run_concurrently
from tallymill.sources.scratch import Scratch, with_unsorted_partition_writes
from tallymill.sources.store import Store

_FEW_DAYS_THRESHOLD = 7


class IncrementStats(NamedTuple):
    """An increment's days and row count. Passing them to the merge avoids an extra scan.

    The row count is optional for ``small_days`` tables.
    """

    days: Sequence[date]
    rows: int | None = None

    @classmethod
    def of(cls, increment: DataFrame, spec: TableSpec) -> IncrementStats:
        rows_per_day = count_rows_per_day(increment, spec)
        return cls(list(rows_per_day), sum(rows_per_day.values()))


class ActionStats(NamedTuple):
    days: list[date]
    keys: int
    rows: int


@dataclass(frozen=True)
class MergeSummary:
    """The days, key count and row count for each merge action that occurs in an increment."""

    tallies: Mapping[str, ActionStats]

    @property
    def row_count(self) -> int:
        return sum(stats.rows for stats in self.tallies.values())

    def key_count(self, *actions: str) -> int:
        """Count the keys with any of ``actions``, or all keys if none are given."""
        return sum(stats.keys for stats in self._of(actions))

    def days(self, *actions: str) -> list[date]:
        """Return the days with any of ``actions``, or all of the increment's days if none are given."""
        return sorted({day for stats in self._of(actions) for day in stats.days})

    def _of(self, actions: Sequence[str]) -> list[ActionStats]:
        return [
            stats
            for action, stats in self.tallies.items()
            if not actions or action in actions
        ]


class MergePlan:
    """A merge that has been computed but not yet written.

    ``keys`` holds the action for each increment key and is readable while ``scratch`` is open. The
    increment is scanned several times, so it should be backed by a table. With ``strict``, any
    duplicate key raises an error, whether its rows are identical or conflicting.
    """

    def __init__(
        self,
        store: Store,
        spec: TableSpec,
        increment: DataFrame,
        scratch: Scratch,
        strict: bool = False,
        extent: IncrementStats | None = None,
    ):
        self._store = store
        self._spec = spec
        self._table = store.table(spec)
        self._increment = increment.select(*spec.columns)
        self.keys, self.summary = _save_and_count(
            self._compare(extent or IncrementStats.of(increment, spec)), spec, scratch
        )
        duplicate_count = self.summary.row_count - self.summary.key_count()
        if strict and duplicate_count:
            raise DuplicateKeyError(
                f"{self._spec.name}: {duplicate_count} increment rows repeat a key"
            )

    def write(self, reloaded_days: Sequence[date] | None = None) -> None:
        """Rewrite partitions with updates, append inserts to the others, and save the withheld rows.

        Previously withheld rows are kept until their key is redelivered. If the increment is a full
        reload of ``reloaded_days``, the withheld rows for those days are replaced.
        """
        steps = [self._write_changes, partial(self._write_withheld, reloaded_days)]
        run_concurrently(self._store.spark, steps)

    def labelled(self, snapshot_df: DataFrame) -> DataFrame:
        """Return the table's rows after ``write``, each labelled with its merge action.

        ``snapshot_df`` is a copy of the table from before the merge. It identifies the rows of an
        updated key that already had the new values, which are labelled as unchanged.
        """
        key = list(self._spec.key)
        columns = self._spec.columns
        days = self.summary.days()
        actions = self._joinable(INSERT, UPDATE, UNCHANGED).select(*key, "action")
        affected_df = self._table.read(days).join(actions, key, "left")
        is_update = F.col("action").eqNullSafe(UPDATE)
        snapshot_df = snapshot_df.filter(on_days(self._spec, self.summary.days(UPDATE)))
        unchanged_df = snapshot_df.join(
            self._joinable(UPDATE), columns, "left_semi"
        ).select(columns)
        dfs = [
            self._table.read(set(self._table.days()).difference(days)),
            affected_df.filter(~is_update),
            affected_df.filter(is_update)
            .select(columns)
            .exceptAll(unchanged_df)
            .withColumn("action", F.lit(UPDATE)),
            unchanged_df.withColumn("action", F.lit(UNCHANGED)),
        ]
        return union_all(dfs).fillna(RETAINED, "action")

    def _compare(self, extent: IncrementStats) -> DataFrame:
        history = self._table.read_for_update(extent.days)
        if not self._spec.small_days:
            history = prefilter_by_join_keys(
                history, self._increment, self._spec.key, extent.rows
            )
        return classify_changes(history, self._increment, self._spec).filter(
            F.col("copies") > 0
        )

    def _with_action(self, *actions: str) -> DataFrame:
        return self.keys.filter(F.col("action").isin(*actions))

    def _joinable(self, *actions: str) -> DataFrame:
        return broadcast_if_small(
            self._with_action(*actions), self.summary.key_count(*actions)
        )

    def _write_changes(self) -> None:
        changed_days = self.summary.days(INSERT, UPDATE)
        updated_days = self.summary.days(UPDATE)
        if not changed_days:
            return
        merged_df = apply_changes(
            self._table.read(updated_days),
            self._joinable(UPDATE),
            self._with_action(INSERT),
            self._spec,
        )
        layout = partial(balanced, by_hour=len(changed_days) <= _FEW_DAYS_THRESHOLD)
        self._table.replace_days(
            merged_df, updated_days, layout, add_to=self.summary.days(INSERT)
        )

    def _write_withheld(self, reloaded_days: Sequence[date] | None) -> None:
        table = self._store.withheld(self._spec)
        key = list(self._spec.key)
        table.recover()
        existing_days = set(table.days()).intersection(
            reloaded_days or self.summary.days()
        )
        days = existing_days.union(self.summary.days(WITHHELD))
        if not days:
            return
        withheld_df = self._increment.join(self._joinable(WITHHELD), key, "left_semi")
        if reloaded_days is None:
            withheld_df = withheld_df.unionByName(
                table.read(existing_days).join(self.keys, key, "left_anti")
            )
        table.replace_days(withheld_df, days)


def _save_and_count(
    classified_df: DataFrame, spec: TableSpec, scratch: Scratch
) -> tuple[DataFrame, MergeSummary]:
    """Save classified keys, partitioned by action for pruning, and compute the summary in the same pass."""
    observation = Observation()
    day = F.col(spec.time_column).cast("date").cast("string")

    def aggregate_action_stats(action: str) -> Column:
        has_action = F.col("action") == action
        metrics = (
            F.collect_set(F.when(has_action, day)),
            F.count_if(has_action),
            F.sum(F.when(has_action, F.col("copies"))),
        )
        return F.struct(*metrics).alias(action)

    observed_df = with_unsorted_partition_writes(classified_df).observe(
        observation, *map(aggregate_action_stats, (INSERT, UPDATE, UNCHANGED, WITHHELD))
    )
    saved_df = scratch.save_divided(observed_df, "action")
    stats_by_action = {
        action: ActionStats(sorted(map(date.fromisoformat, days)), key_count, row_count)
        for action, (days, key_count, row_count) in observation.get.items()
        if key_count
    }
    return saved_df, MergeSummary(stats_by_action)


def merge_into(
    store: Store,
    spec: TableSpec,
    increment: DataFrame,
    reloaded_days: Sequence[date] | None = None,
    extent: IncrementStats | None = None,
) -> MergeSummary:
    """Build and write a ``MergePlan`` and return its summary."""
    with Scratch(store.spark) as scratch:
        plan = MergePlan(store, spec, increment, scratch, extent=extent)
        plan.write(reloaded_days)
        return plan.summary


def load_increment(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Overwrite the table's increment with ``df`` and return the stored rows."""
    increment = store.increment(spec)
    increment.replace_all(df)
    return increment.read()
