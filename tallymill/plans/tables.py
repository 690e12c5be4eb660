"""Table initialization, bulk loading and compaction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallymill.operators.layout import sized
from tallymill.schemas import CORE_TABLES, FINISHED_DAYS, STALE_DAYS, TableSpec
from tallymill.session import run_concurrently
from tallymill.sources.store import Store, Table

TARGET_FILE_BYTES = 128 << 20


def init_tables(store: Store, reset: bool = False) -> list[Table]:
    """Create and return the transaction, rate and mart tables and their increments.

    Existing rows are kept unless ``reset`` is set. A reset also clears the finished and stale day
    markers and invalidates the tables' streaming state, but preserves rejected and withheld rows. Stop
    all streams before a reset; on restart, they resume with the files they have not yet read.
    """
    tables = [
        table
        for spec in CORE_TABLES
        for table in (store.table(spec), store.increment(spec))
    ]
    if reset:
        store.start_generation()
        store.table(FINISHED_DAYS).clear()
        store.table(STALE_DAYS).clear()
    for table in tables:
        table.create()
        if reset:
            table.clear()
    return tables


def bulk_load(store: Store, dfs_by_table: Mapping[TableSpec, DataFrame]) -> Store:
    """Overwrite each table with its DataFrame, for example when migrating from another system."""
    steps = [
        partial(store.table(spec).replace_all, df) for spec, df in dfs_by_table.items()
    ]
    run_concurrently(store.spark, steps)
    return store


def compact(
    table: Table,
    days: Iterable[date] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Compact daily partitions (all by default) into sorted files of about ``target_bytes``.

    Rows are unchanged, and rows with the same key go to the same file. A partition is skipped if it is
    a single file within the target size, or has not changed since it was compacted to this size.
    Returns the days that were rewritten.
    """
    table.recover()
    layout_label = f"compact-{target_bytes}"
    stored_days = table.days()
    selected_days = (
        stored_days if days is None else sorted(set(stored_days).intersection(days))
    )
    sizes = {
        day: table.day_size(day)
        for day in selected_days
        if not table.has_layout(day, layout_label)
    }
    target_file_counts = {
        day: math.ceil(size.bytes / target_bytes) for day, size in sizes.items()
    }
    files_per_day = {
        day: count
        for day, count in target_file_counts.items()
        if max(count, sizes[day].files) > 1
    }
    days_to_compact = list(files_per_day)
    table.rearrange(days_to_compact, partial(sized, files=files_per_day), layout_label)
    return days_to_compact
