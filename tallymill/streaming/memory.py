"""Table-backed streaming state. Each step reads only the partitions its micro-batch affects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.layout import count_rows_per_day
from tallymill.operators.skew import prefilter_by_join_keys
from tallymill.sources.scratch import Scratch
from tallymill.sources.store import BatchLog, Table


def read_prior_candidates(
    log: BatchLog, batch_df: DataFrame, join_keys: list[str], batch_id: int
) -> DataFrame:
    """Read rows from earlier micro-batches that may match the materialized ``batch_df`` on ``join_keys``.

    The keys include the time column, so Spark can skip files outside the time range of ``batch_df``.
    """
    time_field = log.spec.field(log.spec.time_column)
    agg_exprs = (
        F.count("*"),
        F.min(time_field.name).cast("string"),
        F.max(time_field.name).cast("string"),
    )
    daily_stats = (
        batch_df.groupBy(F.col(time_field.name).cast("date")).agg(*agg_exprs).collect()
        if batch_id > 0
        else []
    )
    if not daily_stats:
        return log.read_before(batch_id, [])
    days, counts, min_times, max_times = zip(*daily_stats)
    in_range = F.col(time_field.name).between(
        F.lit(min(min_times)).cast(time_field.type),
        F.lit(max(max_times)).cast(time_field.type),
    )
    return prefilter_by_join_keys(
        log.read_before(batch_id, days).filter(in_range),
        batch_df,
        join_keys,
        sum(counts),
    )


def upsert_rows(table: Table, updates_df: DataFrame, scratch: Scratch) -> None:
    """Upsert ``updates_df``, which must have one row per key, into the table."""
    table.recover()
    if not table.days():
        table.replace_all(updates_df)
        return
    updates_df = scratch.save(updates_df)
    days = count_rows_per_day(updates_df, table.spec)
    unchanged_df = table.read(days).join(updates_df, list(table.spec.key), "left_anti")
    table.replace_days(unchanged_df.unionByName(updates_df), days)
