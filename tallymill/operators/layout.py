"""Strategies for distributing rows across day partitions and files. All layouts sort each file by time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.schemas import TableSpec


def with_day(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.withColumn(spec.day_column, F.col(spec.time_column).cast("date"))


def on_days(spec: TableSpec, days: Iterable[date]) -> Column:
    """Build a predicate for rows on any of ``days``. Dates are passed as strings so mistyped years work too."""
    return F.col(spec.time_column).cast("date").isin(sorted(map(str, days)))


def count_rows_per_day(rows: DataFrame, spec: TableSpec) -> dict[date, int]:
    """Return the row count of each non-empty day. The collected result is bounded by the number of days."""
    return dict(with_day(rows, spec).groupBy(spec.day_column).count().collect())


def balanced(rows: DataFrame, spec: TableSpec, by_hour: bool = False) -> DataFrame:
    """Rebalance rows into evenly sized files, for routine writes.

    Spark uses shuffle statistics to split a large day across as many tasks as it needs, even if
    its rows all share one key. A small day still gets a single file. With ``by_hour`` Spark also
    splits medium-sized days, which improves parallelism when only a few days are written.
    """
    if spec.small_days:
        rows = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, spec.day_column
        )
    elif by_hour:
        rows_with_hour = rows.withColumn("_hour", F.hour(spec.time_column))
        rows = rows_with_hour.hint("rebalance", spec.day_column, "_hour").drop("_hour")
    else:
        rows = rows.hint("rebalance", spec.day_column)
    return unshuffled(rows, spec)


def unshuffled(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Sort without a shuffle, giving one file per task and day. Suits a single, evenly distributed day."""
    return rows.sortWithinPartitions(spec.day_column, spec.time_column)


def clustered(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Range-partition by time and then key into non-overlapping files, for bulk loads and compaction.

    Equal keys share a file, and a time filter can skip most of a day's files. The cost is a
    sampling pass to find the range boundaries.
    """
    sort_cols = _sort_columns(spec)
    return rows.repartitionByRange(*sort_cols).sortWithinPartitions(
        spec.day_column, *sort_cols
    )


def sized(rows: DataFrame, spec: TableSpec, files: Mapping[date, int]) -> DataFrame:
    """Apply the clustered layout with a target number of ``files`` per day: exact for 1, otherwise approximate."""
    sort_cols = _sort_columns(spec)
    large_days = {day: count for day, count in files.items() if count > 1}
    is_large_day = F.col(spec.day_column).isin(sorted(map(str, large_days)))
    partitioned = rows.filter(~is_large_day).repartition(len(files), spec.day_column)
    if large_days:
        partitioned = partitioned.union(
            rows.filter(is_large_day).repartitionByRange(
                sum(large_days.values()), *sort_cols
            )
        )
    return partitioned.sortWithinPartitions(spec.day_column, *sort_cols)


def _sort_columns(spec: TableSpec) -> list[str]:
    return list(dict.fromkeys([spec.time_column, *spec.key]))
