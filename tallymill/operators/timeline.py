"""Skew-tolerant window functions over the ordered rows of each key.

A plain window sorts all rows of a key in one task. That is the best plan for regular keys, so they
use it. A hot key is split into consecutive slices instead: each slice gets its own window partition,
and the aggregate of the preceding slices is joined in from a much smaller table of slice totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.operators.skew import HotKeys
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class Timeline:
    """Window functions partitioned by ``keys`` and sorted ascending by ``order``. Only duplicate rows may tie."""

    keys: Sequence[str]
    order: Sequence[str]

    def thin_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows if duplicates could overload a slice. Only for transforms that ignore duplicates."""
        return df

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        return df.withColumn(output_col, F.lag(value).over(self._window()))

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        return df.withColumn(output_col, F.lead(value).over(self._window()))

    def with_number(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, F.row_number().over(self._window()))

    def with_total_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        return df.withColumn(
            output_col, F.zeroifnull(F.sum(value).over(self._earlier()))
        )

    def with_greatest_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        return df.withColumn(output_col, F.max(value).over(self._earlier()))

    def run(
        self,
        transform: Callable[[DataFrame, Timeline], DataFrame],
        df: DataFrame,
        hot_keys: HotKeys | None,
        slices: Sequence[Column],
    ) -> DataFrame:
        """Apply ``transform`` to all rows, passing it a ``SlicedTimeline`` for those with ``hot_keys``.

        ``slices`` go from coarse to fine, and sorting by them must be consistent with ``order``.
        """
        if hot_keys is None:
            return transform(df, self)
        regular_df, hot_df = hot_keys.split(df)
        return transform(regular_df, self).unionByName(
            transform(hot_df, SlicedTimeline(self.keys, self.order, slices))
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _earlier(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class _RunningAggregate:
    """An aggregate function, a function to merge two partial results, and a sort direction."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


_GREATEST_BEFORE = _RunningAggregate(F.max, F.greatest, F.asc)
_LEAST_AFTER = _RunningAggregate(F.min, F.least, F.desc)
_SUM_BEFORE = _RunningAggregate(
    F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right), F.asc
)


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A ``Timeline`` that gives the same results while limiting each window partition to one slice of a key."""

    slices: Sequence[Column]

    def thin_copies(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        return self._with_neighbour(df, output_col, value, _GREATEST_BEFORE)

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        return self._with_neighbour(df, output_col, value, _LEAST_AFTER)

    def with_number(self, df: DataFrame, output_col: str) -> DataFrame:
        running_counts = self._fold(df, F.lit(1), _SUM_BEFORE)
        return running_counts.select(
            *df.columns, (F.col("_folded") + 1).cast("int").alias(output_col)
        )

    def with_total_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        return self._fold(df, value, _SUM_BEFORE).select(
            *df.columns, F.col("_folded").alias(output_col)
        )

    def with_greatest_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        return self._fold(df, value, _GREATEST_BEFORE).select(
            *df.columns, F.col("_folded").alias(output_col)
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        running_agg: _RunningAggregate,
    ) -> DataFrame:
        aggregated = self._fold(
            df, F.struct(*self.order, value.alias("_payload")), running_agg
        )
        return aggregated.select(
            *df.columns, F.col("_folded._payload").alias(output_col)
        )

    def _fold(
        self, df: DataFrame, value: Column, running_agg: _RunningAggregate
    ) -> DataFrame:
        slice_cols = {
            f"_slice_{depth}": column for depth, column in enumerate(self.slices)
        }
        sliced = materialize(df).withColumns({**slice_cols, "_value": value})
        return self._fold_level(sliced, list(slice_cols), self.order, running_agg)

    def _fold_level(
        self,
        df: DataFrame,
        slice_cols: list[str],
        order_by: Sequence[str],
        running_agg: _RunningAggregate,
    ) -> DataFrame:
        """Add ``_folded``, the running aggregate of ``_value`` over the key's preceding rows."""
        partition_cols = [*self.keys, *slice_cols]
        preceding_window = (
            Window.partitionBy(partition_cols)
            .orderBy(*map(running_agg.direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        within_slice = df.withColumn(
            "_folded", running_agg.aggregate("_value").over(preceding_window)
        )
        if not slice_cols:
            return within_slice
        slice_totals = df.groupBy(partition_cols).agg(
            running_agg.aggregate("_value").alias("_value")
        )
        preceding_totals = self._fold_level(
            slice_totals, slice_cols[:-1], slice_cols[-1:], running_agg
        )
        return (
            within_slice.join(
                preceding_totals.select(
                    *partition_cols, F.col("_folded").alias("_carried")
                ),
                partition_cols,
            )
            .withColumn(
                "_folded", running_agg.combine(F.col("_folded"), F.col("_carried"))
            )
            .drop("_carried")
        )
