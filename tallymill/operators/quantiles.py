"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import floor_div
from tallymill.sources.scratch import materialize

# Log-scale bins have a relative width of about 0.1%, which gives under 90,000 bins for 64-bit integers.
_BINS_PER_E_FOLD = 1_000


def quantile_position(row_count: Column, percentile: int) -> Column:
    """Return the nearest-rank position, ``ceil(row_count * percentile / 100)``."""
    return floor_div(row_count * percentile + 99, 100)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``row_count`` and, for each named percentile, the value at ``quantile_position``.

    A coarse histogram locates the bin containing each target position, and only the distinct values
    in those bins are sorted.
    """
    value = F.col(value_col)
    bin_count = F.col("in_bin")
    bin_index = F.signum(value) * F.floor(
        F.log1p(F.abs(value.cast("double"))) * _BINS_PER_E_FOLD
    )
    value_counts = materialize(df.groupBy(*keys, value_col).count()).withColumn(
        "bin", bin_index.cast("int")
    )

    group_window = Window.partitionBy(*keys)
    positions = {
        name: quantile_position(F.col("row_count"), pct)
        for name, pct in percentiles.items()
    }
    bin_conditions = [
        (position - F.col("below")).between(1, bin_count)
        for position in positions.values()
    ]
    target_bins = (
        value_counts.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("in_bin"))
        .withColumn(
            "below", F.sum(bin_count).over(group_window.orderBy("bin")) - bin_count
        )
        .withColumn("row_count", F.sum(bin_count).over(group_window))
        .filter(reduce(or_, bin_conditions))
    )

    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy(*keys, "bin").orderBy(value_col)
    )
    quantiles = [
        F.min(F.when(F.col("reached") >= position, value)).alias(name)
        for name, position in positions.items()
    ]
    return (
        value_counts.join(materialize(target_bins), [*keys, "bin"])
        .withColumn("reached", cumulative_count)
        .groupBy(*keys, "row_count")
        .agg(*quantiles)
    )
