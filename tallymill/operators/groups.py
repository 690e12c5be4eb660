"""Helpers for top-N per group, date gap filling and currency cross joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark applies the limit in every task before the shuffle, so a large group
    is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def fill_missing_days(
    df: DataFrame, key_col: str, day_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Add zero-filled rows so that every key has every day from ``start_date`` through ``end_date``.

    ``df`` must have one row per key and day, and all its other columns must be numeric.
    """
    row_day = F.array(day_col)
    is_first_row = (
        F.row_number().over(Window.partitionBy(key_col).orderBy(day_col)) == 1
    )
    date_spine = F.when(
        is_first_row,
        F.array_union(row_day, F.sequence(F.lit(start_date), F.lit(end_date))),
    )
    agg_exprs = [
        F.sum(F.when(F.col("_day") == F.col(day_col), F.col(name)).otherwise(0)).alias(
            name
        )
        for name in df.columns
        if name not in (key_col, day_col)
    ]
    return (
        df.withColumn("_days", date_spine.otherwise(row_day))
        .withColumn("_day", F.explode("_days"))
        .groupBy(key_col, "_day")
        .agg(*agg_exprs)
        .withColumnRenamed("_day", day_col)
    )


def cross_join_currencies(
    df: DataFrame, currencies: DataFrame, output_col: str
) -> DataFrame:
    """Cross join aggregated rows with the distinct codes in the single-column DataFrame ``currencies``."""
    distinct_codes = currencies.agg(F.collect_set(currencies.columns[0])).scalar()
    return df.withColumn(output_col, distinct_codes).withColumn(
        output_col, F.explode(output_col)
    )
