"""General-purpose DataFrame and column helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive new columns so that they are evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a record once per field reference. A generator blocks this predicate pushdown.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def as_map(columns: Mapping[str, Column]) -> Column:
    """Build a name-to-value map from columns of the same type, to explode into rows or look up by name."""
    return F.create_map(
        *(expr for name, column in columns.items() for expr in (F.lit(name), column))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
