"""Pure DataFrame transformations for upserting an increment into a history table.

New keys are inserted, existing keys overwrite all matching history rows, and nothing is deleted.
Exact duplicates in the increment are deduplicated. Keys with conflicting increment rows are
withheld, because row order is arbitrary and there is no tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import union_all
from tallymill.schemas import TableSpec

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
RETAINED = "retained"
WITHHELD = "withheld"
CHANGES = (INSERT, UPDATE)


class DuplicateKeyError(ValueError):
    """Raised in strict mode when an increment contains duplicate keys."""


def classify_changes(
    history: DataFrame, increment: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row per key in either input, with its merge action.

    The output has the table's columns (with the increment's values), ``copies`` (the number of
    increment rows for the key) and ``action``. A key's rows in one input are identical if and only
    if their min equals their max, so one aggregation suffices and duplicates are combined map-side.
    """
    values = F.struct(*spec.values)
    combined_df = union_all(
        [
            increment.select(*spec.key, values.alias("new")),
            history.select(*spec.key, values.alias("old")),
        ]
    )
    new, old = F.min("new"), F.min("old")
    action = (
        F.when(new.isNull(), RETAINED)
        .when(new != F.max("new"), WITHHELD)
        .when(old.isNull(), INSERT)
        .when((old != new) | (F.max("old") != new), UPDATE)
        .otherwise(UNCHANGED)
    )
    return (
        combined_df.groupBy(*spec.key)
        .agg(
            new.alias("values"), F.count("new").alias("copies"), action.alias("action")
        )
        .select(*spec.key, "values.*", "copies", "action")
        .select(*spec.columns, "copies", "action")
    )


def deduplicate_increment(increment: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per increment key, excluding keys with conflicting rows."""
    values = F.struct(*spec.values)
    return (
        increment.groupBy(*spec.key)
        .agg(F.min(values).alias("least"), F.max(values).alias("greatest"))
        .filter(F.col("least") == F.col("greatest"))
        .select(*spec.key, "least.*")
    )


def pack_new_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the key and pack the non-key columns into a ``new`` struct for joining to history."""
    return df.select(*spec.key, F.struct(*spec.values).alias("new"))


def upsert(history: DataFrame, increment: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert the increment into history and label each row with its ``action``."""
    deduplicated_df = deduplicate_increment(increment, spec)
    existing_keys = history.select(*spec.key).distinct()
    return apply_changes(
        history,
        deduplicated_df,
        deduplicated_df.join(existing_keys, list(spec.key), "left_anti"),
        spec,
    )


def apply_changes(
    history: DataFrame, updates: DataFrame, inserts: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply ``updates`` (one row per key) and ``inserts`` to history, labelling each row with its ``action``.

    Uses a left join and a union because Spark cannot split skewed keys in a full outer join.
    """
    new = F.col("new")
    is_unmatched = new.isNull()
    values = (
        F.when(is_unmatched, F.col(name)).otherwise(new[name]).alias(name)
        for name in spec.values
    )
    action = (
        F.when(is_unmatched, RETAINED)
        .when(new == F.struct(*spec.values), UNCHANGED)
        .otherwise(UPDATE)
    )
    return (
        history.join(pack_new_values(updates, spec), list(spec.key), "left")
        .select(*spec.key, *values, action.alias("action"))
        .unionByName(inserts.select(*spec.columns, F.lit(INSERT).alias("action")))
        .select(*spec.columns, "action")
    )
