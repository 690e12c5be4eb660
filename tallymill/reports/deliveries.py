"""Pre-load validation and post-load reconciliation of delivered CSV files."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.fields import MALFORMED
from tallymill.operators.layout import with_day
from tallymill.operators.upsert import (
    INSERT,
    RETAINED,
    UNCHANGED,
    UPDATE,
    WITHHELD,
    classify_changes,
)
from tallymill.operators.validation import (
    field_error,
    null_normalize,
    cast_fields,
    valid_records,
)
from tallymill.sources.csv_files import CsvFiles


def column_bindings(files: CsvFiles) -> DataFrame:
    """Return the source header name, position and non-null count per file and target column.

    Use it to spot reordered, renamed or missing columns before a load rejects an entire file.
    """
    columns = files.spec.columns
    binding_structs = (
        F.struct(
            F.lit(column).alias("target_column"),
            F.lit(name).cast("string").alias("header_name"),
            F.col("positions")[index].alias("source_position"),
        )
        for index, (column, name) in enumerate(
            zip(columns, files.column_names, strict=True)
        )
    )
    bindings = files.headers.select(
        "source_file", "batch_no", F.inline(F.array(*binding_structs))
    ).distinct()
    non_null_counts = (
        null_normalize(files.records(), files.spec)
        .groupBy("source_file")
        .agg(*(F.count(name).alias(name) for name in columns))
        .unpivot("source_file", columns, "target_column", "present_values")
    )
    return bindings.join(
        non_null_counts, ["source_file", "target_column"], "left"
    ).select(*bindings.columns, F.zeroifnull("present_values").alias("present_values"))


def count_fatal_errors(files: CsvFiles) -> DataFrame:
    """Count records with an unparseable time column or malformed numbers per file, across all days.

    These records suggest a corrupt export rather than isolated bad values, so a single one fails both
    its file and the entire source.
    """
    spec = files.spec
    is_undated = F.isnull(spec.time_column)
    has_malformed_number = reduce(
        or_, [field_error(f) == MALFORMED for f in spec.fields if f.numeric]
    )
    counts = (
        cast_fields(files.records(), spec)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("records_read"),
            F.count_if(is_undated).alias("undated_records"),
            F.count_if(~is_undated & has_malformed_number).alias("bad_number_records"),
        )
    )
    return (
        files.headers.select("source_file", F.lit(spec.name).alias("source_name"))
        .distinct()
        .join(counts, "source_file", "left")
        .fillna(0)
        .withColumn(
            "file_passes", F.col("undated_records") + F.col("bad_number_records") == 0
        )
        .withColumn(
            "source_passes",
            F.every("file_passes").over(Window.partitionBy("source_name")),
        )
    )


def reconcile(files: CsvFiles, history: DataFrame) -> DataFrame:
    """Reconcile the files' valid records against stored history, counting keys by day and outcome."""
    spec = files.spec
    action_by_metric = {
        "keys_conflicting": WITHHELD,
        "keys_files_only": INSERT,
        "keys_history_only": RETAINED,
        "keys_differing": UPDATE,
        "keys_equal": UNCHANGED,
    }
    classified_keys = classify_changes(
        history, valid_records(files.records(), spec), spec
    )
    return (
        with_day(classified_keys, spec)
        .groupBy(spec.day_column)
        .agg(
            *(
                F.count_if(F.col("action") == action).alias(name)
                for name, action in action_by_metric.items()
            )
        )
        .withColumn(
            "needs_reload", F.col("keys_files_only") + F.col("keys_differing") > 0
        )
    )
