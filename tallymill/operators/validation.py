"""Cast raw records to the table schema and separate valid records from rejects."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import parse_error_reason, null_if_missing, parse_field
from tallymill.operators.columns import compute_once
from tallymill.schemas import Field, TableSpec

RAGGED = "ragged"


def null_normalize(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace missing-value markers such as ``NA`` with null."""
    markers = spec.missing_markers
    return records.withColumns(
        {name: null_if_missing(F.col(name), markers) for name in spec.columns}
    )


def record_day(spec: TableSpec) -> Column:
    """Return the date as written in a raw record's time column, or null if it cannot be parsed."""
    return parse_field(F.col(spec.time_column), Field(spec.time_column, "date"))


def filter_by_days(
    records: DataFrame, spec: TableSpec, days: Iterable[date]
) -> DataFrame:
    """Filter raw records to ``days``, parsing only the time column."""
    matches_date_prefix = F.substring(spec.time_column, 1, 10).isin(
        [str(day) for day in days]
    )
    return records.filter(F.when(matches_date_prefix, record_day(spec)).isNotNull())


def cast_fields(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the table's columns to their schema types, setting invalid values to null.

    The input strings are kept in two structs: ``raw`` (unmodified) and ``text`` (null-normalized).
    """
    normalized_df = null_normalize(
        records.withColumn("raw", F.struct(*spec.columns)), spec
    )
    return compute_once(
        normalized_df.withColumn("text", F.struct(*spec.columns)).drop(*spec.columns),
        {
            field.name: parse_field(F.col(f"text.{field.name}"), field)
            for field in spec.fields
        },
    )


def field_error(field: Field) -> Column:
    """Return a field's validation error after ``cast_fields``, or null if it is valid."""
    return parse_error_reason(F.col(f"text.{field.name}"), F.col(field.name), field)


def validate_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the records and report each one's first invalid field in ``bad_column`` and ``reason``.

    Invalid records keep their original values in the ``raw`` struct. All three are null for valid records.
    """
    bad_column = F.coalesce(*(F.when(F.isnull(name), name) for name in spec.columns))
    reason = F.coalesce(*(field_error(field) for field in spec.fields))
    if RAGGED in records.columns:
        bad_column = F.when(~F.col(RAGGED), bad_column)
        reason = F.when(F.col(RAGGED), RAGGED).otherwise(reason)
    return (
        cast_fields(records, spec)
        .withColumns({"bad_column": bad_column, "reason": reason})
        .withColumn("raw", F.when(~is_valid(), F.col("raw")))
        .drop("text")
    )


def is_valid() -> Column:
    return F.isnull("reason")


def split_valid_and_rejected(
    validated_df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split validated records into typed valid rows and raw rejected rows with their rejection reason."""
    valid_df = validated_df.filter(is_valid()).drop("bad_column", "reason")
    rejected_df = (
        validated_df.filter(~is_valid()).drop(*spec.columns).select("*", "raw.*")
    )
    return valid_df.drop("raw"), rejected_df.drop("raw")


def valid_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the records to the table schema and drop those with an invalid field."""
    return (
        cast_fields(records, spec).dropna(subset=spec.columns).select(*records.columns)
    )
