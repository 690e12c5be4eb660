"""Export history tables as CSV files with control totals for bulk loading into an external warehouse.

The destination uses the same layout and write protocol as a store::

    <table>/export_date=<day>/*.csv      the records, without headers
    <table>_control/export_date=<day>/   Parquet: that day's file names, record count and sum

A day's control row is deleted before its files are replaced and written after them, so its
presence tells a loader that the partition is complete.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from tallymill.operators.layout import unshuffled
from tallymill.schemas import MEASURES, RATES, TRANSACTIONS, Field, TableSpec
from tallymill.session import run_concurrently, clone_session
from tallymill.sources.files import Location
from tallymill.sources.store import Store, Table

CONTROL_TOTALS = TableSpec(
    name="control",
    fields=(
        Field("export_date", "date"),
        Field("files", "array<string>"),
        Field("record_count", "bigint"),
        Field("value_sum", "decimal(38,3)"),
    ),
    time_column="export_date",
    day_column="export_date",
    small_days=True,
)

# RFC 4180 with LF line endings: text is preserved, and quoted only if it contains a comma, quote or line break.
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}

# Source files are already partitioned by day, so no shuffle is needed. Keep input splits small because each
# task sorts its rows in memory, where they take about eight times their Parquet size.
_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


class ExportedDay(NamedTuple):
    """An exported daily partition in ``folder``. Files have one record per line unless ``multiline`` is set."""

    folder: str
    multiline: bool


class _DailyCsvTable(Table):
    """A CSV table partitioned by day, whose files contain every column, including the date."""

    def create(self) -> None:
        self.recover()
        Location(self.spark, self.path).make_folder()

    def folder_of(self, day: date) -> str:
        return f"{self.path}/{self.spec.day_column}={day}"

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.options(**_CSV_OPTIONS).csv(folder)


def export_histories(
    store: Store, destination: str, first: date = date.min, last: date = date.max
) -> list[ExportedDay]:
    """Export transactions and rates from ``first`` through ``last``, overwriting earlier exports of those days.

    Returns the partitions that were written.
    """
    source = Store(clone_session(store.spark, _SCAN_SETTINGS), store.root)
    steps = [
        partial(_export_history, source.table(spec), destination, first, last)
        for spec in (TRANSACTIONS, RATES)
    ]
    return [day for days in run_concurrently(store.spark, steps) for day in days]


def control_totals_table(destination: Store, spec: TableSpec) -> Table:
    return destination.table(CONTROL_TOTALS.named(f"{spec.name}_{CONTROL_TOTALS.name}"))


def _export_history(
    history: Table, destination: str, first: date, last: date
) -> list[ExportedDay]:
    spark, spec = history.spark, history.spec
    export_spec = TableSpec(
        spec.name,
        spec.fields,
        spec.time_column,
        "export_date",
        small_days=spec.small_days,
    )
    csv_table = _DailyCsvTable(Store(spark, destination), export_spec)
    control_table = control_totals_table(Store(spark, destination), spec)
    csv_table.create()

    def write_files() -> tuple[list[date], Observation]:
        days = [
            day for day in {*history.days(), *csv_table.days()} if first <= day <= last
        ]
        control_table.clear(days)
        observation = Observation()
        csv_table.replace_days(
            history.read(days).observe(
                observation, _multiline_days(spec).alias("days")
            ),
            days,
            unshuffled,
        )
        return days, observation

    days, observation = history.consistently(write_files)
    written_days = sorted(set(days) & set(csv_table.days()))
    if not written_days:
        return []
    control_table.replace_days(
        _compute_control_totals(csv_table, written_days, MEASURES[spec.name]),
        written_days,
    )
    multiline_days = set(observation.get["days"])
    return [
        ExportedDay(csv_table.folder_of(day), str(day) in multiline_days)
        for day in written_days
    ]


def _multiline_days(spec: TableSpec) -> Column:
    """Collect the dates (as strings) on which any field contains a line feed.

    The collected set stays small, with at most one entry per day.
    """
    concatenated = F.concat_ws(
        "", *(field.name for field in spec.fields if field.type == "string")
    )
    return F.collect_set(
        F.when(
            concatenated.contains("\n"),
            F.col(spec.time_column).cast("date").cast("string"),
        )
    )


def _compute_control_totals(
    files: _DailyCsvTable, days: list[date], measure: str
) -> DataFrame:
    """Compute control totals by reading back the exported files."""
    records = (
        files.spark.read.schema(files.spec.ddl)
        .options(**_CSV_OPTIONS, basePath=files.path, multiLine="true", mode="FAILFAST")
        .csv([files.folder_of(day) for day in days])
    )
    return records.groupBy("export_date").agg(
        F.sort_array(F.collect_set("_metadata.file_name")).alias("files"),
        F.count("*").alias("record_count"),
        F.sum(F.col(measure).cast("decimal(28,3)")).alias("value_sum"),
    )
